"""Test the distribution of sampled segmentations against enumeration, and lossless round trips."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hypocaust.llm import queries
from hypocaust.llm.frames import tokenizer_path
from hypocaust.llm.segmentation import (
    Vocabulary,
    decode_pieces,
    sample_pieces,
    sample_texts,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_data_dir,
)


def model() -> str:
    return tokenizer_path(queries.SAMPLING_TOKENIZER)


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary.load(model())


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model())


def all_segmentations(text: str) -> list[tuple[int, ...]]:
    prefixes = (
        (end, library().piece_to_id(text[:end])) for end in range(1, len(text) + 1)
    )
    paths = [
        (piece_id, *rest)
        for end, piece_id in prefixes
        if piece_id
        for rest in all_segmentations(text[end:])
    ]
    return paths if text else [()]


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_paths_are_sampled_in_proportion_to_weight(alpha):
    weights = {
        path: math.exp(alpha * vocabulary().log_probabilities[list(path)].sum())
        for path in all_segmentations("▁then▁in")
    }
    num_samples = 60_000
    seeds = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, num_samples)
    paths = sample_texts(
        vocabulary(), pa.array(["then in"] * num_samples), seeds, alpha
    ).to_pylist()
    path_counts = Counter(map(tuple, paths))
    assert set(path_counts) <= set(weights)
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(path_counts[path] - expected) <= 5 * math.sqrt(expected) + 2


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=10))
def test_sentencepiece_decodes_samples_to_original_text(texts):
    paths = sample_texts(
        vocabulary(), pa.array(texts), np.arange(len(texts)), 0.3
    ).to_pylist()
    assert [library().decode(path) for path in paths] == texts


def test_byte_fallback_applies_only_to_out_of_vocabulary_characters():
    text = "é漢\U0010fffd" * 2_000
    (path,) = sample_texts(vocabulary(), pa.array([text]), np.arange(1), 0).to_pylist()
    is_byte = library().is_byte
    assert list(filter(is_byte, path)) == list(filter(is_byte, library().encode(text)))


@pytest.mark.side_by_side
def test_sample_corpus_round_trips(spark):
    docs = queries.read_table(spark, sample_data_dir(), "documents")
    rows = (
        queries.sampled_pieces(spark, sample_data_dir()).join(docs, "doc_id").collect()
    )
    assert len(rows) == docs.count()
    assert all(row.lossless and library().decode(row.ids) == row.text for row in rows)


@pytest.mark.side_by_side
def test_sampling_is_deterministic_per_key_and_seed(spark):
    text = random_text(1, 200)
    rows = [(1, text), (2, text), (None, text), (3, "something else"), (1, text)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)

    def collect_samples(df, seed: int) -> set:
        sampled_rows = sample_pieces(df, model(), seed=seed).collect()
        return {(row.doc_id, tuple(row.ids)) for row in sampled_rows}

    baseline = collect_samples(docs.coalesce(1), 0)
    assert len(baseline) == len({ids for _, ids in baseline}) == 4
    assert (
        baseline
        == collect_samples(docs.repartition(3), 0)
        != collect_samples(docs.coalesce(1), 1)
    )


@pytest.mark.side_by_side
def test_edge_case_rows_column_name_collisions_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(2, 400_000),
        "a" * 10**6,
        "x" + "漢é🙂" * 50_000,
    ]
    rows = [(None, text, 1, 2) for text in texts]
    docs = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, ids int, decoded int"
    ).coalesce(2)
    decoded_rows = decode_pieces(sample_pieces(docs, model()), model()).collect()
    assert [row.decoded for row in decoded_rows] == texts
    assert [row.ids for row in decoded_rows[:2]] == [None, []]
    assert (
        decode_pieces(sample_pieces(documents(spark, []), model()), model()).collect()
        == []
    )


@pytest.mark.side_by_side
def test_decoding_skips_control_and_unknown_ids(spark):
    ids = [1, None, *library().encode("fine"), -4, 10**6, 2]
    df = spark.createDataFrame([(ids,)], "ids array<int>")
    assert decode_pieces(df, model()).collect()[0].decoded == "fine"
