"""Test transducer-based token counts against the `tokenizers` library."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hypocaust.llm import queries, token_counts, transducer
from hypocaust.llm.frames import tokenizer_path
from hypocaust.llm.token_counts import count_batch_tokens, count_tokens
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_data_dir,
)


def vocabulary() -> str:
    return tokenizer_path(queries.COUNTING_TOKENIZER)


@cache
def compiled() -> transducer.Transducer:
    return transducer.Transducer(vocabulary())


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary())


def reference_token_counts(texts) -> list[int]:
    return [
        len(library().encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("chunk_symbols", [1, 8, 127])
def test_counts_are_independent_of_chunk_boundaries(chunk_symbols):
    rng = random.Random(chunk_symbols)
    fragments = [*"'''srevlmtdA!1 \n\u0301İß漢", "<|endoftext|>", "ing", "tion", "</w>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(800)
    ] + EDGE_CASE_TEXTS
    assert count_batch_tokens(
        compiled(), texts, chunk_symbols
    ).tolist() == reference_token_counts(texts)


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=20))
def test_arbitrary_unicode_matches_reference(texts):
    assert count_batch_tokens(compiled(), texts, 13).tolist() == reference_token_counts(
        texts
    )


def test_very_long_words_across_scans_and_state_eviction(monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 100)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 300)
    texts = ["b" + "a" * 100_001, "x" + "ha" * 30_000, "!" * 50_003]
    texts.append(random_text(1, 9000).replace(" ", ""))
    assert count_batch_tokens(compiled(), texts).tolist() == reference_token_counts(
        texts
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        transducer.Transducer(tokenizer_path(queries.PACKING_TOKENIZER))


@pytest.mark.side_by_side
def test_sample_corpus_matches_reference(spark):
    docs = sorted(queries.read_table(spark, sample_data_dir(), "documents").collect())
    expected = [
        (doc.doc_id, len(doc.text.encode()), count, count > 2048)
        for doc, count in zip(docs, reference_token_counts(doc.text for doc in docs))
    ]
    assert sorted(queries.token_counts(spark, sample_data_dir()).collect()) == expected


@pytest.mark.side_by_side
def test_edge_case_rows_column_name_collisions_and_empty_input(spark):
    texts = EDGE_CASE_TEXTS * 2
    docs = spark.createDataFrame(
        [(None, t, "x") for t in texts], f"{DOCUMENT_SCHEMA}, n_tokens string"
    )
    actual = count_tokens(docs.coalesce(1), vocabulary()).collect()
    assert actual == [
        (None, *pair) for pair in zip(texts, reference_token_counts(texts))
    ]
    assert count_tokens(documents(spark, []), vocabulary()).collect() == []
