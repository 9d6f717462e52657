"""Test sequence packing against the reference tokenizer and an exhaustive bin-packing search."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hypocaust.llm import encoder, queries
from hypocaust.llm.bins import best_fit_decreasing, plan_bins, reduce_by_dominance
from hypocaust.llm.frames import tokenizer_path
from hypocaust.llm.packing import pack_pieces, build_sequences, tokenise_into_pieces
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_data_dir,
)


@cache
def library(name: str = queries.PACKING_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, *name: str) -> list[int]:
    return library(*name).encode(text or "", add_special_tokens=False).ids


def expected_chunks(doc_id, text: str | None, capacity: int) -> list[tuple]:
    ids = [*reference_token_ids(text), 2]
    ends = sorted(range(len(ids), 0, -capacity))
    return [
        (
            doc_id,
            piece,
            start,
            end - start,
            struct.pack(f"<{end - start}I", *ids[start:end]),
        )
        for piece, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def optimal_bin_count(sizes: list[int], capacity: int, loads: tuple = ()) -> int:
    if not sizes:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:i], load + sizes[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + sizes[0] <= capacity
    }
    return min(
        optimal_bin_count(sizes[1:], capacity, candidate) for candidate in candidates
    )


def bin_loads(patterns) -> list[int]:
    return sorted(
        sum(a * b for a, b in items)
        for items, bin_count in patterns
        for _ in range(bin_count)
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(5, 30), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), 40)
    bin_count = len(bin_loads(fixed)) + optimal_bin_count(
        sorted(remaining.elements(), reverse=True), 40
    )
    assert bin_count == optimal_bin_count(sorted(sizes, reverse=True), 40)
    assert sum(bin_loads(fixed)) + sum(remaining.elements()) == sum(sizes)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert bin_loads(best_fit_decreasing(Counter(sizes), 20)) == sorted(loads)


def test_bin_plan_stays_compact_for_a_trillion_pieces():
    histogram = {size: 10**9 + size for size in range(1, 1025)}
    patterns = plan_bins(histogram, 1024)
    assert len(patterns) < 3000
    lower_bound = sum(size * count for size, count in histogram.items()) / 1024
    assert (
        lower_bound <= sum(bin_count for _, bin_count in patterns) < 1.001 * lower_bound
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(encoder, "MAX_REMEMBERED_WORDS", 50)
    caching_encoder = encoder.Encoder(tokenizer_path(name))
    rng = random.Random(1)
    fragments = [
        *" \n\t\x1c\u00a0\u0085\u2003\u3000\u1680\u205féàa1!",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)
        ] + EDGE_CASE_TEXTS
        ids, offsets = caching_encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [reference_token_ids(text, name) for text in texts]


@pytest.mark.side_by_side
def test_sample_corpus_matches_reference(spark):
    docs = sorted(queries.read_table(spark, sample_data_dir(), "documents").collect())
    pieces = [
        piece for doc in docs for piece in expected_chunks(doc.doc_id, doc.text, 1024)
    ]
    rows = sorted(queries.packed_pieces(spark, sample_data_dir()).collect())
    assert [row[:5] for row in rows] == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    assert (
        count_gapless_sequences(rows, 1024)
        <= 1.01 * sum(row.length for row in rows) / 1024
    )


@pytest.mark.side_by_side
def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (99, random_text(1, 30_000)),
        (None, "no id"),
        (4, "one"),
        (4, "two"),
    ]
    docs = spark.createDataFrame(
        [(*row, 0, 0) for row in rows], f"{DOCUMENT_SCHEMA}, id int, piece int"
    )
    pieces = tokenise_into_pieces(
        docs, tokenizer_path(queries.PACKING_TOKENIZER), 32, end_id=2
    )
    packed = pack_pieces(pieces, 32)
    packed_rows = packed.collect()
    sequences = {row[0]: row.ids for row in build_sequences(packed).collect()}
    count_gapless_sequences(packed_rows, 32)
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert Counter(unpacked) == Counter(
        piece for row in rows for piece in expected_chunks(*row, 32)
    )


@pytest.mark.side_by_side
def test_invalid_lengths_and_column_name_collisions(spark):
    rows = [
        (doc_id, 0, length, -1, -1) for doc_id, length in enumerate([None, 0, 11, 6, 4])
    ]
    pieces = spark.createDataFrame(
        rows, "doc_id long, piece int, length int, rank int, offset int"
    )
    packed = sorted(pack_pieces(pieces, 10).collect())
    assert [row[2:] for row in packed[:3]] == [
        (size, -1, None, None) for size in (None, 0, 11)
    ]
    assert [(row.sequence_id, row.offset) for row in packed[3:]] == [(0, 0), (0, 6)]


@pytest.mark.side_by_side
def test_empty_input(spark):
    pieces = tokenise_into_pieces(
        documents(spark, []), tokenizer_path(queries.PACKING_TOKENIZER), 8, 2
    )
    assert build_sequences(pack_pieces(pieces, 8)).collect() == []
