"""Tests for line deduplication, checked against an all-pairs comparison."""

import random
from functools import cache
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from hypocaust.llm import frames
from hypocaust.llm.edits import sharing_segments
from hypocaust.llm.lines import (
    WORD_PATTERN,
    LineMatchConfig,
    _extract_normalised_lines,
    dedup_lines,
)
from hypocaust.session import get_shared_dir
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    connected_components,
)


@cache
def edit_distance(one: str, other: str) -> int:
    offsets = np.arange(len(other) + 1)
    code_points = np.array(list(map(ord, other)))
    row = offsets
    for code_point in map(ord, one):
        costs = np.minimum(row[1:] + 1, row[:-1] + (code_points != code_point))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return row[-1]


def brute_force_dedup(texts: list, config: LineMatchConfig) -> list:
    def normalise(line: str) -> str:
        return " ".join(regex.findall(WORD_PATTERN, line.lower()))

    first_seen = {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(normalise(line), (doc_id, line_no))

    def is_similar(left: str, right: str) -> bool:
        max_edits = max(len(left), len(right)) * (1 - config.min_similarity) + 1e-9
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(filter(None, first_seen), 2)
        if is_similar(a, b)
    ]
    canonical_positions = set(connected_components(first_seen.values(), edges).values())
    return [
        text
        and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if not normalise(line) or (doc_id, line_no) in canonical_positions
        )
        for doc_id, text in enumerate(texts)
    ]


def generate_near_duplicate_lines(seed: int) -> list[str]:
    """Generate clusters of near-duplicate lines by applying small edits to earlier members."""
    rng, lines = random.Random(seed), []
    for cluster_id in range(6):
        members = [random_words(cluster_id, 12 + 10 * cluster_id**2)]
        for new_word in random_words(100 + cluster_id, 30):
            members.append(list(rng.choice(members)))
            pos = rng.randrange(len(members[-1]))
            members[-1][pos : pos + rng.choice([0, 1, 1])] = [new_word] * rng.choice(
                [0, 1, 1, 2]
            )
        members.append(members[0][::-1])
        lines += map(" ".join, members)
    rng.shuffle(lines)
    return lines


def collect_texts(df) -> list:
    return [row.text for row in sorted(df.collect())]


@pytest.mark.side_by_side
def test_dedup_matches_brute_force(spark):
    lines = generate_near_duplicate_lines(seed=1)
    texts = [
        "\n".join([*lines[i : i + 5], "", "Share this!"])
        for i in range(0, len(lines), 4)
    ]
    texts += EDGE_CASE_TEXTS * 2
    expected = brute_force_dedup(texts, LineMatchConfig())
    assert expected != brute_force_dedup(texts, LineMatchConfig(min_similarity=1))
    assert collect_texts(dedup_lines(documents(spark, texts))) == expected


@pytest.mark.side_by_side
def test_normalises_lines_of_any_length_and_preserves_duplicate_rows(spark):
    lines = [
        " ".join(f"w{n}" for n in range(num_words))
        for num_words in (1, 2, 3, 126, 127, 128, 254, 999)
    ]
    document_expr = "struct(doc_id AS id, 0 AS version) AS document"
    docs_df = documents(spark, lines).selectExpr(document_expr, "text")
    result_df = _extract_normalised_lines(docs_df.union(docs_df).union(docs_df)).select(
        "place.id", "form"
    )
    assert sorted(result_df.collect()) == sorted([*enumerate(lines)] * 3)


@pytest.mark.side_by_side
def test_handles_long_lines_and_documents_with_many_lines(spark):
    line = random_text(1, 40_000)
    texts = [line, f"{line} more\nand another line", "again\n" * 20_000 + "end"]
    expected = [line, "and another line", "again\nend"]
    assert collect_texts(dedup_lines(documents(spark, texts))) == expected


def test_handles_edge_case_ids_and_column_collisions_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", -1)
    rows = [
        (None, "Hello, World", 1, 2, 3),
        (5, "hello world!\n---\nown line\n---", 1, 2, 3),
        (5, "hello world!\n---\nown line\n---", 4, None, 6),
        (6, "OWN LINE", 7, 8, 9),
        (7, None, None, None, None),
        (8, "a line that comes again with one word said twice", 0, 0, 0),
        (9, "a line that comes again with one one word said twice", 0, 0, 0),
    ]
    docs_df = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, row int, `a.b` int, n_lines_removed int"
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert set(result_df.collect()) == {
        (None, "Hello, World", 1, 2, 0),
        (5, "---\nown line\n---", 1, 2, 1),
        (5, "---\nown line\n---", 4, None, 1),
        (6, "", 7, 8, 1),
        (7, None, None, None, 0),
        rows[-2],
        (9, "", 0, 0, 1),
    }


@pytest.mark.side_by_side
def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_removes_variants_with_typos_in_short_lines_or_alternate_words(spark):
    # Synthetic lines with deliberate typos.
    lines = [f"{random_text(seed, 3)} newsletter" for seed in range(20)]
    variants = [f"{line[:-1]}z" for line in lines]
    words = random_words(99, 60)
    lines.append(" ".join(words))
    variants.append(" ".join(word + "z" * (i % 2) for i, word in enumerate(words)))
    assert collect_texts(dedup_lines(documents(spark, lines + variants))) == lines + [
        ""
    ] * len(lines)


def generate_threshold_pairs(similarity: float) -> list[tuple[str, str]]:
    """Generate synthetic (line, variant) pairs whose edit similarity is close to `similarity`.

    Each pair uses its own alphabet, so a transitive match through a third line cannot mask a
    missed pair.
    """
    rng, pairs = random.Random(3), []
    for pair_id, length in enumerate([*range(2, 130)] * 6 + [*range(130, 900, 7)]):
        alphabet = [chr(0x4E00 + 12 * pair_id + n) for n in range(12)] + [
            chr(0x20000 + pair_id)
        ]
        line = rng.choices(alphabet, k=length)
        num_edits = min(
            length - 1, int(length * (1 - similarity) + 1e-9) + (pair_id % 5 == 0)
        )
        span = rng.choice([num_edits, min(length, 3 * num_edits), length, length])
        start = rng.choice([0, length - span, rng.randint(0, length - span)])
        evenly_spaced = [start + i * span // num_edits for i in range(num_edits)]
        variant = list(line)
        edit_ops = rng.choice(["s", "d", "i", "di", "sdi"])
        for pos in rng.choice(
            [evenly_spaced, rng.sample(range(start, start + span), num_edits)]
        ):
            new_char = rng.choice([char for char in alphabet if char != line[pos]])
            variant[pos] = {"s": new_char, "d": "", "i": line[pos] + new_char}[
                rng.choice(edit_ops)
            ]
        pairs.append(("".join(line), "".join(variant)))
    return pairs


@pytest.mark.parametrize(
    ("similarity", "per_task"), [(0.9, 400_000), (0.9, 90), (0.7, 900)]
)
def test_applies_similarity_threshold_exactly_at_any_line_length(
    spark, monkeypatch, similarity, per_task
):
    monkeypatch.setattr("hypocaust.llm.lines.SEGMENTS_PER_TASK", per_task)
    config = LineMatchConfig(similarity)
    texts = list(map("\n".join, generate_threshold_pairs(similarity)))
    expected = [brute_force_dedup([text], config)[0] for text in texts]
    assert 20 < sum("\n" in text for text in expected) < len(texts) / 4
    assert collect_texts(dedup_lines(documents(spark, texts), config)) == expected


def test_large_search_runs_in_batches_and_releases_shuffles(spark, monkeypatch):
    release_calls = []
    monkeypatch.setattr("hypocaust.llm.lines.SEGMENTS_PER_TASK", 90)
    monkeypatch.setattr("hypocaust.llm.lines.MIN_WAVE_CHARACTERS", 60_000)
    monkeypatch.setattr("hypocaust.llm.lines.release_shuffles", release_calls.append)
    texts = list(map("\n".join, generate_threshold_pairs(0.9)))[::3]
    expected = [brute_force_dedup([text], LineMatchConfig())[0] for text in texts]
    assert collect_texts(dedup_lines(documents(spark, texts))) == expected
    assert len(release_calls) > 2


def test_replicates_lines_only_to_partitions_with_similar_lengths(spark, monkeypatch):
    rows_received = spark.sparkContext.accumulator(0)

    def sharing_segments_spy(batches):
        batches = list(batches)
        rows_received.add(sum(map(len, batches)))
        return sharing_segments(iter(batches))

    monkeypatch.setattr("hypocaust.llm.lines.SEGMENTS_PER_TASK", 2_000)
    monkeypatch.setattr("hypocaust.llm.lines.sharing_segments", sharing_segments_spy)
    lines = [random_text(length, 400)[:length] for length in range(300, 900)]
    texts = [*lines, *(line[: len(line) * 92 // 100] for line in lines[::10])]
    assert collect_texts(dedup_lines(documents(spark, texts))) == lines + [""] * 60
    assert len(texts) < rows_received.value < 3.8 * len(texts)


def test_cleans_up_intermediate_line_files(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    result_df = dedup_lines(
        documents(spark, [random_text(1, 30), f"{random_text(1, 30)} more"])
    )
    remaining_files = [
        file
        for new_dir in set(shared_dir.iterdir()) - existing_paths
        for file in new_dir.rglob("*.parquet")
    ]
    assert not any("form" in pq.read_schema(file).names for file in remaining_files)
    assert collect_texts(result_df) == [random_text(1, 30), ""]
