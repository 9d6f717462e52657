"""Test substring deduplication against a brute-force sliding-window implementation."""

import random
import re
from hashlib import sha256

import pytest

from hypocaust.llm import queries
from hypocaust.llm.substrings import ShardingConfig, dedup_substrings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_data_dir,
)

pytestmark = pytest.mark.side_by_side


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(texts: list, width: int) -> list[list[str]]:
    seen_windows, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen_windows:
                removed_indices.update(range(start, start + width))
            seen_windows.add(window)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduplicated


def test_sample_corpus_matches_reference(spark):
    docs = sorted(queries.read_table(spark, sample_data_dir(), "documents").collect())
    expected = [
        (
            doc.doc_id,
            word_count,
            word_count - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc, kept_words in zip(
            docs, brute_force_dedup([doc.text for doc in docs], 20)
        )
        for word_count in [len(words_of(doc.text))]
    ]
    assert (
        sorted(queries.substring_dedup(spark, sample_data_dir()).collect()) == expected
    )


@pytest.mark.parametrize(
    "layout",
    [ShardingConfig(), ShardingConfig(900, 1500, 10), ShardingConfig(5000, 700, 1)],
)
@pytest.mark.parametrize("width", [1, 5])
def test_result_is_independent_of_sharding_and_sketch_saturation(spark, layout, width):
    rng = random.Random(width)
    fragments = [random_text(seed, rng.randint(1, 9)) for seed in range(40)]
    texts = [
        rng.choice(" \n\t").join(rng.choices(fragments, k=rng.randrange(8)))
        for _ in range(90)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows = sorted(dedup_substrings(documents(spark, texts), width, layout).collect())
    assert [words_of(row.text) for row in rows] == brute_force_dedup(texts, width)
    for row, text in zip(rows, texts):
        removed_indices = {
            i for start, end in row.removed_spans for i in range(start, end)
        }
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            len(removed_indices),
        )
        assert words_of(row.text) == [
            w for i, w in enumerate(words_of(text)) if i not in removed_indices
        ]
        assert removed_indices or row.text == text


def test_very_long_and_self_repeating_texts(spark):
    long_text = random_text(1, 150_000)
    texts = [long_text, f"new\n\nstart {long_text}\n new end", "echo " * 5000]
    rows = sorted(
        dedup_substrings(
            documents(spark, texts), layout=ShardingConfig(10**5, 10**5)
        ).collect()
    )
    assert [row.text for row in rows] == [long_text, "new\n\nstart\n new end", "echo "]


def test_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b c x", 1, 1, 1),
        (3, "a b c", 2, None, 2),
        (3, "a b c", 2, None, 2),
    ]
    docs = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, block int, row int, n_words int"
    )
    result = dedup_substrings(docs, window_words=3).drop("removed_spans")
    assert result.columns == [*docs.columns, "n_removed"]
    assert set(result.collect()) == {
        (None, " x", 1, 1, 4, 3),
        (3, "a b c", 2, None, 3, 0),
        (3, "", 2, None, 3, 3),
    }


def test_columns_of_any_type_pass_through(spark):
    extra_columns = (
        "timestamp_seconds(5) AS at",
        "map('k', array(1.5)) AS tags",
        "X'00FF' AS raw",
    )
    docs = documents(spark, ["a b", None]).selectExpr("*", *extra_columns)
    assert sorted(dedup_substrings(docs).select(docs.columns).collect()) == sorted(
        docs.collect()
    )


def test_empty_input_and_null_text(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []
    assert dedup_substrings(documents(spark, [None])).collect() == [(0, None, 0, 0, [])]


def test_final_plan_scans_documents_once(spark):
    result = queries.substring_dedup(spark, sample_data_dir("sf0.001"))
    result.collect()
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("FileScan parquet") == 1
