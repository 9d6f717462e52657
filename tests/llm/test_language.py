"""Tests for language identification: phrase parsing against naive search, and held-out accuracy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hypocaust.llm import queries
from hypocaust.llm.language import Automaton, fit_languages, identify_language
from tests.llm.corpus import DOCUMENT_SCHEMA, sample_data_dir

LABELLED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"

# Synthetic training data.
TRAINING_DOCUMENTS = [
    (1, "The cat sat on the mat, and the other cat thought that this was fine.", "en"),
    (2, "Die Katze schläft auf der Matte, und der Hund schnarcht gemütlich.", "de"),
    (2, "Die Katze schläft auf der Matte, und der Hund schnarcht gemütlich.", "de"),
    (None, "Кошка спит на ковре, а собака тихо храпит рядом.", "ru"),
    (4, "never learned", None),
    (5, None, "xx"),
    (6, "12 34", "yy"),
]


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_count_matches_greedy_longest_match(exemplar, text):
    num_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            end for end in range(len(remaining) + 1) if remaining[:end] in exemplar
        )
        num_phrases, remaining = num_phrases + 1, remaining[max(match_length, 1) :]
    automaton = Automaton.of(np.frombuffer(exemplar.encode(), np.uint8))
    assert automaton.phrases(np.frombuffer(text.encode(), np.uint8)[:, None]) == [
        num_phrases
    ]


@pytest.mark.side_by_side
def test_held_out_accuracy(spark):
    docs_df = queries.read_table(spark, sample_data_dir(), "documents")
    rows = (
        queries.language_id(spark, sample_data_dir()).join(docs_df, "doc_id").collect()
    )
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95


@pytest.mark.side_by_side
def test_handles_edge_case_rows_long_texts_and_column_collisions(spark):
    automata = fit_languages(
        spark.createDataFrame(TRAINING_DOCUMENTS, LABELLED_DOCUMENT_SCHEMA)
    )
    assert list(automata) == ["de", "en", "ru"]
    cases = [(text, "und") for text in (None, "", " \n", "12 + 3 … 🙂")]
    cases += [("THE OTHER MAT", "en"), ("собака спит", "ru"), ("собака спит", "ru")]
    cases += [("the cat sat. " * 1000 + "der Hund schläft. " * 200_000, "de")]
    rows = [(None, text, "xx", "old") for text, _ in cases]
    docs_df = spark.createDataFrame(
        rows, f"{LABELLED_DOCUMENT_SCHEMA}, score string"
    ).coalesce(1)
    predictions = identify_language(docs_df, automata).collect()
    assert [(row.text, row.lang_pred) for row in predictions] == cases
    assert all(
        row.score == 0 if row.lang_pred == "und" else row.score > 0.9
        for row in predictions
    )


@pytest.mark.side_by_side
def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = spark.createDataFrame(
        [(1, "same words", "b"), (2, "same words", "a")], LABELLED_DOCUMENT_SCHEMA
    )
    predictions = identify_language(docs_df, fit_languages(docs_df)).collect()
    assert {row[3:] for row in predictions} == {("a", 0.5)}


@pytest.mark.side_by_side
def test_handles_empty_input_and_empty_model(spark):
    empty_df, docs_df = (
        spark.createDataFrame(rows, LABELLED_DOCUMENT_SCHEMA)
        for rows in ([], TRAINING_DOCUMENTS[:1])
    )
    assert fit_languages(empty_df) == {}
    assert identify_language(empty_df, {}).collect() == []
    assert identify_language(docs_df, {}).first()[3:] == ("und", 0)
