"""Tests for chat formatting: round trips, loss masking and role order validation.

All conversations are synthetic.
"""

import random
import re
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hypocaust.llm import chat, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, sample_data_dir

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.side_by_side
def test_formats_example_conversation(spark):
    rows = [
        (1, 2, "assistant", "Use </s>."),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "&#?"),
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    (example,) = chat.format_conversations(turns_df).collect()
    turn_segments = [
        segment
        for row in sorted(chat.format_turns(turns_df).collect())
        for segment in row.segments
    ]
    assert example.segments[1:] == turn_segments
    assert (
        example.text
        == "<s>[SYS]Be brief.[/SYS][INST]&#38;#?[/INST][REPLY]Use &#60;/s>.</s>"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        "Use &#60;/s>."
    ]
    assert (example.valid, example.first_bad_turn) == (True, None)


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_turns", [2, 256])
def test_round_trips_adversarial_text_and_validates_role_order(spark, block_turns):
    rng = random.Random(block_turns)
    fragments = [
        *chat.INSTRUCT_TEMPLATE.markers(),
        *"<[&#;\n]>",
        "&#60;",
        "&#38;#",
        "/s>",
        "INST]",
        "é🙂",
    ]
    valid_roles = ["system", *["user", "assistant"] * 300]
    conversations = {}
    for conv_id, length in enumerate([601] + [rng.randint(2, 8) for _ in range(200)]):
        roles = valid_roles[rng.randrange(2) : length]
        if conv_id % 2:
            roles[rng.randrange(len(roles))] = rng.choice(
                ["user", "system", "tool[SAYS]", ""]
            )
        texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in roles]
        conversations[conv_id] = list(zip(roles, texts))
    rows = [
        (key, i - 3, *turn)
        for key, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    examples = chat.format_conversations(turns_df, block_turns=block_turns).withColumns(
        {
            "turns": chat.parse_turns(F.col("text")),
            "learned": chat.extract_loss_text(F.col("segments")),
        }
    )
    examples = examples.collect()
    assert {example.conv_id: example.turns for example in examples} == conversations
    for example in examples:
        turns = conversations[example.conv_id]
        assert example.learned == "".join(
            text for role, text in turns if role == "assistant"
        )
        role_order = "".join((role or "?")[0] for role, _ in turns)
        assert example.valid == bool(re.fullmatch("s?(ua)+", role_order))
        valid_prefix_len = re.match("s?(ua)*u?", role_order).end()
        assert example.first_bad_turn == (
            valid_prefix_len if valid_prefix_len < len(role_order) else None
        )


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript, len(loss_text), loss_digest


@pytest.mark.side_by_side
def test_digests_handle_nulls_ties_duplicates_and_column_collisions(spark):
    rows = queries.read_table(spark, sample_data_dir(), "conversations").collect()
    rows += [
        (-1, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 200_000)])
    ]
    rows += [
        (None, None, "user", "z"),
        (None, 0, None, "b"),
        *[(None, 0, "user", "a")] * 2,
    ]
    conversations = {}
    for key, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3])
    ):
        conversations.setdefault(key, []).append((role or "", text or ""))
    turns_df = spark.createDataFrame(
        [(*row, 1, 2) for row in rows], f"{TURN_SCHEMA}, key int, state int"
    )
    actual = {row.conv_id: row[1:5] for row in queries.chat_digests(turns_df).collect()}
    assert actual == {
        key: expected_digests(turns) for key, turns in conversations.items()
    }


@pytest.mark.side_by_side
def test_handles_empty_input(spark):
    assert queries.chat_digests(spark.createDataFrame([], TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize("begin", ["", "[INST", "s>x", "aba", "&x", "1x"])
def test_rejects_forgeable_markers(begin):
    with pytest.raises(ValueError):
        replace(chat.INSTRUCT_TEMPLATE, begin=begin)
