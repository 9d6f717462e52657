"""Format conversations as training text with a loss mask, without Python UDFs.

A `ChatTemplate` defines each role's markers and the finite-state machine that validates role order.
`format_turns` and `validate_order` never hold a whole conversation in memory.
`format_conversations` builds one training example per conversation, and `parse_turns` parses the
formatted text back into turns.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The state machine processes a conversation in parallel, in blocks of this many turn numbers.
TURNS_PER_BLOCK = 256

# Sink state entered after a disallowed role. It has no outgoing transitions.
REJECTED_STATE = "rejected"


@dataclass(frozen=True)
class RoleFormat:
    """A role's markers, and whether its text and closing marker contribute to the loss."""

    opener: str
    closer: str
    learn_text: bool = False
    learn_closer: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the conversation format and the valid role sequences.

    `transitions` maps a state and a role to the next state. A role missing from `roles` is written
    with its name, using the `other` markers: before the name, after the name, and after the text.

    Within a text, the first character of each marker is escaped as `&#<code point>;`, as is the `&`
    of any `&#`. This prevents text from injecting a turn and keeps the escaping reversible.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: tuple[str, ...]
    begin: str = "<s>"
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")

    def __post_init__(self):
        markers, openers = self.markers(), self.openers()
        if len(set(openers)) < len(openers):
            raise ValueError("every role needs an opener of its own")
        if any(
            not marker or marker[0].isdigit() or set(marker) & set("&#;")
            for marker in markers
        ):
            raise ValueError(
                "a marker may not be empty, start with a digit, or hold & # or ;"
            )
        suffixes = [
            (marker, marker[i:]) for marker in markers for i in range(len(marker))
        ]
        for marker in markers:
            for other_marker, suffix in suffixes:
                is_self_match = marker == other_marker == suffix
                if not is_self_match and (
                    marker.startswith(suffix) or suffix.startswith(marker)
                ):
                    raise ValueError(
                        f"the markers {other_marker!r} and {marker!r} can overlap"
                    )

    def openers(self) -> list[str]:
        """Return the markers that can start a turn."""
        return [*(role.opener for role in self.roles.values()), self.other[0]]

    def markers(self) -> list[str]:
        """Return all distinct markers, sorted."""
        closers = (role.closer for role in self.roles.values())
        return sorted({self.begin, *self.openers(), *closers, *self.other})

    def escape(self, text: Column) -> Column:
        """Escape all markers in `text`."""
        for raw, escaped in self._escapes():
            text = F.replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text; the inverse of `escape`."""
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, escaped, raw)
        return text

    def _escapes(self) -> list[tuple[Column, Column]]:
        reserved = ["&#", *self.markers()]
        return [(F.lit(raw), F.lit(f"&#{ord(raw[0])};{raw[1:]}")) for raw in reserved]

    def states(self) -> list[str]:
        """Return all states of the state machine, sorted."""
        targets = (
            state
            for targets_by_role in self.transitions.values()
            for state in targets_by_role.values()
        )
        return sorted({self.start, REJECTED_STATE, *self.transitions, *targets})

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state for the given `state` and `role`."""
        next_state = F.when(F.lit(False), REJECTED_STATE)
        for source, targets_by_role in self.transitions.items():
            for role_name, target in targets_by_role.items():
                next_state = next_state.when(
                    (state == source) & (role == role_name), target
                )
        return next_state.otherwise(REJECTED_STATE)

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as an array of (text, loss) structs, escaping `text`."""
        opener, separator, closer = map(F.lit, self.other)
        header = F.concat(opener, self.escape(role), separator)
        text = self.escape(text)
        segments = F.array(
            _make_segment(header), _make_segment(text), _make_segment(closer)
        )
        for role_name, role_format in self.roles.items():
            role_segments = F.array(
                _make_segment(F.lit(role_format.opener)),
                _make_segment(text, role_format.learn_text),
                _make_segment(F.lit(role_format.closer), role_format.learn_closer),
            )
            segments = F.when(role == role_name, role_segments).otherwise(segments)
        return segments


# An optional system turn, then alternating user and assistant turns, ending with the assistant.
INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", learn_text=True),
    },
    transitions={
        "new": {"system": "primed", "user": "asked"},
        "primed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="new",
    accepting=("answered",),
)


def _make_segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def format_turns(
    conversations_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Add a `segments` column to each (role, text) row, replacing any column of that name."""
    return conversations_df.withColumn(
        "segments", template.segments(_null_to_empty("role"), _null_to_empty("text"))
    )


def validate_order(
    conversations_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Validate the role order of each conv_id, returning `valid` and `first_bad_turn`.

    Each block of turns is reduced to a map from every start state to its end state and accepted
    turn count. Only these maps are merged, so a very long conversation is spread across tasks.
    """

    def make_accumulator(state: Column, num_accepted: Column) -> Column:
        return F.struct(
            state.alias("state"), num_accepted.cast("long").alias("accepted")
        )

    def apply_role(acc: Column, role: Column) -> Column:
        state = template.step(acc["state"], role)
        return make_accumulator(
            state, acc["accepted"] + (state != REJECTED_STATE).cast("int")
        )

    def apply_block(acc: Column, exit_states: Column) -> Column:
        block_result = F.map_from_arrays(states, exit_states)[acc["state"]]
        return make_accumulator(
            block_result["state"], acc["accepted"] + block_result["accepted"]
        )

    states = F.lit(template.states())
    exit_states = F.transform(
        states,
        lambda s: F.aggregate("roles", make_accumulator(s, F.lit(0)), apply_role),
    )
    initial_acc = make_accumulator(F.lit(template.start), F.lit(0))
    return (
        _select_turns(conversations_df)
        .groupBy("conv_id", F.expr(f"turn div {block_turns} AS block"))
        .agg(_in_order("turn", "role")["role"].alias("roles"))
        .withColumn("exits", exit_states)
        .groupBy("conv_id")
        .agg(
            F.aggregate(
                _in_order("block", "exits")["exits"], initial_acc, apply_block
            ).alias("end")
        )
        .select(
            "conv_id",
            F.col("end.state").isin(*template.accepting).alias("valid"),
            F.when(F.col("end.state") == REJECTED_STATE, F.col("end.accepted")).alias(
                "first_bad_turn"
            ),
        )
    )


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Build one training example per conv_id from (conv_id, turn, role, text) rows.

    Returns the example's `text`, its `segments` with loss flags, and the `validate_order` result.
    Each example must fit in a single row. Invalid conversations are still formatted.

    Null roles and texts are treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with
    a null conv_id form one conversation. Other columns are ignored; empty input gives empty output.
    """
    # Wrap the join key in a struct so that null conv_ids match each other.
    join_key = F.struct("conv_id").alias("key")
    turns_df = (
        _select_turns(conversations_df)
        .groupBy(join_key)
        .agg(_in_order("turn", "role", "text").alias("turns"))
    )
    validation_df = validate_order(conversations_df, template, block_turns).select(
        join_key, "*"
    )
    segments = F.flatten(
        F.transform("turns", lambda turn: template.segments(turn.role, turn.text))
    )
    segments = F.array_prepend(segments, _make_segment(F.lit(template.begin))).alias(
        "segments"
    )
    examples_df = turns_df.join(validation_df, "key").select(
        "conv_id", segments, "valid", "first_bad_turn"
    )
    return examples_df.withColumn("text", F.concat_ws("", "segments.text"))


def _null_to_empty(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit("")).alias(col_name)


def _select_turns(conversations_df: DataFrame) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn")
    return conversations_df.select(
        "conv_id", turn, _null_to_empty("role"), _null_to_empty("text")
    )


def _in_order(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse formatted `text` back into an array of (role, text) structs."""

    def extract_between(turn: Column, opener: str, closer: str) -> Column:
        return F.substring_index(F.substring_index(turn, closer, 1), opener, -1)

    def parse_turn(turn: Column) -> Column:
        role = extract_between(turn, *template.other[:2])
        content = extract_between(turn, *template.other[1:])
        for role_name, role_format in template.roles.items():
            matches_role = turn.startswith(role_format.opener)
            role = F.when(matches_role, template.escape(F.lit(role_name))).otherwise(
                role
            )
            content = F.when(
                matches_role,
                extract_between(turn, role_format.opener, role_format.closer),
            ).otherwise(content)
        role, content = map(template.unescape, (role, content))
        return F.struct(role.alias("role"), content.alias("text"))

    parts = F.split(text, f"(?={'|'.join(map(re.escape, template.openers()))})")
    return F.transform(F.filter(parts, lambda part, i: i > 0), parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Concatenate the unescaped text of all segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.concat_ws(
        "",
        F.transform(loss_segments, lambda segment: template.unescape(segment["text"])),
    )
