"""The work on lines within a task, against the plain edit distance."""

import random

import pyarrow as pa

from hypocaust.llm import edits
from tests.llm.corpus import random_text, connected_components
from tests.llm.test_lines import edit_distance

SPANS = [9, 19, 29, 39]


def pieces(lines: list[str], groups: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {
                "node": node,
                "group": group,
                "length": len(line),
                "edits": len(line) // 10,
                "start": 0,
                "stop": len(line) - SPANS[0] + 1,
                "first_segment": 0,
                "segments": len(line) // 10 + 1,
                "spans": SPANS,
                "text": line + line[: SPANS[-1] + edits.CONTEXT_EDITS - SPANS[0] + 1],
            }
            for node, (line, group) in enumerate(zip(lines, groups, strict=True))
        ]
    )


def test_texts_are_within_exactly_their_edit_distance():
    # Made-up texts, corrupted for the test.
    draw = random.Random(5)
    for _ in range(400):
        one = "".join(draw.choices("abé𠀀 ", k=draw.randint(1, 120)))
        share = draw.choice([0.02, 0.1, 0.6])
        other = "".join(
            draw.choice(["", "b", "a "]) if draw.random() < share else c for c in one
        )
        distance = int(edit_distance(one, other))
        assert edits.within_edits(one, other, distance)
        assert not edits.within_edits(one, other, distance - 1)


def test_the_work_on_a_family_of_variants_grows_with_its_size_not_its_pairs(
    monkeypatch,
):
    size = 1_000
    line = random_text(1, 200)[:495]
    examined = []
    plausible = edits._plausible

    def counting(longer, shorter, matches):
        examined.append(matches.shape[1])
        return plausible(longer, shorter, matches)

    monkeypatch.setattr(edits, "_plausible", counting)
    batch = pieces(
        [f"{line}{number:04d}" for number in range(size + 1)], [0] * size + [1]
    )
    found = pa.Table.from_batches(edits.sharing_segments(iter([batch]))).to_pylist()
    assert {(pair["a"], pair["b"]) for pair in found} == {
        (size, node) for node in range(size)
    }
    assert sum(examined) < size * len(line)


def find_linked_pairs(lines: list[str]) -> list[tuple[int, int]]:
    batch = pieces(lines, list(range(len(lines))))
    batch = batch.append_column("is_at_home", pa.array([True] * len(lines)))
    found = edits.linking_groups(iter([batch]))
    return [(link["a"], link["b"]) for links in found for link in links.to_pylist()]


def test_lines_that_share_a_passage_give_a_row_each_not_a_row_per_pair():
    size = 300
    lines = [
        random_text(0, 60)[:150] + random_text(seed, 60)[:149]
        for seed in range(1, size + 1)
    ]
    batch = pieces(lines, list(range(size)))
    found = pa.Table.from_batches(edits.sharing_segments(iter([batch]))).to_pydict()
    assert {*found["a"], *found["b"]} == set(range(size))
    assert len(found["a"]) <= size
    assert find_linked_pairs(lines) == []


def test_lines_that_are_all_similar_get_just_enough_links():
    size, line = 300, random_text(1, 200)[:495]
    links = find_linked_pairs([f"{line}{number:04d}" for number in range(size)])
    assert len(links) == size - 1
    assert set(connected_components(range(size), links).values()) == {0}


def test_different_letters_that_end_in_the_same_byte_are_edits():
    line = random_text(1, 60)[:159]
    assert find_linked_pairs([line + "é" * 40, line + "ĩ" * 40]) == []
    assert find_linked_pairs([line + "é" * 40, line + "é" * 21 + "ĩ" * 19]) == [(1, 0)]


def test_a_phrase_that_fills_many_lines_is_matched_once_for_each(monkeypatch):
    size = 20
    examined = []
    plausible = edits._plausible

    def counting(longer, shorter, matches):
        examined.append(matches.shape[1])
        return plausible(longer, shorter, matches)

    monkeypatch.setattr(edits, "_plausible", counting)
    lines = [random_text(seed, 200)[:599] + " buy now" * 250 for seed in range(size)]
    assert find_linked_pairs([*lines, f"{lines[0]} buy now"]) == [(size, 0)]
    assert sum(examined) < 200 * size**2


def test_lines_of_repeated_words_are_linked_by_their_edit_distance():
    # Made-up lines, corrupted for the test.
    draw, outcomes = random.Random(7), set()
    for _ in range(150):
        words = (
            "".join(draw.choices("abcdef", k=draw.randint(1, 5))) for _ in range(4)
        )
        line = "".join(f"{word} " * draw.randint(20, 40) for word in words)
        step, copy = draw.randint(7, 11), list(line)
        for at in range(draw.randrange(step), len(line), step):
            copy[at] = draw.choice(["", "z", f"{line[at]}z"])
        copy = "".join(copy)
        is_similar = edit_distance(line, copy) <= max(len(line), len(copy)) // 10
        assert len(find_linked_pairs([line, copy])) == is_similar
        outcomes.add(is_similar)
    assert outcomes == {False, True}


def test_segments_are_indexed_once_however_many_lines_are_searched_for_them(
    monkeypatch,
):
    built, index = [], edits._Index

    def counting(*arguments):
        built.append(arguments)
        return index(*arguments)

    monkeypatch.setattr(edits, "_Index", counting)
    lines = [random_text(seed, 60)[:199] for seed in range(20)]
    batch = pieces([*lines, lines[0][:-5]], list(range(21)))
    others = batch.set_column(
        batch.schema.get_field_index("segments"), "segments", [0] * 21
    )
    found = edits.sharing_segments(
        iter([batch[:1], *(others[at : at + 1] for at in range(1, 21))])
    )
    assert pa.Table.from_batches(found).select(["a", "b"]).to_pylist() == [
        {"a": 0, "b": 20}
    ]
    assert len(built) == 2
