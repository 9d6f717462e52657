"""A word-level BPE tokenizer compiled into a deterministic finite-state transducer to count tokens.

The transducer consumes code points and performs lowercasing, word splitting and byte merging in a
single pass. A state holds the current word type and the pending bytes whose tokens are not yet
final, and a transition emits the number of tokens it finalises. The state space is too large to
precompute, so transitions are compiled lazily on first use, like the lazy DFA of a regular
expression engine.
"""

import json
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

# Placeholder for a special token in the input. It is a surrogate, so valid text never contains it.
SPECIAL_TOKEN_SYMBOL = "\ud800"

START_STATE = 0

# A worker clears its transition cache above this size. Token counts are unaffected.
MAX_TRANSITIONS = 600_000

# Supported tokenizers apply these normalizers and then split words with this pattern.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Kinds of character and partial word. A state name is its kind followed by its pending bytes.
_GAP, _LETTER, _DIGIT, _MARK, _QUOTE = " LNMQ"

_CODE_POINT_BITS = 21
_SLOT_BITS = 21
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character map: visible Latin-1 is unchanged, the rest starts at U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _can_compile(definition: dict) -> bool:
    model = definition["model"]
    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model["type"] == "BPE"
        and model["vocab"].keys() >= set(_byte_alphabet())
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (definition["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["pattern"], steps[0]["behavior"])
        == ({"Regex": WORD_PATTERN}, "Removed")
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token[option] for token in definition["added_tokens"] for option in options
        )
    )


class Transducer:
    """Vectorised token counter. States are integer IDs; a space resets any state to START_STATE."""

    def __init__(self, tokenizer_file: str):
        definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _can_compile(definition):
            raise ValueError(
                f"{tokenizer_file} is no lower-casing, word-level byte BPE"
            )
        self.special_strings = [
            token["content"] for token in definition["added_tokens"]
        ]
        model = definition["model"]
        self._word_end = model["end_of_word_suffix"] or ""
        merges = (
            pair if isinstance(pair, str) else " ".join(pair)
            for pair in model["merges"]
        )
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._token_starts = {
            token[:end] for token in model["vocab"] for end in range(1, len(token) + 1)
        }
        self._alphabet = _byte_alphabet()
        self._names = None

    def make_room(self, state: int = START_STATE) -> int:
        """Reset the caches if unset or full and return the new ID of `state`. Call before `run`."""
        if self._names and len(self._moves) <= MAX_TRANSITIONS:
            return state
        name = self._names[state] if self._names else _GAP
        self._names, self._numbers = [_GAP], {_GAP: START_STATE}
        self._moves, self._borders, self._characters = {}, {}, {}
        # Array-backed hash table of the transitions. Each slot is (key, count << 32 | next state).
        self._slots = np.full((1 << _SLOT_BITS, 2), -1, np.int64)
        return self._number(name)

    def run(
        self, states: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of `inputs` from its start state. Return final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(inputs.T):
            keys = (states << _CODE_POINT_BITS) | symbols
            slots = (
                (keys * _HASH_MULTIPLIER).view(np.uint64) >> (64 - _SLOT_BITS)
            ).view(np.int64)
            cached_keys, transitions = self._slots.take(slots, axis=0).T
            if len(misses := np.flatnonzero(cached_keys != keys)):
                transitions[misses] = [self._move(key) for key in keys[misses].tolist()]
                self._slots[slots[misses]] = np.column_stack(
                    (keys[misses], transitions[misses])
                )
            counts += transitions >> 32
            states = transitions & 0xFFFFFFFF
        return states, counts

    def _move(self, key: int) -> int:
        if key not in self._moves:
            state, symbol = divmod(key, 1 << _CODE_POINT_BITS)
            name = self._names[state]
            count = int(chr(symbol) == SPECIAL_TOKEN_SYMBOL)
            for kind, written in self._lower_case(" " if count else chr(symbol)):
                name, emitted = self._read(name, kind, written)
                count += emitted
            self._moves[key] = count << 32 | self._number(name)
        return self._moves[key]

    def _number(self, name: str) -> int:
        if name not in self._numbers:
            self._numbers[name] = len(self._names)
            self._names.append(name)
        return self._numbers[name]

    def _lower_case(self, character: str) -> list[tuple[str, str]]:
        """Lowercase with the `tokenizers` Unicode tables and return (kind, encoded bytes) pairs."""
        if character not in self._characters:
            self._characters[character] = [
                (
                    _classify_character(lower),
                    "".join(self._alphabet[byte] for byte in lower.encode()),
                )
                for lower in normalizers.Lowercase().normalize_str(character)
            ]
        return self._characters[character]

    def _read(self, name: str, kind: str, written: str) -> tuple[str, int]:
        """Consume one character and return the next state name and the number of tokens emitted."""
        word_kind, word = name[0], name[1:]
        if word_kind == _QUOTE:
            if word + written in CONTRACTIONS:
                return _GAP, self._count(word + written)
            if any(
                contraction.startswith(word + written) for contraction in CONTRACTIONS
            ):
                return name + written, 0
            if word == "'":
                return self._read(_MARK + word, kind, written)
            name, emitted = self._read(_LETTER + word[1:], kind, written)
            return name, emitted + self._count("'")
        if kind == word_kind != _GAP:
            return self._settle(kind, word + written)
        flushed = self._count(word)
        if kind in (_GAP, _DIGIT):
            return _GAP, flushed + (self._count(written) if kind == _DIGIT else 0)
        name, emitted = (
            (_QUOTE + written, 0) if written == "'" else self._settle(kind, written)
        )
        return name, flushed + emitted

    def _settle(self, kind: str, word: str) -> tuple[str, int]:
        """Emit the leading tokens of a partial word that no continuation can change.

        The token covering the last byte must start at an offset where the remaining bytes are a
        prefix of some token. The bytes before that offset merge as if the word ended there, so
        token boundaries common to all such offsets are final.
        """
        common_boundaries = -1
        for offset in range(len(word)):
            if word[offset:] in self._token_starts:
                if (prefix := word[:offset]) not in self._borders:
                    self._borders[prefix] = self._token_ends(prefix)
                common_boundaries &= self._borders[prefix]
                if not common_boundaries:
                    break
        return (
            kind + word[common_boundaries.bit_length() :],
            common_boundaries.bit_count(),
        )

    def _token_ends(self, prefix: str) -> int:
        """Return a bitmask of the byte positions in `prefix` at which a token ends."""
        boundaries = offset = 0
        for token in self._merge(list(prefix)):
            offset += len(token)
            boundaries |= 1 << (offset - 1)
        return boundaries

    def _count(self, word: str) -> int:
        return len(self._merge([*word[:-1], word[-1] + self._word_end])) if word else 0

    def _merge(self, parts: list[str]) -> list[str]:
        no_merge = len(self._ranks)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(f"{left} {right}", no_merge)
                for left, right in pairwise(parts)
            ]
            if (best_rank := min(ranks)) == no_merge:
                break
            index = ranks.index(best_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


def _classify_character(character: str) -> str:
    for kind, pattern in ((_GAP, r"\s"), (_LETTER, r"\p{L}"), (_DIGIT, r"\p{N}")):
        if not normalizers.Replace(Regex(pattern), "").normalize_str(character):
            return kind
    return _MARK
