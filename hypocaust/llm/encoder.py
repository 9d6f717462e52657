"""Encode text to token ids with the tokenizers library, caching the ids of each distinct word."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hypocaust.llm import arrays

# Word cache limit per worker. Eviction keeps the older half, which contains the common words.
MAX_REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 2_000

# Second-to-last UTF-8 byte of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Encodes texts without added special tokens, truncation or padding.

    A plain byte-level tokenizer never merges a visible character with the whitespace after it, so
    texts are split into words at those boundaries and token ids are cached per word. Other
    tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = _splits_on_whitespace(json.loads(self._definition))
        self._tokenizer = None
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all `texts` as one flat array, and each text's offset into it."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        if not self._by_word:
            return self._ask(texts.fill_null("").to_pylist(), per_call=1)
        data, offsets = arrays.to_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = arrays.from_utf8_buffers(data, boundaries).dictionary_encode()
        ids, word_offsets = arrays.to_utf8_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            half = MAX_REMEMBERED_WORDS // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Build the hash table on the smaller side.
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        uncached = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached))
        arrays.release_memory()
        ids, offsets = self._ask(
            arrays.to_string_array(uncached).to_pylist(), _WORDS_PER_CALL
        )
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays(
            [self._ids, arrays.from_utf8_buffers(ids, offsets * ids.itemsize)]
        )
        return self._ids.take(cache_idx)

    def _ask(self, texts: list[str], per_call: int) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(texts), per_call):
            batch = texts[start : start + per_call]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(counts))


def _splits_on_whitespace(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where whitespace follows a visible character."""
    is_space = arrays.is_whitespace(data)
    split_points = np.flatnonzero(is_space[1:] & (data[:-1] > arrays.SPACE)) + 1
    after_multibyte = split_points[data[split_points - 1] >= 0x80]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = True
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
