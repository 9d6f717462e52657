"""NumPy views of Arrow batches for vectorised processing inside Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Approximate bytes of text that a task processes at a time; bounds the size of temporary arrays.
SLICE_BYTES = 1 << 21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the key and slice of each run of consecutive equal `keys`."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    for start, end in pairwise(
        [0, *boundaries.tolist(), len(keys)] if len(keys) else []
    ):
        yield int(keys[start]), slice(start, end)


def to_binary_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert `texts` to UTF-8 binary values, replacing nulls with empty bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.cast(pa.large_binary()).fill_null(b"")


def to_string_array(values: pa.LargeBinaryArray) -> pa.StringArray:
    """Reinterpret `values` as a Spark-compatible string array without changing any bytes."""
    return values.cast(pa.binary()).view(pa.string())


def wrap_texts(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> pa.LargeBinaryArray:
    """Return each text as UTF-8 bytes with the prefix `before` and the suffix `after`."""
    before, after, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return pc.binary_join_element_wise(before, to_binary_array(texts), after, separator)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets of each text."""
    texts = to_binary_array(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from `data` and `offsets`; the inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `target_size` bytes or list items, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    for _, rows in runs(offsets[:-1] // target_size):
        yield rows
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across operators."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, where NumPy allocates its arrays.
    pa.system_memory_pool().release_unused()


def to_padded_rows(
    data: np.ndarray, offsets: np.ndarray, width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return texts as rows of `width`, each text ending in `pad_value`, and their row offsets."""
    row_offsets = lengths_to_offsets(np.diff(offsets) // width + 1)
    padded = np.full(row_offsets[-1] * width, pad_value, data.dtype)
    for dest_start, (start, end) in zip(
        (row_offsets * width).tolist(), pairwise(offsets.tolist())
    ):
        padded[dest_start : dest_start + end - start] = data[start:end]
    return padded.reshape(-1, width), row_offsets


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes in `data`."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


class Words(NamedTuple):
    """The words in a batch of texts, split on ASCII whitespace."""

    joined: bytes  # all words, each followed by one space
    offsets: np.ndarray  # byte offsets of the words in `joined`
    first: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Yield the space-separated n-gram of `lengths` words at each word index in `starts`."""
        joined, batch_size = self.joined, 1 << 16
        byte_starts = self.offsets[starts]
        byte_ends = self.offsets[starts + lengths] - 1
        for i in range(0, len(starts), batch_size):
            spans = zip(
                byte_starts[i : i + batch_size].tolist(),
                byte_ends[i : i + batch_size].tolist(),
            )
            yield from [joined[start:end] for start, end in spans]


def split_words(texts: pa.Array) -> Words:
    """Split `texts` on ASCII whitespace; null texts produce no words."""
    data, offsets = to_utf8_buffers(wrap_texts(texts, after=b" "))
    is_space = is_whitespace(data)
    prev_is_space = np.roll(is_space, 1)
    joined = np.where(is_space, np.uint8(SPACE), data)[~(is_space & prev_is_space)]
    return Words(
        joined.tobytes(),
        np.concatenate(([0], np.flatnonzero(joined == SPACE) + 1)),
        np.searchsorted(np.flatnonzero(prev_is_space & ~is_space), offsets),
    )
