"""Corpus-wide substring deduplication with a count-min sketch prefilter.

A sketch that distinguishes unique windows from duplicates must grow with the corpus, so it stays
distributed. Documents are hash-partitioned into blocks, and the sketch into shards:

1. Each block sketches its windows. It touches few of a shard's cells, so it sends a sparse sketch:
   one four-byte key per window, which maps to one cell in every row of the sketch.
2. Each shard merges the blocks' sketches and returns the keys it estimates to be duplicated.
   Count-min never underestimates, so there are no false negatives.
3. Only those candidate windows are grouped, by a 128-bit digest of their words: first within each
   block, which leaves one entry per block even for the most frequent window, then across blocks.
4. Each block removes the windows that are not the first occurrence in their group.

The texts are shuffled once. Steps 1, 3 and 4 reuse the same shuffle output.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hypocaust.llm import arrays
from hypocaust.llm.frames import num_partitions_for, unpack_row, pack_row

# Odd multipliers, one per row of the sketch, that hash a key to its cell in that row.
_ROW_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_SKETCHES_SCHEMA = "shard long, block long, keys binary, twice binary"
_ESTIMATES_SCHEMA = "block long, shard long, repeated binary"
_CANDIDATES_SCHEMA = (
    "shard long, block long, digests binary, ids binary, windows binary, later binary"
)
_REPEATS_SCHEMA = "block long, windows binary"
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, removed_spans array<array<long>>"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Bytes of text per block and per shard, and each shard's width. Does not affect results."""

    block_bytes: int = 1 << 21
    shard_bytes: int = 1 << 23
    width_bits: int = 23


def dedup_substrings(
    docs: DataFrame,
    window_words: int = 20,
    layout: ShardingConfig = ShardingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier.

    Words are delimited by ASCII whitespace. An occurrence is earlier if it has a smaller integer id
    or starts earlier in the same text. Returns every row with its rewritten text, `n_words`,
    `n_removed` and `removed_spans`, the [start, end) ranges of removed word indices. Existing
    columns with these names are replaced and other columns pass through. Whitespace preceding a
    removed word is also removed.

    Texts are never truncated. Null, empty and short texts are returned unchanged. Null ids sort
    last. Rows that share an id are ordered by text, so one of two identical rows has its words
    removed. Empty input yields empty output.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 16)).first()[0]
        or 0
    )
    job = _SubstringDedupJob(
        window_words,
        num_partitions_for(total_bytes, layout.shard_bytes),
        layout.width_bits,
        text_col,
    )
    doc_id = F.col(id_col).cast("long")
    partition_hash = F.xxhash64(F.coalesce(doc_id, F.xxhash64(text_col)))
    keyed_docs = docs.select(
        F.pmod(
            partition_hash, F.lit(num_partitions_for(total_bytes, layout.block_bytes))
        ).alias("block"),
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("id"),
        pack_row(),
    )
    blocks = keyed_docs.groupBy("block")
    sketches = blocks.applyInArrow(lambda block: job.sketch(block), _SKETCHES_SCHEMA)
    estimates = sketches.groupBy("shard").applyInArrow(
        lambda shard_sketches: job.estimate(shard_sketches), _ESTIMATES_SCHEMA
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda block, block_estimates: job.suspects(block, block_estimates),
        _CANDIDATES_SCHEMA,
    )
    duplicates = candidates.groupBy("shard").applyInArrow(
        _find_duplicate_windows, _REPEATS_SCHEMA
    )
    fields = StructType.fromDDL(_RESULT_SCHEMA).fields
    schema = StructType([keyed_docs.schema["row"], *fields])
    # Timestamps arrive in the session time zone and must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    result = blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda block, block_duplicates: job.rewrite(block, block_duplicates).cast(
            arrow_schema
        ),
        schema,
    )
    output_cols = {field.name: F.col(field.name) for field in fields[1:]}
    return unpack_row(result, {text_col: F.col("text"), **output_cols})


@dataclass(frozen=True)
class _SubstringDedupJob:
    """Executor-side steps. A window is identified by the index of its first word in the block."""

    window_words: int
    shards: int
    width_bits: int
    text_col: str

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build the block's sparse sketch per shard: distinct keys and a bitmap of repeated ones."""
        _, addresses = self._windows(arrays.split_words(self._texts(block)))
        addresses, counts = np.unique(addresses, return_counts=True)
        block_id = block["block"][0].as_py()
        keys = addresses.astype(np.uint32)
        rows = [
            (
                shard,
                block_id,
                _pack_byte_planes(keys[shard_slice]),
                np.packbits(counts[shard_slice] > 1).tobytes(),
            )
            for shard, shard_slice in arrays.runs(addresses >> 32)
        ]
        return _to_arrow_table(rows, _SKETCHES_SCHEMA)

    def estimate(self, sketches: pa.Table) -> pa.Table:
        """Merge a shard's sketches and return, per block, a bitmap of keys estimated to repeat."""
        keys_per_block = _unpack_byte_planes(sketches["keys"], np.uint32)
        keys = np.concatenate(keys_per_block).astype(np.uint64)
        repeated_in_block = np.concatenate(
            list(map(_bits, sketches["twice"].to_pylist(), map(len, keys_per_block)))
        )
        estimates = np.full(len(keys), 2, np.uint32)
        for multiplier in _ROW_MULTIPLIERS:
            cells = ((keys * np.uint64(multiplier)) >> (64 - self.width_bits)).view(
                np.int64
            )
            counters = np.zeros(1 << self.width_bits, np.uint32)
            np.add.at(counters, cells, repeated_in_block + np.uint32(1))
            np.minimum(estimates, counters[cells], out=estimates)
        masks = np.split(
            estimates > 1,
            np.cumsum([len(block_keys) for block_keys in keys_per_block])[:-1],
        )
        bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks])
        return sketches.select(["block", "shard"]).append_column("repeated", bitmaps)

    def suspects(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return each candidate window's first occurrence in the block, and the rest in `later`."""
        if not estimates.num_rows:
            return _to_arrow_table([], _CANDIDATES_SCHEMA)
        block = self._in_order(block)
        words = arrays.split_words(self._texts(block))
        windows, addresses = self._windows(words)
        addresses, inverse = np.unique(addresses, return_inverse=True)
        bitmap_by_shard = dict(
            zip(estimates["shard"].to_pylist(), estimates["repeated"].to_pylist())
        )
        candidate_masks = [
            _bits(bitmap_by_shard[shard], shard_slice.stop - shard_slice.start)
            for shard, shard_slice in arrays.runs(addresses >> 32)
        ]
        windows = windows[np.concatenate(candidate_masks)[inverse]]
        digests = map(xxhash.xxh3_128_digest, words.phrases(windows, self.window_words))
        digests = np.fromiter(digests, "S16").view(np.uint64).reshape(-1, 2)
        is_duplicate = _is_duplicate(digests)
        block_id = block["block"][0].as_py()
        local_duplicates = _pack_byte_planes(windows[is_duplicate].astype(np.uint32))
        rows = [(block_id % self.shards, block_id, b"", b"", b"", local_duplicates)]
        windows, digests = windows[~is_duplicate], digests[~is_duplicate]
        shards = digests[:, 1] % self.shards
        order = np.argsort(shards, kind="stable")
        windows, digests = windows[order].astype(np.uint32), digests[order]
        doc_ids = block["id"].to_numpy()[
            np.searchsorted(words.first, windows, "right") - 1
        ]
        rows += [
            (
                shard,
                block_id,
                digests[shard_slice].tobytes(),
                _pack_byte_planes(doc_ids[shard_slice]),
                _pack_byte_planes(windows[shard_slice]),
                b"",
            )
            for shard, shard_slice in arrays.runs(shards[order])
        ]
        return _to_arrow_table(rows, _CANDIDATES_SCHEMA)

    def rewrite(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by the windows in `duplicates` from the block's documents."""
        block = self._in_order(block)
        texts = self._texts(block)
        data, offsets = arrays.to_utf8_buffers(texts)
        is_whitespace = arrays.is_whitespace(data)
        precedes_boundary = np.append(is_whitespace[1:], True)[: len(is_whitespace)]
        precedes_boundary[offsets[offsets > 0] - 1] = True
        word_ends = np.flatnonzero(~is_whitespace & precedes_boundary) + 1
        word_offsets = np.searchsorted(word_ends, offsets, "right")
        windows = np.concatenate(
            [
                np.empty(0, np.int64),
                *_unpack_byte_planes(duplicates["windows"], np.uint32),
            ]
        )
        windows.sort()
        doc_indices = np.searchsorted(word_offsets, windows, "right") - 1
        is_span_start = np.ones(len(windows), bool)
        is_span_start[1:] = (np.diff(windows) > self.window_words) | (
            np.diff(doc_indices) > 0
        )
        starts = windows[is_span_start]
        ends = windows[np.roll(is_span_start, -1)] + self.window_words
        doc_indices = doc_indices[is_span_start]
        byte_starts = np.where(
            starts == word_offsets[doc_indices],
            offsets[doc_indices],
            word_ends[starts - 1],
        )
        byte_ends = word_ends[ends - 1]
        boundaries = np.concatenate(
            ([0], np.column_stack((byte_starts, byte_ends)).ravel(), [len(data)])
        )
        retained = data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(word_offsets)))
        retained = arrays.from_utf8_buffers(
            retained,
            offsets - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        )
        spans = (
            np.column_stack((starts, ends)) - word_offsets[doc_indices, None]
        ).ravel()
        spans = pa.ListArray.from_arrays(np.arange(0, len(spans) + 1, 2), spans)
        return pa.table(
            {
                "row": block["row"],
                "text": pc.if_else(
                    texts.is_null(), None, arrays.to_string_array(retained)
                ),
                "n_words": np.diff(word_offsets),
                "n_removed": np.diff(
                    arrays.lengths_to_offsets(ends - starts)[span_offsets]
                ),
                "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
            }
        )

    def _texts(self, block: pa.Table) -> pa.Array:
        return block["row"].combine_chunks().field(self.text_col)

    def _in_order(self, block: pa.Table) -> pa.Table:
        """Sort by id and text so word indices match across steps and retries for any row order."""
        keys = pa.table({"id": block["id"], "text": self._texts(block)})
        sort_keys = [(name, "ascending") for name in keys.column_names]
        return block.take(pc.sort_indices(keys, sort_keys))

    def _windows(self, words: arrays.Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all windows and their addresses (shard in the high 32 bits, key in the low 32)."""
        arrays.release_memory()
        window_counts = np.maximum(np.diff(words.first) - self.window_words + 1, 0)
        windows = arrays.concat_ranges(words.first[:-1], window_counts)
        phrases = words.phrases(windows, self.window_words)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(windows)
        )
        return windows, (((hashes >> 32) % self.shards) << 32) | (hashes & 0xFFFFFFFF)


def _find_duplicate_windows(suspects: pa.Table) -> pa.Table:
    """Group a shard's candidates by digest and return, per block, all but the first occurrences."""
    windows = _unpack_byte_planes(suspects["windows"], np.uint32)
    offsets = arrays.lengths_to_offsets(
        [len(block_windows) for block_windows in windows]
    )
    block_ids = np.repeat(suspects["block"].to_numpy(), np.diff(offsets))
    digests = np.frombuffer(
        b"".join(suspects["digests"].to_pylist()), np.uint64
    ).reshape(-1, 2)
    order = np.lexsort(
        (block_ids, np.concatenate(_unpack_byte_planes(suspects["ids"], np.int64)))
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = _is_duplicate(digests[order])
    cross_block_duplicates = [
        _pack_byte_planes(block_windows[is_duplicate[start:end]])
        for block_windows, (start, end) in zip(windows, pairwise(offsets))
    ]
    rows = zip(
        suspects["block"].to_pylist() * 2,
        cross_block_duplicates + suspects["later"].to_pylist(),
    )
    return _to_arrow_table(
        [(block_id, duplicates) for block_id, duplicates in rows if duplicates],
        _REPEATS_SCHEMA,
    )


def _is_duplicate(digests: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in `digests` that duplicate an earlier row."""
    order = np.lexsort(digests.T)
    mask = np.zeros(len(digests), bool)
    mask[order[1:]] = (digests[order[1:]] == digests[order[:-1]]).all(axis=1)
    return mask


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialise `values` grouped by byte position (byte shuffle), so sorted input compresses."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack_byte_planes(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    itemsize = np.dtype(dtype).itemsize
    planes = (
        np.frombuffer(packed, np.uint8).reshape(itemsize, -1)
        for packed in column.to_pylist()
    )
    return [np.frombuffer(plane.T.tobytes(), dtype) for plane in planes]


def _bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_types = {"long": pa.int64(), "binary": pa.binary()}
    fields = enumerate(map(str.split, schema.split(",")))
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], arrow_types[type_name])
            for i, (name, type_name) in fields
        }
    )
