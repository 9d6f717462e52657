"""Near-duplicate document detection using SimHash and the pigeonring principle.

The 64 bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there
is a segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin
and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). The leading
segments of each chain generate candidate pairs, and the remaining segments prune them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.llm import arrays
from hypocaust.llm.components import min_by_component, union_components
from hypocaust.llm.frames import unpack_row, limit_arrow_batch_size, pack_row
from hypocaust.session import materialise

HASH_SEED = 42

# Buckets with more distinct fingerprints than this are split into blocks, and a task compares two
# blocks at a time.
BLOCK_ROWS = 2_000


@dataclass(frozen=True)
class SegmentRing:
    """A split of the fingerprint bits into a ring of `max_distance` + 1 segments.

    The first `indexed` segments of each chain form the bucket keys. A higher value produces more
    keys per fingerprint but much smaller buckets. It does not affect results.
    """

    max_distance: int = 4
    indexed: int = 3

    def __post_init__(self):
        if not 0 <= self.max_distance < 64 or self.indexed < 1:
            raise ValueError(
                "need 0 <= max_distance < 64 and at least one indexed link"
            )

    def chain(self, start: int) -> list[tuple[list[int], int]]:
        """Return each segment's bit positions and cumulative distance budget, from `start` on."""
        num_segments = self.max_distance + 1
        segments = [
            bits.tolist() for bits in np.array_split(np.arange(64), num_segments)
        ]
        return [
            (
                segments[(start + i) % num_segments],
                (i + 1) * self.max_distance // num_segments,
            )
            for i in range(num_segments)
        ]

    def key_masks(self, start: int) -> list[int]:
        """Return bitmasks such that any pair within the indexed budgets matches on at least one."""
        keys = [([], [])]
        for bits, budget in self.chain(start)[: self.indexed]:
            # Pigeonhole: if at most `budget` free bits differ, one of budget + 1 parts must match.
            keys = [
                (
                    key_bits + part.tolist(),
                    [bit for bit in free_bits + bits if bit not in part],
                )
                for key_bits, free_bits in keys
                for part in np.array_split(np.array(free_bits + bits), budget + 1)
            ]
        return [_bitmask(key_bits) for key_bits, _ in keys]

    def prefix_budgets(self) -> list[tuple[np.ndarray, int]]:
        """Return (bitmask per start, budget) for chain lengths 2 through `max_distance`."""
        chains = [self.chain(start) for start in range(self.max_distance + 1)]
        segment_masks = np.array(
            [[_bitmask(bits) for bits, _ in chain] for chain in chains], np.int64
        )
        prefix_masks = np.bitwise_or.accumulate(segment_masks.view(np.uint64), axis=1)
        return [
            (prefix_masks[:, i], chains[0][i][1]) for i in range(1, self.max_distance)
        ]


def _bitmask(bits: list[int]) -> int:
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    ASCII letters are lower-cased, the text is split on ASCII whitespace, and each shingle of
    `shingle_words` words is hashed with XXH64. Each output bit is the majority value across those
    hashes, with ties set to zero. A shorter text forms a single shingle. Null text and text
    without words yield zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in arrays.iter_slices(texts):
                yield pa.array(_compute_fingerprints(texts[row_slice], shingle_words))

    return simhash_udf(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = arrays.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.first)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingles = words.phrases(
        arrays.concat_ranges(words.first[:-1], shingle_counts),
        np.repeat(widths, shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    non_empty = np.flatnonzero(shingle_counts)
    starts = arrays.lengths_to_offsets(shingle_counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[non_empty] |= (2 * votes > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its group.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Texts are never truncated; null and empty texts have fingerprint zero and are grouped like any
    other. Every input row produces an output row, including duplicates. Null ids are ignored when
    taking the minimum, so a group with only null ids has a null `component_id`. Other columns are
    ignored. Empty input yields empty output.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    fingerprints = docs.select(F.col(id_col).alias("id"), fingerprint)
    return group_fingerprints(
        fingerprints, SegmentRing(max_distance)
    ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by `group_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, ties on id are broken by text hash,
    and only one copy of an exact duplicate row is kept.
    """
    key = F.struct(
        F.isnull(id_col), F.col(id_col).alias("id"), F.xxhash64(text_col)
    ).alias("id")
    fingerprints = docs.select(
        key, simhash(text_col, shingle_words).alias("fingerprint")
    )
    representatives = group_fingerprints(
        fingerprints, SegmentRing(max_distance)
    ).filter("id = component_id")
    distinct_docs = docs.select(key, pack_row()).dropDuplicates(["id"])
    return unpack_row(distinct_docs.join(representatives, "id", "semi"), {})


def group_fingerprints(
    df: DataFrame, ring: SegmentRing, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add `component_id` to (id, fingerprint) rows, searching each distinct fingerprint once."""
    limit_arrow_batch_size(df.sparkSession)
    df = materialise(df)
    nodes = df.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("id").alias("value")
    )
    nodes = materialise(nodes)
    tiles = _build_tiles(nodes.select("node"), ring, block_rows)
    edges = tiles.mapInArrow(
        lambda batches: _search_tiles(batches, ring), "a long, b long"
    )
    groups = nodes.join(
        min_by_component(nodes, edges.distinct()), "node", "left"
    ).select(
        F.col("node").alias("fingerprint"),
        F.coalesce("smallest", "value").alias("component_id"),
    )
    return df.join(materialise(groups), "fingerprint").select(
        "id", "fingerprint", "component_id"
    )


def _build_tiles(nodes: DataFrame, ring: SegmentRing, block_rows: int) -> DataFrame:
    """Partition and sort fingerprints that share a key into tiles of one or two bucket blocks."""
    key_exprs = ", ".join(
        f"struct({start} AS start, xxhash64({start}, {mask}L, node & {mask}L) AS bucket)"
        for start in range(ring.max_distance + 1)
        for mask in ring.key_masks(start)
    )
    keyed_nodes = nodes.selectExpr("node", f"inline(array({key_exprs}))")
    candidate_buckets = keyed_nodes.groupBy("bucket").count().filter("count > 1")
    candidate_buckets = candidate_buckets.select(
        "bucket", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    tile_cols = ["bucket", "low", "high"]
    return (
        keyed_nodes.join(materialise(candidate_buckets), "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*tile_cols, "start", "node")
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols)
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted tiles, buffering each batch's last tile as it may span batches."""
    rows = np.empty((0, 5), np.int64)
    for batch in batches:
        rows = np.vstack(
            (rows, np.column_stack([column.to_numpy() for column in batch.columns]))
        )
        in_last_tile = (rows[:, :3] == rows[-1:, :3]).all(axis=1)
        yield _spanning_edges(rows[~in_last_tile], ring)
        rows = rows[in_last_tile]
    yield _spanning_edges(rows, ring)


def _spanning_edges(rows: np.ndarray, ring: SegmentRing) -> pa.RecordBatch:
    """Return a spanning forest of each tile's near duplicates, with at most one edge per row."""
    starts, nodes = rows[:, 3], rows[:, 4].copy()
    has_next_in_tile = np.append((rows[1:, :3] == rows[:-1, :3]).all(axis=1), False)
    roots = np.arange(len(rows))
    budgets = ring.prefix_budgets()
    left, offset = np.flatnonzero(has_next_in_tile), 1
    while len(left):
        candidates = left
        diff_bits = (nodes[left] ^ nodes[left + offset]).view(np.uint64)
        for prefix_masks, budget in budgets:
            within_budget = (
                np.bitwise_count(diff_bits & prefix_masks[starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        candidates = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        union_components(roots, candidates, candidates + offset)
        left = left[has_next_in_tile[left + offset]]
        offset = offset + 1
    is_non_root = nodes != nodes[roots]
    endpoints = np.sort([nodes[is_non_root], nodes[roots[is_non_root]]], axis=0)
    return pa.record_batch({"a": endpoints[0], "b": endpoints[1]})
