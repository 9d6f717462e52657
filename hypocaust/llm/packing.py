"""Packing of tokenised documents into fixed-capacity training sequences.

The bin-packing plan is computed from the length histogram, which has at most `capacity` rows for
any corpus. A single global plan therefore covers all the data, and no sequence is wasted at a
partition boundary.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hypocaust.llm import arrays
from hypocaust.llm.bins import BinPattern, plan_bins
from hypocaust.llm.encoder import Encoder
from hypocaust.llm.frames import (
    broadcast_if_small,
    share,
    unpack_row,
    limit_arrow_batch_size,
    pack_row,
)
from hypocaust.session import materialise

_SLOT_TYPE = pa.struct(
    dict.fromkeys(("first", "end", "sequence", "each", "offset"), pa.int64())
)


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns one row per piece with the document id, the `piece` index, the `start` token offset, the
    `length`, and the token `ids` as little-endian 32-bit integers. Only a document's first piece
    can be shorter than `capacity`. A null or empty text produces just `end_id`. Rows are processed
    independently, even if their id is null or duplicated. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    limit_arrow_batch_size(docs.sparkSession)
    encoder = share(docs.sparkSession, Encoder(tokenizer_file))

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_slices(batch["text"], 2 * arrays.SLICE_BYTES):
                token_ids, offsets = encoder.value.encode(batch["text"][row_slice])
                token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
                yield _pieces(
                    batch["id"][row_slice], token_ids, np.diff(offsets) + 1, capacity
                )

    texts = docs.select(
        F.col(id_col).alias("id"), F.make_valid_utf8(text_col).alias("text")
    )
    fields = StructType.fromDDL("piece int, start long, length long, ids binary").fields
    pieces = texts.mapInArrow(
        tokenise_batches, StructType([texts.schema["id"], *fields])
    )
    return pieces.withColumnRenamed("id", id_col)


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), piece_counts)
    piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": arrays.from_utf8_buffers(
                token_ids, arrays.lengths_to_offsets(lengths) * token_ids.itemsize
            ).cast(pa.binary()),
        }
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, using as few sequences as the planner finds.

    Sequences are numbered from zero and filled without gaps. Pieces of equal length are assigned to
    slots in an order determined by `key_cols`; pieces with a duplicate or null key still get their
    own slot. A piece whose length is null or not between 1 and `capacity` gets nulls. Existing
    `sequence_id` and `offset` columns are overwritten and other columns pass through. Empty input
    returns an empty DataFrame.
    """
    rows = materialise(pieces).select(
        pack_row(),
        F.struct(*key_cols).alias("key"),
        F.col(length_col).cast("long").alias("length"),
    )
    counts = rows.filter(F.col("length").between(1, capacity)).groupBy("length").count()
    histogram = dict(counts.collect())
    slots = _slots(plan_bins(histogram, capacity))
    columns = pa.array(list(slots), pa.int64()), pa.array(
        list(slots.values()), pa.list_(_SLOT_TYPE)
    )
    plan = rows.sparkSession.createDataFrame(pa.table(columns, ["length", "slots"]))
    plan = broadcast_if_small(plan, 5 * sum(map(len, slots.values())))
    num_buckets = isqrt(max(histogram.values(), default=0)) + 1
    assigned = _rank_within_length(rows, num_buckets).join(plan, "length", "left")
    assigned = assigned.withColumn(
        "slot", F.expr("get(filter(slots, s -> rank < s.end), 0)")
    )
    return unpack_row(
        assigned,
        {
            "sequence_id": F.expr("slot.sequence + (rank - slot.first) div slot.each"),
            "offset": F.expr("slot.offset + (rank - slot.first) % slot.each * length"),
        },
    )


def _slots(patterns: list[BinPattern]) -> dict[int, list[tuple[int, ...]]]:
    """Map each length to slots that place the pieces ranked [first, end), `each` per sequence."""
    slots = defaultdict(list)
    next_rank = Counter()
    sequence_id = 0
    for items, num_bins in patterns:
        offset = 0
        for length, pieces_per_bin in items:
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_bin * num_bins
            slots[length].append(
                (first_rank, next_rank[length], sequence_id, pieces_per_bin, offset)
            )
            offset += pieces_per_bin * length
        sequence_id += num_bins
    return slots


def _rank_within_length(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Add a 0-based `rank` within each length.

    Rows are bucketed by key hash to avoid skew: each window partition holds either one bucket or
    one row per bucket.
    """
    rows = rows.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(num_buckets)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    bucket_sizes = rows.groupBy("length", "group").count()
    bucket_offsets = bucket_sizes.select(
        "length", "group", (running_total - F.col("count")).alias("before")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("key")
    )
    ranked = rows.withColumn("within", rank_in_bucket).join(
        bucket_offsets, ["length", "group"], "left"
    )
    return ranked.select("row", "length", F.expr("before + within - 1").alias("rank"))


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with token `ids` and piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.expr(
                "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
