"""Approximate nearest neighbour search by inner product, over a distributed inverted multi-index.

Cells are concatenated and split into equal-sized shards, so a large cell spans several shards. Each
query probes cells nearest first, is routed to the shards that hold them, and is reranked there
against the original vectors. Neither the vectors nor the full query set are ever broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypocaust.llm import arrays
from hypocaust.llm.frames import num_partitions_for, share
from hypocaust.llm.multi_index import MultiIndex
from hypocaust.llm.vectors import (
    to_matrix,
    inner_products,
    is_valid_vector,
    sample_vectors,
)
from hypocaust.session import materialise

_SCORES_SCHEMA = "query_id long, id long, cell long, score double"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Settings for index training and search depth.

    The codebooks are fitted on `sample_rows` vectors and have at most `max_centroids` each. A
    sample of `trial_queries` queries is answered by brute force over all rows, and every query then
    scans as many entries as that sample needed to reach `target_recall`. Each task handles about
    `shard_rows` entries and `block_queries` queries; these two settings do not affect the result.
    """

    target_recall: float = 0.97
    trial_queries: int = 200
    sample_rows: int = 50_000
    max_centroids: int = 1024
    shard_rows: int = 8_192
    block_queries: int = 1_024


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate top `k` `vectors` by inner product for each of the `queries`.

    Returns `query_id`, a 1-based `rank`, the neighbour's integer id and the exact `score`. A query
    never matches its own id, and ties are broken by the smaller id. If there are fewer than `k`
    candidates, all are returned. Vectors are skipped if they have a null id, are null or zero, have
    a null or non-finite component, or differ from the most common dimension. A duplicate id is
    returned once, with its best score. Other columns are ignored. The result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = (
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        .filter(F.isnotnull("id") & is_valid_vector(F.col("vector")))
        .distinct()
        for df in (vectors, queries)
    )
    vectors = materialise(vectors)
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    queries = materialise(queries.filter(F.size("vector") == dim))
    query_sample = sample_vectors(queries, queries.count(), config.trial_queries)
    if query_sample.num_rows:
        index, entries = _build_index(
            vectors.filter(F.size("vector") == dim), num_vectors, config
        )
        cell_sizes = np.zeros(len(index), np.int64)
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        depth = max(
            _estimate_search_depth(
                index, entries, cell_sizes, query_sample, k, config.target_recall
            ),
            2 * k,
        )
        scores = _search_index(index, entries, cell_sizes, queries, k, depth, config)
    else:
        scores = vectors.sparkSession.createDataFrame([], _SCORES_SCHEMA)
    return _top_k(scores, k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def _build_index(
    vectors: DataFrame, num_vectors: int, config: SearchConfig
) -> tuple[MultiIndex, DataFrame]:
    """Fit the codebooks and assign every vector to a `cell`."""
    sample = to_matrix(
        sample_vectors(vectors, num_vectors, config.sample_rows)["vector"]
    )
    index = MultiIndex.fit(
        sample, min(config.max_centroids, round(1.5 * num_vectors ** (1 / 3)))
    )
    broadcast_index = share(vectors.sparkSession, index)

    @F.arrow_udf("long")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(broadcast_index.value.cells_of(to_matrix(batch)))

    return index, materialise(vectors.withColumn("cell", assign_cells("vector")))


def _estimate_search_depth(
    index: MultiIndex,
    entries: DataFrame,
    cell_sizes: np.ndarray,
    query_sample: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Return the number of entries to scan per query for `query_sample` to reach `recall`."""
    broadcast_sample = share(entries.sparkSession, query_sample)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                broadcast_sample.value,
                batch,
                k,
                lambda _, query_matrix, entry_matrix: query_matrix @ entry_matrix.T,
            )

    ground_truth = _top_k(entries.mapInArrow(brute_force_search, _SCORES_SCHEMA), k)
    cells_by_query = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    )
    cell_sizes = cell_sizes.tolist()
    depths = [
        depth
        for query_id, query in zip(
            query_sample["id"].to_pylist(), to_matrix(query_sample["vector"])
        )
        for depth in index.depths(query, cell_sizes, cells_by_query.get(query_id, []))
    ]
    return int(np.quantile(depths or [0], recall, method="higher"))


def _search_index(
    index: MultiIndex,
    entries: DataFrame,
    cell_sizes: np.ndarray,
    queries: DataFrame,
    k: int,
    depth: int,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's top scores from every shard with any of its `depth` nearest entries."""
    broadcast_index = share(entries.sparkSession, (index, cell_sizes))
    shard_rows = num_partitions_for(
        cell_sizes.sum(), num_partitions_for(cell_sizes.sum(), config.shard_rows)
    )

    @F.arrow_udf("long")
    def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        _, cell_sizes = broadcast_index.value
        positions = (
            arrays.lengths_to_offsets(cell_sizes)[cells]
            + hashes.to_numpy() % cell_sizes[cells]
        )
        return pa.array(positions // shard_rows)

    # Cell traversal costs far more per byte than Spark assumes, so repartition to use every core.
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, num_partitions_for(queries.count(), config.block_queries)
    )
    probes = queries.repartition(num_partitions).mapInArrow(
        lambda batches: _generate_probes(
            batches, *broadcast_index.value, depth, shard_rows
        ),
        f"id long, vector {queries.dtypes[1][1]}, shard long, cells array<int>",
    )
    probes = materialise(probes)
    # Mitigate skew by replicating each hot shard once per block of queries.
    num_blocks = F.ceil(F.count("*") / config.block_queries).alias("blocks")
    blocks_per_shard = materialise(probes.groupBy("shard").agg(num_blocks))
    probes = probes.join(blocks_per_shard, "shard").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    )
    entries = (
        entries.withColumn("shard", assign_shards("cell", F.xxhash64("id")))
        .join(blocks_per_shard, "shard")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    cogrouped = probes.groupBy("shard", "block").cogroup(
        entries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _search_shard(left, right, k), _SCORES_SCHEMA
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    index: MultiIndex,
    cell_sizes: np.ndarray,
    depth: int,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, listing the `cells` to scan in that shard."""
    offsets = arrays.lengths_to_offsets(cell_sizes)
    size_list = cell_sizes.tolist()
    first_shard = offsets[:-1] // shard_rows
    shard_counts = (offsets[1:] - 1) // shard_rows - first_shard + 1
    for batch in batches:
        for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
            query_batch = batch[start : start + _QUERY_BATCH_SIZE]
            query_indices = []
            shards = []
            cell_lists = []
            for query_idx, query in enumerate(to_matrix(query_batch["vector"])):
                cells = np.sort(index.probe(query, size_list, depth)).astype(np.int32)
                cell_shards = arrays.concat_ranges(
                    first_shard[cells], shard_counts[cells]
                )
                cells = np.repeat(cells, shard_counts[cells])
                for shard, shard_slice in arrays.runs(cell_shards):
                    query_indices.append(query_idx)
                    shards.append(shard)
                    cell_lists.append(cells[shard_slice])
            rows = query_batch.take(query_indices).append_column(
                "shard", pa.array(shards)
            )
            yield rows.append_column("cells", pa.array(cell_lists))


def _search_shard(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    entries = entries.sort_by("cell")
    cell_slices = dict(arrays.runs(entries["cell"].to_numpy()))

    def score_probed_cells(
        query_batch: pa.Table, query_matrix: np.ndarray, entry_matrix: np.ndarray
    ) -> np.ndarray:
        cell_lists = query_batch["cells"].combine_chunks()
        cells = cell_lists.flatten().to_numpy()
        order = np.argsort(cells)
        query_indices = np.repeat(
            np.arange(len(cell_lists)), cell_lists.value_lengths()
        )[order]
        scores = np.full((len(query_matrix), len(entry_matrix)), -np.inf)
        for cell, probe_slice in arrays.runs(cells[order]):
            if entry_slice := cell_slices.get(cell):
                scores[query_indices[probe_slice], entry_slice] = (
                    query_matrix[query_indices[probe_slice]]
                    @ entry_matrix[entry_slice].T
                )
        return scores

    schema = pa.schema(
        {"query_id": "int64", "id": "int64", "cell": "int64", "score": "double"}
    )
    return pa.Table.from_batches(
        _rerank(probes, entries, k, score_probed_cells), schema
    )


def _rerank(
    queries: pa.Table, entries: pa.Table, k: int, approx_score_fn
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` entries, shortlisted by matrix product and rescored exactly."""
    if not entries.num_rows:
        return
    entry_matrix = to_matrix(entries["vector"])
    ids = entries["id"].to_numpy()
    cells = entries["cell"].to_numpy()
    limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        query_batch = queries[start : start + _QUERY_BATCH_SIZE]
        query_matrix = to_matrix(query_batch["vector"])
        query_ids = query_batch["id"].to_numpy()
        approx_scores = approx_score_fn(query_batch, query_matrix, entry_matrix)
        approx_scores[query_ids[:, None] == ids] = -np.inf
        tolerance = (
            1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(entry_matrix).max()
        )
        threshold = np.partition(approx_scores, -limit, axis=1)[:, -limit] - tolerance
        query_idx, entry_idx = np.nonzero(
            (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
        )
        scores = inner_products(query_matrix, entry_matrix, query_idx, entry_idx)
        order = np.lexsort((ids[entry_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < limit
        ]
        query_idx = query_idx[top_idx]
        entry_idx = entry_idx[top_idx]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "id": ids[entry_idx],
                "cell": cells[entry_idx],
                "score": scores[top_idx],
            }
        )


def _top_k(scores: DataFrame, k: int) -> DataFrame:
    agg_exprs = F.max("score").alias("score"), F.max_by("cell", "score").alias("cell")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best_scores = scores.groupBy("query_id", "id").agg(*agg_exprs)
    return best_scores.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {k}"
    )
