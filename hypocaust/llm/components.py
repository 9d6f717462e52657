"""Connected components of undirected graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypocaust.llm.frames import num_partitions_for
from hypocaust.session import materialise_as_parquet

# Each contraction reduces the edge count, and the partition count is scaled down to match.
EDGES_PER_TASK = 100_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in `edges_df` (a, b) with its component's representative node, `group`.

    Uses randomised contraction: each node is mapped to its neighbour with the lowest hash, reseeded
    every iteration, until no edges remain. The iteration count is logarithmic, even for long paths.
    Every second iteration treats a node as its own neighbour, which contracts cliques; the others
    contract stars. Only DataFrame operations are used. Minima are pre-aggregated, and all joins are
    between materialised tables, so Spark can split the skewed partitions of high-degree nodes.
    """
    edges_df = materialise_as_parquet(edges_df.select("a", "b").filter("a != b"))
    contractions = []
    while num_edges := edges_df.count():
        num_partitions = num_partitions_for(num_edges, EDGES_PER_TASK)
        edges_df = edges_df.coalesce(num_partitions)
        contractions.append(
            (
                _contract_graph(edges_df, len(contractions), num_partitions),
                num_partitions,
            )
        )
        for endpoint in ("a", "b"):
            edges_df = edges_df.join(
                contractions[-1][0].toDF(endpoint, "group"), endpoint
            )
            edges_df = edges_df.withColumn(endpoint, F.col("group")).drop("group")
        edges_df = edges_df.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges_df = materialise_as_parquet(edges_df.distinct().coalesce(num_partitions))
    components_df = (
        contractions.pop()[0] if contractions else edges_df.toDF("node", "group")
    )
    for mapping_df, num_partitions in reversed(contractions):
        joined_df = mapping_df.join(
            components_df.toDF("group", "later"), "group", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("later", "group").alias("group")
        )
        components_df = materialise_as_parquet(components_df.coalesce(num_partitions))
    return components_df


def _contract_graph(
    edges_df: DataFrame, iteration: int, num_partitions: int
) -> DataFrame:
    endpoint_pairs = ["ab", "ba", "aa", "bb"] if iteration % 2 else ["ab", "ba"]
    neighbours_sql = ", ".join(
        f"struct({node} AS node, {neighbour} AS offer)"
        for node, neighbour in endpoint_pairs
    )
    representative = F.min_by("offer", F.xxhash64(F.lit(iteration), "offer")).alias(
        "group"
    )
    mapping_df = (
        edges_df.selectExpr(f"inline(array({neighbours_sql}))")
        .groupBy("node")
        .agg(representative)
    )
    return materialise_as_parquet(mapping_df.coalesce(num_partitions))


def min_by_component(values_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each connected `node` with its component's `smallest` value in `values_df` (node, value)."""
    components_df = connected_components(edges_df)
    min_values_df = (
        values_df.join(components_df, "node")
        .groupBy("group")
        .agg(F.min("value").alias("smallest"))
    )
    return components_df.join(materialise_as_parquet(min_values_df), "group").select(
        "node", "smallest"
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components of each (`src`, `dst`) edge within a task, using union-find.

    `roots` holds each row's component root and is updated in place. Emitting only each row's edge
    to its root, rather than all edges, keeps the output linear for dense components.
    """
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
