"""Group near-duplicate embeddings with an exact dual-tree search over cover trees.

Spark builds the top level of the trees. Large labels are partitioned into balls around pivots, and
only balls within the search radius of each other are compared. Each task builds a cover tree for
each side and traverses the two together. Identical vectors are deduplicated before the search and
weighted by their count.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypocaust.llm.components import min_by_component, union_components
from hypocaust.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    pairwise_distances,
    find_pairs_within,
)
from hypocaust.llm.frames import num_partitions_for, share
from hypocaust.llm.vectors import (
    to_matrix,
    inner_products,
    is_valid_vector,
    sample_vectors,
)
from hypocaust.session import materialise

# Balls with more vectors than this are split into blocks; a task processes two blocks at a time.
BLOCK_ROWS = 3_000
MAX_PIVOTS = 2_048

# Sentinel ball id for all vectors of an unpartitioned label.
_WHOLE = -1


def group_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Group vectors by linking same-label pairs with a cosine similarity of at least `min_cosine`.

    For each distinct row, returns its integer id, the number of other rows it links to (`n_links`),
    the smallest id in its connected component (`component_id`), and whether the row has that id
    (`kept`).

    A row has no links if its id or label is null, or if its vector is null, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows count once,
    and different rows with the same id merge their components. Other columns are ignored, and empty
    input produces empty output. `block_rows` does not affect the result.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and below 1")
    vector = F.col(vector_col)
    blocking_key = F.struct(
        F.col(label_col).alias("label"), F.size(vector).alias("length")
    )
    is_valid = F.isnotnull(id_col) & F.isnotnull(label_col) & is_valid_vector(vector)
    rows_df = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(is_valid, blocking_key).alias("space"),
        vector.alias("vector"),
    )
    rows_df = materialise(rows_df.distinct())
    points_df = rows_df.filter(F.isnotnull("space")).groupBy("space", "vector")
    points_df = materialise(
        points_df.agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    )
    max_distance = math.sqrt(2 - 2 * min_cosine)
    links_df = (
        _build_tiles(points_df, max_distance, block_rows)
        .groupBy("space", "low", "high")
        .applyInArrow(
            lambda tile: _search_tile(tile, min_cosine),
            "node long, links long, root long",
        )
    )
    links_df = materialise(links_df)
    components_df = min_by_component(
        points_df.selectExpr("id AS node", "id AS value"),
        links_df.selectExpr("node AS a", "root AS b"),
    )
    component_id = F.coalesce("smallest", "node", "id")
    return (
        rows_df.join(
            points_df.withColumnRenamed("id", "node"), ["space", "vector"], "left"
        )
        .join(
            materialise(links_df.groupBy("node").agg(F.sum("links").alias("links"))),
            "node",
            "left",
        )
        .join(components_df, "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.expr("coalesce(weight - 1, 0) + coalesce(links, 0)").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two so squares cannot overflow; cosines are unaffected."""
    matrix = to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_to_pivots(
    points_df: DataFrame, block_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Add each point's `ball` and `distance` to its pivot, and return the points and the pivots."""
    sizes_df = materialise(points_df.groupBy("space").count())
    largest = sizes_df.orderBy(F.desc("count"), "space").first()
    if not largest or largest["count"] <= block_rows:
        return points_df.withColumns(
            {"ball": F.lit(_WHOLE), "distance": F.lit(2.0)}
        ), np.ones((1, 1))
    has_pivot_dim = F.col("space.length") == largest["space"]["length"]
    num_pivots = min(MAX_PIVOTS, 2 * num_partitions_for(largest["count"], block_rows))
    candidates_df = points_df.filter(has_pivot_dim)
    pivots = _normalise_vectors(
        sample_vectors(candidates_df, candidates_df.count(), num_pivots)["vector"]
    )
    pivots_bc = share(points_df.sparkSession, pivots)

    @F.arrow_udf("ball int, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        unit_vectors = _normalise_vectors(vectors)
        batches = np.array_split(
            unit_vectors, num_partitions_for(len(unit_vectors), 512)
        )
        balls = np.concatenate(
            [(batch @ pivots_bc.value.T).argmax(axis=1) for batch in batches]
        )
        distances = np.linalg.norm(unit_vectors - pivots_bc.value[balls], axis=1)
        return pa.StructArray.from_arrays(
            [balls.astype(np.int32), distances], ["ball", "distance"]
        )

    sized_df = points_df.join(sizes_df, "space")
    needs_split = has_pivot_dim & (F.col("count") > block_rows)
    split_df = sized_df.filter(needs_split).withColumn(
        "near", find_nearest_pivot("vector")
    )
    unsplit_df = sized_df.filter(~needs_split).select(
        *points_df.columns, F.lit(_WHOLE), F.lit(2.0)
    )
    return (
        materialise(split_df.select(*points_df.columns, "near.*").union(unsplit_df)),
        pivots,
    )


def _build_tiles(
    points_df: DataFrame, max_distance: float, block_rows: int
) -> DataFrame:
    """Replicate each point per block that may hold a neighbour of its block, including its own."""
    points_df, pivots = _assign_to_pivots(points_df, block_rows)
    distances_bc = share(
        points_df.sparkSession, pairwise_distances(pivots, pivots).astype(np.float32)
    )

    @F.arrow_udf("float")
    def get_pivot_distance(balls: pa.Array, other_balls: pa.Array) -> pa.Array:
        return pa.array(distances_bc.value[balls.to_numpy(), other_balls.to_numpy()])

    balls_df = points_df.groupBy("space", "ball").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks"),
        F.max("distance").alias("radius"),
    )
    other_balls_df = balls_df.toDF(
        "space", "other_ball", "other_blocks", "other_radius"
    )
    ball_pairs_df = balls_df.join(other_balls_df, "space").filter(
        get_pivot_distance("ball", "other_ball")
        <= F.col("radius") + F.col("other_radius") + (max_distance + DISTANCE_TOLERANCE)
    )
    block_key = F.struct("ball", F.pmod(F.xxhash64("vector"), "blocks").alias("block"))
    other_key = F.struct(
        F.col("other_ball").alias("ball"), F.col("other_block").alias("block")
    )
    return (
        points_df.join(materialise(ball_pairs_df), ["space", "ball"])
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .select(
            "space",
            F.least(block_key, other_key).alias("low"),
            F.greatest(block_key, other_key).alias("high"),
            (block_key <= other_key).alias("is_left"),
            (block_key >= other_key).alias("is_right"),
            "id",
            "weight",
            "vector",
        )
    )


def _search_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked point's weighted neighbour count and component `root` within the tile."""
    vectors = _rescale_vectors(tile["vector"])
    weights = tile["weight"].to_numpy()
    ids = tile["id"].to_numpy()
    indices = np.arange(len(ids))
    norms = np.sqrt(inner_products(vectors, vectors, indices, indices))
    left = np.flatnonzero(tile["is_left"])
    right = np.flatnonzero(tile["is_right"])
    link_counts = np.zeros(len(ids), np.int64)
    roots = indices.copy()
    if len(left) and len(right):
        max_distance = math.sqrt(2 - 2 * min_cosine)
        is_self_join = np.array_equal(left, right)
        unit_vectors = vectors / norms[:, None]
        min_radius = max(max_distance / 4, 100 * DISTANCE_TOLERANCE)
        left_tree = CoverTree(unit_vectors[left], min_radius)
        right_tree = (
            left_tree if is_self_join else CoverTree(unit_vectors[right], min_radius)
        )
        for a, b in find_pairs_within(left_tree, right_tree, max_distance):
            a, b = (a[a < b], b[a < b]) if is_self_join else (left[a], right[b])
            is_linked = (
                _cosine_similarities(vectors, norms, a, b, min_cosine) >= min_cosine
            )
            a, b = a[is_linked], b[is_linked]
            np.add.at(link_counts, a, weights[b])
            np.add.at(link_counts, b, weights[a])
            union_components(roots, a, b)
    return pa.table({"node": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _cosine_similarities(
    vectors: np.ndarray,
    norms: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Compute the cosine similarity of each pair (a, b), assuming `a` has few distinct values.

    Pairs within rounding error of `threshold` are recomputed with a fixed summation order.
    """
    rows, inverse = np.unique(a, return_inverse=True)
    products = (vectors[rows] @ vectors.T)[inverse, b]
    scales = norms[a] * norms[b]
    borderline = np.abs(products / scales - threshold) < 1e-12
    products[borderline] = inner_products(
        vectors, vectors, a[borderline], b[borderline]
    )
    return products / scales
