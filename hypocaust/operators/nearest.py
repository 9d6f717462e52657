"""Exact nearest-neighbour join between rows and their group's options, for groups of any size.

Each row is compared with only a small number of candidates. For a group with many options, the
plane is recursively subdivided into grid cells, and each cell keeps only the options that could be
nearest to one of its rows. This is the filtering step of Kanungo et al. (2002); it never prunes a
true nearest neighbour.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.clock import floor_to
from hypocaust.operators.joins import skew_aware_join
from hypocaust.session import materialise
from hypocaust.sources.decode import CONDITIONS

# A group or grid cell with more options than this is subdivided before the brute-force comparison.
MAX_BRUTE_FORCE_OPTIONS = 64

# Each subdivision divides a cell's side length by this factor.
_GRID_SUBDIVISION_FACTOR = 4


def join_nearest_option(
    df: DataFrame,
    options: DataFrame,
    keys: Sequence[str],
    few: int = MAX_BRUTE_FORCE_OPTIONS,
) -> DataFrame:
    """Add the `option` nearest to each row's conditions and its `squared_distance`, null if none.

    `options` has `keys`, integer conditions and `option`. Ties resolve to the smallest `option`.
    """
    candidates = materialise(
        options.groupBy(*keys, *CONDITIONS)
        .agg(F.min("option").alias("option"))
        .select(*keys, F.struct(*CONDITIONS, "option").alias("_place"))
    )
    large_groups = candidates.groupBy(*keys).count().filter(F.col("count") > few)
    if large_groups.isEmpty():
        return _select_nearest(df, candidates, keys)
    points = (
        skew_aware_join(df, large_groups, keys, "left_semi")
        .select(*keys, *CONDITIONS)
        .distinct()
    )
    pruned = _find_candidates(
        materialise(points),
        skew_aware_join(candidates, large_groups, keys, "left_semi"),
        keys,
        few,
    )
    small_group_matches = _select_nearest(
        *(
            skew_aware_join(side, large_groups, keys, "left_anti")
            for side in (df, candidates)
        ),
        keys
    )
    return small_group_matches.unionByName(
        _select_nearest(
            skew_aware_join(df, large_groups, keys, "left_semi"),
            pruned,
            [*keys, *CONDITIONS],
        )
    )


def _select_nearest(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find each row's nearest option by brute force among the `candidates` with the same `keys`."""

    def to_distance_struct(candidate: Column) -> Column:
        distance = _squared_distance(
            candidate, [F.col(name) for name in CONDITIONS], "double"
        )
        return F.struct(
            distance.alias("squared_distance"), candidate["option"].alias("option")
        )

    candidate_lists = candidates.groupBy(*keys).agg(
        F.collect_list("_place").alias("_places")
    )
    nearest = F.array_min(F.transform("_places", to_distance_struct))
    return skew_aware_join(df, candidate_lists, keys, "left").select(
        *df.columns, F.inline(F.array(nearest))
    )


def _find_candidates(
    points: DataFrame, candidates: DataFrame, keys: Sequence[str], few: int
) -> DataFrame:
    """Pair each distinct point with a small subset of `candidates` that includes its nearest."""
    (max_abs_coord,) = points.agg(
        F.max(F.greatest(*(F.abs(_as_bigint(name)) for name in CONDITIONS)))
    ).first()
    cell_size = 1
    while cell_size * _GRID_SUBDIVISION_FACTOR < (max_abs_coord or 0):
        cell_size *= _GRID_SUBDIVISION_FACTOR
    cell_keys, results = [*keys, "_square"], []
    points, candidates = (
        df.withColumn("_square", F.lit(0)) for df in (points, candidates)
    )
    while True:
        cell_origin = F.array(
            *(floor_to(_as_bigint(name), cell_size) for name in CONDITIONS)
        )
        points = points.withColumnRenamed("_square", "_parent").withColumn(
            "_square", cell_origin
        )
        candidates = materialise(_prune_candidates(points, candidates, keys))
        # A cell of size 1 is a single point, so its remaining candidates are exact ties.
        dense_cells = (
            candidates.groupBy(cell_keys)
            .count()
            .filter((F.col("count") > few) & F.lit(cell_size > 1))
        )
        resolved = skew_aware_join(
            points,
            skew_aware_join(candidates, dense_cells, cell_keys, "left_anti"),
            cell_keys,
        )
        results.append(resolved.select(*keys, *CONDITIONS, "_place"))
        points = materialise(
            skew_aware_join(points, dense_cells, cell_keys, "left_semi").drop("_parent")
        )
        if points.isEmpty():
            return reduce(DataFrame.unionByName, results)
        cell_size //= _GRID_SUBDIVISION_FACTOR


def _prune_candidates(
    points: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Propagate each cell's candidates to the child cells in which they could still be nearest.

    A candidate is pruned if the child cell's most central candidate is closer even at the
    bounding-box corner most favourable to the former.
    """
    cell_keys = [*keys, "_square"]
    bounding_boxes = points.groupBy(*cell_keys, "_parent").agg(
        F.struct(*(F.min(_as_bigint(name)).alias(name) for name in CONDITIONS)).alias(
            "_low"
        ),
        F.struct(*(F.max(_as_bigint(name)).alias(name) for name in CONDITIONS)).alias(
            "_high"
        ),
    )
    candidate, central, low, high = map(F.col, ("_place", "_rival", "_low", "_high"))
    inherited = skew_aware_join(
        candidates.withColumnRenamed("_square", "_parent"),
        bounding_boxes,
        [*keys, "_parent"],
    )
    midpoint = [(low[name] + high[name]) / 2 for name in CONDITIONS]
    central_candidates = inherited.groupBy(cell_keys).agg(
        F.min_by(candidate, _squared_distance(candidate, midpoint, "double")).alias(
            "_rival"
        )
    )
    corner = [
        F.when(candidate[n] > central[n], high[n]).otherwise(low[n]) for n in CONDITIONS
    ]
    candidate_dist, central_dist = (
        _squared_distance(col, corner, "decimal(12,0)") for col in (candidate, central)
    )
    return (
        skew_aware_join(inherited, central_candidates, cell_keys)
        .filter(candidate_dist <= central_dist)
        .select(*cell_keys, candidate)
    )


def _squared_distance(
    candidate: Column, point: Sequence[Column], data_type: str
) -> Column:
    axes = zip(CONDITIONS, point, strict=True)
    dx, dy = (
        coord.cast(data_type) - candidate[name].cast(data_type) for name, coord in axes
    )
    return dx * dx + dy * dy


def _as_bigint(name: str) -> Column:
    return F.col(name).cast("bigint")
