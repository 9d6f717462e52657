"""Distributed k-means on run conditions, with one model for the fleet or one per hub.

Spark ML fits one model at a time, does not accept initial centres in Python, and gives results
that depend on the input partitioning. The catalogue cannot accept any of these limitations, so
the fit is implemented here:

1. Duplicate points are collapsed into counts, and each group's distinct points are salted into
   shards of at most about `task_points`. A fleet-wide fit always has at least one shard per core.
2. Unless initial centres are given, they are chosen from a sample based on a hash of each point,
   so the initialisation does not depend on the sharding.
3. A hub that fits in a single shard, as nearly every hub does, is fitted within one task.
4. All other groups are fitted together, in passes. Each shard aggregates its interior points and
   emits only the points near a cluster boundary individually. Iterations on this summary are exact
   until the centres drift too far, so a pass usually covers many iterations. The centres are
   materialised after each pass.

The result matches standard Lloyd iterations over all points, regardless of `task_points`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.arithmetic import integer_divide
from hypocaust.operators import lloyd
from hypocaust.operators.centres import MAX_CENTRES, Centre, with_join_hint
from hypocaust.operators.joins import skew_aware_join
from hypocaust.session import materialise_as_parquet, materialise
from hypocaust.sources.decode import CONDITIONS

DEFAULT_NUM_CLUSTERS = 10
MAX_ITERATIONS = 200

# A fit initialised by k-means++ converges when no centre would move more than this many hundredths.
# The catalogue publishes centres in whole hundredths.
TOLERANCE = 0.25

# Serialise the helpers with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(lloyd)

_SHARDS_PER_MERGE = 50

# A shard emits at most 1/N of its points as boundary points.
_BOUNDARY_POINTS_DIVISOR = 3

_ITERATION_RESULT_SCHEMA = "centres ARRAY<DOUBLE>, iterations INT"
_SHARD_SUMMARY_SCHEMA = "points ARRAY<DOUBLE>, sums ARRAY<DOUBLE>, slack ARRAY<DOUBLE>"


@dataclass(frozen=True)
class KMeans:
    """Fits one model per group of the `by` columns, or a single model if `by` is empty.

    Models are returned as materialised rows of `by` and `centres`, an array of `Centre` structs.
    """

    by: tuple[str, ...] = ()
    max_iterations: int = MAX_ITERATIONS
    task_points: int = 100_000

    def refine(self, runs: DataFrame, initial_centres: Sequence[Centre]) -> DataFrame:
        """Iterate from `initial_centres` until no centre moves, preserving the cluster IDs."""
        if not initial_centres:
            raise ValueError("there are no centres to start from")
        initial_centres = sorted(initial_centres)
        flat_centres = F.lit(
            [float(value) for centre in initial_centres for value in centre[1:]]
        )
        models = self._solve(
            runs, [(len(initial_centres), 0)], flat_centres, tolerance=0.0
        )
        return self._label(
            models, [centre.cluster_id for centre in initial_centres]
        ).drop("k", "seed")

    def fit(
        self,
        runs: DataFrame,
        cluster_counts: Sequence[int] = (DEFAULT_NUM_CLUSTERS,),
        seeds: Sequence[int] = (0,),
        attempts: int = 3,
    ) -> DataFrame:
        """Fit a model for each `k` in `cluster_counts` and each `seed`, sharing the data passes.

        Each model is initialised from the best of `attempts` k-means++ restarts. A group with at
        most `k` distinct points gets one cluster per point.
        """
        if not all(1 <= k <= MAX_CENTRES for k in cluster_counts):
            raise ValueError(f"a model has 1 to {MAX_CENTRES} clusters")
        iterations = self.max_iterations

        def initialise_centres(points, k, seed):
            return (
                lloyd.choose_initial_centres(
                    points.reshape(-1, 3), k, seed, attempts, iterations
                ),
            )

        initial_centres = _make_row_udf(initialise_centres, "centres ARRAY<DOUBLE>")(
            "points", "k", "seed"
        )["centres"]
        models = self._solve(
            runs, list(product(cluster_counts, seeds)), initial_centres, TOLERANCE
        )
        return self._label(models, list(range(max(cluster_counts))))

    @property
    def _keys(self) -> list[str]:
        return list(self.by) or ["_fleet"]

    def _solve(
        self,
        runs: DataFrame,
        trials: list[tuple[int, int]],
        initial_centres: Column,
        tolerance: float,
    ) -> DataFrame:
        """Fit each group once per (`k`, `seed`) in `trials`, from flattened `initial_centres`."""
        keys = self._keys
        point = F.array(*CONDITIONS, "count").cast("ARRAY<DOUBLE>").alias("point")
        point_counts = (
            runs.withColumn("_fleet", F.lit(0)).groupBy(*keys, *CONDITIONS).count()
        )
        points = materialise(point_counts.select(*keys, point))
        group_sizes = points.groupBy(*keys).count()
        num_groups, num_points, max_group_size = group_sizes.agg(
            F.count("*"), F.sum("count"), F.max("count")
        ).first()
        # Fitting costs far more per byte than Spark assumes, so set the task count explicitly.
        num_cores = runs.sparkSession.sparkContext.defaultParallelism
        min_tasks = (num_points or 0) * len(trials) // self.task_points + 1
        min_shards = 1 if self.by else max(num_cores, 2)
        num_tasks = min(
            ceil(min_tasks / num_cores) * num_cores,
            max(num_groups * len(trials) * min_shards, min_tasks),
        )

        def initialise_fits(groups: DataFrame) -> DataFrame:
            trial_params = F.inline(
                F.array(*(F.struct(F.lit(k), F.lit(seed)) for k, seed in trials))
            )
            fits = groups.select("*", trial_params.alias("k", "seed"))
            if len(trials) > 1:
                fits = fits.repartition(num_tasks)
            return fits.withColumns(
                {"centres": initial_centres, "iterations": F.lit(self.max_iterations)}
            )

        def fit_unsharded(group_points: DataFrame) -> DataFrame:
            return self._advance(
                initialise_fits(_pack_shards(group_points, keys, num_tasks)), tolerance
            )

        if not num_groups or (self.by and max_group_size <= self.task_points):
            return fit_unsharded(points)
        required_shards = F.ceil(F.col("count") / self.task_points)
        shard_count = F.greatest(required_shards, F.lit(min_shards)).alias("shards")
        large_groups = group_sizes.select(*keys, shard_count).where("shards > 1")
        salted = skew_aware_join(points, large_groups, keys).withColumn(
            "shard", F.pmod(F.hash("point"), "shards")
        )
        shards = materialise(
            _pack_shards(salted, [*keys, "shards", "shard"], num_tasks)
        )
        samples = self._leaders(
            shards, max(ceil(max_group_size / self.task_points), min_shards)
        )
        sharded_models = self._fit_in_passes(
            shards, initialise_fits(samples).drop("points"), tolerance
        )
        if num_groups == 1:
            return sharded_models
        return fit_unsharded(
            skew_aware_join(points, large_groups, keys, "left_anti")
        ).unionByName(sharded_models)

    def _leaders(self, shards: DataFrame, max_shards: int) -> DataFrame:
        """Tree-aggregate each group's shards into `points` that contain its priority sample."""

        def select_top_priority(points):
            return (lloyd.leading(points.reshape(-1, 3)),)

        while max_shards > 1:
            max_shards = ceil(max_shards / _SHARDS_PER_MERGE)
            shards = (
                shards.withColumn(
                    "leading",
                    _make_row_udf(select_top_priority, "points ARRAY<DOUBLE>")(
                        "points"
                    ),
                )
                .groupBy(
                    *self._keys,
                    integer_divide("shard", _SHARDS_PER_MERGE).alias("shard"),
                )
                .agg(_concat_sorted_arrays("leading.points").alias("points"))
            )
        return shards.drop("shard")

    def _fit_in_passes(
        self, shards: DataFrame, fits: DataFrame, tolerance: float
    ) -> DataFrame:
        """Run passes over the sharded groups until all `fits` converge or run out of iterations."""

        def summarise_shard(points, centres, boundary_limit):
            points = points.reshape(-1, 3)
            boundary_limit = min(
                boundary_limit, ceil(len(points) / _BOUNDARY_POINTS_DIVISOR)
            )
            return lloyd.aggregate_interior_points(
                points, centres.reshape(-1, 2), boundary_limit
            )

        boundary_limit = integer_divide(F.lit(self.task_points), "shards")
        fits = materialise_as_parquet(fits)
        while True:
            active_fits = fits.where("iterations > 0")
            (num_coordinates,) = active_fits.agg(F.sum(F.size("centres"))).first()
            if not num_coordinates:
                return fits
            summaries = (
                skew_aware_join(
                    shards,
                    with_join_hint(active_fits, num_coordinates // 2),
                    self._keys,
                )
                .withColumn(
                    "folded",
                    _make_row_udf(summarise_shard, _SHARD_SUMMARY_SCHEMA)(
                        "points", "centres", boundary_limit
                    ),
                )
                .groupBy(*fits.columns)
                .agg(
                    _concat_sorted_arrays("folded.points").alias("points"),
                    _concat_sorted_arrays("folded.sums").alias("sums"),
                    _concat_sorted_arrays("folded.slack").alias("slack"),
                )
            )
            updated_fits = self._advance(summaries, tolerance, "sums", "slack")
            fits = materialise_as_parquet(
                fits.where("iterations = 0").unionByName(updated_fits)
            )

    def _advance(
        self, fits: DataFrame, tolerance: float, *summary_cols: str
    ) -> DataFrame:
        """Run Lloyd iterations on each row's `points` and `centres` while the result is exact."""

        def run_iterations(points, centres, iterations, sums=0.0, slack=None):
            centres = centres.reshape(-1, 2)
            if slack is not None:
                sums = sums.reshape(-1, len(centres), 3).sum(axis=0)
                slack = slack.reshape(-1, len(centres), len(centres)).min(axis=0)
            return lloyd.run_lloyd_iterations(
                points.reshape(-1, 3), centres, iterations, tolerance, sums, slack
            )

        progress = _make_row_udf(run_iterations, _ITERATION_RESULT_SCHEMA)(
            "points", "centres", "iterations", *summary_cols
        )
        return fits.withColumn("progress", progress).select(
            *self._keys, "k", "seed", "progress.*"
        )

    def _label(self, models: DataFrame, cluster_ids: list[int]) -> DataFrame:
        """Convert flat coordinates to centre structs with IDs, and materialise the models."""
        flat_centres = F.col("centres")
        ids = F.slice(
            F.lit(cluster_ids).cast("ARRAY<BIGINT>"),
            1,
            F.shiftright(F.size(flat_centres), 1),
        )
        centres = F.transform(
            ids,
            lambda cluster_id, index: F.struct(
                cluster_id.alias("cluster_id"),
                flat_centres[2 * index].alias("centre_out"),
                flat_centres[2 * index + 1].alias("centre_in"),
            ),
        )
        return materialise(
            models.select(*self.by, "k", "seed", centres.alias("centres"))
        )


def fit_hub_models(
    runs: DataFrame,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit temperature clusters for each hub, returning rows of `hub` and `centres`."""
    return (
        KMeans(("hub",), max_iterations)
        .fit(runs, [num_clusters])
        .select("hub", "centres")
    )


def fit_fleet_models(
    runs: DataFrame,
    cluster_counts: Sequence[int] = (DEFAULT_NUM_CLUSTERS,),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit fleet-wide temperature clusters, one row per `k`. One model can afford more restarts."""
    models = KMeans((), max_iterations).fit(runs, cluster_counts, attempts=12)
    return models.select("k", "centres")


def explode_centres(models: DataFrame) -> DataFrame:
    """Explode `models` to one row per centre, matching the layout of the preset centres table."""
    other_cols = [name for name in models.columns if name != "centres"]
    return models.select(
        *other_cols, F.inline("centres").alias("cluster_id", *CONDITIONS)
    )


def _pack_shards(
    points: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return one row per shard, with its `points` as a flat array."""
    shards = points.repartition(num_partitions, *keys).groupBy(*keys)
    return shards.agg(_concat_sorted_arrays("point").alias("points"))


def _concat_sorted_arrays(array_col: str) -> Column:
    """Concatenate a group's arrays, sorted so that the result does not depend on shuffle order."""
    return F.flatten(F.sort_array(F.collect_list(array_col)))


def _make_row_udf(func: Callable[..., tuple], schema: str) -> Callable[..., Column]:
    """Build a pandas UDF that calls `func` on each row and returns a struct with `schema`."""
    field_names = [field.split()[0] for field in schema.split(",")]

    def apply(*columns: pd.Series) -> pd.DataFrame:
        rows = [
            [
                value.ravel() if isinstance(value, np.ndarray) else value
                for value in func(*row)
            ]
            for row in zip(*columns, strict=True)
        ]
        return pd.DataFrame(rows, columns=field_names)

    return F.pandas_udf(apply, schema)
