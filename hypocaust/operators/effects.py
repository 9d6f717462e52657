"""Estimate each scenario's effect on the score, controlling for per-hub effects."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypocaust.operators.joins import skew_aware_join
from hypocaust.session import materialise

PAIR_COLUMNS = ["cluster_id", "scenario_id"]

# Maximum number of ratings to broadcast. On that path, it also bounds the number of rows per hub.
MAX_BROADCAST_PAIRS = 200_000

# Beyond this many iterations, optimising the plan costs more than checkpointing the ratings.
_ITERATIONS_PER_CHECKPOINT = 3


def compute_adjusted_means(
    assigned_runs: DataFrame, iterations: int, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Compute `runs`, `raw_mean` and `adjusted_mean` (net of hub offsets) per cluster and scenario.

    Fits score = rating + offset by alternating least squares: ratings given the offsets, which
    start at 0, then offsets given the ratings. Runs are pre-aggregated per hub, cluster and
    scenario, and iterations read only those sums. If the ratings are small enough to broadcast, the
    sums are partitioned by hub once and no iteration reshuffles them.
    """
    sums = materialise(
        assigned_runs.groupBy("hub", *PAIR_COLUMNS).agg(
            F.count("*").alias("n"), F.sum(F.col("score").cast("double")).alias("total")
        )
    )
    ratings = materialise(_compute_ratings(sums.withColumn("offset", F.lit(0.0))))
    if ratings.count() > max_broadcast:
        return _fit_ratings(sums, ratings, iterations, _offsets_by_shuffle)
    sums_by_hub = sums.repartition("hub").sortWithinPartitions("hub").persist()
    try:
        return _fit_ratings(sums_by_hub, ratings, iterations, _offsets_by_broadcast)
    finally:
        sums_by_hub.unpersist()


def _fit_ratings(
    sums: DataFrame,
    ratings: DataFrame,
    iterations: int,
    add_offsets: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    for remaining in reversed(range(iterations - 1)):
        ratings = _compute_ratings(
            add_offsets(sums, ratings.select(*PAIR_COLUMNS, "adjusted_mean"))
        )
        if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
            ratings = materialise(ratings)
    return ratings


def _offsets_by_broadcast(sums: DataFrame, ratings: DataFrame) -> DataFrame:
    hub_window = Window.partitionBy("hub")
    offset = F.sum(F.expr("total - n * adjusted_mean")).over(hub_window) / F.sum(
        "n"
    ).over(hub_window)
    return sums.join(F.broadcast(ratings), PAIR_COLUMNS).withColumn("offset", offset)


def _offsets_by_shuffle(sums: DataFrame, ratings: DataFrame) -> DataFrame:
    offset = F.expr("sum(total - n * adjusted_mean) / sum(n)").alias("offset")
    return skew_aware_join(
        sums,
        skew_aware_join(sums, ratings, PAIR_COLUMNS).groupBy("hub").agg(offset),
        ["hub"],
    )


def _compute_ratings(sums_with_offsets: DataFrame) -> DataFrame:
    return sums_with_offsets.groupBy(PAIR_COLUMNS).agg(
        F.sum("n").alias("runs"),
        F.expr("sum(total) / sum(n)").alias("raw_mean"),
        F.expr("sum(total - n * offset) / sum(n)").alias("adjusted_mean"),
    )
