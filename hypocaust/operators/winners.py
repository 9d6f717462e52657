"""Rank scenarios by the mean score of their runs and select the best.

Means are truncated toward zero before comparison because the catalogue stores integers. Ties are
broken by the lowest key, so the result is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypocaust.functions.arithmetic import (
    round_half_up,
    integer_divide,
    overflow_safe_sum,
)
from hypocaust.functions.clock import next_refresh, window_end
from hypocaust.operators.intervals import with_min_over_intervals
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.ranking import first_per_group
from hypocaust.session import materialise

# Non-winning scenarios are published with the hub's worst winning score plus this margin.
ALTERNATIVE_MARGIN = 10


def aggregate_scores(runs: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute the run count (`runs`), `total_score` and truncated `mean_score` per group."""
    return (
        runs.groupBy(*keys)
        .agg(
            F.count("*").alias("runs"), overflow_safe_sum("score").alias("total_score")
        )
        .withColumn("mean_score", integer_divide("total_score", "runs"))
    )


def select_lowest_mean(
    runs: DataFrame, keys: Sequence[str], candidate_col: str
) -> DataFrame:
    """Return each group's `candidate_col` with the lowest `mean_score`, and its `runs` count."""
    candidate_scores = aggregate_scores(runs, [*keys, candidate_col]).drop(
        "total_score"
    )
    return first_per_group(candidate_scores, keys, ["mean_score", candidate_col])


def select_hub_winners(clustered_runs: DataFrame) -> DataFrame:
    """Return the winning scenario version per hub and cluster, as published in the catalogue.

    `clustered_runs` are scored runs with their cluster centres. `outtempdif` and `tempdif` are the
    rounded centre coordinates, and `alt_score` is the score for the hub's non-winning scenarios.
    """
    winners = select_lowest_mean(
        clustered_runs, ["hub", "cluster_id", "centre_out", "centre_in"], "scenariokey"
    )
    # Each window partition is small: one row per cluster of the hub.
    worst_score = F.max("mean_score").over(Window.partitionBy("hub"))
    return winners.select(
        "hub",
        "cluster_id",
        "scenariokey",
        "mean_score",
        "runs",
        round_half_up("centre_out").alias("outtempdif"),
        round_half_up("centre_in").alias("tempdif"),
        F.try_add(worst_score, F.lit(ALTERNATIVE_MARGIN)).alias("alt_score"),
    )


def winners_by_refresh(clustered_runs: DataFrame) -> DataFrame:
    """Return the winner per hub and cluster at each daily refresh where that group has new runs.

    A version's running mean is valid until the next refresh that updates it. The winner has the
    lowest mean valid at the refresh; using intervals avoids a row for every version on every day.
    """
    group_keys = ["hub", "cluster_id"]
    refresh_epoch = next_refresh(window_end()).alias("refresh_epoch")
    daily_scores = materialise(
        aggregate_scores(clustered_runs, [*group_keys, "scenariokey", refresh_epoch])
    )

    # Every window partition below has at most one row per day.
    refresh_window = Window.partitionBy(*group_keys).orderBy("refresh_epoch")
    refreshes = (
        daily_scores.groupBy(*group_keys, "refresh_epoch")
        .agg(F.sum("runs").alias("new_runs"))
        .withColumns(
            {
                "step": F.row_number().over(refresh_window) - 1,
                "steps": F.count("*").over(Window.partitionBy(*group_keys)),
                "runs_so_far": F.sum("new_runs").over(refresh_window),
            }
        )
    )
    refreshes = materialise(refreshes)
    version_window = Window.partitionBy(*group_keys, "scenariokey").orderBy("step")
    running_mean = integer_divide(
        F.sum("total_score").over(version_window), F.sum("runs").over(version_window)
    )
    score_intervals = skew_aware_join(
        daily_scores, refreshes, [*group_keys, "refresh_epoch"]
    ).select(
        *group_keys,
        F.col("step").alias("first_step"),
        F.coalesce(F.lead("step").over(version_window), "steps").alias("end_step"),
        F.struct(running_mean.alias("mean_score"), "scenariokey").alias("standing"),
    )
    winner = F.col("standing.scenariokey")
    return with_min_over_intervals(
        refreshes, score_intervals, group_keys, "standing"
    ).select(
        *group_keys,
        "refresh_epoch",
        winner,
        "standing.mean_score",
        "runs_so_far",
        (~winner.eqNullSafe(F.lag(winner).over(refresh_window))).alias(
            "winner_changed"
        ),
    )
