"""Scenario rankings per temperature cluster, and checks of their statistical reliability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypocaust.functions.arithmetic import integer_divide, overflow_safe_sum
from hypocaust.jobs.learning import preset_centres, assign_preset_clusters
from hypocaust.operators.centres import assign_clusters, assign_clusters_by_key
from hypocaust.operators.effects import compute_adjusted_means
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.kmeans import DEFAULT_NUM_CLUSTERS, KMeans
from hypocaust.operators.ranking import first_per_group, with_row_number
from hypocaust.operators.winners import (
    select_hub_winners,
    select_lowest_mean,
    aggregate_scores,
    winners_by_refresh,
)
from hypocaust.plans.defaults import HOLDOUT_EPOCH
from hypocaust.session import materialise
from hypocaust.sources.schemas import HUBS
from hypocaust.sources.warehouse import Warehouse

_GROUP_KEYS = ["hub", "cluster_id"]

# Minimum share of random initialisations a scenario must win to be labelled `firm` or `likely`.
_STABLE_WIN_SHARE = 0.9
_LIKELY_WIN_SHARE = 0.5


def scenario_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scenario versions by mean score within each hub and temperature cluster."""
    runs = assign_preset_clusters(Warehouse(spark, data_dir))
    totals = aggregate_scores(runs, [*_GROUP_KEYS, "scenariokey"])
    totals = totals.withColumn("total_score", F.col("total_score").try_cast("bigint"))
    return with_row_number(totals, _GROUP_KEYS, ["mean_score", "scenariokey"], "place")


def best_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's winner per temperature cluster and the score for its other scenarios."""
    return select_hub_winners(assign_preset_clusters(Warehouse(spark, data_dir)))


def winner_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each winner's margin over the runner-up and its statistical significance.

    `t_value` is the margin in standard errors (Welch's t-test); about 2 or more is unlikely to be
    due to chance. It is null if either scenario has a single run or both have zero variance.
    """
    order_cols = ["mean_score", "scenariokey"]
    version_stats = (
        assign_preset_clusters(Warehouse(spark, data_dir))
        .groupBy(*_GROUP_KEYS, "scenariokey")
        .agg(
            integer_divide(overflow_safe_sum("score"), F.count("*")).alias(
                "mean_score"
            ),
            (F.var_samp("score") / F.count("*")).alias("variance"),
        )
    )
    rank_window = Window.partitionBy(_GROUP_KEYS).orderBy(order_cols)
    margin = F.col("mean_score").cast("decimal(20,0)") - F.col("winner.mean_score")
    std_error = F.sqrt(F.col("variance") + F.col("winner.variance"))
    return (
        # Spark pushes the rank filter down as a per-task window group limit before the shuffle.
        version_stats.withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
        .withColumn(
            "winner", F.lag(F.struct(*order_cols, "variance")).over(rank_window)
        )
        .filter(F.isnotnull("winner"))
        .select(
            *_GROUP_KEYS,
            F.col("winner.scenariokey").alias("winner_key"),
            F.col("scenariokey").alias("runner_up_key"),
            margin.try_cast("bigint").alias("margin"),
            F.try_divide(margin, std_error).alias("t_value"),
        )
    )


def scenario_leaderboard(
    spark: SparkSession, data_dir: str, *, places: int = 3, min_runs: int = 5
) -> DataFrame:
    """Rank the top scenarios per temperature cluster, aggregating across all hubs and versions."""
    rank_window = Window.partitionBy("cluster_id").orderBy("mean_score", "scenario_id")
    return (
        assign_preset_clusters(Warehouse(spark, data_dir))
        .groupBy("cluster_id", "scenario_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("hub").alias("hubs"),
            integer_divide(overflow_safe_sum("score"), F.count("*")).alias(
                "mean_score"
            ),
            (F.stddev_samp("score") / F.sqrt(F.count("*"))).alias("std_error"),
        )
        .filter(F.col("runs") >= min_runs)
        # Spark pushes the rank filter down as a per-task window group limit before the shuffle.
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "cluster_id",
            "place",
            "scenario_id",
            "runs",
            "hubs",
            "mean_score",
            "std_error",
        )
    )


def winners_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily winner selection over the full history, using the preset clusters."""
    return winners_by_refresh(assign_preset_clusters(Warehouse(spark, data_dir)))


def winner_backtest(
    spark: SparkSession, data_dir: str, *, split: int = HOLDOUT_EPOCH
) -> DataFrame:
    """Test whether winners selected on runs before `split` also outperform on the holdout runs."""
    is_train = F.col("start_epoch") < split
    score = F.col("score")
    train_score = F.when(is_train, score)
    holdout_score = F.when(~is_train, score)
    scenario_stats = (
        assign_preset_clusters(Warehouse(spark, data_dir))
        .groupBy(*_GROUP_KEYS, "scenario_id")
        .agg(
            integer_divide(
                overflow_safe_sum(train_score), F.nullifzero(F.count(train_score))
            ).alias("earlier_mean"),
            F.count(holdout_score).alias("winner_runs"),
            F.zeroifnull(overflow_safe_sum(holdout_score)).alias("winner_total"),
        )
    )
    winners = first_per_group(
        scenario_stats,
        _GROUP_KEYS,
        [F.isnull("earlier_mean"), "earlier_mean", "scenario_id"],
        later_runs=F.sum("winner_runs"),
        later_total=F.sum("winner_total"),
    )
    other_runs = F.col("later_runs") - F.col("winner_runs")
    other_total = F.col("later_total") - F.col("winner_total")
    winner_mean = F.try_divide(F.col("winner_total").cast("double"), "winner_runs")
    other_mean = F.try_divide(other_total.cast("double"), other_runs)
    return winners.filter(F.isnotnull("earlier_mean")).select(
        *_GROUP_KEYS,
        "scenario_id",
        "earlier_mean",
        "winner_runs",
        winner_mean.alias("winner_mean"),
        other_runs.alias("other_runs"),
        other_mean.alias("other_mean"),
        (winner_mean < other_mean).alias("held"),
    )


def cold_start_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a scenario for each cluster in which a hub has no scored runs.

    Uses the best scenario at the hub's location, falling back to the best across the fleet.
    """
    warehouse = Warehouse(spark, data_dir)
    hubs = warehouse.read(HUBS)
    centres = preset_centres(warehouse)
    runs = assign_clusters(warehouse.scored_runs(), centres).join(hubs, "hub", "left")
    runs = materialise(runs.select(*_GROUP_KEYS, "location_id", "scenario_id", "score"))

    def with_recommendation(df: DataFrame, basis: str, keys: list[str]) -> DataFrame:
        best = select_lowest_mean(runs.dropna(subset=keys), keys, "scenario_id")
        recommendation = F.struct(
            F.lit(basis).alias("basis"), "scenario_id", "mean_score", "runs"
        )
        return skew_aware_join(
            df, best.select(*keys, recommendation.alias(basis)), keys, "left"
        )

    cluster_ids = F.lit([centre.cluster_id for centre in centres]).cast("ARRAY<BIGINT>")
    return (
        hubs.withColumn("cluster_id", F.explode(cluster_ids))
        .join(runs.select(_GROUP_KEYS).distinct(), _GROUP_KEYS, "left_anti")
        .transform(with_recommendation, "location", ["location_id", "cluster_id"])
        .transform(with_recommendation, "fleet", ["cluster_id"])
        .withColumn("advice", F.coalesce("location", "fleet"))
        .select(*_GROUP_KEYS, "advice.*")
        .fillna({"basis": "none", "runs": 0})
    )


def scenario_effects(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Compute adjusted mean scores that separate scenario effects from hub effects."""
    return compute_adjusted_means(
        assign_preset_clusters(Warehouse(spark, data_dir)), iterations
    )


def winner_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    starts: int = 20,
    clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Measure how stable each hub's winners are across random k-means initialisations.

    Returns one row per hub and scenario version that won a cluster for at least one seed. `wins`
    counts those seeds; `mean_score` and `mean_runs` are averaged over the clusters it won.
    `verdict` is `firm` for a win share of at least 90%, `likely` for at least 50%, else `lucky`.
    """
    runs = Warehouse(spark, data_dir).scored_runs()
    models = KMeans(by=("hub",)).fit(runs, [clusters], seeds=range(starts), attempts=1)
    winners = select_lowest_mean(
        assign_clusters_by_key(runs, models, ["hub"]),
        [*_GROUP_KEYS, "seed"],
        "scenariokey",
    )
    share = F.col("win_share")
    verdict = F.when(share >= _STABLE_WIN_SHARE, "firm").when(
        share >= _LIKELY_WIN_SHARE, "likely"
    )
    return (
        winners.groupBy("hub", "scenariokey")
        .agg(
            F.lit(starts).alias("starts"),
            F.count_distinct("seed").alias("wins"),
            (F.count_distinct("seed") / starts).alias("win_share"),
            F.avg("mean_score").alias("mean_score"),
            F.avg("runs").alias("mean_runs"),
        )
        .withColumn("verdict", verdict.otherwise("lucky"))
    )
