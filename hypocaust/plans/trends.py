"""Per-hub and fleet-wide statistics on stored runs and scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypocaust.functions.arithmetic import overflow_safe_sum
from hypocaust.functions.clock import floor_to, utc_date, utc_week_start
from hypocaust.jobs.learning import assign_preset_clusters
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.ranking import exact_median
from hypocaust.session import materialise
from hypocaust.sources.decode import CONDITIONS
from hypocaust.sources.warehouse import Warehouse

# Distinct counts use HyperLogLog sketches with 2^14 registers (standard error of about 0.8%).
_SKETCH_LG_CONFIG_K = 14


def score_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly score statistics per hub to show whether learning improves its heating."""
    runs = Warehouse(spark, data_dir).runs().dropna(subset="score")
    group_keys = ["hub", "week_start"]
    histogram = runs.groupBy(
        "hub", utc_week_start("start_epoch").alias("week_start"), "score"
    ).count()
    histogram = materialise(histogram)
    totals = histogram.groupBy(group_keys).agg(
        F.sum("count").alias("runs"),
        overflow_safe_sum(F.col("score").cast("decimal(19,0)") * F.col("count")).alias(
            "total"
        ),
    )

    def rolling_mean(start_week: int, end_week: int) -> Column:
        # Window partitions stay small: there is one row per hub and week.
        window = Window.partitionBy("hub").orderBy(F.unix_date("week_start"))
        window = window.rangeBetween(7 * start_week, 7 * end_week)
        return F.sum("total").over(window).cast("double") / F.sum("runs").over(window)

    medians = exact_median(histogram, group_keys, "score", "count", "median_score")
    return totals.join(medians, group_keys).select(
        *group_keys,
        "runs",
        rolling_mean(0, 0).alias("mean_score"),
        "median_score",
        (rolling_mean(0, 0) - rolling_mean(-1, -1)).alias("mean_change"),
        rolling_mean(-3, 0).alias("mean_4_weeks"),
    )


def score_outliers(
    spark: SparkSession, data_dir: str, *, spreads: int = 10, min_runs: int = 10
) -> DataFrame:
    """Find runs whose score is an outlier within their hub and temperature cluster.

    An outlier differs from the median by more than `spreads` times the median absolute deviation
    (MAD), which is robust to the outliers themselves.
    """
    group_keys = ["hub", "cluster_id"]
    runs = assign_preset_clusters(Warehouse(spark, data_dir)).select(
        "rowkey", *group_keys, "score"
    )
    histogram = materialise(runs.groupBy(*group_keys, "score").count())
    eligible_groups = histogram.groupBy(group_keys).agg(F.sum("count").alias("runs"))
    eligible_groups = eligible_groups.filter(F.col("runs") >= min_runs)
    medians = exact_median(histogram, group_keys, "score", "count", "median_score")
    abs_deviation = F.abs(F.col("score").cast("decimal(20,0)") - F.col("median_score"))
    deviations = skew_aware_join(
        histogram, medians.join(eligible_groups, group_keys, "left_semi"), group_keys
    )
    deviations = deviations.withColumn("distance", abs_deviation)
    group_stats = exact_median(
        deviations, [*group_keys, "median_score"], "distance", "count", "spread"
    )
    return (
        skew_aware_join(runs, group_stats.filter("spread > 0"), group_keys)
        .filter(abs_deviation > F.col("spread") * spreads)
        .select(
            "rowkey",
            "cluster_id",
            "score",
            "median_score",
            F.col("spread").cast("bigint"),
        )
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail score quantiles of each scenario across the fleet.

    The quantiles come from a mergeable sketch with a rank error of at most 0.1%.
    """
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("score", list(percentiles.values()), 1_000)
    min_score = F.min("score")
    max_score = F.max("score")
    return (
        Warehouse(spark, data_dir)
        .scored_runs()
        .groupBy("scenario_id")
        .agg(
            F.count("*").alias("runs"),
            min_score.alias("best"),
            max_score.alias("worst"),
            # Clamp to [min, max]: the sketch uses doubles, which can round huge scores out of range.
            *(
                F.greatest(min_score, F.least(max_score, quantiles[index])).alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
    )


def fleet_activity_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active hubs and scenario versions per day and trailing seven-day window.

    HyperLogLog sketches are built once per day; weekly counts use the union of seven sketches.
    """
    sketch_columns = {"hubs": "hub", "versions": "scenariokey"}
    daily_sketches = (
        Warehouse(spark, data_dir)
        .runs()
        .groupBy(utc_date("start_epoch").alias("day"))
        .agg(
            F.count("*").alias("runs"),
            *(
                F.hll_sketch_agg(column, _SKETCH_LG_CONFIG_K).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )

    def get_current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, value))

    def estimate_union(sketch: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("day", "age").alias("start_date"))
        .agg(
            get_current_day_value(F.col("runs")).alias("runs"),
            *(
                get_current_day_value(F.hll_sketch_estimate(name)).alias(f"{name}_day")
                for name in sketch_columns
            ),
            *(estimate_union(name).alias(f"{name}_week") for name in sketch_columns),
        )
        .filter(F.isnotnull("runs"))
    )


def frequent_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 200,
    outside_band: int = 50,
    inside_band: int = 25,
) -> DataFrame:
    """Find the bands of starting conditions that account for at least 1 / `one_in` of all runs.

    Bands have low cardinality and are aggregated map-side, so exact counts are as cheap as a sketch.
    """
    band_counts = materialise(
        Warehouse(spark, data_dir)
        .runs()
        .dropna(subset=CONDITIONS)
        .groupBy(
            floor_to(F.col("outtempdif").cast("bigint"), outside_band).alias(
                "out_band"
            ),
            floor_to(F.col("tempdif").cast("bigint"), inside_band).alias("in_band"),
        )
        .agg(F.count("*").alias("runs"))
    )
    (total_runs,) = band_counts.agg(F.sum("runs")).first()
    return band_counts.filter(F.col("runs") * one_in >= F.lit(total_runs))
