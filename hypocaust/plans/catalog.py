"""Queries on the scenario catalogue: current state, history, and whether hubs followed it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypocaust.operators.catalog import (
    SCENARIO_COLUMNS,
    VERSION_COLUMNS,
    with_newest_version_flag,
    with_recommendation,
)
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.ranking import first_per_group
from hypocaust.operators.timeline import with_neighbours, with_running_aggregate
from hypocaust.session import materialise
from hypocaust.sources.decode import CONDITIONS
from hypocaust.sources.schemas import CONTROLS
from hypocaust.sources.warehouse import Warehouse


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each hub's scenarios; `in_newest` is false for dropped ones."""
    catalog = Warehouse(spark, data_dir).catalog()
    latest = first_per_group(
        catalog, SCENARIO_COLUMNS, [-F.col("version_epoch")], versions=F.count("*")
    )
    return with_newest_version_flag(catalog, latest)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history that tracks each scenario's group, conditions and controls."""
    assignment_cols = ["grp", *CONDITIONS]
    versions = (
        Warehouse(spark, data_dir)
        .catalog()
        .select(
            *SCENARIO_COLUMNS,
            "version_epoch",
            "score",
            F.struct(*assignment_cols).alias("placing"),
            F.struct(*CONTROLS).alias("controls"),
        )
    )
    controls_changed = (F.col("controls") != F.col("before.controls")).eqNullSafe(True)
    is_period_start = controls_changed | ~F.col("placing").eqNullSafe(
        F.col("before.placing")
    )
    flagged = with_neighbours(
        versions, SCENARIO_COLUMNS, "version_epoch", ["placing", "controls"]
    ).select(
        *SCENARIO_COLUMNS,
        "version_epoch",
        "score",
        "placing.*",
        F.when(is_period_start, F.col("version_epoch")).alias("opened"),
        F.col("after.version_epoch").alias("next_epoch"),
        controls_changed.alias("new_controls"),
    )
    periods = with_running_aggregate(
        materialise(flagged),
        SCENARIO_COLUMNS,
        "version_epoch",
        "valid_from",
        F.max,
        F.col("opened"),
    )
    return (
        periods.groupBy(*SCENARIO_COLUMNS, "valid_from", *assignment_cols)
        .agg(
            F.max_by("next_epoch", "version_epoch").alias("valid_to"),
            F.count("*").alias("versions"),
            F.min("score").alias("best_score"),
            F.bool_or("new_controls").alias("controls_changed"),
        )
        .select(
            *SCENARIO_COLUMNS,
            "valid_from",
            "valid_to",
            "versions",
            *assignment_cols,
            "best_score",
            "controls_changed",
        )
    )


def catalog_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the changes in each version. A high `dropped` count indicates a partial write."""
    catalog = Warehouse(spark, data_dir).catalog()
    scenario_counts = catalog.groupBy(*VERSION_COLUMNS).agg(
        F.count("*").alias("scenarios")
    )
    versions = with_neighbours(
        scenario_counts, ["hub"], "version_epoch", ["scenarios"]
    ).select(
        *VERSION_COLUMNS,
        F.col("before.version_epoch").alias("previous_epoch"),
        "scenarios",
        F.zeroifnull("before.scenarios").alias("previous_scenarios"),
    )
    previous = catalog.select(
        *SCENARIO_COLUMNS,
        F.col("version_epoch").alias("previous_epoch"),
        F.struct("score", "grp", *CONDITIONS).alias("was"),
    )

    def count_changed(*cols: str) -> Column:
        previous_values = F.struct(*(f"was.{name}" for name in cols))
        return F.count_if(F.isnotnull("was") & (previous_values != F.struct(*cols)))

    return (
        skew_aware_join(catalog, versions, VERSION_COLUMNS)
        .join(previous, [*SCENARIO_COLUMNS, "previous_epoch"], "left")
        .groupBy(*versions.columns)
        .agg(
            (F.col("scenarios") - F.count("was")).alias("added"),
            (F.col("previous_scenarios") - F.count("was")).alias("dropped"),
            count_changed("score").alias("rescored"),
            count_changed(*CONDITIONS).alias("moved"),
            count_changed("grp").alias("regrouped"),
        )
        .drop("previous_scenarios")
    )


def stale_catalog_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that used an outdated catalogue version, with the lag in versions and seconds."""
    warehouse = Warehouse(spark, data_dir)
    runs = warehouse.runs().filter("version_epoch < start_epoch")
    runs = runs.selectExpr(
        "rowkey", "hub", "start_epoch", "version_epoch AS used_epoch"
    )
    timeline = (
        warehouse.catalog()
        .selectExpr("hub", "version_epoch AS epoch", "1 AS published")
        .union(runs.selectExpr("hub", "explode(array(used_epoch, start_epoch))", "0"))
        .groupBy("hub", "epoch")
        .agg(F.max("published").alias("published"))
    )
    # The number of versions between two epochs is the difference of their running counts.
    running_counts = with_running_aggregate(
        timeline, ["hub"], "epoch", "so_far", F.sum, F.col("published")
    )
    running_counts = materialise(running_counts)
    versions = running_counts.filter("published = 1")

    def join_counts(
        df: DataFrame, counts: DataFrame, epoch_col: str, count_col: str, on: str
    ) -> DataFrame:
        lookup = counts.select(
            "hub", F.col("epoch").alias(epoch_col), F.col("so_far").alias(count_col)
        )
        return skew_aware_join(df, lookup, ["hub", on])

    runs = join_counts(runs, running_counts, "used_epoch", "used", on="used_epoch")
    runs = join_counts(runs, running_counts, "start_epoch", "current", on="start_epoch")
    stale_runs = runs.filter("current > used").withColumn("missed", F.col("used") + 1)
    stale_runs = join_counts(
        stale_runs, versions, "current_epoch", "current", on="current"
    )
    stale_runs = join_counts(
        stale_runs, versions, "missed_epoch", "missed", on="missed"
    )
    return stale_runs.selectExpr(
        "rowkey",
        "used_epoch",
        "current_epoch",
        "current - used AS versions_behind",
        "start_epoch - missed_epoch AS stale_seconds",
    )


def scenario_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenario the catalogue recommended for each run, and whether it was used."""
    warehouse = Warehouse(spark, data_dir)
    runs = with_recommendation(
        warehouse.runs().dropna(subset=CONDITIONS), warehouse.catalog()
    )
    return runs.select(
        "rowkey", "version_epoch", "chosen_key", "squared_distance", "followed"
    )


def recommendation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean scores per hub between runs that did and did not follow the recommendation.

    A positive `gain` is how much lower (better) the mean score was for runs that followed it.
    """
    warehouse = Warehouse(spark, data_dir)
    scores = {
        "followed": F.when(F.col("followed"), F.col("score")),
        "other": F.when(~F.col("followed"), F.col("score")),
    }
    return (
        with_recommendation(warehouse.scored_runs(), warehouse.catalog())
        .filter(F.isnotnull("followed"))
        .groupBy("hub")
        .agg(
            *(F.count(score).alias(f"{name}_runs") for name, score in scores.items()),
            *(F.avg(score).alias(f"{name}_mean") for name, score in scores.items()),
        )
        .withColumn("gain", F.col("other_mean") - F.col("followed_mean"))
    )
