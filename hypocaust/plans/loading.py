"""Decoding of the raw stores and referential integrity checks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypocaust.functions.clock import utc_date
from hypocaust.jobs.loading import (
    READINGS,
    load_increment,
    load_readings,
    load_runs,
    validate_stores,
)
from hypocaust.jobs.upkeep import RETENTION_SECONDS, archive_readings, merge_changes
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.strands import pack_readings, reading_count
from hypocaust.plans.defaults import SNAPSHOT_EPOCH
from hypocaust.sources.schemas import (
    CELL_CHANGES,
    HUBS,
    RUN_CELLS,
    SCENARIO_RUNS,
    SENSOR_VALUES,
)
from hypocaust.sources.warehouse import Warehouse


def readings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sensor export into the typed readings table and return the stored rows."""
    return load_readings(Warehouse(spark, data_dir).trial()).drop(
        "sender", "written_at"
    )


def readings_incremental_load(
    spark: SparkSession, data_dir: str, *, increments: int = 3
) -> DataFrame:
    """Load the uploads incrementally and count the rows added per load date and reading date.

    The first increment backfills all earlier uploads; each later one loads one of the final days.
    """
    warehouse = Warehouse(spark, data_dir).trial()
    load_date = utc_date(F.unix_seconds("written_at")).alias("load_date")
    (max_load_date,) = warehouse.read(SENSOR_VALUES).agg(F.max(load_date)).first()
    if max_load_date is not None:
        for days_before in reversed(range(increments)):
            load_increment(warehouse, max_load_date - timedelta(days=days_before))
    cumulative_window = Window.partitionBy("reading_date").orderBy("load_date")
    return (
        warehouse.log(READINGS)
        .read()
        .groupBy(load_date, "reading_date")
        .agg(F.count("*").alias("added"), F.count_distinct("hub").alias("hubs"))
        .withColumn("total_after", F.sum("added").over(cumulative_window))
    )


def readings_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int = SNAPSHOT_EPOCH,
    keep_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Archive expired readings no run needs; count retained and archived rows per hub and date."""
    return archive_readings(Warehouse(spark, data_dir).trial(), now, keep_seconds)


def runs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the runs into a typed table, flagging which are open and which are usable for training."""
    return load_runs(Warehouse(spark, data_dir).trial())


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key and cell of the four raw stores that the jobs cannot decode."""
    return validate_stores(Warehouse(spark, data_dir).trial())


def runs_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the runs table and return all runs with a `changed` flag."""
    warehouse = Warehouse(spark, data_dir).trial()
    changed_rows = merge_changes(warehouse, SCENARIO_RUNS, warehouse.read(CELL_CHANGES))
    return (
        warehouse.read(SCENARIO_RUNS)
        .join(changed_rows.select("rowkey", "last_change_id"), "rowkey", "left")
        .select("rowkey", *RUN_CELLS, F.isnotnull("last_change_id").alias("changed"))
    )


def hub_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity per hub across readings, runs, the catalogue and the hub list.

    A run is dangling if its `scenariokey` is not in the catalogue, and mismatched if its row key
    does not end with its `scenariokey`.
    """
    warehouse = Warehouse(spark, data_dir)
    catalog = warehouse.catalog()
    listed_hubs = warehouse.read(HUBS).select("hub", F.lit(True).alias("listed"))
    reading_counts = (
        pack_readings(warehouse.readings())
        .groupBy("hub")
        .agg(
            reading_count().alias("readings"),
            F.count_distinct("sensor").alias("sensors"),
        )
    )
    catalog_keys = catalog.select(
        F.col("rowkey").alias("scenariokey"), F.lit(True).alias("known")
    )
    keys_match = F.col("rowkey").endswith(F.col("scenariokey")).eqNullSafe(True)
    run_counts = (
        skew_aware_join(warehouse.runs(), catalog_keys, ["scenariokey"], "left")
        .groupBy("hub")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.isnull("known")).alias("dangling_runs"),
            F.count_if(~keys_match).alias("mismatched_runs"),
        )
    )
    version_counts = catalog.groupBy("hub").agg(
        F.count_distinct("version_epoch").alias("versions")
    )
    return (
        listed_hubs.join(reading_counts, "hub", "full")
        .join(run_counts, "hub", "full")
        .join(version_counts, "hub", "full")
        .fillna(False)
        .fillna(0)
    )
