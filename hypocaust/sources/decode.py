"""Decode raw string rows into typed rows, using only streaming-safe filters and projections."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.cells import number
from hypocaust.functions.keys import CATALOG_KEY, OBSERVATION_KEY, READING_KEY, RUN_KEY
from hypocaust.sources.schemas import CATALOG_NUMERIC_TYPES, CONTROLS, RUN_NUMERIC_TYPES

# A run's initial conditions: target minus outside temperature, and target minus inside temperature.
CONDITIONS = ("outtempdif", "tempdif")

_REQUIRED_TRAINING_COLUMNS = ("scenariokey", *CONDITIONS, "score")


def valid_readings(raw_df: DataFrame, sensors: Sequence[str] = ()) -> DataFrame:
    """Decode readings with a well-formed key and a numeric value, optionally filtered by sensor.

    Duplicates are retained; `pack_readings` removes them.
    """
    if sensors:
        # Filter by sensor first so that other sensors skip the more expensive regex match.
        raw_df = raw_df.filter(READING_KEY.text("sensor").isin(*sensors))
    sensor = F.lit(sensors[0]) if len(sensors) == 1 else READING_KEY.text("sensor")
    return raw_df.filter(READING_KEY.matches() & number("cd").isNotNull()).select(
        "rowkey",
        READING_KEY.text("hub").alias("hub"),
        sensor.alias("sensor"),
        READING_KEY.epoch().alias("epoch"),
        READING_KEY.number("seq").alias("seq"),
        F.col("cd").try_cast("int").alias("value"),
        "sender",
        "written_at",
    )


def valid_runs(raw_df: DataFrame) -> DataFrame:
    """Decode runs with a well-formed key. Cells that cannot be parsed become null."""
    has_valid_scenario = CATALOG_KEY.matches("scenariokey")
    return raw_df.filter(RUN_KEY.matches()).select(
        "rowkey",
        RUN_KEY.text("hub").alias("hub"),
        RUN_KEY.epoch().alias("start_epoch"),
        F.when(has_valid_scenario, F.col("scenariokey")).alias("scenariokey"),
        F.when(has_valid_scenario, CATALOG_KEY.epoch("scenariokey")).alias(
            "version_epoch"
        ),
        F.when(
            has_valid_scenario, CATALOG_KEY.text("scenario_id", "scenariokey")
        ).alias("scenario_id"),
        *(number(name, dtype).alias(name) for name, dtype in RUN_NUMERIC_TYPES.items()),
        "written_at",
    )


def open_runs(runs: DataFrame) -> DataFrame:
    """Filter valid runs to those that have not been scored yet."""
    return runs.filter(F.isnull("score"))


def scored_runs(runs: DataFrame) -> DataFrame:
    """Filter valid runs to those usable for training: with a scenario, conditions and a score."""
    return runs.dropna(subset=_REQUIRED_TRAINING_COLUMNS)


def with_stage(runs: DataFrame) -> DataFrame:
    """Add a `stage` column: `open`, `scored` or `unusable` (scored but missing required values)."""
    is_incomplete = reduce(or_, map(F.isnull, _REQUIRED_TRAINING_COLUMNS))
    stage = (
        F.when(F.isnull("score"), "open")
        .when(is_incomplete, "unusable")
        .otherwise("scored")
    )
    return runs.withColumn("stage", stage)


def valid_queue_entries(raw_df: DataFrame) -> DataFrame:
    """Decode queue entries with a well-formed key. `cd` and `vepoch` remain strings."""
    return raw_df.filter(RUN_KEY.matches()).withColumns(
        {"hub": RUN_KEY.text("hub"), "start_epoch": RUN_KEY.epoch()}
    )


def valid_catalog(raw_df: DataFrame) -> DataFrame:
    """Decode catalogue rows of all versions with a valid key. `grp` and controls remain strings."""
    return raw_df.filter(CATALOG_KEY.matches()).select(
        "rowkey",
        CATALOG_KEY.text("hub").alias("hub"),
        CATALOG_KEY.epoch().alias("version_epoch"),
        CATALOG_KEY.text("scenario_id").alias("scenario_id"),
        "grp",
        *(
            number(name, dtype).cast("bigint").alias(name)
            for name, dtype in CATALOG_NUMERIC_TYPES.items()
        ),
        *CONTROLS,
    )


def valid_observations(raw_df: DataFrame) -> DataFrame:
    """Decode stored outside temperatures with a well-formed key and a numeric value."""
    return raw_df.filter(OBSERVATION_KEY.matches() & number("curt").isNotNull()).select(
        "location_id",
        OBSERVATION_KEY.epoch().alias("epoch"),
        F.col("curt").try_cast("int"),
    )
