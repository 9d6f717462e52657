"""Outside temperature queries, including joins to runs and boiler usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypocaust.functions.cells import BOILER_SENSOR, BOILER_ON, target_temperature
from hypocaust.functions.clock import DAY, HOUR, floor_to, utc_date
from hypocaust.jobs.loading import ingest_weather
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.strands import pack_readings, reading_count
from hypocaust.operators.timeline import (
    explode_time_blocks,
    join_as_of,
    with_neighbours,
)
from hypocaust.operators.weather import (
    latest_fetches,
    merge_observations,
    parse_documents,
    extract_observations,
)
from hypocaust.session import materialise
from hypocaust.sources.decode import valid_observations
from hypocaust.sources.schemas import HUBS, OUTSIDE_TEMP, WEATHER_DOCS
from hypocaust.sources.warehouse import Warehouse


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed weather documents and merge their temperatures into a trial warehouse."""
    warehouse = Warehouse(spark, data_dir).trial()
    return ingest_weather(warehouse, warehouse.read(WEATHER_DOCS))


def weather_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly weather fetch attempts, failures and retry outcomes per location and day.

    Among hours with a failed attempt, `hours_saved` counts those that also had a valid response
    and `hours_lost` counts those that had none.
    """
    documents = Warehouse(spark, data_dir).read(WEATHER_DOCS)
    hour = floor_to(F.unix_seconds("fetched_at"), HOUR).alias("hour_epoch")
    attempts = F.col("attempts")
    failures = F.col("failures")
    return (
        parse_documents(documents)
        .select("fetch_id", "location_id", hour, "reason")
        .distinct()
        .groupBy("location_id", "hour_epoch")
        .agg(F.count("*").alias("attempts"), F.count("reason").alias("failures"))
        .groupBy("location_id", utc_date("hour_epoch").alias("fetch_date"))
        .agg(
            F.sum(attempts).alias("attempts"),
            F.sum(failures).alias("failures"),
            F.count("*").alias("hours_tried"),
            F.count_if(failures.between(1, attempts - 1)).alias("hours_saved"),
            F.count_if(failures == attempts).alias("hours_lost"),
        )
    )


def run_outside_temp(
    spark: SparkSession, data_dir: str, *, max_age: int = 3 * HOUR
) -> DataFrame:
    """Look up the outside temperature as of each run's start and validate its `outtempdif`."""
    warehouse = Warehouse(spark, data_dir)
    runs = warehouse.runs().select(
        "rowkey", "hub", "start_epoch", "settemp", "outtempdif"
    )
    runs_with_location = runs.join(warehouse.read(HUBS), "hub", "left")
    observations = materialise(_load_merged_observations(warehouse))
    is_recent = F.col("start_epoch") - F.col("latest.epoch") <= max_age
    derived_outtempdif = target_temperature() - F.col("latest.curt")
    return (
        join_as_of(
            runs_with_location, observations, ["location_id"], "start_epoch", "epoch"
        )
        .withColumn("latest", F.when(is_recent, F.col("latest")))
        .select(
            "rowkey",
            "location_id",
            F.col("latest.epoch").alias("observed_epoch"),
            "latest.curt",
            derived_outtempdif.alias("derived_outtempdif"),
            (F.col("outtempdif") - derived_outtempdif).alias("mismatch"),
        )
    )


def outside_temp_hourly(
    spark: SparkSession, data_dir: str, *, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Resample outside temperatures hourly, linearly interpolating gaps of up to `max_gap`."""
    epoch = F.col("epoch")
    hour = F.col("hour_epoch")
    curt = F.col("curt").cast("double")
    gap_seconds = F.col("after.epoch") - epoch
    end_epoch = F.when(gap_seconds <= max_gap, epoch + gap_seconds - 1).otherwise(epoch)
    interpolated = curt + (F.col("after.curt") - curt) * (hour - epoch) / gap_seconds
    observations = _load_merged_observations(Warehouse(spark, data_dir))
    return (
        with_neighbours(observations, ["location_id"], "epoch", ["curt"])
        .withColumn("hour_epoch", explode_time_blocks(epoch, end_epoch, HOUR))
        .filter(hour >= epoch)
        .select(
            "location_id",
            hour,
            F.when(hour == epoch, curt).otherwise(interpolated).alias("curt"),
            F.when(hour == epoch, 0).otherwise(gap_seconds).alias("span_seconds"),
        )
    )


def degree_day_usage(
    spark: SparkSession, data_dir: str, *, base_degrees: float = 18.0
) -> DataFrame:
    """Compute each hub's daily burner time per heating degree day, relative to `base_degrees`."""
    warehouse = Warehouse(spark, data_dir)
    reading_date = utc_date("epoch").alias("reading_date")
    is_on = F.col("value") == BOILER_ON
    # Other readings only show that the boiler reported, so normalise them to dedupe to one per day.
    placeholders = {"epoch": floor_to("epoch", DAY), "seq": F.lit(0), "value": F.lit(0)}
    readings = warehouse.readings(BOILER_SENSOR).withColumns(
        {
            name: F.when(is_on, F.col(name)).otherwise(value)
            for name, value in placeholders.items()
        }
    )
    usage = (
        pack_readings(readings)
        .groupBy("hub", reading_date)
        .agg(
            reading_count(F.when(is_on, F.col("seconds")).otherwise(0)).alias(
                "on_seconds"
            )
        )
    )
    degree_days = (
        _load_merged_observations(warehouse)
        .groupBy("location_id", reading_date)
        .agg(
            F.count("*").alias("observations"),
            (F.avg("curt") / 100).alias("mean_outside"),
        )
        .withColumn(
            "degree_days", F.greatest(base_degrees - F.col("mean_outside"), F.lit(0.0))
        )
    )
    usage_with_location = usage.join(warehouse.read(HUBS), "hub", "left")
    return (
        skew_aware_join(
            usage_with_location, degree_days, ["location_id", "reading_date"], "left"
        )
        .drop("location_id")
        .fillna(0, "observations")
        .withColumn("seconds_per_degree_day", F.try_divide("on_seconds", "degree_days"))
    )


def _load_merged_observations(warehouse: Warehouse) -> DataFrame:
    """Return stored temperatures merged with those from landed documents, without writing them."""
    fetched = latest_fetches(
        extract_observations(parse_documents(warehouse.read(WEATHER_DOCS)))
    )
    stored = valid_observations(warehouse.read(OUTSIDE_TEMP))
    return merge_observations(stored, fetched).select("location_id", "epoch", "curt")
