"""Sensor time series queries: range scans, boiler activity, temperatures, outages and delays."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypocaust.functions.cells import (
    BOILER_SENSOR,
    TEMPERATURE_SENSOR,
    target_temperature,
)
from hypocaust.functions.clock import (
    DAY,
    HOUR,
    IDLE_INTERVAL,
    WINDOW_SECONDS,
    floor_to,
    utc_date,
)
from hypocaust.functions.keys import (
    RUN_KEY,
    rowkey_sort_key,
    has_hub_prefix,
    reading_key,
)
from hypocaust.jobs.loading import READINGS_PER_TASK, read_readings_between
from hypocaust.operators import boiler
from hypocaust.operators.joins import (
    WINDOW_COLUMNS,
    skew_aware_join,
    in_window,
    has_max_seq,
    join_first_hour,
)
from hypocaust.operators.ranking import first_per_group, with_row_number
from hypocaust.operators.scoring import SCORED_SENSORS
from hypocaust.operators.spikes import SPIKE_THRESHOLD, find_spikes
from hypocaust.operators.strands import (
    pack_readings,
    unpack_readings,
    deduplicate_readings,
)
from hypocaust.operators.timeline import (
    explode_time_blocks,
    join_as_of,
    with_neighbours,
    with_running_aggregate,
)
from hypocaust.plans.defaults import (
    INSPECTED_FROM_EPOCH,
    INSPECTED_HUB,
    SCAN_END_EPOCH,
    SNAPSHOT_EPOCH,
)
from hypocaust.session import materialise, task_count
from hypocaust.sources.decode import valid_runs
from hypocaust.sources.schemas import SCENARIO_RUNS, SENSOR_VALUES
from hypocaust.sources.warehouse import Warehouse


def sensor_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    end: int = SCAN_END_EPOCH,
    seconds: int = DAY,
    hub: str | None = None,
) -> DataFrame:
    """Scan each temperature and boiler series over the `seconds` before `end`, in row key order."""
    readings = _scan_key_range(
        Warehouse(spark, data_dir), end - seconds, end, hub, *SCORED_SENSORS
    )
    series_keys = ["hub", "sensor"]
    numbered = with_row_number(
        readings, series_keys, [rowkey_sort_key()], "scan_position"
    )
    rowkey = reading_key().alias("rowkey")
    return numbered.select(rowkey, *series_keys, "epoch", "value", "scan_position")


def hub_range_read(
    spark: SparkSession,
    data_dir: str,
    *,
    hub: str = INSPECTED_HUB,
    begin: int = INSPECTED_FROM_EPOCH,
    end: int = SCAN_END_EPOCH,
) -> DataFrame:
    """Return one hub's readings in a time range, each joined to its active run, if any.

    The active run is the most recently started run whose window contains the reading.
    """
    warehouse = Warehouse(spark, data_dir)
    overlaps_range = has_hub_prefix(hub) & RUN_KEY.during(begin - WINDOW_SECONDS, end)
    runs = valid_runs(warehouse.read(SCENARIO_RUNS).filter(overlaps_range))
    runs = runs.select(*WINDOW_COLUMNS, "rowkey", target_temperature().alias("target"))
    # When matching run windows, a reading with the maximum `seq` belongs to the previous second.
    effective_epoch = F.col("epoch") - has_max_seq().cast("int")
    readings = materialise(
        _scan_key_range(warehouse, begin, end, hub).withColumn("tick", effective_epoch)
    )
    run_starts = first_per_group(runs, WINDOW_COLUMNS, ["rowkey"])
    active_run = F.when(
        F.col("tick") - F.col("latest.start_epoch") < WINDOW_SECONDS, F.col("latest")
    )
    return join_as_of(readings, run_starts, ["hub"], "tick", "start_epoch").select(
        reading_key().alias("rowkey"),
        "sensor",
        "epoch",
        "value",
        active_run["rowkey"].alias("run_key"),
        active_run["target"].alias("target"),
    )


def _scan_key_range(
    warehouse: Warehouse, begin: int, end: int, hub: str | None, *sensors: str
) -> DataFrame:
    """Return the deduplicated readings that a store range scan from `begin` to `end` would yield."""
    readings = read_readings_between(warehouse, begin, end, *sensors, hub=hub)
    return deduplicate_readings(
        readings.filter(in_window(F.col("epoch") - begin, has_max_seq(), end - begin))
    )


def latest_readings(
    spark: SparkSession, data_dir: str, *, now: int = SNAPSHOT_EPOCH
) -> DataFrame:
    """Return each sensor's latest value, its age and the sensor's total reading count."""
    latest_aggs = (
        F.min_by(name, rowkey_sort_key()).alias(name)
        for name in ("epoch", "seq", "value")
    )
    return (
        deduplicate_readings(Warehouse(spark, data_dir).readings())
        .groupBy("hub", "sensor")
        .agg(*latest_aggs, F.count("*").alias("readings"))
        .select(
            "hub",
            "sensor",
            reading_key().alias("rowkey"),
            "epoch",
            "value",
            (now - F.col("epoch")).alias("age_seconds"),
            "readings",
        )
    )


def boiler_switch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every second in which a boiler switched on, and whether it was previously in overflow."""
    warehouse = Warehouse(spark, data_dir)
    num_tasks = task_count(
        spark, warehouse.read(SENSOR_VALUES).count(), READINGS_PER_TASK
    )
    packed_readings = pack_readings(warehouse.readings(BOILER_SENSOR), tasks=num_tasks)
    return (
        boiler.compute_activity(packed_readings, tasks=num_tasks)
        .filter("switches > 0")
        .drop("on_seconds")
    )


def boiler_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each boiler's readings into contiguous burn and overflow intervals."""
    boundaries = boiler.find_interval_boundaries(
        Warehouse(spark, data_dir).readings(BOILER_SENSOR)
    )
    is_interval_start = ~F.col("state").eqNullSafe(F.col("state_before"))
    state_continues = F.col("state") == F.col("state_after")

    def get_end_value(name: str) -> Column:
        return F.when(state_continues, F.col(f"after.{name}")).otherwise(F.col(name))

    return with_neighbours(
        boundaries, ["hub"], "epoch", ["state_after"], keep=is_interval_start
    ).select(
        "hub",
        F.col("epoch").alias("first_epoch"),
        get_end_value("epoch").alias("last_epoch"),
        "state",
        (get_end_value("epoch") - F.col("epoch") + 1).alias("length_seconds"),
        "state_before",
        get_end_value("state_after").alias("state_after"),
    )


def boiler_short_cycling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sliding one-hour window with the most boiler starts for each hub and day."""
    epoch = F.col("epoch")
    starts = boiler.starts(Warehouse(spark, data_dir).readings(BOILER_SENSOR))
    next_hour_window = (
        Window.partitionBy("hub", "day").orderBy("epoch").rangeBetween(0, HOUR - 1)
    )
    return (
        with_neighbours(starts, ["hub"], "epoch")
        # Replicate first-hour starts to the previous day so that windows can span midnight.
        .withColumn("day", explode_time_blocks(epoch - HOUR, epoch, DAY))
        .withColumn("in_hour", F.count("*").over(next_hour_window))
        .filter(epoch < F.col("day") + DAY)
        .groupBy("hub", utc_date("day").alias("start_date"))
        .agg(
            F.count("*").alias("starts"),
            F.max("in_hour").alias("peak_starts"),
            F.min_by(epoch, F.struct(-F.col("in_hour"), epoch)).alias("peak_epoch"),
            F.min(F.col("after.epoch") - epoch).alias("min_interval"),
        )
    )


def temperature_hourly(
    spark: SparkSession, data_dir: str, *, max_hold: int = IDLE_INTERVAL
) -> DataFrame:
    """Aggregate irregularly sampled inside temperatures into time-weighted hourly values.

    Each second's mean is forward-filled until the next reading, for at most `max_hold` seconds.
    """
    epoch = F.col("epoch")
    hour = F.col("hour_epoch")
    hold_seconds = F.col("held")
    next_epoch = F.lead(epoch).over(Window.partitionBy("hub", hour).orderBy(epoch))
    valid_until = F.least(next_epoch, epoch + max_hold, hour + HOUR)
    return (
        deduplicate_readings(Warehouse(spark, data_dir).readings(TEMPERATURE_SENSOR))
        .groupBy("hub", epoch)
        .agg(F.avg("value").alias("level"))
        # Replicate each value to every hour it can overlap so that hours aggregate independently.
        .withColumn(
            "hour_epoch", explode_time_blocks(epoch, epoch + max_hold - 1, HOUR)
        )
        .withColumn("held", valid_until - F.greatest(epoch, hour))
        .filter(hold_seconds > 0)
        .groupBy("hub", hour)
        .agg(
            F.sum(hold_seconds).alias("covered_seconds"),
            (F.sum(F.col("level") * hold_seconds) / F.sum(hold_seconds)).alias(
                "mean_temp"
            ),
            F.min("level").alias("min_temp"),
            F.max("level").alias("max_temp"),
        )
    )


def temperature_spikes(
    spark: SparkSession, data_dir: str, *, jump: int = SPIKE_THRESHOLD
) -> DataFrame:
    """Find temperatures more than `jump` from both neighbours and count the open runs affected."""
    warehouse = Warehouse(spark, data_dir)
    spikes = find_spikes(warehouse.readings(TEMPERATURE_SENSOR), jump)
    join_keys = ["hub", "epoch", "edge"]
    run_windows = warehouse.open_runs().groupBy(WINDOW_COLUMNS).count()
    affected_run_counts = (
        join_first_hour(run_windows, spikes.select(join_keys).distinct())
        .filter(in_window(F.col("offset"), F.col("edge")))
        .groupBy(join_keys)
        .agg(F.sum("count").alias("runs"))
    )
    return skew_aware_join(spikes, affected_run_counts, join_keys, "left").select(
        reading_key().alias("rowkey"),
        "value",
        F.col("before.value").alias("value_before"),
        F.col("after.value").alias("value_after"),
        F.zeroifnull("runs").alias("runs_hit"),
    )


def sensor_gaps(
    spark: SparkSession, data_dir: str, *, longer_than: int = 2 * IDLE_INTERVAL
) -> DataFrame:
    """List temperature and boiler sensor outages and count the open runs started during each."""
    warehouse = Warehouse(spark, data_dir)
    series_keys = ["hub", "sensor"]
    # An outage cannot fit inside one time bucket, so only each bucket's first and last reading matter.
    buckets = (
        warehouse.readings(TEMPERATURE_SENSOR, BOILER_SENSOR)
        .groupBy(*series_keys, floor_to("epoch", longer_than).alias("stretch"))
        .agg(F.min("epoch").alias("first_after"), F.max("epoch").alias("last_before"))
    )
    gap_seconds = F.col("after.first_after") - F.col("last_before")
    gaps = with_neighbours(
        buckets, series_keys, "stretch", ["first_after"], keep=gap_seconds > longer_than
    )
    gaps = materialise(
        gaps.select(
            *series_keys,
            "last_before",
            "after.first_after",
            gap_seconds.alias("gap_seconds"),
        )
    )

    # Runs started in a gap = cumulative run count at its last second minus the count before the gap.
    boundaries = gaps.selectExpr(
        "*", "stack(2, first_after - 1, 1, last_before, -1) AS (epoch, sign)"
    )
    run_starts = (
        warehouse.open_runs()
        .groupBy("hub", F.col("start_epoch").alias("epoch"))
        .count()
    )
    timeline = boundaries.unionByName(run_starts, allowMissingColumns=True)
    return (
        with_running_aggregate(
            timeline, ["hub"], "epoch", "so_far", F.sum, F.zeroifnull("count")
        )
        .filter(F.isnotnull("sign"))
        .groupBy(*gaps.columns)
        .agg(F.sum(F.col("sign") * F.col("so_far")).alias("runs_started"))
    )


def upload_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upload delay quantiles per hub to determine how long scoring should wait.

    The quantiles come from a mergeable sketch with a rank error of at most 0.1%.
    """
    packed_readings = pack_readings(Warehouse(spark, data_dir).readings(), "written_at")
    # Range-partition to avoid shuffling a sketch per hub from every task; only large hubs are split.
    readings = unpack_readings(
        packed_readings.repartitionByRange("hub", "epoch").sortWithinPartitions("hub")
    )
    delay = F.unix_seconds("written_at") - F.col("epoch")
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = F.percentile_approx(delay, list(percentiles.values()), 1_000)
    return readings.groupBy("hub").agg(
        F.count("*").alias("readings"),
        F.count_if(delay > HOUR).alias("over_an_hour"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
    )
