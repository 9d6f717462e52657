"""Load the raw exports into typed tables and quarantine rows that cannot be decoded."""

from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.clock import IDLE_INTERVAL, utc_date, window_end
from hypocaust.functions.keys import (
    READING_KEY,
    SERIAL_FIELD,
    has_hub_prefix,
    reading_key,
)
from hypocaust.operators import validation, weather
from hypocaust.operators.joins import prefilter_by_keys
from hypocaust.operators.strands import pack_without_shuffle
from hypocaust.operators.validation import find_validation_errors
from hypocaust.session import materialise, task_count
from hypocaust.sources import decode
from hypocaust.sources.schemas import (
    OUTSIDE_TEMP,
    SCENARIO_RUNS,
    SENSOR_VALUES,
    WEATHER_DOCS,
)
from hypocaust.sources.tables import TableSpec
from hypocaust.sources.warehouse import Warehouse

READINGS = TableSpec(
    "readings",
    "rowkey STRING, hub STRING, sensor STRING, epoch BIGINT, ts TIMESTAMP, reading_date DATE, "
    "seq STRING, value INT, sender STRING, written_at TIMESTAMP",
    partition_by=("reading_date",),
    # Sorted keys, timestamps and sequence numbers compress well with Parquet v2 delta encoding.
    options=(("compression", "zstd"), ("parquet.writer.version", "v2")),
)
ARCHIVED_READINGS = replace(READINGS, name="archived_readings")
RUNS = TableSpec(
    "runs",
    "rowkey STRING, hub STRING, start_epoch BIGINT, scenariokey STRING, version_epoch BIGINT, "
    "scenario_id STRING, settemp INT, outtempdif INT, tempdif INT, score BIGINT, stage STRING",
    key=("rowkey",),
)
REJECTED_CELLS = TableSpec(
    "rejected_cells",
    "store STRING, rowkey STRING, field STRING, reason STRING, raw_text STRING",
    key=("store", "rowkey", "field"),
)

# Approximate number of readings a task holds in memory; larger inputs use more tasks.
READINGS_PER_TASK = 1_000_000

_UPLOAD_COLUMNS = ("sender", "written_at")
_READING_COLUMNS = ("hub", "sensor", "epoch", "seq", "value", *_UPLOAD_COLUMNS)


def get_quarantine_spec(raw_spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for `raw_spec`: the full rejected row plus a `reason`."""
    return TableSpec(
        f"{raw_spec.name}_quarantine", f"{raw_spec.schema}, reason STRING", raw_spec.key
    )


def quarantine_rows(
    warehouse: Warehouse,
    raw_spec: TableSpec,
    rejected_df: DataFrame,
    step: str | None = None,
) -> None:
    """Upsert rejected rows into the quarantine table for `raw_spec`, skipping duplicates."""
    quarantine = warehouse.table(get_quarantine_spec(raw_spec))
    rejected_df = rejected_df.select(quarantine.spec.columns).distinct()
    quarantine.upsert(rejected_df.subtract(quarantine.read()), step)


def load_readings(warehouse: Warehouse) -> DataFrame:
    """Append and return all valid readings in the export that have not been loaded yet.

    The typed table is partitioned by date and sorted by hub, sensor and time, so a query for one
    hub's time range can skip other data. Its watermark is the latest `written_at` up to which the
    export has been loaded; uploads with exactly that timestamp may still arrive.
    """
    uploads_df = warehouse.read(SENSOR_VALUES)
    return _append_new_readings(
        warehouse, uploads_df, mark=get_upload_time_range(uploads_df)[1]
    )


def load_increment(warehouse: Warehouse, through: date | None = None) -> None:
    """Incrementally load uploads from the watermark on, optionally up to and including `through`.

    That date may still be in progress, since the watermark only advances to the latest upload
    loaded. Late-arriving readings are written as new files in their own, earlier date partitions;
    existing files are never modified.
    """
    uploads_df = _read_uploads_since(warehouse, warehouse.log(READINGS).mark())
    if through is not None:
        uploads_df = uploads_df.filter(F.col("written_at") < _end_of_day(through))
    _, max_written_at = get_upload_time_range(uploads_df)
    if max_written_at is not None:
        _append_new_readings(warehouse, uploads_df, mark=max_written_at)


def load_uploads(warehouse: Warehouse, uploads_df: DataFrame, step: str) -> DataFrame:
    """Load uploads that may be out of order or absent from the export; return the new readings.

    The watermark advances unless that would skip readings in the export that are not yet loaded.
    """
    watermark = warehouse.log(READINGS).mark()
    min_written_at, max_written_at = get_upload_time_range(uploads_df)
    export_range_df = _read_uploads_since(warehouse, watermark).filter(
        F.col("written_at") < _micros_to_timestamp(max_written_at)
    )
    after_watermark_df = _read_uploads_since(
        warehouse, None if watermark is None else watermark + 1
    )
    # The first check is cheap and limits the subset check to the time range of the uploads.
    can_advance = after_watermark_df.filter(
        F.col("written_at") < _micros_to_timestamp(min_written_at)
    ).isEmpty() and _is_subset(
        decode.valid_readings(export_range_df),
        decode.valid_readings(uploads_df).unionByName(
            to_decoded_readings(
                filter_to_upload_range(
                    _read_stored_readings(warehouse), export_range_df
                )
            )
        ),
    )
    return _append_new_readings(
        warehouse, uploads_df, step, max_written_at if can_advance else None
    )


def get_upload_time_range(uploads_df: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum `written_at` in epoch microseconds."""
    micros = F.unix_micros("written_at")
    return tuple(uploads_df.agg(F.min(micros), F.max(micros)).first())


def filter_to_upload_range(stored_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Filter `stored_df` to the `written_at` range of `uploads_df` to find candidate duplicates.

    Duplicates share the same `written_at`. The bounds are pushed down to the Parquet scan, so
    recent uploads are compared against very few stored rows.
    """
    return stored_df.filter(
        F.col("written_at").between(
            *map(_micros_to_timestamp, get_upload_time_range(uploads_df))
        )
    )


def read_readings_between(
    warehouse: Warehouse,
    first_epoch: int,
    last_epoch: int,
    *sensors: str,
    hub: str | None = None,
) -> DataFrame:
    """Read valid readings in an inclusive time range, optionally filtered by `sensors` and `hub`.

    The result may contain duplicates. The typed table and its archive are pruned to the date
    partitions in range, and the export is only read from the watermark on.
    """
    table = warehouse.nearest_log(READINGS)
    pending_df = _read_uploads_since(warehouse, table.mark())
    pending_df = pending_df.filter(READING_KEY.during(first_epoch, last_epoch))
    date_bounds = (utc_date(F.lit(epoch)) for epoch in (first_epoch, last_epoch))
    loaded_df = table.read().union(warehouse.nearest_log(ARCHIVED_READINGS).read())
    loaded_df = loaded_df.filter(F.col("reading_date").between(*date_bounds))
    loaded_df = loaded_df.filter(F.col("epoch").between(first_epoch, last_epoch))
    if hub is not None:
        pending_df = pending_df.filter(has_hub_prefix(hub))
        loaded_df = loaded_df.filter(F.col("hub") == hub)
    return to_decoded_readings(loaded_df, *sensors).unionByName(
        decode.valid_readings(pending_df, sensors)
    )


def read_readings_for_runs(
    warehouse: Warehouse, runs: DataFrame, *sensors: str
) -> DataFrame:
    """Read valid readings of `sensors` covering at least the scoring windows of `runs`.

    The result may contain duplicates. Loaded readings come from the typed table, pruned to the
    dates of those windows, so with regular loads the hourly cost does not grow with the history.
    """
    table = warehouse.nearest_log(READINGS)
    pending_df = decode.valid_readings(
        _read_uploads_since(warehouse, table.mark()), sensors
    )
    if not table.commits():
        return pending_df
    # Pad each window to include the readings adjacent to its first and last reading.
    bounds = F.col("start_epoch") - IDLE_INTERVAL, window_end() + IDLE_INTERVAL
    return to_decoded_readings(table.read_dates(runs, *bounds), *sensors).unionByName(
        pending_df
    )


def to_decoded_readings(typed_df: DataFrame, *sensors: str) -> DataFrame:
    """Typed readings, of some sensors or all, in the form that `decode.valid_readings` gives."""
    if sensors:
        typed_df = typed_df.filter(F.col("sensor").isin(*sensors))
    return typed_df.drop("ts", "reading_date").withColumn(
        "seq", F.col("seq").cast("bigint")
    )


def to_strands(typed_df: DataFrame) -> DataFrame:
    """Losslessly pack typed readings, which are already deduplicated, into strands."""
    return pack_without_shuffle(to_decoded_readings(typed_df), *_UPLOAD_COLUMNS)


def prepare_readings_for_write(
    readings_df: DataFrame, count: int, stored_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate valid readings, drop those in `stored_df` and convert to the typed schema.

    `count` is the approximate number of input rows. Output is sorted so that each file holds a few
    hubs for one date; a high-volume hub spans many files. A single range shuffle serves the sort
    and also co-locates duplicates and stored rows.
    """
    sort_cols = ["reading_date", "hub", "sensor", "epoch", "seq"]
    flagged_df = readings_df.select(*_READING_COLUMNS, F.lit(True).alias("is_new"))
    if stored_df is not None:
        flagged_df = flagged_df.union(
            to_decoded_readings(stored_df).select(*_READING_COLUMNS, F.lit(False))
        )
    return (
        flagged_df.withColumn("reading_date", utc_date("epoch"))
        .repartitionByRange(
            task_count(flagged_df.sparkSession, count, READINGS_PER_TASK), *sort_cols
        )
        .groupBy("reading_date", *_READING_COLUMNS)
        .agg(F.every("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
        .sortWithinPartitions(sort_cols)
        .withColumns(
            {
                "rowkey": reading_key(),
                "ts": F.timestamp_seconds("epoch"),
                "seq": SERIAL_FIELD.write(F.col("seq")),
            }
        )
    )


def load_runs(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the typed runs table, quarantining rows with malformed keys."""
    raw_df = warehouse.read(SCENARIO_RUNS)
    quarantine_rows(
        warehouse,
        SCENARIO_RUNS,
        find_validation_errors(raw_df, validation.RUN_RULES).filter("field = 'rowkey'"),
    )
    table = warehouse.table(RUNS)
    table.replace(decode.with_stage(decode.valid_runs(raw_df)))
    return table.read()


def validate_stores(warehouse: Warehouse) -> DataFrame:
    """Write and return a table of all keys and cells in the raw stores that cannot be decoded."""
    rule_sets = (
        validation.READING_RULES,
        validation.RUN_RULES,
        validation.QUEUE_RULES,
        validation.CATALOG_RULES,
    )
    error_dfs = (
        find_validation_errors(warehouse.read(rules.table), rules).select(
            REJECTED_CELLS.columns
        )
        for rules in rule_sets
    )
    table = warehouse.table(REJECTED_CELLS)
    table.replace(reduce(DataFrame.unionByName, error_dfs).distinct())
    return table.read()


def ingest_weather(warehouse: Warehouse, documents_df: DataFrame) -> DataFrame:
    """Upsert the temperatures from landed weather documents into the outside temperature table.

    Invalid documents and invalid stored rows move to their quarantine tables. Returns the merged
    observations, each with its `origin`.
    """
    table = warehouse.table(OUTSIDE_TEMP)
    stored_df = table.read()
    parsed_df = weather.parse_documents(documents_df)
    # The body is only needed again for rejected documents, so null it out for the rest.
    parsed_df = materialise(
        parsed_df.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
    )
    fetched_df = weather.latest_fetches(weather.extract_observations(parsed_df))
    invalid_df = materialise(
        find_validation_errors(stored_df, validation.OBSERVATION_RULES)
    )
    quarantine_rows(warehouse, WEATHER_DOCS, parsed_df.filter(F.isnotnull("reason")))
    quarantine_rows(warehouse, OUTSIDE_TEMP, invalid_df)

    key_cols = list(OUTSIDE_TEMP.key)
    updates_df = weather.encode_observations(fetched_df)
    table.upsert(
        updates_df.join(invalid_df.select(key_cols), key_cols, "full"),
        deleted=F.isnull("curt"),
    )
    return weather.merge_observations(decode.valid_observations(stored_df), fetched_df)


def _append_new_readings(
    warehouse: Warehouse,
    uploads_df: DataFrame,
    step: str | None = None,
    mark: int | None = None,
) -> DataFrame:
    quarantine_rows(
        warehouse,
        SENSOR_VALUES,
        find_validation_errors(uploads_df, validation.READING_RULES),
        step,
    )
    table = warehouse.log(READINGS)
    return table.append(lambda: _get_new_readings(warehouse, uploads_df), step, mark)


def _get_new_readings(warehouse: Warehouse, uploads_df: DataFrame) -> DataFrame:
    """Return the valid readings in `uploads_df` not yet loaded or archived, ready for writing."""
    stored_df = None
    if warehouse.log(READINGS).commits():
        stored_df = filter_to_upload_range(_read_stored_readings(warehouse), uploads_df)
        # Out-of-order uploads span a time range with many unrelated stored rows, so prefilter.
        stored_df = prefilter_by_keys(
            stored_df, _UPLOAD_COLUMNS, uploads_df.select(*_UPLOAD_COLUMNS)
        )
    count = uploads_df.count()
    return prepare_readings_for_write(
        decode.valid_readings(_deduplicate_hot_keys(uploads_df, count)),
        count,
        stored_df,
    )


def _deduplicate_hot_keys(uploads_df: DataFrame, count: int) -> DataFrame:
    """Deduplicate the rows of hot keys, meaning keys that would fill at least a quarter of a task.

    `count` is the number of input rows. Hot keys are detected by sampling, and there are at most a
    few per task. Any other duplicates are removed in the later shuffle.
    """
    if count <= READINGS_PER_TASK:
        return uploads_df
    sample_df = (
        uploads_df.select("rowkey").sample(100 / READINGS_PER_TASK, seed=0).dropna()
    )
    hot_keys = [
        row.rowkey
        for row in sample_df.groupBy("rowkey").count().filter("count >= 25").collect()
    ]
    if not hot_keys:
        return uploads_df
    is_hot_key = F.col("rowkey").isin(hot_keys).eqNullSafe(True)
    return uploads_df.filter(~is_hot_key).union(
        uploads_df.filter(is_hot_key).distinct()
    )


def _read_stored_readings(warehouse: Warehouse) -> DataFrame:
    return warehouse.log(READINGS).read().union(warehouse.log(ARCHIVED_READINGS).read())


def _is_subset(readings_df: DataFrame, other_df: DataFrame) -> bool:
    """Check whether every valid reading in `readings_df` also appears in `other_df`.

    Duplicates share the same key and `written_at`. The timestamps are narrow and low-cardinality,
    so they are checked first; keys are only compared if no timestamp is missing.
    """
    combined_df = readings_df.withColumn("is_other", F.lit(False))
    combined_df = combined_df.unionByName(other_df.withColumn("is_other", F.lit(True)))
    timestamps_df = combined_df.groupBy("written_at").agg(
        F.expr("NOT bool_or(is_other) AS missing")
    )
    by_key = pack_without_shuffle(combined_df, "is_other").groupBy(
        "hub", "sensor", "epoch", "seq"
    )
    by_key = by_key.agg(
        F.expr("bit_or(seconds) != bit_or(if(is_other, seconds, 0)) AS missing")
    )
    return (
        timestamps_df.filter("missing").isEmpty() and by_key.filter("missing").isEmpty()
    )


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _read_uploads_since(warehouse: Warehouse, micros: int | None) -> DataFrame:
    uploads_df = warehouse.read(SENSOR_VALUES)
    return (
        uploads_df
        if micros is None
        else uploads_df.filter(F.col("written_at") >= _micros_to_timestamp(micros))
    )


def _end_of_day(day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), time(), UTC)
