"""Table-backed state management for streaming jobs.

Hubs can upload days late, and their clocks can run ahead or be set to 1970, so an event-time
watermark would drop rows. Files can arrive out of order, so a watermark on `written_at` would too.
Any state that a late row could still change is therefore stored in tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hypocaust.functions.clock import utc_date
from hypocaust.jobs.loading import filter_to_upload_range
from hypocaust.operators.strands import (
    PACKED_READINGS_SCHEMA,
    subtract_readings,
    pack_readings,
)
from hypocaust.sources.tables import AppendTable, KeyedTable, TableSpec

_DATE_COLUMN = "epoch_date"


def upsert_aggregates(
    table: KeyedTable,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    step: str,
) -> None:
    """Upsert `df` into `table`, using `combine` to reduce existing and new rows to one per key."""
    df = df.select(table.spec.columns)
    existing = table.read().join(df, list(table.spec.key), "left_semi")
    table.upsert(combine(existing.unionByName(df)), step)


def dated_table_spec(name: str, schema: str) -> TableSpec:
    """Build a table spec for `append_dated` that `AppendTable.read_dates` can prune by date.

    The table is sorted, not partitioned, as late rows would create many tiny partitions per batch.
    """
    return TableSpec(name, f"{schema}, {_DATE_COLUMN} DATE", sort_by=(_DATE_COLUMN,))


def append_dated(
    table: AppendTable,
    df: DataFrame,
    epoch_col: str,
    step: str,
    mark: int | None = None,
) -> DataFrame:
    """Append `df` with a UTC date derived from `epoch_col`, and return the rows as read back."""
    return table.append(df.withColumn(_DATE_COLUMN, utc_date(epoch_col)), step, mark)


def packed_table_spec(name: str) -> TableSpec:
    """Build a dated table spec for the packed readings written by `append_new_readings`."""
    return dated_table_spec(name, f"{PACKED_READINGS_SCHEMA}, written_at TIMESTAMP")


def append_new_readings(
    table: AppendTable, uploads: DataFrame, readings: DataFrame, step: str
) -> DataFrame:
    """Append the `readings` from `uploads` not already in `table`, and return them packed."""
    packed = pack_readings(readings, "written_at")
    if table.commits():
        packed = subtract_readings(
            packed, filter_to_upload_range(table.read(), uploads)
        )
    return append_dated(table, packed, "epoch", step)
