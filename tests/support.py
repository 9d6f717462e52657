"""Test helpers for building raw rows and tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hypocaust.plans.equivalents import equivalent_sql
from hypocaust.sources.schemas import RAW_TABLES
from hypocaust.sources.tables import TableSpec

# All hubs, keys and values used in the tests are synthetic.
HUB = "0000abcd"
NOW = 1_709_291_100
TEMPERATURE, BOILER = "rx000A04", "rx000B02"
PRESETS = [(0, 0.0, 0.0), (1, 1000.5, -2.5)]

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def utc_datetime(epoch: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        seconds=epoch, microseconds=micros
    )


def reverse_epoch(epoch: int) -> str:
    return f"{9_999_999_999 - epoch:010d}"


def text(value) -> str | None:
    return None if value is None else str(value)


def scenario_key(
    scenario: int = 1, version: int = 1_700_000_000, hub: str = HUB
) -> str:
    return f"{hub}_{reverse_epoch(version)}_{scenario:07d}"


def reading_row(sensor, epoch, value, seq=1, hub=HUB, written=None) -> tuple:
    """Build a `sensor_values` row."""
    return (
        f"{hub}_{sensor}_{reverse_epoch(epoch)}_{seq:07d}",
        text(value),
        hub,
        written or utc_datetime(epoch),
    )


def run(
    start, settemp=205, score=None, scenario=None, conditions=(0, 0), hub=HUB
) -> tuple:
    """Build a `scenario_runs` row."""
    scenario = scenario or scenario_key(hub=hub)
    cells = map(text, (settemp, *conditions, score))
    return (
        f"{hub}_{reverse_epoch(start)}_{scenario}",
        scenario,
        *cells,
        utc_datetime(start),
    )


def catalog_row(
    key, grp="0", score=0, conditions=(0, 0), controls=(1, 2, 3, 4, 5, 6)
) -> tuple:
    """Build a `scenario_catalog` row."""
    return key, grp, *map(text, (score, *conditions, 1, *controls))


def arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_rows(path: Path, spec: TableSpec, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(spec.schema, rows), path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all raw tables as Parquet exports. Omitted tables are empty, except `preset_centres`."""
    tables = {"preset_centres": PRESETS, **tables}
    for spec in RAW_TABLES:
        write_rows(data_dir / f"{spec.name}.parquet", spec, tables.pop(spec.name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_equivalent_sql(data_dir: str, name: str) -> pa.Table:
    """Run a plan's equivalent SQL, or a shared subquery, in DuckDB on the exports in `data_dir`."""
    with duckdb.connect() as connection:
        for spec in RAW_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(equivalent_sql(name)).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(record.values()) for record in collect_records(result))


def sort_rows(rows) -> list[tuple]:
    def exact_values_first(row):
        values = sorted(
            row, key=lambda value: value is None or isinstance(value, float)
        )
        return [
            (type(value).__name__, 0 if value is None else value) for value in values
        ]

    return sorted(rows, key=exact_values_first)


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def explain_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
