"""Conversions to and from the key-value store's import/export format of one record per cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.keys import KeyLayout
from hypocaust.sources.tables import TableSpec

CELL_SCHEMA = "rowkey STRING, family STRING, qualifier STRING, cell STRING"

# File formats that round-trip any string, including the empty string.
CELL_FORMATS = ("parquet", "orc", "json")

# The store's only column family, and the qualifiers that differ from their column names.
COLUMN_FAMILY = "fd"
QUALIFIERS = {"grp": "group"}


def rows_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot `df`, which has a `rowkey` and string columns, into one record per non-null cell."""
    cell_cols = [
        F.col(name).alias(QUALIFIERS.get(name, name))
        for name in df.drop("rowkey").columns
    ]
    return (
        df.unpivot("rowkey", cell_cols, "qualifier", "cell")
        .filter(F.isnotnull("cell"))
        .select("rowkey", F.lit(COLUMN_FAMILY).alias("family"), "qualifier", "cell")
    )


def put_cell(spec: TableSpec, col_name: str, value: Column) -> Column:
    """Build a put mutation that sets one cell of a row in the given table."""
    return _mutation_struct(
        spec, "put", COLUMN_FAMILY, QUALIFIERS.get(col_name, col_name), value
    )


def delete(spec: TableSpec) -> Column:
    """Build a delete mutation that removes a row from the given table."""
    return _mutation_struct(spec, "delete", None, None, None)


def _mutation_struct(spec: TableSpec, *values: Column | str | None) -> Column:
    fields = zip(
        ("store", "op", "family", "qualifier", "cell"),
        (spec.name, *values),
        strict=True,
    )
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in fields)
    )


def cell_error_reason(spec: TableSpec, key_layout: KeyLayout) -> Column:
    """Return the first validation error of a dumped cell, or null if it is valid for `spec`."""
    checks = {
        "bad_key": key_layout.matches(),
        "unknown_family": F.col("family") == COLUMN_FAMILY,
        "unknown_qualifier": F.col("qualifier").isin(
            *_column_qualifiers(spec).values()
        ),
    }
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), reason) for reason, check in checks.items())
    )


def cells_to_rows(cells: DataFrame, spec: TableSpec) -> DataFrame:
    """Pivot `cells` into rows of the given table, using the latest version of each cell.

    `updated_at` is the timestamp of the newest non-null cell; `deleted` is true if all are null.
    """
    qualifiers = _column_qualifiers(spec)
    cell_version = F.struct("cell_time", "cell")
    latest_versions = (
        F.max(F.when(F.col("qualifier") == qualifier, cell_version)).alias(name)
        for name, qualifier in qualifiers.items()
    )
    cell_values = {name: F.col(f"{name}.cell") for name in qualifiers}
    cell_times = (
        F.when(value.isNotNull(), F.col(f"{name}.cell_time"))
        for name, value in cell_values.items()
    )
    return (
        cells.groupBy("rowkey")
        .agg(*latest_versions)
        .select(
            "rowkey",
            *(value.alias(name) for name, value in cell_values.items()),
            F.greatest(*cell_times).alias("updated_at"),
            F.coalesce(*cell_values.values()).isNull().alias("deleted"),
        )
    )


def _column_qualifiers(spec: TableSpec) -> dict[str, str]:
    return {
        name: QUALIFIERS.get(name, name) for name in spec.columns if name != "rowkey"
    }
