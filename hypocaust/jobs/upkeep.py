"""Table maintenance jobs: merge the change log, archive unused data, import and export cells."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.clock import DAY, utc_date
from hypocaust.jobs.loading import (
    ARCHIVED_READINGS,
    READINGS,
    to_decoded_readings,
    to_strands,
    prepare_readings_for_write,
    load_increment,
    quarantine_rows,
)
from hypocaust.operators.catalog import (
    to_store_format,
    plan_retention,
    with_newest_version_flag,
)
from hypocaust.operators.changes import is_applicable, get_last_writes, apply_writes
from hypocaust.operators.coverage import by_retention
from hypocaust.operators.joins import WINDOW_COLUMNS
from hypocaust.operators.strands import reading_count, unpack_readings
from hypocaust.operators.validation import CATALOG_RULES, QUEUE_RULES
from hypocaust.session import materialise_as_parquet, materialise
from hypocaust.sources.cells import (
    CELL_FORMATS,
    CELL_SCHEMA,
    rows_to_cells,
    cell_error_reason,
    cells_to_rows,
)
from hypocaust.sources.schemas import (
    CATALOG_CELLS,
    CELL_CHANGES,
    LOGGED_CELLS,
    SCENARIO_CATALOG,
)
from hypocaust.sources.tables import TableSpec
from hypocaust.sources.warehouse import Warehouse

CATALOG_ARCHIVE = TableSpec(
    "catalog_archive", SCENARIO_CATALOG.schema, SCENARIO_CATALOG.key
)

# Readings within this retention period are kept even if no run needs them.
RETENTION_SECONDS = 2 * DAY

# Tables that support importing a cell dump, mapped to their row key formats.
IMPORTABLE_TABLES = {rules.table: rules.key for rules in (CATALOG_RULES, QUEUE_RULES)}


def merge_changes(
    warehouse: Warehouse, spec: TableSpec, changes_df: DataFrame
) -> DataFrame:
    """Apply the puts and deletes in `changes_df` to the runs or queue table; return affected rows.

    Changes to that table with an unknown op or qualifier are quarantined. A run created by a put
    uses the timestamp of its latest put as `written_at`.
    """
    cells = LOGGED_CELLS[spec]
    changes_df = changes_df.filter(F.col("store") == spec.name)
    reason = F.when(F.col("op") == "put", "unknown_qualifier").otherwise("unknown_op")
    invalid_df = changes_df.filter(~is_applicable(cells)).withColumn("reason", reason)
    quarantine_rows(warehouse, CELL_CHANGES, invalid_df)

    affected_df = apply_writes(
        warehouse.read(spec), get_last_writes(changes_df, spec.name, cells), cells
    )
    if "written_at" in spec.columns:
        affected_df = affected_df.withColumn(
            "written_at", F.coalesce("written_at", "last_changed_at")
        )
    affected_df = materialise(affected_df)
    warehouse.table(spec).upsert(affected_df, deleted=F.col("deleted"))
    return affected_df


def compact_catalog(warehouse: Warehouse) -> DataFrame:
    """Archive catalogue rows that are no longer needed; return the action for each row.

    The archive is upserted first, so a failure between the writes cannot lose or duplicate rows.
    """
    catalog_table = warehouse.table(SCENARIO_CATALOG)
    actions_df = materialise(plan_retention(warehouse.catalog(), warehouse.runs()))
    to_archive_df = actions_df.filter("action = 'archive'")
    warehouse.table(CATALOG_ARCHIVE).upsert(
        catalog_table.read().join(to_archive_df, "rowkey", "left_semi")
    )
    catalog_table.replace(
        lambda: catalog_table.read().join(to_archive_df, "rowkey", "left_anti")
    )
    return actions_df


def archive_readings(
    warehouse: Warehouse, now: int, keep_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Move old readings that no open or queued run needs from the typed table to the archive.

    New uploads are loaded first. The archive is written before the table and skips readings it
    already contains, so a failure between the writes cannot lose or duplicate data. Returns the
    counts of `recent`, `needed` and `archived` readings per hub and date.
    """
    load_increment(warehouse)
    readings_table, archive_table = map(warehouse.log, (READINGS, ARCHIVED_READINGS))
    commits = readings_table.commits()
    typed_df = readings_table.read()
    categories = ("recent", "needed", "archived")
    windows_df = (
        warehouse.open_runs()
        .select(WINDOW_COLUMNS)
        .union(warehouse.queue().select(WINDOW_COLUMNS))
    )
    # Recent readings are always retained, so only old readings are joined with the run windows.
    is_old = F.col("epoch") < now - keep_seconds
    recent_df = typed_df.filter(~is_old)
    old_df = to_strands(typed_df.filter(is_old))
    classified_df = materialise_as_parquet(
        by_retention(old_df, windows_df, now - keep_seconds), compression="zstd"
    )

    def select_readings(mask_col: str) -> DataFrame:
        return unpack_readings(
            classified_df.withColumn("seconds", F.col(mask_col)).filter("seconds != 0")
        )

    def prepare_archive_rows() -> DataFrame:
        existing_df = archive_table.read_dates(select_readings("archived"), "epoch")
        return prepare_readings_for_write(
            select_readings("archived"), num_archived + existing_df.count(), existing_df
        )

    if num_archived := select_readings("archived").count():
        archive_table.append(prepare_archive_rows)
        retained_df = select_readings("needed").unionByName(
            to_decoded_readings(recent_df), allowMissingColumns=True
        )
        readings_table.replace(
            prepare_readings_for_write(retained_df, typed_df.count() - num_archived),
            after=commits,
        )
    recent_strands_df = to_strands(recent_df).withColumnRenamed("seconds", "recent")
    strands_df = classified_df.unionByName(
        recent_strands_df, allowMissingColumns=True
    ).fillna(0, categories)
    by_hub_and_date = strands_df.groupBy("hub", utc_date("epoch").alias("reading_date"))
    return by_hub_and_date.agg(
        *(reading_count(name).alias(name) for name in categories)
    )


def export_catalog(
    warehouse: Warehouse, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Export each hub's latest version as cells to a new `output_dir`; return them as read back.

    Files and rows are sorted by row key and qualifier, as required for a bulk load.
    """
    if file_format not in CELL_FORMATS:
        raise ValueError(
            f"cells can be written as {', '.join(CELL_FORMATS)}, not {file_format}"
        )
    catalog_df = warehouse.catalog()
    cells = rows_to_cells(
        to_store_format(
            with_newest_version_flag(catalog_df, catalog_df).filter("in_newest")
        )
    )
    cells.orderBy("rowkey", "qualifier").write.format(file_format).save(output_dir)
    return warehouse.spark.read.schema(CELL_SCHEMA).format(file_format).load(output_dir)


def import_cells(warehouse: Warehouse, spec: TableSpec, cells: DataFrame) -> DataFrame:
    """Rebuild rows from a key-value store dump, upsert them into a table and return them.

    The dump has one record per cell write, and the latest `cell_time` wins. A dump without
    timestamps should contain each cell only once. Rows are replaced in full, or deleted if all
    their cells were deleted. Records that are not valid cells for `spec` are quarantined.
    """
    if "cell_time" not in cells.columns:
        cells = cells.withColumn("cell_time", F.lit(None).cast("timestamp"))
    cells = cells.withColumn("reason", cell_error_reason(spec, IMPORTABLE_TABLES[spec]))
    quarantine_rows(warehouse, get_dump_spec(spec), cells.filter(F.isnotnull("reason")))
    rows_df = materialise(cells_to_rows(cells.filter(F.isnull("reason")), spec))
    warehouse.table(spec).upsert(rows_df, deleted=F.col("deleted"))
    return rows_df.filter("NOT deleted").drop("deleted")


def get_dump_spec(spec: TableSpec) -> TableSpec:
    """Return the spec for a table's cell dump, which also names the dump's quarantine table."""
    return replace(CATALOG_CELLS, name=f"{spec.name}_dump")
