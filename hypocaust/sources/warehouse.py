"""Access to the tables in a fleet's warehouse directory."""

from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hypocaust.session import create_scratch_dir, use_small_splits
from hypocaust.sources import decode, files
from hypocaust.sources.schemas import (
    RUN_QUEUE,
    SCENARIO_CATALOG,
    SCENARIO_RUNS,
    SENSOR_VALUES,
)
from hypocaust.sources.tables import AppendTable, KeyedTable, TableSpec


class Warehouse:
    """The tables in `folder`: exports at `<table>.parquet` and job output under `<table>/`.

    Exports are read-only. `exports` overrides their paths by table name. A warehouse with a
    `parent` inherits the parent's keyed tables but writes only to its own directory.
    Unless the session configures an input split size, one suited to the readings is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exports: Mapping[str, str] | None = None,
        parent: Self | None = None,
    ):
        use_small_splits(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._exports = dict(exports or {})
        self._parent = parent

    def trial(self) -> Self:
        """Create a temporary child warehouse for running a job without modifying this one."""
        return type(self)(
            self.spark, create_scratch_dir(self.spark, "trial"), parent=self
        )

    def export_of(self, spec: TableSpec) -> str | None:
        """Return the table's export path, or None if it has no export or has been written to."""
        if self.table(spec).commits():
            return None
        return self._own_export(spec) or (self._parent and self._parent.export_of(spec))

    def _own_export(self, spec: TableSpec) -> str | None:
        path = f"{self.folder}/{spec.name}.parquet"
        return self._exports.get(spec.name) or (
            path if files.exists(self.spark, path) else None
        )

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the keyed table for `spec`, which supports upserts and deletes."""
        export_path = self._own_export(spec)

        def read_export() -> DataFrame:
            return self.spark.read.schema(spec.schema).parquet(export_path)

        if export_path:
            read_base = read_export
        else:
            read_base = self._parent.table(spec).read if self._parent else None
        return KeyedTable(self.spark, spec, f"{self.folder}/{spec.name}", read_base)

    def log(self, spec: TableSpec) -> AppendTable:
        """Return the append table for `spec`."""
        return AppendTable(self.spark, spec, f"{self.folder}/{spec.name}")

    def nearest_log(self, spec: TableSpec) -> AppendTable:
        """Return this warehouse's log, or the parent's if it has no commits. For reading only."""
        own_log = self.log(spec)
        return (
            own_log
            if self._parent is None or own_log.commits()
            else self._parent.nearest_log(spec)
        )

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table exists as an export or job output, here or in the parent."""
        paths = (f"{self.folder}/{spec.name}{suffix}" for suffix in (".parquet", ""))
        exists_here = spec.name in self._exports or any(
            files.exists(self.spark, path) for path in paths
        )
        return exists_here or (self._parent is not None and self._parent.holds(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input table. Raise if it is missing, so a wrong path cannot pass as empty data."""
        if not self.holds(spec):
            raise FileNotFoundError(f"no table {spec.name} in {self.folder}")
        return self.table(spec).read()

    def readings(self, *sensors: str) -> DataFrame:
        """Return valid readings for the given sensors (default: all), including duplicates."""
        return decode.valid_readings(self.read(SENSOR_VALUES), sensors)

    def runs(self) -> DataFrame:
        """Return valid runs, scored or not."""
        return decode.valid_runs(self.read(SCENARIO_RUNS))

    def open_runs(self) -> DataFrame:
        """Return valid runs that have not been scored yet."""
        return decode.open_runs(self.runs())

    def scored_runs(self) -> DataFrame:
        """Return valid runs that are usable for training."""
        return decode.scored_runs(self.runs())

    def queue(self) -> DataFrame:
        """Return valid queue entries."""
        return decode.valid_queue_entries(self.read(RUN_QUEUE))

    def catalog(self) -> DataFrame:
        """Return valid catalogue rows of all versions."""
        return decode.valid_catalog(self.read(SCENARIO_CATALOG))
