"""Parquet tables with atomic, idempotent commits, so that jobs can restart safely.

Each write is staged in a hidden directory and then renamed to `commit=<number>`. Readers never see
a partial write, and if two jobs race for a commit number only one succeeds. An optional step name
acts as an idempotency key: each step commits at most once, so a restarted job skips finished steps.
Files are never overwritten or deleted. The file system must support atomic directory renames.
"""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hypocaust.functions.clock import utc_date
from hypocaust.sources import files

# Compact a keyed table into a new snapshot after this many change commits, to keep reads cheap.
CHANGES_PER_SNAPSHOT = 48

_LOG = logging.getLogger(__name__)

_STEP_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_LABEL_PATTERN = re.compile(
    rf"(commit=(\d+))/_label\.(\w+)\.({_STEP_PATTERN.pattern})\.(-?\d+|none)"
)

# Data to write. A callable is not invoked if its step is already committed. Also use one when the
# data derives from the table itself: a concurrent commit then fails the write instead of being lost.
DataFrameSource = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, primary key and physical layout.

    `partition_by` lists the partition columns. `sort_by` sorts each file to enable Parquet data
    skipping. `options` are passed to the Parquet writer.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    options: tuple[tuple[str, str], ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names


class Commit(NamedTuple):
    """Metadata of a committed write. `mark` is the job's high-water mark, if it tracks one."""

    number: int
    kind: str
    step: str
    path: str
    mark: int | None


def _parse_optional_int(text: str) -> int | None:
    return None if text == "none" else int(text)


class Table:
    """A directory of commits. `AppendTable` and `KeyedTable` define how they are merged on read."""

    def __init__(self, spark: SparkSession, spec: TableSpec, folder: str):
        self.spark = spark
        self.spec = spec
        self.folder = folder

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        matches = map(
            _LABEL_PATTERN.fullmatch,
            files.glob_paths(self.spark, self.folder, "commit=*/_label.*"),
        )
        return [
            Commit(
                int(number),
                kind,
                step,
                f"{self.folder}/{dir_name}",
                _parse_optional_int(mark),
            )
            for dir_name, number, kind, step, mark in (
                match.groups() for match in matches
            )
        ]

    def has(self, step: str) -> bool:
        """Return whether `step` has been committed."""
        return any(commit.step == step for commit in self.commits())

    def written_by(self, step: str) -> DataFrame:
        """Return the rows written by `step`, ignoring later updates and deletes."""
        commits = [commit for commit in self.commits() if commit.step == step]
        return (
            self._scan(commits).filter("_deleted IS NOT TRUE").select(self.spec.columns)
        )

    def replace(
        self,
        data: DataFrameSource,
        step: str | None = None,
        after: Sequence[Commit] | None = None,
    ) -> None:
        """Replace the table's contents with `data`; fail if `after` is a stale commit history."""
        self._commit("snapshot", data, step, after=after)

    def _live_commits(self) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot, if any, and the commits made after it."""
        commits = self.commits()
        snapshot = [commit for commit in commits if commit.kind == "snapshot"][-1:]
        snapshot_number = snapshot[0].number if snapshot else 0
        return snapshot, [
            commit for commit in commits if commit.number > snapshot_number
        ]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.spec.schema}, _deleted BOOLEAN, commit STRING"
        )
        if not commits:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.folder).parquet(
            *(c.path for c in commits)
        )

    def _commit(
        self,
        kind: str,
        data: DataFrameSource,
        step: str | None,
        *extra_cols: Column,
        mark: int | None = None,
        after: Sequence[Commit] | None = None,
    ) -> str:
        step = step or uuid.uuid4().hex
        if not _STEP_PATTERN.fullmatch(step):
            raise ValueError(
                f"a step name has only letters, digits, '_' and '-': {step!r}"
            )
        commits = self.commits() if after is None else after
        if any(commit.step == step for commit in commits):
            return step
        staging_dir = f"{self.folder}/_staged-{uuid.uuid4().hex}.{step}"
        data = data if isinstance(data, DataFrame) else data()
        if self.spec.sort_by:
            data = data.sortWithinPartitions(*self.spec.sort_by)
        writer = data.select(*self.spec.columns, *extra_cols).write.options(
            **dict(self.spec.options)
        )
        writer.partitionBy(*self.spec.partition_by).parquet(staging_dir)
        label = f"_label.{kind}.{step}.{'none' if mark is None else mark}"
        files.create_dir(self.spark, f"{staging_dir}/{label}")
        commit_number = commits[-1].number + 1 if commits else 1
        try:
            files.publish(
                self.spark, staging_dir, f"{self.folder}/commit={commit_number:09d}"
            )
        except FileExistsError as exc:
            message = f"another job wrote to {self.folder} meanwhile; run {step} again"
            raise RuntimeError(message) from exc
        _LOG.info("committed step %s to %s", step, self.folder)
        return step


class AppendTable(Table):
    """A table that supports appends and full replacement."""

    def read(self) -> DataFrame:
        """Return all rows. Filters on partition columns benefit from partition pruning."""
        snapshot, appends = self._live_commits()
        return self._scan(snapshot + appends).select(self.spec.columns)

    def read_dates(self, df: DataFrame, *epoch_cols: Column | str) -> DataFrame:
        """Read a date-partitioned or date-sorted table for the UTC dates in `df`'s `epoch_cols`."""
        (date_col,) = self.spec.partition_by or self.spec.sort_by
        # Safe to collect: the result is bounded by the number of distinct dates, not the row count.
        dates = (
            df.select(F.explode(F.array(*map(utc_date, epoch_cols))))
            .distinct()
            .collect()
        )
        date_literals = ", ".join(f"DATE '{date}'" for (date,) in dates)
        return self.read().filter(
            f"{date_col} IN ({date_literals})" if dates else "false"
        )

    def append(
        self, data: DataFrameSource, step: str | None = None, mark: int | None = None
    ) -> DataFrame:
        """Append `data` unless `step` is already committed, then read back that step's rows."""
        return self.written_by(self._commit("append", data, step, mark=mark))

    def mark(self) -> int | None:
        """Return the high-water mark, if any. It is committed atomically with the data."""
        marks = (commit.mark for commit in self.commits())
        return max((mark for mark in marks if mark is not None), default=None)


class KeyedTable(Table):
    """A merge-on-read table that supports upserts and deletes by key.

    Write cost is proportional to the number of changed rows. Reads apply the changes to the latest
    snapshot, or to `base` if there is no snapshot yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folder: str,
        base: Callable[[], DataFrame] | None = None,
    ):
        super().__init__(spark, spec, folder)
        self._base = base

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        snapshot, changes = self._live_commits()
        if snapshot or self._base is None:
            base_df = self._scan(snapshot).select(self.spec.columns)
        else:
            base_df = self._base()
        if not changes:
            return base_df
        key_cols = list(self.spec.key)
        changes_df = self._scan(changes)
        unchanged_df = base_df.join(changes_df.select(key_cols), key_cols, "left_anti")
        if len(changes) > 1:
            dedup_window = Window.partitionBy(key_cols).orderBy(F.desc("commit"))
            changes_df = changes_df.withColumn(
                "_age", F.row_number().over(dedup_window)
            )
            changes_df = changes_df.filter("_age = 1")
        return (
            changes_df.filter("NOT _deleted")
            .select(self.spec.columns)
            .unionByName(unchanged_df)
        )

    def upsert(
        self,
        data: DataFrameSource,
        step: str | None = None,
        deleted: Column | None = None,
    ) -> None:
        """Upsert `data`, which must have one row per key; delete rows where `deleted` is true."""
        is_deleted = F.lit(False) if deleted is None else deleted.eqNullSafe(True)
        self._commit("change", data, step, is_deleted.alias("_deleted"))
        _, changes = self._live_commits()
        if len(changes) >= CHANGES_PER_SNAPSHOT:
            self.compact()

    def delete(self, keys: DataFrame, step: str | None = None) -> None:
        """Delete the rows with the given keys."""
        tombstones = self._scan([]).unionByName(
            keys.select(*self.spec.key), allowMissingColumns=True
        )
        self.upsert(tombstones, step, deleted=F.lit(True))

    def compact(self) -> None:
        """Compact the changes into a new snapshot, sorted by key to enable data skipping."""
        self.replace(lambda: self.read().orderBy(*self.spec.key))
