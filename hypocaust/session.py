"""Spark session setup and helpers for materialising intermediate results in shared storage."""

import gc
import tempfile
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from hypocaust.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Performance and housekeeping settings; none of them affects results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes each, so default-sized splits hold far too many rows.
    SPLIT_SETTING: "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Every micro-batch and iteration runs the same generated code; cache it to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Parquet has no min/max statistics for the legacy INT96 timestamp type, which prevents pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Py4J notifies the JVM of garbage-collected Python references once per second.
_HANDOVER_SECONDS = 1.2

Materialiser = Callable[[DataFrame], DataFrame]


def build_session(
    app_name: str = "hypocaust",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def use_small_splits(spark: SparkSession) -> None:
    """Set the recommended input split size unless the session already configures one.

    A task that shuffles to more than 200 partitions buffers all its rows in memory, which takes
    gigabytes for a default-sized split of readings.
    """
    if spark.conf.get(SPLIT_SETTING, None) is None:
        spark.conf.set(SPLIT_SETTING, RECOMMENDED_SETTINGS[SPLIT_SETTING])


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that keeps tasks within `max_per_task`, scaled up to use idle cores.

    Spark sizes tasks by compressed bytes, and readings compress so well that a task would otherwise
    get millions of rows.
    """
    min_tasks = total_size / max_per_task
    return max(
        ceil(min_tasks),
        min(ceil(16 * min_tasks), spark.sparkContext.defaultParallelism),
        2,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="hypocaust-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the shared directory, deleted when the application exits."""
    return files.create_temp_dir(spark, get_shared_dir(spark), prefix)


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files that no DataFrame references any more.

    Spark only detects them during JVM garbage collection, which may not run for half an hour, and
    only after Python has released its references to their plans.
    """
    gc.collect()
    time.sleep(_HANDOVER_SECONDS)
    spark._jvm.System.gc()


def materialise_as_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Like `materialise`, but write to Parquet so that Spark has accurate size statistics.

    Iterative joins need this: a checkpoint inherits its plan's size estimate, which grows with each
    iteration until computing it takes longer than the job itself.
    """
    return _write_and_read_back(
        df, f"{create_scratch_dir(df.sparkSession, 'table')}/rows", compression
    )


@contextmanager
def working_tables(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Materialiser]:
    """Yield a function like `materialise_as_parquet` whose tables are deleted on context exit."""
    table_ids = count()
    with files.temporary_folder(spark, get_shared_dir(spark), "tables") as temp_dir:
        yield lambda df: _write_and_read_back(
            df, f"{temp_dir}/{next(table_ids)}", compression
        )


def _write_and_read_back(
    df: DataFrame, path: str, compression: str | None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
