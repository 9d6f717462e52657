"""Replay stored tables through a streaming job for backfills or testing."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.session import create_scratch_dir
from hypocaust.sources import files
from hypocaust.sources.landing import read_landing_stream
from hypocaust.sources.schemas import (
    CELL_CHANGES,
    SCENARIO_RUNS,
    SENSOR_VALUES,
    WEATHER_DOCS,
)
from hypocaust.streaming.job import StreamJob

# The arrival timestamp column of each source table.
ARRIVAL_COLUMNS = {
    SENSOR_VALUES: "written_at",
    SCENARIO_RUNS: "written_at",
    WEATHER_DOCS: "fetched_at",
    CELL_CHANGES: "changed_at",
}

DEFAULT_NUM_BATCHES = 3

# Approximate limits on files and rows per batch, regardless of the size of the history.
MAX_BATCH_FILES = 1_000
MAX_BATCH_ROWS = 2_000_000_000

# Writing all batches in one partitioned write makes each task sort its entire input. Above this row
# count, each batch is written in a separate pass instead, unless that would exceed `_MAX_PASSES`.
MAX_SORTED_ROWS = 1_000_000
_MAX_PASSES = 16

_MIN_ROWS_PER_FILE = 50_000


def replay(job: StreamJob, batches: int = DEFAULT_NUM_BATCHES) -> DataFrame:
    """Run `job` over its source tables in at least `batches` micro-batches and return its result.

    Exports with enough files are streamed in place if the job accepts unordered input. Otherwise,
    rows are staged unchanged in batches by arrival time and published while the job runs.
    """
    spark = job.warehouse.spark
    if files.exists(spark, job.checkpoint):
        raise FileExistsError(
            f"{job.name} has run here before, and would see rows a second time"
        )
    export_paths = (
        []
        if job.needs_order
        else [job.warehouse.export_of(spec) for spec in job.sources]
    )
    file_counts = [
        len(files.glob_paths(spark, path, "*.parquet")) if path else 0
        for path in export_paths
    ]
    if min(file_counts, default=0) >= batches:
        streams = (
            read_landing_stream(
                spark, spec, path, "parquet", min(count // batches, MAX_BATCH_FILES)
            )
            for spec, path, count in zip(
                job.sources, export_paths, file_counts, strict=True
            )
        )
        job.start(*streams).awaitTermination()
    else:
        _replay_in_arrival_order(job, batches)
    return job.result()


def _replay_in_arrival_order(job: StreamJob, least: int) -> None:
    spark, num_batches = job.warehouse.spark, least
    scratch_dir = create_scratch_dir(spark, "replay")
    for spec in job.sources:
        staging_dir = f"{scratch_dir}/waiting/{spec.name}"
        num_batches = max(
            num_batches,
            _cut(job.warehouse.read(spec), ARRIVAL_COLUMNS[spec], least, staging_dir),
        )
        files.create_dir(spark, f"{scratch_dir}/landed/{spec.name}")

    def publish_batch(batch_index: int) -> None:
        for spec in job.sources:
            partition = f"{spec.name}/delivery={batch_index}"
            if files.exists(spark, f"{scratch_dir}/waiting/{partition}"):
                files.publish(
                    spark,
                    f"{scratch_dir}/waiting/{partition}",
                    f"{scratch_dir}/landed/{partition}",
                )

    publish_batch(0)
    streams = (
        read_landing_stream(spark, spec, f"{scratch_dir}/landed/{spec.name}")
        for spec in job.sources
    )
    query = job.start(*streams, every="0 seconds")
    try:
        for batch_index in range(1, num_batches):
            query.processAllAvailable()
            publish_batch(batch_index)
        query.processAllAvailable()
    finally:
        query.stop()


def _cut(rows: DataFrame, arrival: str, least: int, folder: str) -> int:
    """Write `rows` as one partition per batch, sized for parallel reads; return the batch count."""
    micros = F.unix_micros(arrival)
    row_count = rows.count()
    num_batches = max(least, ceil(row_count / MAX_BATCH_ROWS))
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    (upper_bounds,) = rows.agg(
        F.percentile_approx(micros, quantiles, 30 * num_batches)
    ).first()
    batch_col = _bucket_index(micros, (upper_bounds or [])[:-1])
    rows_per_file = ceil(
        row_count / num_batches / rows.sparkSession.sparkContext.defaultParallelism
    )
    options = {"maxRecordsPerFile": max(rows_per_file, _MIN_ROWS_PER_FILE)}
    if row_count <= MAX_SORTED_ROWS or num_batches > _MAX_PASSES:
        writer = rows.withColumn("delivery", batch_col).write.partitionBy("delivery")
        writer.options(**options).parquet(folder)
    else:
        for (batch_index,) in rows.select(batch_col).distinct().collect():
            writer = rows.filter(batch_col == batch_index).write
            writer.options(**options).parquet(f"{folder}/delivery={batch_index}")
    return num_batches


def _bucket_index(micros: Column, bounds: list[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted `bounds` less than `micros`."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    right_index = _bucket_index(micros, bounds[mid + 1 :], offset + mid + 1)
    return F.when(micros > bounds[mid], right_index).otherwise(
        _bucket_index(micros, bounds[:mid], offset)
    )
