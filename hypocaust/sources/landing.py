"""Readers for files uploaded to landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypocaust.sources.tables import TableSpec

# By default, a file stream ignores files more than a week older than the newest one.
_FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d"}


def read_landing_stream(
    spark: SparkSession,
    spec: TableSpec,
    landing_dir: str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a raw table from files arriving in `landing_dir` or any of its subdirectories."""
    reader = spark.readStream.schema(spec.schema).options(
        **_FILE_SOURCE_OPTIONS, recursiveFileLookup=True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.format(file_format).load(landing_dir)


def read_weather_files(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read weather service responses stored one per file under `location_id=<id>/`.

    Returns the columns of the weather documents table, plus `file_name` as a tie-breaker for equal
    fetch times. The file's modification time is used as the fetch time.
    """
    reader = (
        spark.readStream.options(**_FILE_SOURCE_OPTIONS) if streaming else spark.read
    )
    responses = reader.schema("value STRING, location_id BIGINT").text(
        landing_dir, wholetext=True
    )
    return responses.select(
        F.xxhash64("_metadata.file_path").alias("fetch_id"),
        "location_id",
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
        "_metadata.file_name",
    )
