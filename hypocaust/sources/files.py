"""Directory operations used by tables, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Look up the fully qualified class name at once; each attribute access costs a Py4J call.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching the glob `pattern` under `folder`, relative to `folder`."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path))
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def create_dir(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in `parent` that is deleted when the application exits."""
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like `create_temp_dir`, but delete the directory on context exit."""
    temp_dir = create_temp_dir(spark, parent, prefix)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Atomically rename a fully written staging directory to `path`, without overwriting."""
    fs, source = _resolve_hadoop_path(spark, staged)
    _, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(source, target):
        raise OSError(f"could not rename {staged} to {path}")
    # If the target was created concurrently, the rename succeeds but nests the source inside it.
    if exists(spark, f"{path}/{source.getName()}"):
        raise FileExistsError(path)
