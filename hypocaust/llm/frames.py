"""DataFrame utilities shared by the operators."""

import os
import pickle
import zlib
from collections.abc import Callable, Mapping

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast join threshold: the maximum number of values, of a few bytes each, on the small side.
MAX_BROADCAST_VALUES = 1_000_000

MAX_BATCH_BYTES = 1 << 22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name clashes with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Select the fields of `row` plus `outputs`, which replace any fields of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): column.alias(name) for name, column in outputs.items()}
    return df.select(*columns.values())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` to `df` as columns, replacing any of the same name."""
    packed_df = df.select(pack_row(), struct_col.alias("result"))
    names = packed_df.schema["result"].dataType.names
    return unpack_row(packed_df, {name: F.col("result")[name] for name in names})


def select_without_inlining(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `select`, but stop later filters and explodes from inlining and recomputing columns."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def broadcast_if_small(df: DataFrame, num_values: int) -> DataFrame:
    """Add a broadcast hint to `df` if its size, `num_values`, is within MAX_BROADCAST_VALUES."""
    return F.broadcast(df) if num_values <= MAX_BROADCAST_VALUES else df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to MAX_BATCH_BYTES, unless a limit is already configured.

    Spark's default of 10,000 rows can be tens of megabytes of text, and each task holds several
    copies of it outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def num_partitions_for(size: int, partition_size: int) -> int:
    """Return the number of partitions of `partition_size` needed for `size`, at least one."""
    return max(1, -(-size // partition_size))


class _CallOnUnpickle:
    """Wrapper that unpickles to the result of `function(argument)`."""

    def __init__(self, function: Callable, argument: object):
        self.call = function, (argument,)

    def __reduce__(self):
        return self.call


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, with its class, to the Python workers, which cache it."""
    compressed = zlib.compress(cloudpickle.dumps(model), level=1)
    payload = _CallOnUnpickle(
        pickle.loads, _CallOnUnpickle(zlib.decompress, compressed)
    )
    return spark.sparkContext.broadcast(payload)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `directory`, defaulting to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
