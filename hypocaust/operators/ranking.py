"""First-row, row-number and median operations that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypocaust.operators.joins import skew_aware_join
from hypocaust.session import materialise


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return each group's first row by `order_by`, plus `aggregates` over the whole group.

    Uses an aggregation instead of a ranking window, so each task shuffles only one row per group.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_least")
    return (
        df.groupBy(*keys)
        .agg(first_row, *(expr.alias(name) for name, expr in aggregates.items()))
        .select(*keys, "_least.*", *aggregates)
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort `df` into range partitions of roughly equal size, regardless of value distribution.

    Adds `_range`, the partition ID, which increases with `order_by`, and `_row`, which is
    consecutive within a partition. The result is materialised because Spark samples the partition
    boundaries and might choose different ones on recomputation.
    """
    return materialise(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group, ordered by `order_by`.

    A large group spans several partitions, each of which only needs the preceding row count.
    """
    partitioned = range_partition_and_sort(df, [*keys, *order_by])
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_row").alias("_last"))
        .select(*keys, "_range", (cumulative_rows - F.col("_last")).alias("_shift"))
    )
    return (
        skew_aware_join(partitioned, offsets, [*keys, "_range"])
        .withColumn(output_col, F.col("_row") + F.col("_shift"))
        .drop("_range", "_row", "_shift")
    )


def exact_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Return each group's lower median, the value at ascending rank ceil(n / 2), as `output_col`.

    `histogram` holds the frequency (`count_col`) of each value (`value_col`). Per-partition counts
    identify the partition that contains a group's median, and only that one needs a running sum.
    """
    partitioned = range_partition_and_sort(
        histogram.select(*keys, value_col, count_col), [*keys, value_col]
    )
    group_window = Window.partitionBy(*keys)
    median_rank = F.shiftright(F.sum(count_col).over(group_window) + 1, 1)
    preceding_count = F.sum(count_col).over(group_window.orderBy("_range")) - F.col(
        count_col
    )
    median_partitions = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(count_col).alias(count_col))
        .withColumn("_wanted", median_rank - preceding_count)
        .filter(F.col("_wanted").between(1, F.col(count_col)))
        .drop(count_col)
    )
    return (
        skew_aware_join(partitioned, median_partitions, [*keys, "_range"])
        .withColumn("_passed", F.sum(count_col).over(group_window.orderBy(value_col)))
        .filter("_passed >= _wanted")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )
