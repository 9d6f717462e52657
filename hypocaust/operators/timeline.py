"""Skew-resistant lag/lead, running aggregates and as-of joins over time series.

A window partitioned only by hub would send all rows of the busiest hub to one task. These operators
split each series into blocks, such as days, process the blocks in parallel, and exchange only one
or two rows per block. Row keys contain ten-digit epochs, so a series spans at most 115,741 days.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypocaust.functions.clock import DAY, floor_to
from hypocaust.operators.joins import skew_aware_join


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str] = (),
    block: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add `before` and `after`: structs of the adjacent rows' `order_col` and `value_cols`, or null.

    `order_col` must be unique within `keys`, and `block` must be non-decreasing in `order_col`. By
    default, `order_col` is treated as an epoch and blocks are days. `keep` filters the result, and
    is applied early to rows with both neighbours in their block so they are not shuffled again.
    """
    neighbour_struct = F.struct(order_col, *value_cols)
    has_both_neighbours = F.isnotnull("before") & F.isnotnull("after")
    keep = F.lit(True) if keep is None else keep
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    # The first and last rows of a key's blocks share one partition; other rows stay in their block.
    boundary_window = Window.partitionBy(
        *keys, F.when(has_both_neighbours, F.col("_block"))
    ).orderBy(order_col)
    return (
        df.withColumn("_block", floor_to(order_col, DAY) if block is None else block)
        .withColumns(
            {
                "before": F.lag(neighbour_struct).over(block_window),
                "after": F.lead(neighbour_struct).over(block_window),
            }
        )
        .filter(~has_both_neighbours | keep)
        .withColumns(
            {
                "before": F.coalesce(
                    "before", F.lag(neighbour_struct).over(boundary_window)
                ),
                "after": F.coalesce(
                    "after", F.lead(neighbour_struct).over(boundary_window)
                ),
            }
        )
        .filter(keep)
        .drop("_block")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    epoch_col: str,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add `output_col`: the running aggregate of `value` up to and including the row's epoch.

    `agg_func` must be `F.sum`, `F.min` or `F.max`. Pre-aggregate `df` to a few rows per second to
    bound the size of each daily block.
    """
    df = df.withColumns({"_block": floor_to(epoch_col, DAY), output_col: value})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        df.groupBy(*keys, "_block")
        .agg(agg_func(output_col).alias(output_col))
        .withColumn(output_col, agg_func(output_col).over(preceding_window))
    )
    # The carry-over row from earlier days has a null epoch, so it sorts first in its block.
    running_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first(epoch_col)
    )
    return (
        df.unionByName(carry_over, allowMissingColumns=True)
        .withColumn(output_col, agg_func(output_col).over(running_window))
        .filter(F.isnotnull(epoch_col))
        .drop("_block")
    )


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    epoch_col: str,
    event_epoch_col: str,
) -> DataFrame:
    """Add `latest`: a struct of the key's last event at or before the row's `epoch_col`, or null.

    `events` must be unique per key and epoch.
    """
    payload_cols = [
        name for name in events.columns if name not in (*keys, event_epoch_col)
    ]
    lookup_keys = df.select(*keys, epoch_col).dropna().distinct()
    event_structs = events.select(
        *keys,
        F.col(event_epoch_col).alias(epoch_col),
        F.struct(event_epoch_col, *payload_cols).alias("_event")
    )
    timeline = lookup_keys.unionByName(event_structs, allowMissingColumns=True)
    forward_filled = with_running_aggregate(
        timeline, keys, epoch_col, "latest", F.max, F.col("_event")
    )
    return skew_aware_join(
        df,
        forward_filled.filter(F.isnull("_event")).drop("_event"),
        [*keys, epoch_col],
        "left",
    )


def explode_time_blocks(
    first_epoch: Column, last_epoch: Column, block_seconds: int
) -> Column:
    """Generate one row per block of `block_seconds` that overlaps the inclusive epoch range."""
    return F.explode(
        F.sequence(
            floor_to(first_epoch, block_seconds),
            floor_to(last_epoch, block_seconds),
            F.lit(block_seconds),
        )
    )
