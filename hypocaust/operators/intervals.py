"""Find the minimum value over the intervals that cover each step, without a range join.

Steps are grouped into segment tree nodes of 1, 2, 4, 8, ... steps. An interval decomposes into at
most two nodes per level, and a step belongs to one node per level. Both sides therefore grow only
by a logarithmic factor and can be matched with an equi-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_min_over_intervals(
    steps: DataFrame, intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add to each row of `steps` the minimum `value_col` over its group's covering intervals.

    `steps` needs a zero-based `step` column and a `steps` column with the group's step count. An
    interval covers the half-open range [`first_step`, `end_step`). Uncovered steps are dropped.
    """
    width = F.expr("shiftleft(1L, _level)")
    low = F.ceil(F.col("first_step") / width)
    high = F.floor(F.col("end_step") / width)
    # Among the fully covered nodes in [`low`, `high`), only the first and last can lack a sibling.
    boundary_nodes = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    nodes = (
        intervals.withColumn(
            "_level", _explode_levels(F.col("end_step") - F.col("first_step"))
        )
        .filter(low < high)
        .withColumn("_node", F.explode(boundary_nodes))
        .filter(F.isnotnull("_node"))
        .groupBy(*keys, "_level", "_node")
        .agg(F.min(value_col).alias(value_col))
    )
    return (
        steps.withColumn("_level", _explode_levels(F.col("steps")))
        .withColumn("_node", F.floor(F.col("step") / width))
        .join(nodes, [*keys, "_level", "_node"])
        .groupBy(*steps.columns)
        .agg(F.min(value_col).alias(value_col))
    )


def _explode_levels(length: Column) -> Column:
    """Emit one row per tree level whose node size, 2**level, fits within `length` steps."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1))
