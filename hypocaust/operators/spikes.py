"""Detect isolated temperature outliers, such as those produced by a faulty sensor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.clock import IDLE_INTERVAL
from hypocaust.functions.keys import time_sort_key
from hypocaust.operators.ranking import range_partition_and_sort
from hypocaust.operators.strands import deduplicate_readings
from hypocaust.operators.timeline import with_neighbours
from hypocaust.session import materialise

# In hundredths of a degree. A real room cannot change this much and revert by the next reading.
SPIKE_THRESHOLD = 500


def find_spikes(temperatures: DataFrame, threshold: int = SPIKE_THRESHOLD) -> DataFrame:
    """Return the distinct readings that are more than `threshold` above or below both neighbours.

    The neighbours are included as `before` and `after`. Readings next to an outage are not flagged.
    """
    readings = deduplicate_readings(temperatures).withColumn("order", time_sort_key())
    value = F.col("value").cast("bigint")
    epoch = F.col("epoch")
    neighbour_cols = ("before.value", "after.value")
    is_spike = (
        (epoch - F.col("before.epoch") <= IDLE_INTERVAL)
        & (F.col("after.epoch") - epoch <= IDLE_INTERVAL)
        & (
            (value - F.greatest(*neighbour_cols) > threshold)
            | (F.least(*neighbour_cols) - value > threshold)
        )
    )
    # A test rig can produce millions of readings a day, so partition by size rather than by time.
    partitioned = range_partition_and_sort(readings, ["hub", "order"])
    return materialise(
        with_neighbours(
            partitioned, ["hub"], "order", ["epoch", "value"], F.col("_range"), is_spike
        )
    )
