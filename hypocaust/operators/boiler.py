"""Boiler switch counts, state transitions and sessionization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypocaust.functions.cells import BOILER_ON, BOILER_OVERFLOW
from hypocaust.functions.clock import MINUTE, floor_to
from hypocaust.operators.strands import explode_bits
from hypocaust.operators.tallies import tally, total
from hypocaust.operators.timeline import explode_time_blocks

# Burner activity with gaps of at most this many seconds belongs to the same heating session.
SESSION_GAP_SECONDS = 900


def compute_activity(
    packed_readings: DataFrame, by: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Compute additive `on_seconds`, `switches` and `overflows` from bit-packed boiler readings.

    A second with switches gets its own row and `epoch`. Other rows use the `epoch` of their minute.
    """
    on_count = total("present")
    return tally(packed_readings, by, tasks).select(
        "hub",
        *by,
        (F.col("epoch") + F.greatest("bit", F.lit(0))).alias("epoch"),
        (on_count * F.bit_count("seconds")).alias("on_seconds"),
        (on_count * total("idle")).alias("switches"),
        (on_count * total("overflow")).alias("overflows"),
    )


def starts(readings: DataFrame) -> DataFrame:
    """Return each (`hub`, `epoch`) with an on reading whose previous second has a non-on one."""
    return _explode_mask_seconds(
        _build_minute_masks(readings), "burning & (idle << 1)"
    ).select("hub", "epoch")


def find_interval_boundaries(readings: DataFrame) -> DataFrame:
    """Return the first and last second of every contiguous burning or overflow interval.

    Each row has `state`, `state_before` and `state_after`. Within a second, the precedence is
    overflow, then on, then off. A second without readings has a null state.
    """

    def boundary_expr(mask: str) -> str:
        return f"({mask}) & ~((({mask}) << 1) & (({mask}) >> 1))"

    def state_at(bit: Column) -> Column:
        return (
            F.when(F.bit_get("overflow", bit) == 1, "overflow")
            .when(F.bit_get("burning", bit) == 1, "on")
            .when(F.bit_get("idle", bit) == 1, "off")
        )

    boundary_mask = (
        f"{boundary_expr('burning & ~overflow')} | {boundary_expr('overflow')}"
    )
    bit = F.col("bit")
    return _explode_mask_seconds(_build_minute_masks(readings), boundary_mask).select(
        "hub",
        "epoch",
        state_at(bit).alias("state"),
        state_at(bit - 1).alias("state_before"),
        state_at(bit + 1).alias("state_after"),
    )


def split_into_bursts(on_readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated on readings into time buckets too short to contain a session gap."""
    return (
        on_readings.groupBy(
            "hub", floor_to("epoch", SESSION_GAP_SECONDS).alias("_piece")
        )
        .agg(
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            F.count("*").alias("on_seconds"),
        )
        .drop("_piece")
    )


def assign_sessions(intervals: DataFrame) -> DataFrame:
    """Add a per-hub `session` number, shared by intervals that overlap or are within the gap limit.

    Intervals are bursts or existing sessions, so a hub has at most 96 of each per day regardless of
    how many readings it sends.
    """
    hub_window = Window.partitionBy("hub").orderBy("first_epoch")
    previous_end = F.max("last_epoch").over(
        hub_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", F.col("first_epoch") - previous_end > SESSION_GAP_SECONDS
        )
        .withColumn("session", F.count_if("_opens").over(hub_window))
        .drop("_opens")
    )


def _build_minute_masks(readings: DataFrame) -> DataFrame:
    """Build `burning`, `idle` and `overflow` bitmasks per hub and minute, with one bit per second.

    Bits 1 to 60 are the minute's own seconds and bits 0 and 61 are the adjacent ones, so every
    state transition is visible within one row. Partial aggregation deduplicates readings and
    reduces each minute to one row before the shuffle.
    """
    epoch, value = F.col("epoch"), F.col("value")
    bit = F.expr("1L << int(epoch - minute + 1)")
    conditions = {
        "burning": value == BOILER_ON,
        "idle": value != BOILER_ON,
        "overflow": value == BOILER_OVERFLOW,
    }
    return (
        readings.select("hub", epoch, value)
        .withColumn("minute", explode_time_blocks(epoch - 1, epoch + 1, MINUTE))
        .groupBy("hub", "minute")
        .agg(
            *(
                F.bit_or(F.when(cond, bit).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def _explode_mask_seconds(masks: DataFrame, mask_expr: str) -> DataFrame:
    """Emit a row with `bit` and `epoch` for each of the minute's own seconds set in `mask_expr`."""
    second = F.col("bit")
    return explode_bits(masks, f"({mask_expr}) >> 1").withColumns(
        {"bit": second + 1, "epoch": F.col("minute") + second}
    )
