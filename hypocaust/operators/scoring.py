"""Compute a run's penalty score from the readings in its first hour. Lower is better.

All runs are scored in one query plan: readings far from any run window are filtered out at the
scan, and the rest are packed and aggregated per hub and minute. Full minutes of a window use the
minute totals; per-second data is only used for the partial minutes at its start and end.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.cells import (
    BOILER_SENSOR,
    TEMPERATURE_SENSOR,
    target_temperature,
)
from hypocaust.functions.clock import (
    HOUR,
    MINUTE,
    WINDOW_SECONDS,
    first_eligible_poll,
    next_poll,
    window_end,
)
from hypocaust.operators.joins import (
    QUARTER_SECONDS,
    WINDOW_COLUMNS,
    skew_aware_join,
    prefilter_by_run_windows,
)
from hypocaust.operators.strands import pack_readings, mask_before_epoch, mask_in_window
from hypocaust.operators.tallies import tally, with_minute_totals
from hypocaust.session import task_count

SCORED_SENSORS = (TEMPERATURE_SENSOR, BOILER_SENSOR)

# The run columns required for scoring.
RUN_SETTINGS = ("rowkey", "hub", "start_epoch", "settemp")

# Target number of runs per task. Each run has a few hundred packed rows or aggregates.
RUNS_PER_TASK = 1_000

# Window measures, computed from the per-minute aggregates. Times are relative to the window start.
_MEASURE_EXPRESSIONS = {
    "peak": "max(level)",
    "at_target": "sum(if(level >= target, present, 0))",
    "first_reach": "min(if(level >= target, offset + first_bit, NULL))",
    "last_reach": "max(if(level >= target, offset + last_bit, NULL))",
    "last_below": "max(if(level < target, offset + last_bit, NULL))",
    "on_seconds": "sum(if(level IS NULL, present, 0))",
    "switches": "sum(if(is_whole, switches, present * idle))",
    "overflows": "sum(if(is_whole, overflows, present * overflow))",
}
_COUNT_MEASURES = ("at_target", "on_seconds", "switches", "overflows")


@dataclass(frozen=True)
class Penalties:
    """Penalty weights used to score a run.

    `reach` selects which reading at or above the target determines the time to target. Stored
    scores use `last`, so scores computed with `first` are not comparable with them.
    """

    per_switch: int = 600
    per_on_second: int = 2
    per_hundredth_off_target: int = 150
    overflow: int = 3_600
    never_reached: int = 4_200
    reach: Literal["first", "last"] = "last"

    def time_to_target(self) -> Column:
        """Return the seconds a run took to reach its target, or `never_reached` if it did not."""
        return F.coalesce(f"{self.reach}_reach", F.lit(self.never_reached))

    def terms(self) -> dict[str, Column]:
        """Return the five score components, keyed by name."""
        return {
            "switching": F.col("switches") * self.per_switch,
            "burning": F.col("on_seconds") * self.per_on_second,
            "deviation": F.abs(F.col("peak") - F.col("target"))
            * self.per_hundredth_off_target,
            "overflow": F.when(F.col("overflows") > 0, self.overflow).otherwise(0),
            "waiting": self.time_to_target(),
        }

    def score(self) -> Column:
        """Return the total score, or null if the run has no target or no temperature readings."""
        return reduce(add, self.terms().values())


STANDARD_PENALTIES = Penalties()


def scoring_task_count(runs: DataFrame) -> int:
    """Return the number of tasks to use for packing and aggregating the readings of `runs`."""
    return task_count(runs.sparkSession, runs.count(), RUNS_PER_TASK)


def score_runs(
    runs: DataFrame, readings: DataFrame, penalties: Penalties = STANDARD_PENALTIES
) -> DataFrame:
    """Add `score`, `outcome` and the underlying measures to each run.

    `runs` requires `hub`, `start_epoch` and `settemp`. `readings` must be valid but may contain
    duplicates. Runs that cannot be scored are kept, with the outcome `no_target` or `no_data`.
    """
    return score_packed_readings(
        runs,
        pack_readings(
            prefilter_by_run_windows(readings, runs), tasks=scoring_task_count(runs)
        ),
        penalties,
    )


def score_packed_readings(
    runs: DataFrame,
    packed_readings: DataFrame,
    penalties: Penalties = STANDARD_PENALTIES,
    by: Sequence[str] = (),
    cutoff_col: str | None = None,
) -> DataFrame:
    """Like `score_runs`, but for readings that are already packed.

    `by` lists additional join keys between runs and readings. If `cutoff_col` names a column of
    `runs`, only readings taken before that epoch are used.
    """
    runs = runs.withColumn("target", target_temperature())
    # Compute the measures once for all runs that share these keys.
    window_keys = [
        *WINDOW_COLUMNS,
        "target",
        *by,
        *([cutoff_col] if cutoff_col else []),
    ]
    num_tasks = scoring_task_count(runs)
    aggregates = join_window_aggregates(
        runs.select(window_keys).distinct(), packed_readings, by, cutoff_col, num_tasks
    )
    outcome = (
        F.when(F.isnull("target"), "no_target")
        .when(F.isnull("peak"), "no_data")
        .otherwise("scored")
    )
    return (
        skew_aware_join(
            runs, _aggregate_measures(aggregates, window_keys), window_keys, "left"
        )
        .fillna(0, _COUNT_MEASURES)
        .withColumns(
            {
                "outcome": outcome,
                "time_to_target": penalties.time_to_target(),
                "score": penalties.score(),
            }
        )
    )


def join_window_aggregates(
    windows: DataFrame,
    packed_readings: DataFrame,
    by: Sequence[str] = (),
    cutoff_col: str | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Join each window to totals for its full minutes and bitmask aggregates for its partial ones.

    One equi-join covers both: totals are bucketed by quarter hour, bitmask aggregates by minute.
    """
    # Idle and edge readings each count one second late, so the start boundary spans two seconds.
    is_full_minute = f"offset BETWEEN 2 AND {WINDOW_SECONDS - MINUTE}"
    boundaries = [f"start_epoch + {offset}" for offset in (0, 1, WINDOW_SECONDS)]
    if cutoff_col:
        is_full_minute += f" AND epoch + {MINUTE} <= {cutoff_col}"
        boundaries.append(cutoff_col)
    quarters = range(WINDOW_SECONDS // QUARTER_SECONDS + 1)
    buckets = [
        f"(true, start_epoch div {QUARTER_SECONDS} + {quarter})" for quarter in quarters
    ]
    buckets += [f"(false, ({epoch}) div {MINUTE})" for epoch in boundaries]
    explode_buckets_expr = (
        f"inline(array_distinct(array({', '.join(buckets)}))) AS (is_whole, slot)"
    )
    bucket_expr = f"epoch div if(seconds IS NULL, {QUARTER_SECONDS}, {MINUTE}) AS slot"
    aggregates = with_minute_totals(tally(packed_readings, by, num_tasks), by)
    aggregates = aggregates.selectExpr("*", "seconds IS NULL AS is_whole", bucket_expr)
    windows, join_keys = windows.selectExpr("*", explode_buckets_expr), [
        "hub",
        *by,
        "is_whole",
        "slot",
    ]
    # Otherwise Spark would sort in a fixed number of shuffle partitions regardless of data volume.
    if num_tasks and num_tasks > int(
        windows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        aggregates, windows = (
            df.repartition(num_tasks, *join_keys) for df in (aggregates, windows)
        )
    joined = (
        aggregates.join(windows, join_keys)
        .selectExpr("*", "epoch - start_epoch AS offset")
        .filter(f"if({is_full_minute}, is_whole, NOT is_whole)")
    )
    if cutoff_col:
        joined = joined.withColumn(
            "seconds", F.expr(f"seconds & {mask_before_epoch(cutoff_col)}")
        )
    return joined


def pack_by_arrival(readings: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Pack readings along with `arrival_poll`, the first poll at which they were available."""
    return pack_readings(
        readings.withColumn("arrival_poll", first_eligible_poll()),
        "arrival_poll",
        tasks=num_tasks,
    )


def score_at_poll_time(
    runs: DataFrame,
    packed_readings: DataFrame,
    penalties: Penalties = STANDARD_PENALTIES,
) -> DataFrame:
    """Score each run on the readings available at `poll_epoch`, the first poll after its window.

    `packed_readings` must come from `pack_by_arrival`.
    """
    runs = runs.withColumn("poll_epoch", next_poll(window_end()).cast("bigint"))
    # A window ends within an hour of any reading it contains, so at most two polls can use one.
    first_poll = next_poll("epoch").cast("bigint")
    candidates = packed_readings.withColumn(
        "poll_epoch", F.explode(F.array(first_poll, first_poll + HOUR))
    )
    on_time = candidates.filter("arrival_poll <= poll_epoch")
    # Usually only one poll does, and tasks are sized for aggregating each run's readings once.
    relevant = prefilter_by_run_windows(on_time, runs, by=["poll_epoch"])
    return score_packed_readings(runs, relevant, penalties, by=["poll_epoch"])


def _aggregate_measures(aggregates: DataFrame, window_keys: Sequence[str]) -> DataFrame:
    """Roll up the per-minute aggregates into one row of measures per window."""

    def count_in_window(count_col: str, delay: int) -> Column:
        """Count the `count_col` readings in the window, given they count `delay` seconds late."""
        regular_mask = mask_in_window(delay)
        edge_mask = mask_in_window(delay + 1)
        return F.expr(
            f"{count_col} * bit_count({regular_mask}) + {count_col}_edge * bit_count({edge_mask})"
        )

    delays = {"present": 0, "idle": 1, "overflow": 1}
    return (
        aggregates.withColumns(
            {
                count_col: count_in_window(count_col, delay)
                for count_col, delay in delays.items()
            }
        )
        .withColumn("present", F.expr("if(is_whole, readings, present)"))
        .filter("present > 0")
        .groupBy(*window_keys)
        .agg(
            *(
                F.expr(f"{measure} AS {name}")
                for name, measure in _MEASURE_EXPRESSIONS.items()
            )
        )
    )
