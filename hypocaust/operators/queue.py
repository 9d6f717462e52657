"""Claim, recovery and reconciliation logic for the queue of runs awaiting a score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.cells import (
    STATUS_RUNNING,
    STATUS_WAITING,
    is_running,
    is_waiting,
    number,
)
from hypocaust.functions.clock import HOUR, window_end
from hypocaust.functions.keys import RUN_KEY

# A claim older than this is stale: the cycle that made it has stopped.
CLAIM_TIMEOUT = HOUR


def is_due(now: int) -> Column:
    """Check whether a valid entry is waiting and its one-hour window ended strictly before `now`."""
    return is_waiting() & (window_end() < now)


def is_claim_active(now: int, timeout: int = CLAIM_TIMEOUT) -> Column:
    """Check whether a claim is at most `timeout` seconds old. A null claim time means expired."""
    return (number("vepoch", "bigint") >= now - timeout).eqNullSafe(True)


def claim_due_entries(entries: DataFrame, now: int) -> DataFrame:
    """Return the valid `entries` that are due, marked as running with claim time `now`."""
    return entries.filter(is_due(now)).select(
        "rowkey", F.lit(STATUS_RUNNING).alias("cd"), F.lit(str(now)).alias("vepoch")
    )


def classify_claims(
    entries: DataFrame, runs: DataFrame, now: int, timeout: int
) -> DataFrame:
    """Classify the claimed entries by the recovery action they need.

    `action` is `already_scored`, `wait` or `no_run`, or null if the run has to be scored again.
    """
    stored_runs = runs.select(
        "rowkey", "settemp", "score", F.lit(True).alias("run_found")
    )
    action = (
        F.when(F.isnotnull("score"), "already_scored")
        .when(is_claim_active(now, timeout), "wait")
        .when(F.isnull("run_found"), "no_run")
    )
    claim_age = F.try_subtract(F.lit(now), number("vepoch", "bigint"))
    return (
        entries.filter(is_running())
        .join(stored_runs, "rowkey", "left")
        .withColumns({"claim_age": claim_age, "action": action})
    )


def reconcile_queue(raw_queue: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the changes needed for the queue to contain exactly the open (unscored) runs.

    Returns one row per queue entry or open run, with its `action` and resulting cell values.
    """
    entries = raw_queue.withColumn("queued", F.lit(True))
    run_states = runs.select("rowkey", F.isnull("score").alias("is_open"))
    action = (
        F.when(~RUN_KEY.matches(), "remove_malformed")
        .when(F.isnull("is_open"), "remove_orphan")
        .when(~F.col("is_open"), "remove_scored")
        .when(F.isnull("queued"), "add")
        .otherwise("keep")
    )
    is_kept = F.col("action") == "keep"
    is_added = F.col("action") == "add"
    return (
        entries.join(run_states, "rowkey", "full")
        .filter("queued OR is_open")
        .withColumn("action", action)
        .select(
            "rowkey",
            "action",
            F.when(is_kept, F.col("cd")).when(is_added, STATUS_WAITING).alias("cd"),
            F.when(is_kept, F.col("vepoch")).alias("vepoch"),
        )
    )
