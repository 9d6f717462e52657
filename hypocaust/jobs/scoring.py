"""Hourly scoring job: claim due runs, score them, store the scores and dequeue the runs.

Each job logs its outcomes first and derives all later writes from that log: scores, then queue
updates. A retry with the same timestamp or job ID resumes at the first missing write, so an entry
is never removed from the queue before its score is stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.cells import STATUS_RUNNING, STATUS_WAITING
from hypocaust.jobs.loading import read_readings_for_runs
from hypocaust.operators.queue import (
    CLAIM_TIMEOUT,
    claim_due_entries,
    reconcile_queue,
    classify_claims,
)
from hypocaust.operators.scoring import (
    RUN_SETTINGS,
    SCORED_SENSORS,
    STANDARD_PENALTIES,
    Penalties,
    score_runs,
)
from hypocaust.session import materialise
from hypocaust.sources.cells import delete, put_cell
from hypocaust.sources.schemas import RUN_QUEUE, SCENARIO_RUNS
from hypocaust.sources.tables import AppendTable, TableSpec
from hypocaust.sources.warehouse import Warehouse

RUN_SCORES = TableSpec(
    "run_scores",
    "rowkey STRING, outcome STRING, target BIGINT, peak INT, at_target BIGINT, "
    "time_to_target BIGINT, on_seconds BIGINT, switches BIGINT, overflows BIGINT, score BIGINT",
)
RECOVERIES = TableSpec(
    "recoveries",
    "rowkey STRING, claim_age BIGINT, action STRING, score BIGINT, cd_after STRING",
)
STORE_WRITES = TableSpec(
    "store_writes",
    "rowkey STRING, write_order INT, store STRING, op STRING, family STRING, qualifier STRING, "
    "cell STRING",
)


def poll_queue(warehouse: Warehouse, now: int) -> DataFrame:
    """Mark the entries due at `now` as running and return the keys claimed by this call."""
    queue_table = warehouse.table(RUN_QUEUE)
    already_polled = queue_table.has(_claim_step_id(now))
    queue_table.upsert(
        lambda: claim_due_entries(warehouse.queue(), now), _claim_step_id(now)
    )
    claimed_df = get_claimed_keys(warehouse, now)
    return claimed_df.limit(0) if already_polled else claimed_df


def get_claimed_keys(warehouse: Warehouse, now: int) -> DataFrame:
    """Return the row keys claimed by the poll at `now`."""
    return warehouse.table(RUN_QUEUE).written_by(_claim_step_id(now)).select("rowkey")


def score_and_store(
    warehouse: Warehouse,
    job_id: str,
    keys_df: DataFrame | None = None,
    penalties: Penalties = STANDARD_PENALTIES,
) -> DataFrame:
    """Score all open runs, or the runs in `keys_df` even if they already have a score.

    Stores the new scores, dequeues the scored runs and returns each run's outcome. Keys with no
    matching valid run get `no_run`. Reuse a `job_id` only to retry the same request.
    """

    def compute_outcomes() -> DataFrame:
        if keys_df is None:
            open_runs_df = materialise(warehouse.open_runs().select(*RUN_SETTINGS))
            return _compute_scores(warehouse, open_runs_df, penalties)
        settings_df = warehouse.runs().select(*RUN_SETTINGS)
        requested_df = materialise(
            keys_df.select("rowkey").distinct().join(settings_df, "rowkey", "left")
        )
        unmatched_df = requested_df.filter(F.isnull("hub")).withColumn(
            "outcome", F.lit("no_run")
        )
        scored_df = _compute_scores(
            warehouse, requested_df.filter(F.isnotnull("hub")), penalties
        )
        return scored_df.unionByName(unmatched_df, allowMissingColumns=True)

    step_id = f"score-{job_id}"
    outcomes_df = warehouse.log(RUN_SCORES).append(compute_outcomes, step_id)
    scores_df = outcomes_df.filter("outcome = 'scored'")
    store_scores(warehouse, scores_df, step_id)
    warehouse.table(RUN_QUEUE).delete(scores_df, step_id)
    return outcomes_df


def run_hourly_cycle(
    warehouse: Warehouse, now: int, penalties: Penalties = STANDARD_PENALTIES
) -> DataFrame:
    """Claim and score the runs due at `now`, and return their outcomes.

    An unscorable run does not fail the cycle; it stays claimed until `recover_claims` releases it.
    """
    poll_queue(warehouse, now)
    return score_and_store(
        warehouse, f"cycle-{now}", get_claimed_keys(warehouse, now), penalties
    )


def export_cycle(warehouse: Warehouse, now: int, output_dir: str) -> DataFrame:
    """Run the cycle for `now` if it is incomplete, and export its writes for the key-value store.

    Each cycle is written atomically to a numbered subdirectory of `output_dir`. Files and rows are
    sorted in the order they must be applied: claims, scores, deletes. Returns the exported rows as
    read back from storage.
    """
    claim_ops = [
        put_cell(RUN_QUEUE, "cd", F.lit(STATUS_RUNNING)),
        put_cell(RUN_QUEUE, "vepoch", F.lit(now)),
    ]
    completion_ops = [
        put_cell(SCENARIO_RUNS, "score", F.col("score")),
        delete(RUN_QUEUE),
    ]
    writes_df = (
        run_hourly_cycle(warehouse, now)
        .select(
            "rowkey",
            "outcome",
            F.posexplode(F.array(*claim_ops, *completion_ops)).alias("place", "write"),
        )
        .filter(f"place < {len(claim_ops)} OR outcome = 'scored'")
        .selectExpr("rowkey", "place + 1 AS write_order", "write.*")
    )
    export_table = AppendTable(warehouse.spark, STORE_WRITES, output_dir)
    return export_table.append(
        writes_df.orderBy("write_order", "rowkey"), f"cycle-{now}"
    )


def recover_claims(
    warehouse: Warehouse, now: int, timeout: int = CLAIM_TIMEOUT
) -> DataFrame:
    """Complete or release entries left running by an interrupted cycle; return the actions taken.

    Claims made in the last `timeout` seconds may belong to an active cycle and are left unchanged.
    """

    def plan_recovery() -> DataFrame:
        claims_df = materialise(
            classify_claims(warehouse.queue(), warehouse.runs(), now, timeout)
        )
        retried_df = _compute_scores(
            warehouse, claims_df.filter(F.isnull("action"))
        ).withColumn(
            "action", F.when(F.isnull("score"), "released").otherwise("scored")
        )
        action = F.col("action")
        cd_after = F.when(action == "wait", F.col("cd")).when(
            action == "released", STATUS_WAITING
        )
        resolved_df = claims_df.filter(action.isNotNull()).unionByName(
            retried_df.select(claims_df.columns)
        )
        return resolved_df.withColumn("cd_after", cd_after)

    step_id = f"recover-{now}"
    actions_df = warehouse.log(RECOVERIES).append(plan_recovery, step_id)
    store_scores(warehouse, actions_df.filter("action = 'scored'"), step_id)
    queue_table = warehouse.table(RUN_QUEUE)
    changes_df = actions_df.filter("action != 'wait'").select(
        "rowkey", F.col("cd_after").alias("cd")
    )
    queue_table.upsert(
        lambda: queue_table.read().drop("cd").join(changes_df, "rowkey"),
        step_id,
        F.isnull("cd"),
    )
    return actions_df


def rebuild_queue(warehouse: Warehouse) -> DataFrame:
    """Reconcile the queue with the open runs in a single write; return the action for each key."""
    plan_df = materialise(reconcile_queue(warehouse.read(RUN_QUEUE), warehouse.runs()))
    changes_df = plan_df.filter("action != 'keep'")
    warehouse.table(RUN_QUEUE).upsert(changes_df, deleted=F.col("action") != "add")
    return plan_df


def store_scores(warehouse: Warehouse, scores_df: DataFrame, step_id: str) -> None:
    """Update the `score` of each matching run, leaving its other columns unchanged."""
    runs_table = warehouse.table(SCENARIO_RUNS)
    updates_df = scores_df.select("rowkey", F.col("score").cast("string"))
    runs_table.upsert(
        lambda: runs_table.read().drop("score").join(updates_df, "rowkey"), step_id
    )


def _claim_step_id(now: int) -> str:
    return f"claim-{now}"


def _compute_scores(
    warehouse: Warehouse, runs_df: DataFrame, penalties: Penalties = STANDARD_PENALTIES
) -> DataFrame:
    return score_runs(
        runs_df, read_readings_for_runs(warehouse, runs_df, *SCORED_SENSORS), penalties
    )
