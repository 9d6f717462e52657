"""Current state, history and backlog of the run scoring queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypocaust.functions.cells import STATUS_RUNNING, is_running, is_waiting, number
from hypocaust.functions.clock import WINDOW_SECONDS
from hypocaust.functions.keys import RUN_KEY
from hypocaust.jobs.scoring import poll_queue, rebuild_queue
from hypocaust.operators.changes import get_last_writes, apply_writes
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.queue import is_due, is_claim_active
from hypocaust.plans.defaults import NEXT_DAY_EPOCH, SNAPSHOT_EPOCH
from hypocaust.session import materialise
from hypocaust.sources.schemas import (
    CELL_CHANGES,
    CONTROLS,
    QUEUE_CELLS,
    RUN_QUEUE,
    SCENARIO_RUNS,
)
from hypocaust.sources.tables import TableSpec
from hypocaust.sources.warehouse import Warehouse


def queue_claim(
    spark: SparkSession, data_dir: str, *, now: int = SNAPSHOT_EPOCH
) -> DataFrame:
    """Poll the queue once and return all entries, flagging the newly `claimed` ones."""
    warehouse = Warehouse(spark, data_dir).trial()
    claimed = poll_queue(warehouse, now).withColumn("claimed", F.lit(True))
    return (
        warehouse.read(RUN_QUEUE)
        .join(claimed, "rowkey", "left")
        .fillna(False, "claimed")
    )


def queue_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the queue with the runs table and return the action taken for each key."""
    return rebuild_queue(Warehouse(spark, data_dir).trial())


def queue_as_of(
    spark: SparkSession, data_dir: str, *, epoch: int = NEXT_DAY_EPOCH
) -> DataFrame:
    """Reconstruct the queue as of `epoch` from its snapshot and the change log."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.read(RUN_QUEUE)
    within_cutoff = F.col("changed_at") <= F.timestamp_seconds(F.lit(epoch))
    writes = get_last_writes(
        warehouse.read(CELL_CHANGES).filter(within_cutoff), RUN_QUEUE.name, QUEUE_CELLS
    )
    return (
        apply_writes(snapshot, writes, QUEUE_CELLS)
        .filter("NOT deleted")
        .select(*snapshot.columns, "last_change_id")
        .unionByName(
            snapshot.join(writes, "rowkey", "left_anti"), allowMissingColumns=True
        )
    )


def queue_run_lookup(
    spark: SparkSession, data_dir: str, *, now: int = SNAPSHOT_EPOCH
) -> DataFrame:
    """List due queue entries with their run settings and scenario, without claiming them."""
    warehouse = Warehouse(spark, data_dir)
    runs = warehouse.runs().select(
        "rowkey", F.lit(True).alias("run_found"), "settemp", "scenariokey"
    )
    scenarios = warehouse.catalog().select(
        F.col("rowkey").alias("scenariokey"),
        F.lit(True).alias("scenario_found"),
        *CONTROLS,
    )
    due_entries = warehouse.queue().filter(is_due(now)).select("rowkey", "start_epoch")
    entries_with_runs = due_entries.join(runs, "rowkey", "left")
    return skew_aware_join(
        entries_with_runs, scenarios, ["scenariokey"], "left"
    ).fillna(False)


def queue_backlog(
    spark: SparkSession, data_dir: str, *, now: int = SNAPSHOT_EPOCH
) -> DataFrame:
    """Report per hub the backlog size and age, stuck and orphaned entries, and unqueued runs."""
    warehouse = Warehouse(spark, data_dir)
    status = (
        F.when(is_due(now), "due")
        .when(is_waiting(), "too_young")
        .when(is_running() & is_claim_active(now), "running")
        .when(is_running(), "stuck")
        .otherwise("other_status")
    )
    entries = warehouse.queue().select("rowkey", "start_epoch", status.alias("status"))
    runs = warehouse.runs().select("rowkey", F.isnull("score").alias("is_open"))
    statuses = ("due", "too_young", "running", "stuck", "other_status")
    oldest_due_epoch = F.min(F.when(F.col("status") == "due", F.col("start_epoch")))
    return (
        entries.join(runs, "rowkey", "full")
        .filter("status IS NOT NULL OR is_open")
        .groupBy(RUN_KEY.text("hub").alias("hub"))
        .agg(
            *(F.count_if(F.col("status") == name).alias(name) for name in statuses),
            F.count_if(F.isnull("is_open")).alias("orphans"),
            F.count_if(F.isnull("status")).alias("unqueued"),
            (now - oldest_due_epoch).alias("oldest_due_age"),
        )
    )


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive when each run was queued, claimed, scored and removed from the change log.

    `latency_seconds` is the time from the end of the run's one-hour window until it was scored.
    """
    events = materialise(_queue_events(Warehouse(spark, data_dir).read(CELL_CHANGES)))

    def with_next_event(
        df: DataFrame, since_column: str, event: str, *extra_aggs: Column
    ) -> DataFrame:
        """Add `<event>_at`, the time of each run's first `event` at or after `since_column`."""
        next_events = (
            skew_aware_join(
                events.filter(F.col("event") == event),
                df.select("rowkey", since_column),
                ["rowkey"],
            )
            .filter(F.col("changed_at") >= F.col(since_column))
            .groupBy("rowkey")
            .agg(*extra_aggs, F.min("changed_at").alias(f"{event}_at"))
        )
        return df.join(next_events, "rowkey", "left")

    queued = events.filter("event = 'queued'")
    queued = queued.groupBy("rowkey").agg(F.min("changed_at").alias("queued_at"))
    claimed = with_next_event(
        queued, "queued_at", "claimed", F.count("*").alias("claims")
    )
    scored = with_next_event(queued, "queued_at", "scored").drop("queued_at")
    removed = with_next_event(scored, "scored_at", "removed")
    latency = F.unix_seconds("scored_at") - RUN_KEY.epoch() - WINDOW_SECONDS
    lifecycle = claimed.join(removed, "rowkey").fillna(0, "claims")
    return lifecycle.withColumn("latency_seconds", latency)


def _queue_events(changes: DataFrame) -> DataFrame:
    """Return the distinct `queued`, `claimed`, `scored` and `removed` events for valid run keys."""
    store, op = F.col("store"), F.col("op")

    def is_put_to(table: TableSpec, qualifier: str) -> Column:
        is_put = (op == "put") & F.isnotnull("cell")
        return (store == table.name) & is_put & (F.col("qualifier") == qualifier)

    event = (
        F.when(is_put_to(RUN_QUEUE, "cd") & is_waiting("cell"), "queued")
        .when(is_put_to(RUN_QUEUE, "cd") & (F.col("cell") == STATUS_RUNNING), "claimed")
        .when(
            is_put_to(SCENARIO_RUNS, "score") & number("cell", "bigint").isNotNull(),
            "scored",
        )
        .when((store == RUN_QUEUE.name) & (op == "delete"), "removed")
    )
    events = changes.select("rowkey", event.alias("event"), "changed_at", "change_id")
    return events.filter(RUN_KEY.matches() & F.isnotnull("event")).distinct()
