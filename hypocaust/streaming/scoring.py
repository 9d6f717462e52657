"""Streaming jobs that evaluate runs over their first hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.cells import TEMPERATURE_SENSOR, target_temperature
from hypocaust.functions.clock import (
    WINDOW_SECONDS,
    is_written_by,
    last_poll_before,
    next_poll,
    window_end,
)
from hypocaust.functions.keys import reading_key, time_sort_key
from hypocaust.jobs.loading import READINGS_PER_TASK, get_upload_time_range
from hypocaust.jobs.scoring import store_scores
from hypocaust.operators.joins import (
    skew_aware_join,
    in_window,
    has_max_seq,
    join_first_hour,
    prefilter_by_run_windows,
)
from hypocaust.operators.queue import is_due
from hypocaust.operators.scoring import (
    RUN_SETTINGS,
    SCORED_SENSORS,
    pack_by_arrival,
    score_at_poll_time,
)
from hypocaust.operators.strands import PACKED_READINGS_SCHEMA, subtract_readings
from hypocaust.session import materialise, task_count
from hypocaust.sources import decode
from hypocaust.sources.schemas import RUN_QUEUE, SCENARIO_RUNS, SENSOR_VALUES
from hypocaust.sources.tables import TableSpec
from hypocaust.streaming.job import StreamJob
from hypocaust.streaming.state import upsert_aggregates, append_dated, dated_table_spec

POLL_READINGS = dated_table_spec(
    "poll_readings", f"{PACKED_READINGS_SCHEMA}, arrival_poll BIGINT"
)
POLL_SCORES = TableSpec(
    "poll_scores",
    "rowkey STRING, poll_epoch BIGINT, outcome STRING, peak INT, on_seconds BIGINT, "
    "switches BIGINT, score BIGINT",
)

WATCHED_RUNS = dated_table_spec(
    "watched_runs", "rowkey STRING, hub STRING, start_epoch BIGINT, target BIGINT"
)
WATCHED_TEMPERATURES = dated_table_spec(
    "watched_temperatures", "hub STRING, epoch BIGINT, seq BIGINT, value INT"
)
TARGETS_REACHED = TableSpec(
    "targets_reached",
    "hub STRING, start_epoch BIGINT, target BIGINT, epoch BIGINT, seq BIGINT, value INT",
    key=("hub", "start_epoch", "target"),
)


class PollScoring(StreamJob):
    """Scores each queued run once, using readings received by the first poll after its first hour.

    The watermark is the maximum `written_at` seen, so uploads must arrive in that order. Once it
    passes a poll, all readings eligible for that poll are available, regardless of batch
    boundaries. Scoring writes use that poll as their idempotency key, so a batch that does not
    pass a new poll only stores its readings.
    """

    name = "poll_scoring"
    sources = (SENSOR_VALUES,)
    needs_order = True

    def apply(self, batch: DataFrame, step: str) -> None:
        min_written_at, watermark = get_upload_time_range(batch)
        if watermark is None:
            return
        self._keep_readings(batch, min_written_at, watermark, step)
        poll_epoch = last_poll_before(watermark)
        step = f"poll-{poll_epoch}"
        results = self.warehouse.log(POLL_SCORES).append(
            lambda: self._score_due(poll_epoch), step
        )
        scores = results.filter("outcome = 'scored'")
        if not scores.isEmpty():
            store_scores(self.warehouse, scores, step)
            self.warehouse.table(RUN_QUEUE).delete(scores, step)

    def result(self) -> DataFrame:
        return self.warehouse.log(POLL_SCORES).read()

    def _keep_readings(
        self, batch: DataFrame, min_written_at: int, watermark: int, step: str
    ) -> None:
        table = self.warehouse.log(POLL_READINGS)
        deadline = next_poll(F.col("epoch") + WINDOW_SECONDS)
        on_time_readings = decode.valid_readings(batch, SCORED_SENSORS).filter(
            is_written_by(deadline)
        )
        num_tasks = task_count(batch.sparkSession, batch.count(), READINGS_PER_TASK)
        packed = pack_by_arrival(on_time_readings, num_tasks)
        prev_watermark = table.mark()
        # Duplicates share `written_at`, so only deduplicate if this batch overlaps earlier ones.
        if prev_watermark is not None and min_written_at <= prev_watermark:
            in_overlap = F.col("arrival_poll") > last_poll_before(min_written_at)
            packed = subtract_readings(packed, table.read().filter(in_overlap))
        append_dated(table, packed, "epoch", step, mark=watermark)

    def _score_due(self, poll_epoch: int) -> DataFrame:
        queued = self.warehouse.queue().filter(is_due(poll_epoch)).select("rowkey")
        unprocessed = queued.join(self.result(), "rowkey", "left_anti")
        due_runs = materialise(
            unprocessed.join(self.warehouse.open_runs(), "rowkey").select(*RUN_SETTINGS)
        )
        readings = self.warehouse.log(POLL_READINGS).read_dates(
            due_runs, "start_epoch", window_end()
        )
        return score_at_poll_time(
            due_runs, prefilter_by_run_windows(readings, due_runs)
        )


class TargetWatch(StreamJob):
    """Finds each open run's first reading at or above its target, regardless of arrival order.

    Both sides are stored in dated tables rather than stream-stream join state, since either can be
    arbitrarily late. Each batch joins new runs with all readings, and new readings with all runs.
    Runs with the same hub, start time and target share one result row.
    """

    name = "target_watch"
    sources = (SCENARIO_RUNS, SENSOR_VALUES)

    def prepare(self, raw_runs: DataFrame, uploads: DataFrame) -> DataFrame:
        runs = decode.open_runs(decode.valid_runs(raw_runs)).select(
            "rowkey", "hub", "start_epoch", target_temperature().alias("target")
        )
        readings = decode.valid_readings(uploads, [TEMPERATURE_SENSOR])
        readings = readings.select("hub", "epoch", "seq", "value")
        return runs.unionByName(readings, allowMissingColumns=True)

    def apply(self, batch: DataFrame, step: str) -> None:
        runs_table, readings_table = map(
            self.warehouse.log, (WATCHED_RUNS, WATCHED_TEMPERATURES)
        )
        # Deduplicate equal values within a second: only the earliest can reach a target first.
        deduplicated = (
            batch.filter(F.isnotnull("value"))
            .groupBy("hub", "epoch", "value", has_max_seq())
            .agg(F.min("seq").alias("seq"))
        )
        new_runs = append_dated(
            runs_table, batch.filter(F.isnotnull("target")), "start_epoch", step
        )
        new_readings = append_dated(readings_table, deduplicated, "epoch", step)
        all_readings = readings_table.read_dates(new_runs, "start_epoch", window_end())
        all_runs = runs_table.read_dates(
            new_readings, "epoch", F.col("epoch") - WINDOW_SECONDS
        )
        new_keys, all_keys = (
            df.select(*TARGETS_REACHED.key).distinct() for df in (new_runs, all_runs)
        )
        joined = join_first_hour(new_keys, all_readings).union(
            join_first_hour(all_keys, new_readings)
        )
        hits = joined.filter(in_window(F.col("offset"), has_max_seq())).filter(
            "value >= target"
        )
        table = self.warehouse.table(TARGETS_REACHED)
        upsert_aggregates(
            table, materialise(_earliest_hit_per_run(hits)), _earliest_hit_per_run, step
        )

    def result(self) -> DataFrame:
        earliest_hits = self.warehouse.table(TARGETS_REACHED).read()
        runs = self.warehouse.log(WATCHED_RUNS).read().distinct()
        reached = skew_aware_join(runs, earliest_hits, TARGETS_REACHED.key)
        return reached.withColumn("sensor", F.lit(TEMPERATURE_SENSOR)).select(
            "rowkey",
            reading_key().alias("reading_key"),
            "value",
            (F.col("epoch") - F.col("start_epoch")).alias("reached_after"),
        )


def _earliest_hit_per_run(hits: DataFrame) -> DataFrame:
    return hits.groupBy(*TARGETS_REACHED.key).agg(
        *(
            F.min_by(name, time_sort_key()).alias(name)
            for name in ("epoch", "seq", "value")
        )
    )
