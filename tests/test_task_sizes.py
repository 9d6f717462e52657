"""Tests that the data volume per task stays constant as the fleet grows."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from hypocaust import Warehouse
from hypocaust.functions.cells import STATUS_WAITING
from hypocaust.operators.scoring import score_runs
from hypocaust.operators.strands import pack_readings
from hypocaust.plans import all_plans
from hypocaust.plans.defaults import SNAPSHOT_EPOCH
from hypocaust.session import RECOMMENDED_SETTINGS
from hypocaust.streaming.replay import _cut
from tests.support import BOILER, NOW, TEMPERATURE, explain_plan, reading_row, run


def count_tasks(spark, make_warehouse, plan_name: str, num_runs: int) -> int:
    start_epochs = range(NOW, NOW + 600 * num_runs, 600)
    readings = [
        reading_row(sensor, epoch, 1)
        for epoch in start_epochs
        for sensor in (BOILER, TEMPERATURE)
    ]
    warehouse = make_warehouse(
        scenario_runs=list(map(run, start_epochs)), sensor_values=readings
    )
    plan_text = explain_plan(all_plans()[plan_name](spark, warehouse.folder))
    (num_partitions,) = re.findall(
        r"hashpartitioning\(hub#\d+, epoch#\d+L, (\d+)\), REPARTITION", plan_text
    )
    return int(num_partitions)


def test_switch_detection_partitions_scale_with_reading_count(
    spark, make_warehouse, monkeypatch
):
    monkeypatch.setattr("hypocaust.plans.sensors.READINGS_PER_TASK", 3)
    assert count_tasks(spark, make_warehouse, "boiler_switch_events", 600) == 400


def test_scenario_catalog_join_does_not_broadcast(spark, awkward, monkeypatch):
    captured_plans = []

    def capture_plan(df):
        captured_plans.append(explain_plan(df))
        return df

    monkeypatch.setattr("hypocaust.plans.heating.materialise", capture_plan)
    all_plans()["scenario_adherence"](spark, awkward.folder)
    (plan_text,) = captured_plans
    assert "scenario_catalog.parquet" in plan_text
    assert "Broadcast" not in plan_text


@pytest.fixture(scope="module")
def many_due_runs(make_warehouse):
    start_epochs = range(SNAPSHOT_EPOCH - 600 * 700, SNAPSHOT_EPOCH - 600 * 100, 600)
    readings = [
        reading_row(sensor, epoch, 1)
        for epoch in start_epochs
        for sensor in (BOILER, TEMPERATURE)
    ]
    runs = list(map(run, start_epochs))
    queue_rows = [(row[0], STATUS_WAITING, None) for row in runs]
    return make_warehouse(
        scenario_runs=runs, sensor_values=readings, run_queue=queue_rows
    )


def test_scoring_shuffle_partitions_scale_with_run_count(many_due_runs, monkeypatch):
    monkeypatch.setattr("hypocaust.operators.scoring.RUNS_PER_TASK", 2)
    plan_text = explain_plan(
        score_runs(many_due_runs.open_runs(), many_due_runs.readings())
    )
    last_partition_keys = re.findall(r"(\w+)#\d+L?, 300\), REPARTITION", plan_text)
    assert sorted(last_partition_keys) == ["edge", "epoch", "share", "slot", "slot"]


def test_large_history_is_split_into_batches_without_sorting(
    spark, tmp_path, monkeypatch
):
    history_df = spark.range(900).selectExpr(
        "id", "timestamp_seconds(nullif(id, 5)) AS written_at"
    )
    _cut(history_df, "written_at", 3, f"{tmp_path}/sorted")
    monkeypatch.setitem(_cut.__globals__, "MAX_SORTED_ROWS", 100)
    monkeypatch.delattr(type(history_df.write), "partitionBy")
    _cut(history_df, "written_at", 3, f"{tmp_path}/plain")
    unsorted_df, sorted_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("plain", "sorted")
    )
    assert unsorted_df.count() == 900
    assert sorted(unsorted_df.collect()) == sorted(sorted_df.collect())


@pytest.mark.parametrize(
    "plan",
    [
        "daily_learning_cycle",
        "score_stream",
    ],
)
def test_readings_are_scanned_in_small_splits(spark, many_due_runs, monkeypatch, plan):
    def raise_with_partition_count(raw_df, *sensors):
        raise InterruptedError(f"{raw_df.rdd.getNumPartitions()} tasks scan")

    session = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    session.conf.unset(split_size_key)
    monkeypatch.setitem(RECOMMENDED_SETTINGS, split_size_key, "100")
    monkeypatch.setattr(
        "hypocaust.sources.decode.valid_readings", raise_with_partition_count
    )
    with pytest.raises(
        (InterruptedError, StreamingQueryException), match=r"\d{2,} tasks scan"
    ):
        all_plans()[plan](session, many_due_runs.folder)


def test_warehouse_preserves_user_configured_split_size(spark, many_due_runs):
    session = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(split_size_key, "64m")
    Warehouse(session, many_due_runs.folder)
    assert session.conf.get(split_size_key) == "64m"
