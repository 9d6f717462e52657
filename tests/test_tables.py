"""Tests for transactional tables and the warehouse that manages them."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hypocaust import Warehouse
from hypocaust.sources import files, tables
from hypocaust.sources.schemas import HUBS
from hypocaust.sources.tables import TableSpec
from tests.support import create_df, collect_sorted_rows

NOTES_SPEC = TableSpec("notes", HUBS.schema)


@pytest.fixture
def hubs(spark):
    return lambda *rows: create_df(spark, HUBS.schema, rows)


def test_upserts_and_deletes_are_merged_with_export_on_read(make_warehouse, hubs):
    table = make_warehouse(hubs=[("a", 1), ("b", 2), ("c", 3)]).table(HUBS)
    original_df = table.read()
    table.upsert(hubs(("a", 10), ("d", 4)))
    table.delete(hubs(("b", 0), ("d", 0)))
    table.upsert(hubs(("b", None)))
    assert sorted(collect_sorted_rows(table.read())) == [
        ("a", 10),
        ("b", None),
        ("c", 3),
    ]
    assert collect_sorted_rows(original_df) == [("a", 1), ("b", 2), ("c", 3)]


def test_append_is_idempotent_per_step(make_warehouse, hubs):
    log = make_warehouse().log(NOTES_SPEC)
    log.append(hubs(("a", 1)), "first")
    assert collect_sorted_rows(
        log.append(lambda: pytest.fail("worked out twice"), "first")
    ) == [("a", 1)]
    assert collect_sorted_rows(log.read()) == [("a", 1)]


def test_failed_write_commits_no_rows(make_warehouse, hubs):
    log = make_warehouse().log(NOTES_SPEC)
    failing_col = F.when(F.col("hub") == "b", F.raise_error("stopped")).otherwise(
        F.col("location_id")
    )
    with pytest.raises(PySparkException):
        log.append(
            hubs(("a", 1), ("b", 2))
            .repartition(2)
            .withColumn("location_id", failing_col),
            "s",
        )
    assert not log.has("s")
    assert collect_sorted_rows(log.read()) == []


def test_stale_writer_fails_on_commit_conflict(make_warehouse, hubs):
    log = make_warehouse().log(NOTES_SPEC)

    def build_df_after_competing_commit():
        log.append(hubs(("quick", 1)))
        return hubs(("slow", 2))

    with pytest.raises(RuntimeError, match="another job"):
        log.append(build_df_after_competing_commit)
    assert collect_sorted_rows(log.read()) == [("quick", 1)]


def test_exactly_one_concurrent_writer_commits(make_warehouse, hubs, monkeypatch):
    log = make_warehouse().log(NOTES_SPEC)
    writer_names = "abcd"
    staging_barrier = Barrier(len(writer_names))
    original_publish = files.publish

    def publish_after_barrier(*args) -> None:
        staging_barrier.wait(timeout=120)
        original_publish(*args)

    monkeypatch.setattr(files, "publish", publish_after_barrier)
    with ThreadPoolExecutor(len(writer_names)) as pool:
        futures = {
            name: pool.submit(log.append, hubs((name, 1)), name)
            for name in writer_names
        }
    (winner,) = (name for name, future in futures.items() if future.exception() is None)
    assert [commit.step for commit in log.commits()] == [winner]
    assert collect_sorted_rows(log.read()) == [(winner, 1)]


def test_changes_are_compacted_into_snapshot_at_threshold(
    make_warehouse, hubs, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_SNAPSHOT", 2)
    table = make_warehouse(hubs=[("a", 0), ("b", 0)]).table(HUBS)
    for location_id in (1, 2, 3, 1):
        table.upsert(hubs(("a", location_id)), f"step-{location_id}")
    assert [commit.kind for commit in table.commits()] == [
        "change",
        "change",
        "snapshot",
        "change",
    ]
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 0)]


def test_rejects_path_traversal_in_step_name(make_warehouse, hubs):
    with pytest.raises(ValueError, match="step name"):
        make_warehouse().log(NOTES_SPEC).append(hubs(), "../elsewhere")


def test_trial_writes_are_isolated_from_parent_warehouse(make_warehouse, hubs):
    warehouse = make_warehouse(hubs=[("a", 1)])
    warehouse.table(HUBS).upsert(hubs(("b", 2)))
    trial_warehouse = warehouse.trial()
    trial_warehouse.table(HUBS).delete(hubs(("a", 1)))
    assert collect_sorted_rows(trial_warehouse.read(HUBS)) == [("b", 2)]
    assert collect_sorted_rows(warehouse.read(HUBS)) == [("a", 1), ("b", 2)]


def test_export_outside_warehouse_folder_requires_explicit_path(
    spark, make_warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError, match="hubs"):
        Warehouse(spark, tmp_path).read(HUBS)
    external_path = f"{make_warehouse(hubs=[('a', 1)]).folder}/hubs.parquet"
    assert collect_sorted_rows(
        Warehouse(spark, tmp_path, {"hubs": external_path}).read(HUBS)
    ) == [("a", 1)]
