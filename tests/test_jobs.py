"""Test batch job outputs, idempotency and recovery from interrupted writes."""

import json
import os
import re
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hypocaust.jobs import learning, loading, scoring, upkeep
from hypocaust.jobs.loading import READINGS, get_quarantine_spec
from hypocaust.sources.cells import CELL_FORMATS
from hypocaust.sources.landing import read_weather_files
from hypocaust.sources.schemas import (
    CATALOG_CELLS,
    CELL_CHANGES,
    OUTSIDE_TEMP,
    RUN_QUEUE,
    SCENARIO_CATALOG,
    SCENARIO_RUNS,
    SENSOR_VALUES,
    WEATHER_DOCS,
)
from hypocaust.streaming import ReadingsIngest
from hypocaust.streaming.replay import replay
from tests.support import (
    HUB,
    NOW,
    TEMPERATURE,
    assert_rows_equal,
    run_equivalent_sql,
    catalog_row,
    create_df,
    utc_datetime,
    explain_plan,
    reading_row,
    reverse_epoch,
    collect_sorted_rows,
    run,
    scenario_key,
)

pytestmark = pytest.mark.side_by_side

START_EPOCH = NOW - 7_200
SECONDS_PER_DAY = 86_400

# Job name -> (job callable, output tables).
JOBS = {
    "score": (lambda w: scoring.score_and_store(w, "all"), [SCENARIO_RUNS, RUN_QUEUE]),
    "recover": (lambda w: scoring.recover_claims(w, NOW), [SCENARIO_RUNS, RUN_QUEUE]),
    "refresh": (lambda w: learning.refresh_per_hub(w, NOW), [SCENARIO_CATALOG]),
    "daily": (
        lambda w: learning.run_daily_cycle(w, NOW),
        [SCENARIO_RUNS, RUN_QUEUE, SCENARIO_CATALOG],
    ),
    "import": (
        lambda w: upkeep.import_cells(w, SCENARIO_CATALOG, w.read(CATALOG_CELLS)),
        [SCENARIO_CATALOG, get_quarantine_spec(upkeep.get_dump_spec(SCENARIO_CATALOG))],
    ),
    "compact": (upkeep.compact_catalog, [SCENARIO_CATALOG, upkeep.CATALOG_ARCHIVE]),
    "merge": (
        lambda w: upkeep.merge_changes(w, SCENARIO_RUNS, w.read(CELL_CHANGES)),
        [SCENARIO_RUNS, get_quarantine_spec(CELL_CHANGES)],
    ),
    "weather": (
        lambda w: loading.ingest_weather(w, w.read(WEATHER_DOCS)),
        [
            OUTSIDE_TEMP,
            get_quarantine_spec(OUTSIDE_TEMP),
            get_quarantine_spec(WEATHER_DOCS),
        ],
    ),
}


@pytest.mark.parametrize(("job", "written"), JOBS.values(), ids=JOBS)
def test_job_is_idempotent_when_interrupted_at_every_write(
    awkward, with_stops, job, written
):
    baseline = awkward.trial()
    interrupted = awkward.trial()
    job(baseline)
    assert with_stops(interrupted, job) >= len(written)
    job(interrupted)
    for table in written:
        assert collect_sorted_rows(interrupted.read(table)) == collect_sorted_rows(
            baseline.read(table)
        )
        assert collect_sorted_rows(baseline.read(table)) != collect_sorted_rows(
            awkward.table(table).read()
        )


def test_poll_claims_each_due_entry_once(make_warehouse):
    due_key = run(NOW - 3_601)[0]
    not_due_key = run(NOW - 3_600)[0]
    warehouse = make_warehouse(
        run_queue=[(due_key, None, None), (not_due_key, "tbc", "x")]
    )
    assert collect_sorted_rows(scoring.poll_queue(warehouse, NOW)) == [(due_key,)]
    assert collect_sorted_rows(scoring.poll_queue(warehouse, NOW)) == []
    assert_rows_equal(
        warehouse.read(RUN_QUEUE),
        [(due_key, "running", str(NOW)), (not_due_key, "tbc", "x")],
    )
    assert collect_sorted_rows(scoring.poll_queue(warehouse, NOW + 1)) == [
        (not_due_key,)
    ]


def test_hourly_cycle_updates_only_score_and_keeps_unscorable_runs_queued(
    make_warehouse,
):
    scorable = run(START_EPOCH, "+205", conditions=("x", None))
    no_data = run(START_EPOCH - SECONDS_PER_DAY)
    warehouse = make_warehouse(
        scenario_runs=[scorable, no_data],
        run_queue=[(scorable[0], "tbc", None), (no_data[0], "tbc", None)],
        sensor_values=[reading_row(TEMPERATURE, START_EPOCH + 60, 2_050)],
    )
    scoring.run_hourly_cycle(warehouse, NOW)
    expected = [(*scorable[:5], "60"), no_data[:6]]
    assert_rows_equal(warehouse.read(SCENARIO_RUNS).drop("written_at"), expected)
    assert collect_sorted_rows(warehouse.read(RUN_QUEUE)) == [
        (no_data[0], "running", str(NOW))
    ]
    scoring.recover_claims(warehouse, NOW + 3_601)
    assert collect_sorted_rows(warehouse.read(RUN_QUEUE).select("cd")) == [("tbc",)]


def test_requested_keys_are_rescored(spark, make_warehouse):
    requested = run(START_EPOCH, score=1)
    other = run(START_EPOCH + 1)
    warehouse = make_warehouse(
        scenario_runs=[requested, other],
        sensor_values=[reading_row(TEMPERATURE, START_EPOCH + 60, 2_050)],
    )
    keys_df = create_df(
        spark, "rowkey STRING", zip([requested[0], requested[0], "junk"])
    )
    outcomes_df = scoring.score_and_store(warehouse, "again", keys_df).select(
        "rowkey", "outcome"
    )
    assert_rows_equal(outcomes_df, [(requested[0], "scored"), ("junk", "no_run")])
    assert_rows_equal(
        warehouse.runs().select("rowkey", "score"),
        [(requested[0], 60), (other[0], None)],
    )


def test_rebuilt_queue_matches_open_runs(awkward):
    warehouse = awkward.trial()
    scoring.rebuild_queue(warehouse)
    assert_rows_equal(
        warehouse.read(RUN_QUEUE).select("rowkey"),
        warehouse.open_runs().select("rowkey"),
    )
    assert collect_sorted_rows(
        scoring.rebuild_queue(warehouse).select("action").distinct()
    ) == [("keep",)]


def test_merges_change_log_into_queue(awkward):
    warehouse = awkward.trial()
    upkeep.merge_changes(warehouse, RUN_QUEUE, warehouse.read(CELL_CHANGES))
    assert_rows_equal(
        warehouse.read(RUN_QUEUE),
        run_equivalent_sql(awkward.folder, "queue_state_stream"),
    )


def test_compaction_is_lossless(awkward):
    warehouse = awkward.trial()
    upkeep.compact_catalog(warehouse)
    combined_df = warehouse.read(SCENARIO_CATALOG).union(
        warehouse.read(upkeep.CATALOG_ARCHIVE)
    )
    assert_rows_equal(combined_df, awkward.read(SCENARIO_CATALOG))


def test_every_upload_is_loaded_or_quarantined_exactly_once(awkward, with_stops):
    warehouse = awkward.trial()
    for day in (
        date(2024, 2, 29),
        date(2024, 2, 29),
        date(2024, 1, 1),
        date(2024, 3, 1),
    ):
        with_stops(warehouse, partial(loading.load_increment, through=day))
    assert warehouse.log(READINGS).mark() == NOW * 10**6 + 1
    assert loading.load_readings(warehouse).isEmpty()
    loaded_df = warehouse.log(READINGS).read().select("rowkey")
    quarantined_df = warehouse.read(get_quarantine_spec(SENSOR_VALUES)).select("rowkey")
    assert_rows_equal(
        loaded_df.union(quarantined_df),
        awkward.read(SENSOR_VALUES).select("rowkey").distinct(),
    )


def test_late_readings_append_to_event_date_partition_without_rewriting_files(
    make_warehouse,
):
    warehouse = make_warehouse(
        sensor_values=[
            reading_row(TEMPERATURE, 10, 1),
            reading_row(TEMPERATURE, SECONDS_PER_DAY + 10, 2),
            reading_row(TEMPERATURE, 20, 3, written=utc_datetime(2 * SECONDS_PER_DAY)),
        ]
    )

    def get_file_mtimes() -> dict[Path, int]:
        paths = Path(warehouse.folder, READINGS.name).rglob("reading_date=*/*.parquet")
        return {path: path.stat().st_mtime_ns for path in paths}

    loading.load_increment(warehouse, date(1970, 1, 2))
    mtimes_before = get_file_mtimes()
    loading.load_increment(warehouse, date(1970, 1, 3))
    assert mtimes_before.items() < get_file_mtimes().items()
    assert [path.parent.name for path in get_file_mtimes().keys() - mtimes_before] == [
        "reading_date=1970-01-01"
    ]

    first_day_df = loading.read_readings_between(warehouse, 0, 20, hub=HUB)
    assert collect_sorted_rows(first_day_df.select("value").distinct()) == [(1,), (3,)]
    assert re.search(
        r"PartitionFilters: .*reading_date.* <= 1970-01-01", explain_plan(first_day_df)
    )
    assert f"EqualTo(hub,{HUB})" in explain_plan(first_day_df)


def test_new_upload_for_already_loaded_day_is_scored_and_loaded_once(
    spark, make_warehouse
):
    early = reading_row(TEMPERATURE, START_EPOCH - 50, 1)
    later = reading_row(TEMPERATURE, START_EPOCH + 60, 2_050)
    same_write_time = reading_row(TEMPERATURE, START_EPOCH - 51, 2, written=early[-1])
    warehouse = make_warehouse(sensor_values=[early], scenario_runs=[run(START_EPOCH)])
    loading.load_increment(warehouse, date(2024, 3, 1))
    warehouse.table(SENSOR_VALUES).upsert(
        create_df(spark, SENSOR_VALUES.schema, [same_write_time, later])
    )
    assert collect_sorted_rows(
        scoring.score_and_store(warehouse.trial(), "all").select("score")
    ) == [(60,)]
    for _ in range(2):
        loading.load_increment(warehouse, date(2024, 3, 2))
        assert collect_sorted_rows(warehouse.log(READINGS).read().select("value")) == [
            (1,),
            (2,),
            (2_050,),
        ]


LOADERS = {
    "plain": loading.load_readings,
    "incremental": loading.load_increment,
    "streamed": lambda warehouse: replay(ReadingsIngest(warehouse), batches=2),
}


@pytest.mark.parametrize("load", LOADERS.values(), ids=LOADERS)
def test_trial_reads_prune_partitions_and_push_down_watermark_after_load(
    make_warehouse, load
):
    uploads = [
        reading_row(TEMPERATURE, day * SECONDS_PER_DAY + 5_000, day) for day in range(4)
    ]
    warehouse = make_warehouse(
        sensor_values=uploads, scenario_runs=[run(SECONDS_PER_DAY + 4_000)]
    )
    load(warehouse)
    trial = warehouse.trial()
    for readings_df in (
        loading.read_readings_for_runs(trial, trial.open_runs(), TEMPERATURE),
        loading.read_readings_between(trial, SECONDS_PER_DAY, SECONDS_PER_DAY + 9_000),
    ):
        assert collect_sorted_rows(readings_df.select("value").filter("value < 3")) == [
            (1,)
        ]
        assert re.search(
            r"PartitionFilters: .*reading_date.*1970-01-02", explain_plan(readings_df)
        )
        assert "GreaterThanOrEqual(written_at,1970-01-04" in explain_plan(readings_df)


def test_landed_uploads_do_not_advance_watermark_past_unloaded_export(
    spark, make_warehouse
):
    warehouse = make_warehouse(sensor_values=[reading_row(TEMPERATURE, 20, 2)])
    for step, epochs in (("around", (10, 30)), ("after", (40,))):
        uploads = [reading_row(TEMPERATURE, epoch, epoch // 10) for epoch in epochs]
        loading.load_uploads(
            warehouse, create_df(spark, SENSOR_VALUES.schema, uploads), step
        )
    values_df = loading.read_readings_between(warehouse, 0, 99).select("value")
    assert collect_sorted_rows(values_df) == [(1,), (2,), (3,), (4,)]


def test_retry_after_archive_write_creates_no_duplicates(make_warehouse):
    warehouse = make_warehouse(sensor_values=[reading_row(TEMPERATURE, 5, 1)])
    archive = warehouse.log(loading.ARCHIVED_READINGS)
    archive.append(loading.load_readings(warehouse))
    upkeep.archive_readings(warehouse, NOW)
    assert (archive.read().count(), warehouse.log(READINGS).read().count()) == (1, 0)
    warehouse.table(SENSOR_VALUES).replace(warehouse.read(SENSOR_VALUES).limit(0))
    assert collect_sorted_rows(
        loading.read_readings_between(warehouse, 0, 9).select("value")
    ) == [(1,)]


def test_regressed_hub_is_rolled_back_once(make_warehouse, with_stops):
    old_key = scenario_key(1, 100)
    new_key = scenario_key(1, 200)
    added_key = scenario_key(2, 200)
    catalog = [
        catalog_row(old_key, "+1", None),
        catalog_row(new_key, "2"),
        catalog_row(added_key, "3"),
    ]
    runs = [run(1, score=10, scenario=old_key), run(2, score=11, scenario=added_key)]
    warehouse = make_warehouse(scenario_catalog=catalog, scenario_runs=runs)
    with_stops(warehouse, partial(learning.roll_back, now=NOW))
    latest_df = learning.roll_back(warehouse, NOW).select(
        "rowkey", "source_key", "newest_mean"
    )
    assert_rows_equal(
        latest_df, [(scenario_key(1, NOW), old_key, 11), (added_key, None, 11)]
    )
    restored_row = (scenario_key(1, NOW), *catalog[0][1:5], str(NOW), *catalog[0][6:])
    assert_rows_equal(warehouse.read(SCENARIO_CATALOG), [*catalog, restored_row])


def test_runs_with_malformed_keys_are_quarantined(make_warehouse):
    warehouse = make_warehouse(
        scenario_runs=[run(1, settemp="x"), ("junk", *run(2)[1:])]
    )
    assert collect_sorted_rows(
        loading.load_runs(warehouse).select("start_epoch", "stage")
    ) == [(1, "open")]
    quarantined_df = warehouse.read(get_quarantine_spec(SCENARIO_RUNS))
    assert collect_sorted_rows(
        quarantined_df.select("rowkey", "settemp", "reason")
    ) == [("junk", "205", "bad_key")]


@pytest.mark.parametrize("file_format", CELL_FORMATS)
def test_cell_export_import_round_trip(make_warehouse, file_format):
    # Synthetic strings that stress each file format's quoting, escaping and null handling.
    latest_row = catalog_row(
        scenario_key(1, 9), "", controls=['a,"b"\n', " ", "\\N", "°", None, "\0"]
    )
    source = make_warehouse(
        scenario_catalog=[latest_row, catalog_row(scenario_key(2, 8))]
    )
    cells_df = upkeep.export_catalog(source, f"{source.folder}/cells", file_format)
    target = make_warehouse()
    upkeep.import_cells(target, SCENARIO_CATALOG, cells_df)
    assert collect_sorted_rows(target.read(SCENARIO_CATALOG)) == [latest_row]


def test_exported_cells_are_sorted(awkward, new_folder):
    export_dir = new_folder() / "cells"
    upkeep.export_catalog(awkward, str(export_dir))
    parts = map(pq.read_table, sorted(export_dir.glob("*.parquet")))
    cell_keys = [
        (row["rowkey"], row["qualifier"]) for part in parts for row in part.to_pylist()
    ]
    assert cell_keys and cell_keys == sorted(cell_keys)


def test_ingests_weather_responses_from_json_files(spark, make_warehouse, new_folder):
    partition_dir = new_folder() / "location_id=7"
    partition_dir.mkdir()
    (partition_dir / "a.json").write_text(
        json.dumps({"main": {"temp": 280.65}, "dt": 60}, indent=1)
    )
    (partition_dir / "b.json").write_text(
        json.dumps({"main": {"temp": "280.65"}, "dt": 120})
    )
    warehouse = make_warehouse(
        outside_temp=[(7, reverse_epoch(60), "1"), (7, reverse_epoch(0), "+2")]
    )
    loading.ingest_weather(
        warehouse, read_weather_files(spark, str(partition_dir.parent))
    )
    assert_rows_equal(
        warehouse.read(OUTSIDE_TEMP),
        [(7, reverse_epoch(60), "750"), (7, reverse_epoch(0), "+2")],
    )
    reasons_df = warehouse.read(get_quarantine_spec(WEATHER_DOCS)).select("reason")
    assert collect_sorted_rows(reasons_df) == [("no_temperature",)]


def test_weather_ingest_breaks_mtime_ties_by_last_file_name(
    spark, make_warehouse, new_folder
):
    partition_dir = new_folder() / "location_id=7"
    partition_dir.mkdir()
    for i in range(8):
        response_path = partition_dir / f"{i}.json"
        response_path.write_text(json.dumps({"main": {"temp": 273.15 + i}, "dt": 60}))
        os.utime(response_path, (NOW, NOW))
    warehouse = make_warehouse()
    loading.ingest_weather(
        warehouse, read_weather_files(spark, str(partition_dir.parent))
    )
    assert collect_sorted_rows(warehouse.read(OUTSIDE_TEMP)) == [
        (7, reverse_epoch(60), "700")
    ]
