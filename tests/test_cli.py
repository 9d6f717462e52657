"""End-to-end tests of the CLI commands on a single-hub warehouse."""

import json

import pytest

from hypocaust.cli import main
from hypocaust.jobs.loading import ARCHIVED_READINGS, READINGS, REJECTED_CELLS, RUNS
from hypocaust.sources.schemas import (
    OUTSIDE_TEMP,
    RUN_QUEUE,
    SCENARIO_CATALOG,
    SENSOR_VALUES,
)
from tests.support import (
    NOW,
    TEMPERATURE,
    catalog_row,
    utc_datetime,
    reading_row,
    reverse_epoch,
    collect_sorted_rows,
    run,
    scenario_key,
    write_rows,
)

START = NOW - 7_200
RUN_ROWKEY = run(START)[0]


@pytest.fixture
def house(make_warehouse):
    return make_warehouse(
        scenario_runs=[run(START), run(NOW)],
        run_queue=[(RUN_ROWKEY, "tbc", None)],
        sensor_values=[
            reading_row(TEMPERATURE, START + 60, 2_050),
            reading_row(TEMPERATURE, 5, "x"),
        ],
        scenario_catalog=[
            catalog_row(scenario_key()),
            catalog_row(scenario_key(version=5)),
        ],
        weather_docs=[
            (1, 7, utc_datetime(NOW), json.dumps({"main": {"temp": 280.65}, "dt": NOW}))
        ],
        cell_changes=[
            (1, "scenario_runs", RUN_ROWKEY, "put", "settemp", "210", utc_datetime(NOW))
        ],
    )


def call(command: str, warehouse, *options) -> None:
    main([command, warehouse.folder, *map(str, options)])


@pytest.mark.parametrize("groups", ["hub", "fleet", "preset"])
def test_refresh_publishes_hourly_scores(house, groups):
    call("hourly", house, "--now", NOW)
    call("refresh", house, "--now", NOW, "--groups", groups, "--clusters", 2)
    latest_catalog = house.catalog().filter(f"version_epoch = {NOW}")
    assert collect_sorted_rows(latest_catalog.select("grp", "score")) == [("0", 60)]


def test_score_reads_keys_claimed_by_poll(house, tmp_path):
    call("poll", house, "--now", NOW, "--output", tmp_path / "keys")
    call("score", house, "--now", NOW, "--keys-from", tmp_path / "keys")
    assert collect_sorted_rows(house.scored_runs().select("rowkey", "score")) == [
        (RUN_ROWKEY, 60)
    ]
    call("rebuild-queue", house)
    assert collect_sorted_rows(house.read(RUN_QUEUE)) == [(run(NOW)[0], "tbc", None)]


def test_stale_claim_is_recovered_and_used_for_training(spark, house, tmp_path):
    call("poll", house, "--now", NOW)
    call("recover", house, "--now", NOW + 61, "--timeout", 60)
    call("save-model", house, "--model", tmp_path / "model")
    call(
        "apply-model",
        house,
        "--model",
        tmp_path / "model",
        "--output",
        tmp_path / "advice",
    )
    recommendations = spark.read.parquet(str(tmp_path / "advice")).select(
        "best_key", "expected_score"
    )
    assert collect_sorted_rows(recommendations) == [(scenario_key(), 60)]


def test_exported_catalog_version_imports_into_another_warehouse(
    house, make_warehouse, tmp_path
):
    call("daily", house, "--now", NOW)
    call("compact-catalog", house)
    assert house.catalog().count() == 2
    call("export-catalog", house, "--cells", tmp_path / "cells")
    target = make_warehouse()
    call(
        "import-cells",
        target,
        "--cells",
        tmp_path / "cells",
        "--into",
        SCENARIO_CATALOG.name,
    )
    assert collect_sorted_rows(target.catalog().select("version_epoch", "score")) == [
        (NOW, 60)
    ]


def test_load_commands_populate_tables(house):
    for command in ("merge-changes", "load-runs", "validate", "weather"):
        call(command, house)
    call("load-readings", house, "--through", "2024-03-01")
    assert collect_sorted_rows(house.read(RUNS).select("settemp")) == [(205,), (210,)]
    assert collect_sorted_rows(house.read(REJECTED_CELLS).select("raw_text")) == [
        ("x",)
    ]
    assert collect_sorted_rows(house.read(OUTSIDE_TEMP)) == [
        (7, reverse_epoch(NOW), "750")
    ]
    assert collect_sorted_rows(house.log(READINGS).read().select("value")) == [(2_050,)]


def test_export_rollback_and_archive_commands(spark, house, tmp_path):
    call("export-cycle", house, "--now", NOW, "--writes", tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 4
    call("roll-back", house, "--now", NOW)
    assert house.catalog().count() == 2
    call("archive-readings", house, "--now", NOW, "--keep-seconds", 60)
    assert house.log(ARCHIVED_READINGS).read().count() == 1


def test_follow_weather_ingests_responses_into_outside_temp(house, tmp_path):
    (tmp_path / "location_id=7").mkdir()
    (tmp_path / "location_id=7" / "a.json").write_text(
        '{"main": {"temp": 280.65}, "dt": 60}'
    )
    call("follow-weather", house, "--answers", tmp_path)
    assert collect_sorted_rows(house.read(OUTSIDE_TEMP)) == [
        (7, reverse_epoch(60), "750")
    ]


def test_table_option_overrides_source_path(house, tmp_path):
    write_rows(
        tmp_path / "0.parquet",
        SENSOR_VALUES,
        [reading_row(TEMPERATURE, START + 7, 2_050)],
    )
    call(
        "score",
        house,
        "--key",
        RUN_ROWKEY,
        "--table",
        f"{SENSOR_VALUES.name}={tmp_path}",
    )
    assert collect_sorted_rows(house.scored_runs().select("score")) == [(7,)]


def test_stream_resumes_after_backfill_and_feeds_scoring(house, tmp_path):
    landing_file = tmp_path / SENSOR_VALUES.name / "0.parquet"
    write_rows(
        landing_file, SENSOR_VALUES, [reading_row(TEMPERATURE, START + 90, 2_050)]
    )
    call("backfill", house, "readings_ingest", "--batches", 1)
    call("stream", house, "readings_ingest", "--landing", tmp_path)
    assert collect_sorted_rows(house.log(READINGS).read().select("epoch")) == [
        (START + 60,),
        (START + 90,),
    ]
    with pytest.raises(FileExistsError):
        call("backfill", house, "readings_ingest")
    call("hourly", house, "--now", NOW)
    assert collect_sorted_rows(house.scored_runs().select("score")) == [(90,)]


def test_report_accepts_options_and_is_read_only(house, capsys):
    call("report", house, "queue_claim", "--set", f"now={NOW + 5}")
    assert f"running|{NOW + 5}" in capsys.readouterr().out
    assert collect_sorted_rows(house.read(RUN_QUEUE)) == [(RUN_ROWKEY, "tbc", None)]


def test_rejects_unknown_table_name(house):
    with pytest.raises(SystemExit):
        call("hourly", house, "--table", "run_queues=elsewhere")
