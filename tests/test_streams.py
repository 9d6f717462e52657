"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from functools import partial
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest

from hypocaust import Warehouse, streaming
from hypocaust.jobs.loading import READINGS
from hypocaust.sources.landing import read_landing_stream
from hypocaust.sources.schemas import RUN_QUEUE, SCENARIO_RUNS, SENSOR_VALUES
from hypocaust.streaming.replay import ARRIVAL_COLUMNS, replay
from tests.awkward import generate_edge_case_tables
from tests.support import (
    BOILER,
    HUB,
    TEMPERATURE,
    assert_rows_equal,
    run_equivalent_sql,
    utc_datetime,
    reading_row,
    collect_sorted_rows,
    run,
    write_rows,
)

pytestmark = pytest.mark.side_by_side

EDGE_CASE_TABLES = generate_edge_case_tables(seed=2)

# (job class, name of the SQL query for its final result, whether input may arrive out of order)
STREAMING_JOBS = [
    (streaming.ReadingsIngest, "readings_stream_ingest", True),
    (streaming.WeatherIngest, "weather_stream", True),
    (streaming.OutsideTemperatures, "outside_temp_stream", True),
    (streaming.QueueMirror, "queue_state_stream", True),
    (streaming.BestScenarios, "best_scenario_stream", True),
    (streaming.TargetWatch, "target_reached_stream", True),
    (streaming.BoilerUsage, "boiler_usage_stream", True),
    (streaming.HeatingSessions, "heating_session_stream", True),
    (streaming.PollScoring, "score_stream", False),
    (streaming.TemperatureSpans, "temperature_window_stream", True),
    (streaming.SilenceAlerts, "hub_silence_stream", False),
]


def write_source_files(job: streaming.StreamJob, *source_rows: list[tuple]) -> None:
    """Write one Parquet file to the landing directory of each source of `job`."""
    for spec, rows in zip(job.sources, source_rows, strict=True):
        source_dir = Path(job.warehouse.folder, "landing", spec.name)
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", spec, rows
        )


def work_off(kind: type[streaming.StreamJob], warehouse: Warehouse) -> None:
    """Start a new instance of the job and wait for it to process all available files."""
    landing_dir = f"{warehouse.folder}/landing"
    streams = (
        read_landing_stream(warehouse.spark, spec, f"{landing_dir}/{spec.name}")
        for spec in kind.sources
    )
    kind(warehouse).start(*streams).awaitTermination()


def write_and_process_batch(
    job: streaming.StreamJob, *source_rows: list[tuple]
) -> None:
    write_source_files(job, *source_rows)
    work_off(type(job), job.warehouse)


def ingest_in_two_batches(
    job: streaming.StreamJob, with_stops, any_order: bool
) -> None:
    """Ingest the edge-case tables in two uneven batches, interrupting the second at every write."""
    source_rows = []
    for spec in job.sources:
        rows = Random(0).sample(
            EDGE_CASE_TABLES[spec.name], len(EDGE_CASE_TABLES[spec.name])
        )
        arrival_key = itemgetter(spec.columns.index(ARRIVAL_COLUMNS[spec]))
        source_rows.append(rows if any_order else sorted(rows, key=arrival_key))
    write_and_process_batch(job, *(rows[: len(rows) * 3 // 5] for rows in source_rows))
    write_source_files(job, *(rows[len(rows) * 3 // 5 :] for rows in source_rows))
    assert with_stops(job.warehouse, partial(work_off, type(job))) > 0


@pytest.mark.parametrize(
    ("kind", "sql", "any_order"),
    STREAMING_JOBS,
    ids=[case[1] for case in STREAMING_JOBS],
)
def test_stream_recovers_from_interrupted_writes(
    make_warehouse, with_stops, kind, sql, any_order
):
    job = kind(make_warehouse(**EDGE_CASE_TABLES))
    ingest_in_two_batches(job, with_stops, any_order)
    assert_rows_equal(job.result(), run_equivalent_sql(job.warehouse.folder, sql))
    if kind is streaming.ReadingsIngest:
        typed_df = job.warehouse.log(READINGS).read().drop("sender", "written_at")
        assert_rows_equal(
            typed_df, run_equivalent_sql(job.warehouse.folder, "readings_load")
        )


@pytest.mark.parametrize("kind", streaming.STREAM_JOBS)
def test_empty_batch_produces_no_output(make_warehouse, kind):
    job = kind(make_warehouse())
    write_and_process_batch(job, *([] for _ in kind.sources))
    assert job.result().isEmpty()


def test_seasonal_centres_match_weekly_reference_calculation(
    make_warehouse, with_stops
):
    job = streaming.SeasonalCentres(make_warehouse(**EDGE_CASE_TABLES))
    ingest_in_two_batches(job, with_stops, any_order=True)
    written_at_by_key = {row[0]: row[-1] for row in EDGE_CASE_TABLES["scenario_runs"]}
    points_by_week = {}
    for row in run_equivalent_sql(job.warehouse.folder, "scored_runs").to_pylist():
        day = written_at_by_key[row["rowkey"]].date()
        week_start = day.fromordinal(day.toordinal() - day.weekday())
        points_by_week.setdefault(week_start, []).append(
            complex(row["outtempdif"], row["tempdif"])
        )
    presets = sorted(EDGE_CASE_TABLES["preset_centres"])
    centres = {cluster: complex(x, y) for cluster, x, y in presets}
    weights = dict.fromkeys(centres, 0.0)
    expected = []
    for week_start, points in sorted(points_by_week.items()):
        points_by_cluster = {cluster: [] for cluster in centres}
        for point in points:
            points_by_cluster[
                min(
                    (abs(point - centre), cluster_id)
                    for cluster_id, centre in centres.items()
                )[1]
            ].append(point)
        for cluster, cluster_points in points_by_cluster.items():
            decayed_weight = weights[cluster] / 2
            weights[cluster] = decayed_weight + len(cluster_points)
            if cluster_points:
                centres[cluster] = (
                    decayed_weight * centres[cluster] + sum(cluster_points)
                ) / weights[cluster]
            coordinates = centres[cluster].real, centres[cluster].imag
            expected.append(
                (
                    week_start,
                    cluster,
                    len(cluster_points),
                    *coordinates,
                    weights[cluster],
                )
            )
    assert_rows_equal(job.result(), expected)


def test_run_is_scored_and_dequeued_only_after_its_poll_time(make_warehouse):
    rowkey = run(0)[0]
    warehouse = make_warehouse(
        scenario_runs=[run(0)], run_queue=[(rowkey, "tbc", None)]
    )
    job = streaming.PollScoring(warehouse)
    write_and_process_batch(
        job, [reading_row(TEMPERATURE, 60, 2_050, written=utc_datetime(3_900))]
    )
    assert job.result().isEmpty()
    write_and_process_batch(
        job, [reading_row(TEMPERATURE, 90, 8_500, written=utc_datetime(3_900, 1))]
    )
    assert collect_sorted_rows(
        job.result().select("rowkey", "poll_epoch", "score")
    ) == [(rowkey, 3_900, 60)]
    assert collect_sorted_rows(warehouse.runs().select("score")) == [(60,)]
    assert warehouse.read(RUN_QUEUE).isEmpty()


def test_silence_alert_is_emitted_before_hub_resumes(make_warehouse):
    job = streaming.SilenceAlerts(make_warehouse())
    write_and_process_batch(
        job, [reading_row(BOILER, 0, 0), reading_row(BOILER, 4_000, 0, hub="ffffffff")]
    )
    alert_exprs = ["sender", "unix_seconds(back_at)", "silent_seconds"]
    assert collect_sorted_rows(job.result().selectExpr(alert_exprs)) == [
        (HUB, None, 4_000)
    ]
    write_and_process_batch(job, [reading_row(BOILER, 5_000, 0)])
    assert collect_sorted_rows(job.result().selectExpr(alert_exprs)) == [
        (HUB, 5_000, 5_000)
    ]


def test_late_reading_merges_two_sessions(make_warehouse):
    job = streaming.HeatingSessions(make_warehouse())
    write_and_process_batch(
        job, [reading_row(BOILER, 100, 1), reading_row(BOILER, 1_900, 1)]
    )
    assert job.result().count() == 2
    write_and_process_batch(
        job,
        [
            reading_row(BOILER, 1_900, 1),
            reading_row(BOILER, 1_000, 1, written=utc_datetime(2_000)),
        ],
    )
    assert collect_sorted_rows(job.result()) == [(HUB, 100, 1_900, 3)]


def test_switch_across_midnight_counts_in_later_hour(make_warehouse):
    job = streaming.BoilerUsage(make_warehouse())
    write_and_process_batch(job, [reading_row(BOILER, 86_399, 2)])
    assert collect_sorted_rows(job.result()) == [(HUB, 82_800, 0, 0, 0)]
    write_and_process_batch(job, [reading_row(BOILER, 86_400, 1)])
    assert collect_sorted_rows(job.result()) == [
        (HUB, 82_800, 0, 0, 0),
        (HUB, 86_400, 1, 1, 1),
    ]


def test_readings_are_deduplicated_across_batches(make_warehouse):
    job = streaming.TemperatureSpans(make_warehouse())
    write_and_process_batch(job, [reading_row(TEMPERATURE, 9_000, 10)] * 2)
    write_and_process_batch(
        job,
        [
            reading_row(TEMPERATURE, 9_000, 10),
            reading_row(TEMPERATURE, 9_000, 30, seq=2),
        ],
    )
    assert (
        collect_sorted_rows(job.result().drop("span_start"))
        == [(HUB, 2, 10, 30, 20.0)] * 4
    )


def test_temperatures_arriving_one_day_late_are_not_dropped(make_warehouse):
    job = streaming.TemperatureSpans(make_warehouse())
    write_and_process_batch(job, [reading_row(TEMPERATURE, 99_000, 20)])
    write_and_process_batch(job, [reading_row(TEMPERATURE, 9_000, 10)])
    assert collect_sorted_rows(job.result().select("peak")) == [(10,)] * 4 + [(20,)] * 4


@pytest.mark.parametrize(
    ("kind", "sql"),
    [(kind, sql) for kind, sql, _ in STREAMING_JOBS if SENSOR_VALUES in kind.sources],
)
def test_duplicates_across_batch_boundary_do_not_affect_result(
    make_warehouse, kind, sql
):
    first_batch = [reading_row(TEMPERATURE, 60, 2_050, written=utc_datetime(100))]
    first_batch += [
        reading_row(BOILER, 99, 0, written=utc_datetime(100)),
        reading_row(BOILER, 100, 1),
    ]
    second_batch = [*first_batch, reading_row(BOILER, 4_000, 0)]
    pending_run_tables = {
        "scenario_runs": [run(0)],
        "run_queue": [(run(0)[0], "tbc", None)],
    }
    job = kind(
        make_warehouse(sensor_values=first_batch + second_batch, **pending_run_tables)
    )
    for runs, readings in (([run(0)], first_batch), ([], second_batch)):
        write_and_process_batch(
            job, *(readings if spec is SENSOR_VALUES else runs for spec in job.sources)
        )
    assert_rows_equal(job.result(), run_equivalent_sql(job.warehouse.folder, sql))
    if kind is streaming.PollScoring:
        assert collect_sorted_rows(
            job.result().select("on_seconds", "switches", "score")
        ) == [(1, 1, 662)]


def test_batch_without_new_poll_does_not_read_or_write_run_tables(make_warehouse):
    warehouse = make_warehouse(
        scenario_runs=[run(0)], run_queue=[(run(0)[0], "tbc", None)]
    )
    job = streaming.PollScoring(warehouse)
    write_and_process_batch(
        job, [reading_row(TEMPERATURE, 60, 2_050), reading_row(TEMPERATURE, 4_000, 1)]
    )
    tables = [warehouse.table(spec) for spec in (SCENARIO_RUNS, RUN_QUEUE)]
    commits_before = [table.commits() for table in tables]
    # Corrupt the exports so that any attempt to read them fails.
    for table in tables:
        Path(f"{table.folder}.parquet").write_text("no Parquet file")
    write_and_process_batch(job, [reading_row(TEMPERATURE, 7_500, 1)])
    assert [table.commits() for table in tables] == commits_before and all(
        commits_before
    )


def test_multi_file_export_is_streamed_in_place(spark, new_folder):
    export_dir = new_folder() / f"{SENSOR_VALUES.name}.parquet"
    for second in range(2):
        write_rows(
            export_dir / f"{second}.parquet",
            SENSOR_VALUES,
            [reading_row(BOILER, second, second)],
        )
    job = streaming.BoilerUsage(Warehouse(spark, export_dir.parent))
    assert collect_sorted_rows(replay(job, batches=2)) == [(HUB, 0, 1, 1, 0)]
    assert str(export_dir) in Path(job.checkpoint, "sources", "0", "1").read_text()
