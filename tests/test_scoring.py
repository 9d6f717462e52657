"""Test run scoring against hand-computed values and a brute-force reference on dense readings."""

from random import Random

import pytest

from hypocaust.operators.scoring import Penalties, score_runs, join_window_aggregates
from hypocaust.operators.strands import pack_readings
from tests.support import (
    BOILER,
    TEMPERATURE,
    assert_rows_equal,
    reading_row,
    collect_records,
    run,
)

pytestmark = pytest.mark.side_by_side

START_EPOCH = 1_439_999_999
EDGE_SEQ = 9_999_999

ONE_HOUR_READINGS = [
    (TEMPERATURE, 0, 1_990),
    (TEMPERATURE, 0, 5_000, EDGE_SEQ),
    (TEMPERATURE, 600, 2_050),
    (TEMPERATURE, 1_800, 2_080),
    (TEMPERATURE, 3_000, 2_060),
    (TEMPERATURE, 3_600, 2_100),
    (BOILER, 99, 0),
    (BOILER, 100, 1),
    (BOILER, 101, 1),
    (BOILER, 102, 0),
    (BOILER, 199, 2),
    (BOILER, 200, 1),
    (BOILER, 300, 1),
]


def score_single_run(make_warehouse, readings, settemp=205, **penalties) -> dict:
    """Score one run and return its result row. Reading times are offsets from the run's start."""
    uploads = [
        reading_row(sensor, START_EPOCH + offset, *rest)
        for sensor, offset, *rest in readings
    ]
    warehouse = make_warehouse(
        scenario_runs=[run(START_EPOCH, settemp)], sensor_values=uploads * 2
    )
    (row,) = collect_records(
        score_runs(warehouse.runs(), warehouse.readings(), Penalties(**penalties))
    )
    return row


def test_score_is_sum_of_all_five_penalties(make_warehouse):
    result = score_single_run(make_warehouse, ONE_HOUR_READINGS)
    metrics = (
        "switches",
        "overflows",
        "on_seconds",
        "peak",
        "at_target",
        "time_to_target",
    )
    assert [result[name] for name in metrics] == [2, 1, 4, 2_080, 3, 3_000]
    assert result["score"] == 2 * 600 + 4 * 2 + 30 * 150 + 3_600 + 3_000 == 12_308


def test_penalties_are_configurable(make_warehouse):
    assert (
        score_single_run(make_warehouse, ONE_HOUR_READINGS, reach="first")["score"]
        == 9_908
    )
    lenient_result = score_single_run(
        make_warehouse, ONE_HOUR_READINGS, overflow=0, per_switch=1
    )
    assert lenient_result["score"] == 12_308 - 3_600 - 2 * 599


def test_unreached_target_incurs_seventy_minute_penalty(make_warehouse):
    assert (
        score_single_run(make_warehouse, [(TEMPERATURE, 0, 1_990)])["score"]
        == 60 * 150 + 4_200
    )


@pytest.mark.parametrize(
    ("settemp", "outcome"), [(205, "no_data"), ("20.5", "no_target")]
)
def test_unscorable_run_is_returned_with_null_score(make_warehouse, settemp, outcome):
    result = score_single_run(make_warehouse, [(BOILER, 5, 1)], settemp)
    assert (result["outcome"], result["score"], result["on_seconds"]) == (
        outcome,
        None,
        1,
    )


def test_switches_count_every_pair_of_readings_in_adjacent_seconds(make_warehouse):
    idle_readings = [(BOILER, 10, 2 * (seq % 2), seq) for seq in range(400)]
    result = score_single_run(
        make_warehouse, [*idle_readings, *((BOILER, 11, 1, seq) for seq in range(300))]
    )
    assert (result["switches"], result["overflows"]) == (400 * 300, 200 * 300)


def test_metrics_match_brute_force_at_window_boundaries(make_warehouse):
    rng = Random(7)
    values_by_sensor = {BOILER: [0, 1, 1, 2], TEMPERATURE: [2_040, 2_050, 2_061]}
    readings = {
        (sensor, START_EPOCH + boundary + second, seq): rng.choice(
            values_by_sensor[sensor]
        )
        for sensor in values_by_sensor
        for boundary in (0, 3_600)
        for second in range(-70, 70)
        for seq in (100 + second, 5, EDGE_SEQ)
        if rng.random() < 0.6
    }
    starts = range(START_EPOCH - 65, START_EPOCH + 65)

    def compute_expected_metrics(start: int) -> tuple:
        in_window = {BOILER: [], TEMPERATURE: []}
        for (sensor, epoch, seq), value in readings.items():
            if start <= epoch - (seq == EDGE_SEQ) < start + 3_600:
                in_window[sensor].append((epoch - start, value))
        on_times = [t for t, value in in_window[BOILER] if value == 1]
        prev_states = [
            state
            for t, state in in_window[BOILER]
            if state != 1
            for _ in range(on_times.count(t + 1))
        ]
        at_target_times = [t for t, value in in_window[TEMPERATURE] if value >= 2_050]
        return (
            start,
            len(on_times),
            len(prev_states),
            prev_states.count(2),
            len(at_target_times),
            max(at_target_times),
        )

    warehouse = make_warehouse(
        scenario_runs=[run(start) for start in starts],
        sensor_values=[
            reading_row(sensor, epoch, value, seq)
            for (sensor, epoch, seq), value in readings.items()
        ],
    )
    result_df = score_runs(warehouse.runs(), warehouse.readings()).select(
        "start_epoch",
        "on_seconds",
        "switches",
        "overflows",
        "at_target",
        "time_to_target",
    )
    assert_rows_equal(result_df, map(compute_expected_metrics, starts))


def test_overlapping_runs_join_preaggregated_totals_for_dense_minute(make_warehouse):
    temps = range(2_040, 2_060)
    starts = range(100, 400)
    burst = [
        reading_row(TEMPERATURE, 1_800 + second, temp, temp)
        for second in range(60)
        for temp in temps
    ]
    warehouse = make_warehouse(
        scenario_runs=list(map(run, starts)), sensor_values=burst
    )
    runs_df = warehouse.runs()
    readings_df = warehouse.readings()
    expected = [(start, 600, 9 * 150 + 1_859 - start) for start in starts]
    assert_rows_equal(
        score_runs(runs_df, readings_df).select("start_epoch", "at_target", "score"),
        expected,
    )
    joined_df = join_window_aggregates(
        runs_df.select("hub", "start_epoch"), pack_readings(readings_df)
    )
    assert joined_df.count() == len(starts) * len(burst) // 60
