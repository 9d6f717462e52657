"""Test reports on small synthetic inputs with hand-computed expected results."""

import json
from datetime import date

import pytest

from hypocaust.plans import catalog, heating, sensors, weather, winners
from tests.support import (
    BOILER,
    HUB,
    assert_rows_equal,
    catalog_row,
    utc_datetime,
    reading_row,
    run,
    scenario_key,
)

pytestmark = pytest.mark.side_by_side


def test_recommendation_gain_is_difference_of_mean_scores(spark, make_warehouse):
    best_key = scenario_key(1, 5)
    other_key = scenario_key(2, 5)
    results = [(100, best_key), (200, best_key), (450, other_key)]
    warehouse = make_warehouse(
        scenario_catalog=[
            catalog_row(best_key, score=1),
            catalog_row(other_key, score=11),
        ],
        scenario_runs=[
            run(10 + n, 205, score, key) for n, (score, key) in enumerate(results)
        ],
    )
    gain_df = catalog.recommendation_gain(spark, warehouse.folder)
    assert_rows_equal(gain_df, [(HUB, 2, 1, 150.0, 450.0, 300.0)])


def test_winner_margin_is_measured_in_standard_errors(spark, make_warehouse):
    # The means are 13 and 24, with standard errors of 3 and 4.
    results = [(10, 1), (16, 1), (20, 2), (28, 2), (99, 3)]
    runs = [
        run(n, 205, score, scenario_key(key)) for n, (score, key) in enumerate(results)
    ]
    margins_df = winners.winner_margins(
        spark, make_warehouse(scenario_runs=runs).folder
    )
    assert_rows_equal(
        margins_df, [(HUB, 0, scenario_key(1), scenario_key(2), 11, 11 / 5)]
    )


def test_fetch_health_counts_hours_recovered_by_retry_and_hours_lost(
    spark, make_warehouse
):
    valid_body = json.dumps({"main": {"temp": 280}, "dt": 0})
    fetches = [
        (0, valid_body),
        (3_600, "<html>"),
        (3_900, valid_body),
        (7_200, None),
        (7_500, ""),
    ]
    documents = [
        (doc_id, 7, utc_datetime(epoch), body)
        for doc_id, (epoch, body) in enumerate(fetches)
    ]
    health_df = weather.weather_fetch_health(
        spark, make_warehouse(weather_docs=documents * 2).folder
    )
    assert_rows_equal(health_df, [(7, date(1970, 1, 1), 5, 3, 3, 1, 1)])


def test_minute_spanning_two_slots_counts_in_both(spark, make_warehouse):
    boiler_on_readings = [
        reading_row(BOILER, epoch, 1, seq)
        for epoch in range(610, 640)
        for seq in (1, 2)
    ]
    warehouse = make_warehouse(
        scenario_runs=[run(30)],
        scenario_catalog=[catalog_row(scenario_key(), controls=(1, 0, "x", 2, 0, 0))],
        sensor_values=[
            *boiler_on_readings,
            reading_row(BOILER, 640, 0),
            reading_row(BOILER, 1_300, 1),
        ],
    )
    expected = [(0, 60, 20, 20, -40), (1, 0, 11, 10, 10), (2, None, 1, 1, None)]
    expected += [(3, 120, 0, 0, None), (4, 0, 0, 0, None), (5, 0, 0, 0, None)]
    assert_rows_equal(
        heating.scenario_adherence(spark, warehouse.folder).drop("rowkey"), expected
    )


def test_readings_match_latest_run_until_its_window_ends(spark, make_warehouse):
    first_run = run(0, 200)
    second_run = run(1_000, "x")
    uploads = [
        reading_row(BOILER, epoch, 0) for epoch in (400, 500, 1_000, 4_600, 5_000)
    ]
    uploads += [
        reading_row(BOILER, 1_000, 1, 9_999_999),
        reading_row(BOILER, 600, 0, hub="ffffffff"),
    ]
    data_dir = make_warehouse(
        scenario_runs=[first_run, second_run], sensor_values=uploads
    ).folder
    result_df = sensors.hub_range_read(spark, data_dir, hub=HUB, begin=500, end=5_000)
    expected = [
        (500, first_run[0], 2_000),
        (1_000, first_run[0], 2_000),
        (1_000, second_run[0], None),
    ]
    assert_rows_equal(
        result_df.select("epoch", "run_key", "target"), [*expected, (4_600, None, None)]
    )
