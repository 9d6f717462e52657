"""Test error bounds of approximate aggregates and model quality on holdout runs."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor, isfinite
from random import Random
from statistics import fmean, median

import pytest

from hypocaust.operators.effects import compute_adjusted_means
from hypocaust.operators.score_model import ScoreModel, with_controls
from hypocaust.plans import prediction, sensors, trends, winners
from hypocaust.plans.defaults import HOLDOUT_EPOCH
from hypocaust.sources.schemas import CONTROLS
from tests.support import (
    assert_rows_equal,
    run_equivalent_sql,
    catalog_row,
    create_df,
    utc_datetime,
    collect_records,
    run,
    scenario_key,
)

pytestmark = pytest.mark.side_by_side


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def assert_quantiles(row: dict, values: list[int], *percentiles: int) -> None:
    sorted_values, count = sorted(values), len(values)
    for pct in percentiles:
        lower = floor((pct - 0.5) / 100 * count)
        upper = ceil((pct + 0.5) / 100 * count) + 1
        assert row[f"p{pct}"] in sorted_values[max(lower - 1, 0) : upper]


def test_score_quantiles(spark, fleet):
    runs = collect_records(run_equivalent_sql(fleet.folder, "scored_runs"))
    scores_by_scenario = group_by_key(
        (row["scenario_id"], row["score"]) for row in runs
    )
    for row in collect_records(trends.score_quantiles(spark, fleet.folder)):
        scores = scores_by_scenario.pop(row["scenario_id"])
        assert (row["runs"], row["best"], row["worst"]) == (
            len(scores),
            min(scores),
            max(scores),
        )
        assert_quantiles(row, scores, 50, 90, 99)
    assert not scores_by_scenario


def test_upload_delay_quantiles(spark, fleet):
    readings = collect_records(run_equivalent_sql(fleet.folder, "valid_readings"))
    delays_by_hub = group_by_key(
        (row["hub"], row["written_us"] // 10**6 - row["epoch"]) for row in readings
    )
    for row in collect_records(sensors.upload_delay_quantiles(spark, fleet.folder)):
        delays = delays_by_hub.pop(row["hub"])
        assert (row["readings"], row["over_an_hour"]) == (
            len(delays),
            sum(d > 3_600 for d in delays),
        )
        assert_quantiles(row, delays, 50, 95, 99)
    assert not delays_by_hub


def test_fleet_activity_estimates(spark, fleet):
    runs = collect_records(run_equivalent_sql(fleet.folder, "valid_runs"))
    runs_by_date = group_by_key(
        (utc_datetime(row["start_epoch"]).date(), row) for row in runs
    )
    estimates = collect_records(trends.fleet_activity_estimates(spark, fleet.folder))
    assert sorted(row["start_date"] for row in estimates) == sorted(runs_by_date)
    for row in estimates:
        assert row["runs"] == len(runs_by_date[row["start_date"]])
        for period, num_days in (("day", 1), ("week", 7)):
            dates = [
                row["start_date"] - timedelta(days=offset) for offset in range(num_days)
            ]
            for metric, column in (("hubs", "hub"), ("versions", "scenariokey")):
                exact = len(
                    {
                        record[column]
                        for day in dates
                        for record in runs_by_date.get(day, [])
                    }
                    - {None}
                )
                assert abs(row[f"{metric}_{period}"] - exact) <= max(0.05 * exact, 2)


def test_scenario_effects_equal_raw_means_after_one_iteration(spark, fleet):
    runs = collect_records(run_equivalent_sql(fleet.folder, "assigned_runs"))
    scores_by_key = group_by_key(
        ((row["cluster_id"], row["scenario_id"]), row["score"]) for row in runs
    )
    expected = [
        (*key, len(scores), fmean(scores), fmean(scores))
        for key, scores in scores_by_key.items()
    ]
    assert_rows_equal(
        winners.scenario_effects(spark, fleet.folder, iterations=1), expected
    )


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_scenario_effects_with_and_without_broadcast(spark, max_broadcast):
    rng = Random(2)
    runs = [
        (
            hub,
            rng.randrange(2),
            rng.choice("ab" + hub),
            rng.randrange(100) + ord(hub) * 9,
        )
        for hub in rng.choices("ccccdef", k=300)
    ]

    def mean_by_key(pairs) -> dict:
        return {key: fmean(values) for key, values in group_by_key(pairs).items()}

    hub_offsets = defaultdict(float)
    for _ in range(20):
        adjusted_means = mean_by_key(
            ((c, s), score - hub_offsets[hub]) for hub, c, s, score in runs
        )
        hub_offsets = mean_by_key(
            (hub, score - adjusted_means[c, s]) for hub, c, s, score in runs
        )
    counts = Counter((c, s) for _, c, s, _ in runs)
    raw_means = mean_by_key(((c, s), score) for _, c, s, score in runs)

    runs_df = create_df(
        spark, "hub STRING, cluster_id BIGINT, scenario_id STRING, score BIGINT", runs
    )
    expected = [
        (*key, counts[key], raw_means[key], adjusted_means[key]) for key in counts
    ]
    assert_rows_equal(compute_adjusted_means(runs_df, 20, max_broadcast), expected)


def test_every_holdout_run_has_finite_prediction(spark, awkward):
    runs = collect_records(run_equivalent_sql(awkward.folder, "scored_runs"))
    holdout_keys = [
        row["rowkey"] for row in runs if row["start_epoch"] >= HOLDOUT_EPOCH
    ]
    predictions = collect_records(prediction.score_prediction(spark, awkward.folder))
    assert sorted(row["rowkey"] for row in predictions) == sorted(holdout_keys)
    assert all(isfinite(row["predicted"]) for row in predictions)


def test_predictions_beat_median_baseline(spark, sample):
    runs = collect_records(run_equivalent_sql(sample.folder, "scored_runs"))
    baseline = median(
        row["score"] for row in runs if row["start_epoch"] < HOLDOUT_EPOCH
    )
    predictions = collect_records(prediction.score_prediction(spark, sample.folder))
    mae = fmean(abs(row["score"] - row["predicted"]) for row in predictions)
    assert mae <= 0.8 * fmean(abs(row["score"] - baseline) for row in predictions)


def test_predictions_are_independent_of_partitioning(sample):
    runs_df = with_controls(sample.scored_runs(), sample.catalog())
    models = ScoreModel.fit(runs_df), ScoreModel.fit(runs_df.repartition(7, "score"))
    assert models[0].bounds == models[1].bounds
    assert_rows_equal(
        *(model.predict(runs_df).select("rowkey", "predicted") for model in models)
    )


def test_holdout_scores_do_not_leak_into_predictions(spark, make_warehouse):
    def predict_holdout(training_runs: list[tuple], holdout_score: int) -> float | None:
        runs = [
            *training_runs,
            run(HOLDOUT_EPOCH, score=holdout_score, conditions=(3, 1)),
        ]
        data_dir = make_warehouse(scenario_runs=runs).folder
        return prediction.score_prediction(spark, data_dir).first().predicted

    history = [run(n, score=100 + 7 * n, conditions=(n, n % 3)) for n in range(20)]
    assert predict_holdout(history, 1) == predict_holdout(history, 10**9)
    assert predict_holdout(history[:1], 1) == 100
    assert predict_holdout([], 1) is None


def test_tuning_proposes_untried_controls_with_better_true_score(spark, make_warehouse):
    # Two synthetic hubs with an optimum of 36 burner minutes. The second has only run below it.
    def true_score(controls) -> int:
        return 1_000 + 20 * (sum(controls) - 36) ** 2

    rng = Random(1)
    runs = []
    catalog = []
    tried = defaultdict(set)
    for hub, max_minutes in (("00000001", 10), ("00000002", 4)):
        for i in range(300):
            controls = tuple(rng.randint(2, max_minutes) for _ in CONTROLS)
            key = scenario_key(i, hub=hub)
            catalog.append(catalog_row(key, controls=controls))
            runs.append(run(i, 205, true_score(controls), key, hub=hub))
            tried[hub].add(controls)
    data_dir = make_warehouse(scenario_runs=runs, scenario_catalog=catalog).folder
    proposals = {
        row["hub"]: row
        for row in collect_records(prediction.scenario_tuning(spark, data_dir))
    }
    proposed_controls = {
        hub: tuple(map(row.get, CONTROLS)) for hub, row in proposals.items()
    }
    assert all(proposed_controls[hub] not in tried[hub] for hub in tried)
    assert proposals["00000002"]["recommended"]
    assert max(map(sum, tried["00000002"])) <= 24
    assert abs(sum(proposed_controls["00000002"]) - 36) <= 1
    assert proposals["00000002"]["best_observed_mean"] == min(
        map(true_score, tried["00000002"])
    )


def test_tuning_returns_better_controls_or_null_per_cluster(spark, fleet):
    proposals = collect_records(prediction.scenario_tuning(spark, fleet.folder))
    assert set(
        Counter((row["hub"], row["cluster_id"]) for row in proposals).values()
    ) == {1}
    for row in proposals:
        if row["expected_score"] is None:
            assert not row["recommended"] and all(
                row[name] is None for name in CONTROLS
            )
        else:
            assert row["expected_score"] < row["best_tried_score"]
            assert row["recommended"] == (
                row["expected_score"] < row["best_observed_mean"]
            )
            assert all(0 <= row[name] <= 10 for name in CONTROLS)


def test_winner_stability_distinguishes_stable_from_unstable_winners(
    spark, make_warehouse
):
    # Scenario 1 wins whichever cluster its only run is assigned to. Scenario 2 wins only if a
    # cluster boundary separates it from 1. Scenario 3 has the same conditions as 1, so never wins.
    grid = [(x, y) for x in range(0, 300, 20) for y in range(0, 300, 20)]
    results = [(1, 10, (140, 140)), (2, 20, (170, 140)), (3, 30, (140, 140))]
    results += [(4, 500, point) for point in grid]
    runs = [
        run(n, 205, score, scenario_key(key), point)
        for n, (key, score, point) in enumerate(results)
    ]
    stability_df = winners.winner_stability(
        spark, make_warehouse(scenario_runs=runs).folder, starts=40
    )
    expected = [
        (scenario_key(1), "firm"),
        (scenario_key(2), "lucky"),
        (scenario_key(4), "firm"),
    ]
    assert_rows_equal(stability_df.select("scenariokey", "verdict"), expected)


def test_win_counts_are_bounded_by_restarts_and_clusters(spark, awkward):
    stability = collect_records(
        winners.winner_stability(spark, awkward.folder, starts=4, clusters=3)
    )
    wins_by_hub = group_by_key((row["hub"], row["wins"]) for row in stability)
    assert set(wins_by_hub) == {
        row["hub"]
        for row in collect_records(run_equivalent_sql(awkward.folder, "scored_runs"))
    }
    assert all(max(wins) <= 4 <= sum(wins) <= 4 * 3 for wins in wins_by_hub.values())
