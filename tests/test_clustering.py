"""Test k-means against reference Lloyd iterations, and invariants of fits without preset centres."""

import numpy as np
import pandas as pd
import pytest

from hypocaust import Warehouse
from hypocaust.jobs.learning import apply_model, preset_centres, save_model
from hypocaust.operators.centres import Centre, assign_clusters, collect_centres
from hypocaust.operators.kmeans import KMeans, explode_centres
from hypocaust.plans import clustering
from tests.brute_force import lloyd, nearest_centre_labels, squared_distances
from tests.support import (
    assert_rows_equal,
    run_equivalent_sql,
    create_df,
    collect_sorted_rows,
    run,
)

pytestmark = pytest.mark.side_by_side

CONDITION_COLUMNS = ["outtempdif", "tempdif"]
CENTRE_COLUMNS = ["centre_out", "centre_in"]


def scored_runs(fleet: Warehouse) -> pd.DataFrame:
    return run_equivalent_sql(fleet.folder, "scored_runs").to_pandas()


def expected_refined_centres(runs: pd.DataFrame, presets: list[Centre]) -> list[tuple]:
    """Return each preset's cluster ID, coordinates, run count and squared error after Lloyd iterations."""
    points = runs[CONDITION_COLUMNS].to_numpy(float)
    centres = lloyd(points, np.array([preset[1:] for preset in presets]))
    labels = nearest_centre_labels(points, centres)
    errors = squared_distances(points, centres).min(axis=1)
    return [
        (
            preset.cluster_id,
            *coords,
            int((labels == i).sum()),
            float(errors[labels == i].sum()),
        )
        for i, (preset, coords) in enumerate(
            zip(presets, centres.tolist(), strict=True)
        )
    ]


def check_convergence_and_get_error(
    clustered: pd.DataFrame, num_clusters: int
) -> float:
    """Assert that a single model has converged and return the total squared error of its runs."""
    model = (
        clustered[["cluster_id", *CENTRE_COLUMNS]]
        .drop_duplicates()
        .sort_values("cluster_id")
    )
    points = clustered[CONDITION_COLUMNS].to_numpy(float)
    centres = model[CENTRE_COLUMNS].to_numpy()
    assert list(model.cluster_id) == list(
        range(min(num_clusters, len(np.unique(points, axis=0))))
    )
    assert (nearest_centre_labels(points, centres) == clustered.cluster_id).all()
    means = clustered.groupby("cluster_id")[CONDITION_COLUMNS].mean().to_numpy()
    assert np.hypot(*(means - centres).T).max() <= 2
    return squared_distances(points, centres).min(axis=1).sum()


@pytest.mark.parametrize("count", [1, 3, 30])
def test_ties_resolve_to_lowest_cluster_id(spark, count):
    centres = [Centre(count - i, 2.0 * i, 0.0) for i in range(count)]
    points = create_df(spark, "outtempdif BIGINT, tempdif BIGINT", [(1, 0)])
    actual = assign_clusters(points, centres).select(
        "cluster_id", "squared_distance", "runner_up"
    )
    assert collect_sorted_rows(actual) == [
        (count - 1, 1.0, 1.0) if count > 1 else (1, 1.0, None)
    ]


def test_fleet_centres_match_reference_lloyd(spark, fleet):
    runs = scored_runs(fleet)
    expected = expected_refined_centres(runs, preset_centres(fleet))
    assert_rows_equal(clustering.fleet_centres_refined(spark, fleet.folder), expected)


def test_hub_centres_match_reference_lloyd(spark, fleet):
    runs = scored_runs(fleet)
    presets = preset_centres(fleet)
    expected = [
        (hub, *row)
        for hub, hub_runs in runs.groupby("hub")
        for row in expected_refined_centres(hub_runs, presets)
    ]
    assert_rows_equal(clustering.hub_centres_refined(spark, fleet.folder), expected)


def test_sharding_large_hub_preserves_centres(fleet):
    runs = scored_runs(fleet)
    presets = preset_centres(fleet)
    max_hub_points = (
        runs.drop_duplicates(["hub", *CONDITION_COLUMNS]).hub.value_counts().max()
    )
    kmeans = KMeans(by=("hub",), task_points=int(max_hub_points) // 2)
    expected = [
        (hub, *r[:3])
        for hub, hub_runs in runs.groupby("hub")
        for r in expected_refined_centres(hub_runs, presets)
    ]
    assert collect_sorted_rows(
        explode_centres(kmeans.refine(fleet.scored_runs(), presets))
    ) == sorted(expected)


def test_fleet_clusters_converge_with_bounded_error(spark, fleet):
    runs = scored_runs(fleet)
    clustered = clustering.fleet_clusters(spark, fleet.folder).toArrow().to_pandas()
    assert sorted(clustered.rowkey) == sorted(runs.rowkey)
    baseline_error = sum(
        row[-1] for row in expected_refined_centres(runs, preset_centres(fleet))
    )
    assert check_convergence_and_get_error(clustered, 10) <= 1.25 * baseline_error


def test_sharded_fit_without_presets_converges_with_bounded_error(fleet):
    runs = scored_runs(fleet)
    kmeans = KMeans(task_points=len(runs.drop_duplicates(CONDITION_COLUMNS)) // 2)
    model = collect_centres(explode_centres(kmeans.fit(fleet.scored_runs())))
    clustered = assign_clusters(fleet.scored_runs(), model).toArrow().to_pandas()
    baseline_error = sum(
        row[-1] for row in expected_refined_centres(runs, preset_centres(fleet))
    )
    assert check_convergence_and_get_error(clustered, 10) <= 1.25 * baseline_error


@pytest.mark.parametrize(
    ("by", "sizes"), [((), (300, 3_000, 100_000)), (("hub",), (400, 100_000))]
)
def test_centres_are_independent_of_task_size(sample, by, sizes):
    runs = sample.scored_runs()
    baseline, *others = (
        collect_sorted_rows(explode_centres(KMeans(by, 6, size).fit(runs)))
        for size in sizes
    )
    assert all(other == baseline for other in others)


def test_hub_clusters_converge_with_bounded_error(spark, fleet):
    runs = scored_runs(fleet)
    clustered = clustering.hub_clusters(spark, fleet.folder).toArrow().to_pandas()
    assert sorted(clustered.rowkey) == sorted(runs.rowkey)
    runs_per_hub = [hub_runs for _, hub_runs in runs.merge(clustered).groupby("hub")]
    presets = preset_centres(fleet)
    baseline_error = sum(
        row[-1]
        for hub_runs in runs_per_hub
        for row in expected_refined_centres(hub_runs, presets)
    )
    assert (
        sum(check_convergence_and_get_error(hub_runs, 10) for hub_runs in runs_per_hub)
        <= 1.1 * baseline_error
    )


def test_fit_is_independent_of_partitioning(fleet):
    kmeans = KMeans(by=("hub",))
    runs = fleet.scored_runs()
    repartitioned = runs.repartition(7, "score").sortWithinPartitions("written_at")
    assert collect_sorted_rows(
        explode_centres(kmeans.fit(repartitioned))
    ) == collect_sorted_rows(explode_centres(kmeans.fit(runs)))


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, make_warehouse):
    points = [(0, 0), (-5, 7), (2**31 - 1, -(2**31))]
    run_rows = [
        run(start, score=1, conditions=points[start % 3]) for start in range(30)
    ]
    clustered = clustering.fleet_clusters(
        spark, make_warehouse(scenario_runs=run_rows).folder
    )
    assert check_convergence_and_get_error(clustered.toArrow().to_pandas(), 10) == 0


def test_cluster_count_sweep_reports_metrics_for_each_k(spark, fleet):
    runs = scored_runs(fleet)
    sweep = clustering.cluster_count_sweep(spark, fleet.folder).toArrow().to_pandas()
    assert sweep.groupby("k").size().to_dict() == {k: k for k in (2, 5, 10, 15, 20)}
    assert sweep.groupby("k").squared_error.sum().is_monotonic_decreasing
    points = runs[CONDITION_COLUMNS].to_numpy(float)
    for _, model in sweep.sort_values("cluster_id").groupby("k"):
        sq_distances = squared_distances(points, model[CENTRE_COLUMNS].to_numpy())
        nearest, second_nearest = np.sort(sq_distances)[:, :2].T
        for row in model.itertuples():
            in_cluster = sq_distances.argmin(axis=1) == row.cluster_id
            assert (
                np.hypot(
                    *(points[in_cluster].mean(axis=0) - [row.centre_out, row.centre_in])
                )
                <= 2
            )
            expected = (
                in_cluster.sum(),
                nearest[in_cluster].sum(),
                1 - np.sqrt(nearest / second_nearest)[in_cluster].mean(),
            )
            assert (row.runs, row.squared_error, row.separation) == pytest.approx(
                expected
            )


def test_saved_model_recommendations_match_fresh_fit(spark, fleet):
    runs = scored_runs(fleet)
    clustered = runs.merge(
        clustering.fleet_clusters(spark, fleet.folder).toArrow().to_pandas()
    )
    centres = clustered.groupby("cluster_id")[CENTRE_COLUMNS].first().to_numpy()
    mean_scores = clustered.groupby(["hub", "cluster_id", "scenariokey"]).score.mean()
    best_scenarios = {}
    for (*group, key), mean in sorted(
        mean_scores.items(), key=lambda item: (int(item[1]), item[0])
    ):
        best_scenarios.setdefault(tuple(group), (key, int(mean)))
    open_runs = (
        run_equivalent_sql(fleet.folder, "open_runs")
        .to_pandas()
        .dropna(subset=CONDITION_COLUMNS)
    )
    open_runs["label"] = nearest_centre_labels(
        open_runs[CONDITION_COLUMNS].to_numpy(float), centres
    )
    expected = [
        (
            rowkey,
            label,
            *centres[label].tolist(),
            *best_scenarios.get((hub, label), (None, None)),
        )
        for rowkey, hub, label in open_runs[["rowkey", "hub", "label"]].itertuples(
            index=False
        )
    ]
    assert_rows_equal(clustering.cluster_model_apply(spark, fleet.folder), expected)


def test_empty_model_returns_null_recommendations_and_is_not_overwritten(
    make_warehouse, tmp_path
):
    warehouse = make_warehouse(scenario_runs=[run(5)])
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        apply_model(warehouse.open_runs(), model_dir)
    save_model(warehouse.scored_runs(), model_dir)
    assert collect_sorted_rows(apply_model(warehouse.open_runs(), model_dir)) == [
        (run(5)[0], *[None] * 5)
    ]
    with pytest.raises(FileExistsError):
        save_model(warehouse.scored_runs(), model_dir)
