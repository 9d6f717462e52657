"""Test catalogue refreshes against a worked example and a brute-force reference implementation."""

from collections import defaultdict

import numpy as np
import pytest

from hypocaust.jobs.learning import refresh_from_centres
from hypocaust.jobs.upkeep import compact_catalog
from hypocaust.plans import clustering, publishing
from hypocaust.sources.schemas import CONTROLS, PRESET_CENTRES, SCENARIO_CATALOG
from tests.support import (
    NOW,
    assert_rows_equal,
    run_equivalent_sql,
    catalog_row,
    collect_records,
    run,
    scenario_key,
)

pytestmark = pytest.mark.side_by_side

RESULT_COLUMNS = [
    "rowkey",
    "is_winner",
    "source_key",
    "grp",
    "score",
    "outtempdif",
    "tempdif",
]


def build_expected_version(data_dir: str, clustered_runs: list[dict]) -> list[dict]:
    """Build the expected catalogue version from scored runs with their clusters and centres."""
    scores_by_group = defaultdict(list)
    for record in clustered_runs:
        centre = tuple(
            int(np.floor(record[axis] + 0.5)) for axis in ("centre_out", "centre_in")
        )
        scores_by_group[
            record["hub"], record["cluster_id"], record["scenariokey"], centre
        ].append(record["score"])
    ranked_groups = sorted(
        (int(sum(scores) / len(scores)), *group)
        for group, scores in scores_by_group.items()
    )
    winners = defaultdict(dict)
    for mean, hub, cluster, key, centre in ranked_groups:
        winners[hub].setdefault(cluster, (key, str(cluster), mean, *centre))

    versions_by_scenario = defaultdict(dict)
    for row in collect_records(run_equivalent_sql(data_dir, "valid_catalog")):
        versions_by_scenario[row["hub"], row["scenario_id"]][row["rowkey"]] = row
    expected_rows = []
    for (hub, scenario_id), versions in versions_by_scenario.items():
        wins = [win for win in winners[hub].values() if win[0] in versions]
        latest = versions[min(versions)]
        fallback_score = max(
            (win[2] + 10 for win in winners[hub].values()), default=None
        )
        fallback = (
            latest["rowkey"],
            latest["grp"],
            fallback_score,
            latest["outtempdif"],
            latest["tempdif"],
        )
        result = (
            scenario_key(int(scenario_id), NOW, hub),
            bool(wins),
            *(wins or [fallback])[0],
        )
        expected_rows.append(
            versions[result[2]] | dict(zip(RESULT_COLUMNS, result, strict=True))
        )
    return expected_rows


def test_refresh_matches_worked_example(make_warehouse):
    used_key = scenario_key(1, 100)
    newer_key = scenario_key(1, 200)
    other_key = scenario_key(2, 100)
    near, far = (0, 0), (1_000, 0)
    results = [
        (used_key, near, 700),
        (other_key, near, 900),
        (used_key, far, 100),
        (used_key, far, 103),
    ]
    results.append((other_key, far, 101))
    initial_catalog = [
        catalog_row(used_key, controls="abcdef"),
        catalog_row(newer_key),
        catalog_row(other_key, "7", 5, ("+30", "x"), [None] * 6),
    ]
    warehouse = make_warehouse(
        scenario_catalog=initial_catalog,
        scenario_runs=[
            run(n, 205, score, key, point)
            for n, (key, point, score) in enumerate(results)
        ],
    )
    refresh_from_centres(warehouse, NOW, warehouse.read(PRESET_CENTRES))
    winner = (scenario_key(1, NOW), "1", "101", "1001", "-2", str(NOW), *"abcdef")
    alternative = (scenario_key(2, NOW), "7", "710", "30", None, str(NOW), *[None] * 6)
    assert_rows_equal(
        warehouse.read(SCENARIO_CATALOG), [*initial_catalog, winner, alternative]
    )


@pytest.mark.parametrize(
    ("refresh", "cluster"),
    [
        (publishing.catalog_refresh, clustering.hub_clusters),
        (publishing.catalog_refresh_fleet, clustering.fleet_clusters),
    ],
)
def test_refresh_publishes_cluster_winners(spark, fleet, refresh, cluster):
    assignments = {
        row["rowkey"]: row for row in collect_records(cluster(spark, fleet.folder))
    }
    runs = collect_records(run_equivalent_sql(fleet.folder, "scored_runs"))
    clustered_runs = [row | assignments[row["rowkey"]] for row in runs]
    columns = [*RESULT_COLUMNS, "hub", "scenario_id", *CONTROLS]
    expected = [
        (*map(row.get, columns), NOW)
        for row in build_expected_version(fleet.folder, clustered_runs)
    ]
    assert_rows_equal(refresh(spark, fleet.folder).select(*columns, "iepoch"), expected)


def test_compaction_does_not_change_next_refresh(fleet):
    baseline, compacted = fleet.trial(), fleet.trial()
    compact_catalog(compacted)
    assert compacted.catalog().count() < baseline.catalog().count()
    centres_df = fleet.read(PRESET_CENTRES)
    assert_rows_equal(
        *(
            refresh_from_centres(warehouse, NOW, centres_df)
            for warehouse in (compacted, baseline)
        )
    )
