"""Tests for cover trees and embedding deduplication, checked against an all-pairs comparison."""

import numpy as np
import pytest

from hypocaust.llm import queries
from hypocaust.llm.cover_tree import CoverTree, pairwise_distances, find_pairs_within
from hypocaust.llm.embedding_dedup import group_embeddings
from tests.llm.corpus import sample_data_dir, connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalise(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, points, labels = map(np.array, zip(*sorted(rows)))
    adjacency = (l2_normalise(points) @ l2_normalise(points).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = connected_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (key, n - 1, roots[key], roots[key] == key)
        for key, n in zip(ids, adjacency.sum(axis=1))
    ]


def test_cover_tree_levels_are_nested_and_radii_halve():
    tree = CoverTree(
        l2_normalise(np.random.default_rng(1).normal(size=(700, 3))), finest=0.05
    )
    for depth, (upper, lower) in enumerate(zip(tree.levels, tree.levels[1:])):
        assert set(upper.centres) <= set(lower.centres)
        assert upper.radii.max() <= 2 / 2**depth + 1e-9
    assert sorted(tree.levels[-1].centres) == list(range(700))


@pytest.mark.parametrize("length", [2, 4, 9])
def test_find_pairs_within_matches_brute_force(length):
    points = l2_normalise(np.random.default_rng(length).normal(size=(1000, length)))
    left = points[:600]
    right = np.vstack((points[500:], points[:5], points[:5]))
    batches = find_pairs_within(CoverTree(left, 0.1), CoverTree(right, 0.1), 0.4)
    actual = sorted(pair for batch in batches for pair in np.transpose(batch).tolist())
    assert actual == np.argwhere(pairwise_distances(left, right) <= 0.4 + 1e-6).tolist()


@pytest.mark.side_by_side
def test_matches_brute_force_on_sample_data(spark):
    rows = queries.read_table(spark, sample_data_dir("sf0.1"), "embeddings").collect()
    result_df = queries.embedding_groups(spark, sample_data_dir("sf0.1"))
    assert sorted(result_df.collect()) == brute_force_dedup(rows)


@pytest.mark.side_by_side
def test_splits_skewed_label_without_missing_duplicates(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 5))
    points[:200] = points[0]
    points[200:450] = points[200] + rng.normal(size=(250, 5)) * 0.1
    rows = [
        (key, point, int(key % 40 == 7)) for key, point in enumerate(points.tolist())
    ]
    result_df = group_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA), block_rows=60
    )
    assert sorted(result_df.collect()) == brute_force_dedup(rows)


@pytest.mark.side_by_side
def test_handles_edge_case_rows_and_column_collisions(spark):
    duplicates = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-300] * 2, 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    singletons = [
        (key, vector, 0)
        for key, vector in enumerate([*invalid_vectors, [1.0, 1.0, 0.0]], 10)
    ]
    singletons += [(4, [1.0, 1.0], None), (5, [1.0, 1.0], None)]
    singletons += [(6, [1.0, 1.0], 1), (None, [1.0, 1.0], 0)]
    rows = [(*row, 0, 0) for row in duplicates + singletons]
    actual = group_embeddings(
        spark.createDataFrame(rows, f"{VECTOR_SCHEMA}, id int, kept int")
    ).collect()
    expected = [(key, 2, 1, key == 1) for key in (1, 2, 3)]
    expected += [(key, 0, key, True) for key, *_ in singletons]
    assert len(actual) == len(expected) and set(actual) == set(expected)


@pytest.mark.side_by_side
def test_handles_empty_input(spark):
    assert group_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
