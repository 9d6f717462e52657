"""Test the sampling used to choose initial k-means centres."""

import numpy as np

from hypocaust.operators.lloyd import choose_initial_centres, leading


def test_initial_centres_are_independent_of_partitioning():
    rng = np.random.default_rng(1)
    coords = np.unique(rng.integers(-300, 3_000, (30_000, 2)), axis=0)
    points = np.column_stack((coords, rng.integers(1, 9, len(coords)))).astype(float)
    candidates = np.vstack(
        [leading(partition) for partition in np.array_split(rng.permutation(points), 7)]
    )
    assert len(candidates) < len(points)
    assert (
        choose_initial_centres(candidates, 10, 0, 2, 50)
        == choose_initial_centres(points, 10, 0, 2, 50)
    ).all()


def test_distant_outlier_in_large_input_is_chosen_as_centre():
    coords = np.unique(
        np.random.default_rng(2).integers(0, 3_000, (200_000, 2)), axis=0
    )
    coords = np.vstack((coords, [2**31 - 1, 0]))
    points = np.column_stack((coords, np.ones(len(coords))))
    assert choose_initial_centres(points, 3, 0, 1, 50)[-1].tolist() == [2**31 - 1, 0]
