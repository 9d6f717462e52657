"""In-memory reference implementation of k-means, used to validate the distributed fit."""

import numpy as np


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def nearest_centre_labels(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distances(points, centres).argmin(axis=1)


def lloyd(points: np.ndarray, centres: np.ndarray, iterations: int = 200) -> np.ndarray:
    for _ in range(iterations):
        labels = nearest_centre_labels(points, centres)
        new_centres = centres.copy()
        for label in set(labels):
            new_centres[label] = points[labels == label].mean(axis=0)
        if (new_centres == centres).all():
            break
        centres = new_centres
    return centres
