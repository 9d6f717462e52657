"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, 2006) and dual-tree traversal.

Each level covers all points with balls centred on a subset of them, using half the radius of the
level above. A centre remains a centre on all lower levels, and every point is one at leaf level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hypocaust.llm import arrays

# Distances are computed from inner products, so they can have a rounding error of about 1e-8.
DISTANCE_TOLERANCE = 1e-6

_BATCH_ROWS = 256


class Level(NamedTuple):
    """The nodes of one tree level, sorted by parent."""

    centres: np.ndarray
    parents: np.ndarray
    radii: np.ndarray  # actual distance from each node's centre to its farthest point


class CoverTree:
    """A cover tree over `points`, with `levels` from radius 2 down to `finest` and a leaf level."""

    def __init__(self, points: np.ndarray, finest: float):
        self.points = points
        node_ids = centre_ids = np.zeros(len(points), np.int64)
        self.levels: list[Level] = []
        node_ids = self._add_level(node_ids, centre_ids)
        radius = 1.0
        while radius >= finest:
            node_ids = self._add_level(node_ids, self._cover(node_ids, radius))
            radius /= 2
        self._add_level(node_ids, np.arange(len(points)))

    def _add_level(self, parent_ids: np.ndarray, centre_ids: np.ndarray) -> np.ndarray:
        """Append a level that groups points by assigned centre; return each point's node ID."""
        keys, node_ids = np.unique(
            parent_ids * len(centre_ids) + centre_ids, return_inverse=True
        )
        radii = np.zeros(len(keys))
        np.maximum.at(
            radii,
            node_ids,
            np.linalg.norm(self.points - self.points[centre_ids], axis=1),
        )
        self.levels.append(
            Level(keys % len(centre_ids), keys // len(centre_ids), radii)
        )
        return node_ids

    def _cover(self, node_ids: np.ndarray, radius: float) -> np.ndarray:
        """Greedily pick centres in each node until every point is assigned one within `radius`."""
        centre_ids = np.arange(len(node_ids))
        order = np.argsort(node_ids, kind="stable")
        order = order[np.bincount(node_ids)[node_ids[order]] > 1]
        for _, node_slice in arrays.runs(node_ids[order]):
            unassigned = order[node_slice]
            while len(unassigned):
                points = self.points[unassigned]
                within_radius = (
                    pairwise_distances(points[:_BATCH_ROWS], points) <= radius
                )
                uncovered = np.ones(len(unassigned), bool)
                for i, covered in enumerate(within_radius):
                    if uncovered[i]:
                        centre_ids[unassigned[covered & uncovered]] = unassigned[i]
                        uncovered &= ~covered
                unassigned = unassigned[uncovered]
        return centre_ids


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between the unit vectors in `left` and `right`."""
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


def find_pairs_within(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (left, right) point index pairs within `max_distance`, up to `DISTANCE_TOLERANCE`.

    The trees are traversed together and must have the same depth. A node pair and its descendants
    are pruned if the distance between the centres exceeds `max_distance` plus both radii.
    """
    candidates = np.ones((1, 1), bool)
    for left_level, right_level in zip(left.levels, right.levels, strict=True):
        next_candidates = np.zeros(
            (len(left_level.centres), len(right_level.centres)), bool
        )
        for start in range(0, len(next_candidates), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            parent_candidates = candidates[left_level.parents[rows]]
            columns = np.flatnonzero(parent_candidates.any(axis=0)[right_level.parents])
            cosines = (
                left.points[left_level.centres[rows]]
                @ right.points[right_level.centres[columns]].T
            )
            bounds = (
                left_level.radii[rows, None] + (max_distance + DISTANCE_TOLERANCE)
            ) + right_level.radii[columns]
            within_bounds = cosines >= 1 - bounds * bounds / 2
            next_candidates[rows, columns] = (
                within_bounds & parent_candidates[:, right_level.parents[columns]]
            )
        candidates = next_candidates
    for start in range(0, len(candidates), _BATCH_ROWS):
        rows, columns = np.nonzero(candidates[start : start + _BATCH_ROWS])
        yield left.levels[-1].centres[start + rows], right.levels[-1].centres[columns]
