"""Inverted multi-index (Babenko and Lempitsky, 2012), with one codebook per half of a vector.

A cell is a pair of centroids, so two small codebooks partition the space into a large number of
cells. The distance from a query to a centroid is their negative inner product, and the distance to
a cell is the sum of the distances to its two centroids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_KMEANS_ITERATIONS = 15
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class MultiIndex:
    """A pair of codebooks. The cell for centroids i and j has id i * len(second) + j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "MultiIndex":
        """Run k-means on each half of the vectors in `sample`, which must be shuffled."""
        return cls(
            *(
                _fit_kmeans(subvectors, num_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    def __len__(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell that each vector is assigned to."""
        first_half, second_half = _split_subvectors(vectors)
        return _nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _nearest_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest to `query` first. A heap tracks the sorted grid's frontier."""
        first_half, second_half = _split_subvectors(query)
        rows = sorted(zip((-self.first @ first_half).tolist(), range(len(self.first))))
        columns = sorted(
            zip((-self.second @ second_half).tolist(), range(len(self.second)))
        )
        frontier = [(rows[0][0] + columns[0][0], 0, 0)]
        while frontier:
            _, row, column = heappop(frontier)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column + 1 < len(columns):
                heappush(
                    frontier, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heappush(frontier, (rows[row + 1][0] + columns[0][0], row + 1, 0))

    def probe(self, query: np.ndarray, cell_sizes: list[int], depth: int) -> list[int]:
        """Return the nearest non-empty cells, stopping once they hold at least `depth` entries."""
        cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                cells.append(cell)
                depth -= cell_sizes[cell]
                if depth <= 0:
                    break
        return cells

    def depths(
        self, query: np.ndarray, cell_sizes: list[int], cells: list[int]
    ) -> list[int]:
        """Return the minimum search depth at which `probe` reaches each of `cells`."""
        pending_cells = set(cells)
        depth_by_cell = {}
        num_scanned = 0
        for cell in self.traverse(query):
            if not pending_cells:
                break
            if cell in pending_cells:
                pending_cells.remove(cell)
                depth_by_cell[cell] = num_scanned + 1
            num_scanned += cell_sizes[cell]
        return [depth_by_cell[cell] for cell in cells]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    _, unique_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.sort(unique_indices)[:num_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids
