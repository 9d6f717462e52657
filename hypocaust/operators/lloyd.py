"""NumPy routines that a single k-means task runs on its bounded shard of the points.

`points` has a row (x, y, weight) per distinct point and `centres` a row (x, y) per cluster. `sums`
has a row (weighted x, weighted y, weight) per cluster. Integer-valued points give exact sums, so
results do not depend on the order or partitioning of the points.
"""

import numpy as np

# Number of points sampled to evaluate candidate initialisations.
SAMPLE_SIZE = 2_000

# A point this many hundredths from the origin has its sampling weight doubled, so that distant
# outliers, which need their own clusters, are almost certain to be sampled.
_DISTANCE_SCALE = 5_000.0

# Fraction of each distance excluded from the slack, chosen to be well above the rounding error.
_SLACK_EPSILON = 1e-9


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with a row per point and a column per centre."""
    dx = points[:, 0] - centres[:, :1]
    dy = points[:, 1] - centres[:, 1:]
    dx *= dx
    dx += np.square(dy, out=dy)
    return dx.T


def cluster_sums(points: np.ndarray, labels: np.ndarray, clusters: int) -> np.ndarray:
    """Return the weighted coordinate sums and total weight for each cluster label."""
    x, y, weight = points.T
    columns = [
        np.bincount(labels, values, clusters)
        for values in (x * weight, y * weight, weight)
    ]
    return np.array(columns, dtype=float).T


def aggregate_interior_points(
    points: np.ndarray, centres: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Retain the `keep` points nearest to a cluster boundary and aggregate the rest.

    Returns the boundary points, and the `sums` and `slack` of the interior points: every interior
    point of cluster a is more than `slack[a, b]` farther from centre b than from its own centre.
    """
    sq_distances = squared_distances(points, centres)
    labels = sq_distances.argmin(axis=1)
    distances = np.sqrt(sq_distances)
    margins = distances * (1 - _SLACK_EPSILON) - distances.min(axis=1, keepdims=True)
    margins[np.arange(len(points)), labels] = np.inf
    boundary_idx, interior_idx = np.split(
        np.argsort(margins.min(axis=1), kind="stable"), [keep]
    )
    cluster_members = (
        interior_idx[labels[interior_idx] == cluster] for cluster in range(len(centres))
    )
    slack = np.array(
        [margins[idx].min(axis=0, initial=np.inf) for idx in cluster_members]
    )
    return (
        points[boundary_idx],
        cluster_sums(points[interior_idx], labels[interior_idx], len(centres)),
        slack,
    )


def run_lloyd_iterations(
    points: np.ndarray,
    centres: np.ndarray,
    iterations: int,
    tolerance: float = 0.0,
    interior_sums: np.ndarray | float = 0.0,
    slack: np.ndarray | None = None,
) -> tuple[np.ndarray, int]:
    """Repeatedly move each centre to the mean of its points; empty clusters keep their centre.

    Returns the centres and the number of remaining iterations, which is 0 once no centre would
    move more than `tolerance`. Given `interior_sums` and `slack` from `aggregate_interior_points`,
    stops early once the centres drift far enough that an interior point might have changed cluster.
    """
    initial_centres = centres
    for remaining in reversed(range(iterations)):
        labels = squared_distances(points, centres).argmin(axis=1)
        totals = interior_sums + cluster_sums(points, labels, len(centres))
        means = np.divide(
            totals[:, :2], totals[:, 2:], out=centres.copy(), where=totals[:, 2:] > 0
        )
        if np.hypot(*(means - centres).T).max() <= tolerance:
            break
        centres = means
        if slack is not None:
            drift = np.hypot(*(centres - initial_centres).T)
            if (drift[:, None] + drift >= slack).any():
                return centres, remaining
    return centres, 0


def leading(points: np.ndarray) -> np.ndarray:
    """Return the top `SAMPLE_SIZE + 1` points by sampling priority, in descending order.

    A priority depends only on the point itself, so applying this to each shard and then to the
    merged results gives the global top points.
    """
    order = np.lexsort(
        (
            points[:, 1],
            points[:, 0],
            -_sampling_weights(points) / _hash_to_unit_interval(points),
        )
    )
    return points[order[: SAMPLE_SIZE + 1]]


def _sampling_weights(points: np.ndarray) -> np.ndarray:
    x, y, weight = points.T
    return weight * (1 + (x * x + y * y) / _DISTANCE_SCALE**2)


def _hash_to_unit_interval(points: np.ndarray) -> np.ndarray:
    """Hash each point's coordinates to a number in (0, 1] using the SplitMix64 mixer."""
    x, y = points[:, :2].astype(np.int64).view(np.uint64).T
    mixed = ((x << 32) + y + 1) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((mixed >> 11) + 1) * 2.0**-53


def _priority_sample(points: np.ndarray) -> np.ndarray:
    """Draw a priority sample (Duffield, Lund and Thorup, 2007) reweighted to represent `points`."""
    sample, threshold_point = np.split(leading(points), [SAMPLE_SIZE])
    threshold = (
        _sampling_weights(threshold_point) / _hash_to_unit_interval(threshold_point)
    ).sum()
    return np.column_stack(
        (
            sample[:, :2],
            sample[:, 2] * np.maximum(1, threshold / _sampling_weights(sample)),
        )
    )


def choose_initial_centres(
    points: np.ndarray, clusters: int, seed: int, attempts: int, iterations: int
) -> np.ndarray:
    """Return the best of `attempts` k-means++ fits on a sample of `points`, sorted by x, then y."""
    points = _priority_sample(points)
    rng = np.random.default_rng(seed)

    def fit_cost(centres: np.ndarray) -> tuple[int, float]:
        sq_distances = squared_distances(points, centres)
        num_nonempty = len(np.unique(sq_distances.argmin(axis=1)))
        return -num_nonempty, (sq_distances.min(axis=1) * points[:, 2]).sum()

    initialisations = (
        _greedy_kmeans_plus_plus(points, clusters, rng) for _ in range(attempts)
    )
    best_centres = min(
        (run_lloyd_iterations(points, init, iterations)[0] for init in initialisations),
        key=fit_cost,
    )
    return np.unique(best_centres, axis=0)


def _greedy_kmeans_plus_plus(
    points: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick each centre as the lowest-inertia of a few candidates sampled by squared distance."""
    weight = points[:, 2]
    centres = []
    min_sq_distances = np.full(len(points), np.inf)
    cum_weights = weight.cumsum()
    while len(centres) < clusters and cum_weights[-1] > 0:
        candidates = points[
            np.searchsorted(cum_weights, (1 - rng.random(4)) * cum_weights[-1]), :2
        ]
        candidate_sq_distances = np.minimum(
            squared_distances(points, candidates), min_sq_distances[:, None]
        )
        best_idx = (candidate_sq_distances * weight[:, None]).sum(axis=0).argmin()
        centres.append(candidates[best_idx])
        min_sq_distances = candidate_sq_distances[:, best_idx]
        cum_weights = (min_sq_distances * weight).cumsum()
    return np.array(centres)
