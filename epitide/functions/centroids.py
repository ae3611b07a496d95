"""Nearest-centroid computations on a batch of weighted points, one point per row."""

import numpy as np


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and squared distance to it."""
    sq_distances = np.zeros((len(points), len(centroids)))
    for axis in range(points.shape[1]):
        sq_distances += np.square(points[:, axis, None] - centroids[:, axis])
    labels = sq_distances.argmin(axis=1)
    return labels, sq_distances[np.arange(len(points)), labels]


def tally(points: np.ndarray, weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of squared distances and axis offsets.

    These statistics are additive across batches. Summing offsets instead of coordinates prevents
    a centroid from drifting when it coincides with all of its points.
    """
    labels, sq_distances = find_nearest_centroids(points, centroids)
    terms = [1.0, sq_distances, *(points - centroids[labels]).T]
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centroids)) for term in terms]
    )


def compute_centroid_shifts(cluster_stats: np.ndarray) -> np.ndarray:
    """Return the shift from each centroid to its cluster mean, or zero for an empty cluster."""
    return cluster_stats[:, 2:] / np.maximum(cluster_stats[:, :1], 1)


def inertia(cluster_stats: np.ndarray) -> float:
    """Return the sum of squared distances from the points to their cluster means."""
    shift_correction = cluster_stats[:, 0] * np.square(
        compute_centroid_shifts(cluster_stats)
    ).sum(axis=1)
    return max(float((cluster_stats[:, 1] - shift_correction).sum()), 0.0)
