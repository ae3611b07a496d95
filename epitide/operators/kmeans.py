"""Run k-means for multiple initializations and cluster counts at once.

MLlib fits one run at a time and does not accept initial centres, so ten initializations for nine
cluster counts would need ninety separate fits. Here all runs share each pass over the data, and
only per-centre sums and a bounded number of seed candidates are collected to the driver. Input
DataFrames hold their coordinates in an array column ``point``.
"""

import itertools
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from epitide.files import materialize
from epitide.functions import centroids

_CANDIDATE_DRAWS = 4
_CANDIDATES_PER_DRAW = 64
_SEEDINGS_PER_START = 4
_SEEDING_PASSES = 300


@dataclass(frozen=True)
class Clustering:
    """A k-means result in which each point is assigned to the nearest of ``centres``."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float


def deduplicate_points(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize distinct points with a row-count ``weight`` and an ``identity`` sampling hash."""
    points = rows.groupBy("point").agg(
        F.count("*").alias("weight"), F.min(xxhash64(*keys)).alias("identity")
    )
    return materialize(points, "points")


def assign_nearest_centres(centre_sets: Sequence[np.ndarray]) -> Column:
    """Return an array with the index of the centre nearest to ``point`` in each centre set."""
    dimensions = centre_sets[0].shape[1]
    return transform(
        _centres_to_literal(centre_sets),
        lambda centres: _find_nearest_centre(centres, dimensions)["centre"],
    )


def fit_best_clusterings(
    points: DataFrame, cluster_counts: Iterable[int], n_init: int, seed: int
) -> dict[int, Clustering]:
    """Return the best of ``n_init`` runs per cluster count, with clusters sorted by centre.

    A clustering has fewer centres than requested only if there are too few distinct points.
    """
    candidates, weights = _sample_candidates(points, seed)
    runs = [(k, init_index) for k in cluster_counts for init_index in range(n_init)]
    initial_centres = [
        _init_centres(
            candidates, weights, k, np.random.default_rng([seed, k, init_index])
        )
        for k, init_index in runs
    ]
    best_by_k: dict[int, Clustering] = {}
    for (k, _), result in zip(
        runs, run_lloyd_iterations(points, initial_centres, tolerance=1e-3)
    ):
        if k not in best_by_k or _clustering_sort_key(result) < _clustering_sort_key(
            best_by_k[k]
        ):
            order = np.lexsort(result.centres.round(9).T[::-1])
            best_by_k[k] = Clustering(
                result.centres[order], result.sizes[order], result.inertia
            )
    return best_by_k


def init_farthest_first(
    rows: DataFrame, first_centre: Sequence[float], count: int, tie: str
) -> np.ndarray:
    """Select ``count`` centres by farthest-first traversal from ``first_centre`` (Gonzalez 1985)."""
    centres = np.array([first_centre])
    while len(centres) < count:
        with_distance = rows.withColumn("distance", _squared_distance(centres))
        centres = np.vstack(
            [centres, with_distance.orderBy(desc("distance"), tie).first()["point"]]
        )
    return centres


def run_lloyd_iterations(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    tolerance: float,
    max_passes: int | None = None,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each centre set until no centre moves more than ``tolerance``.

    Every pass lowers the inertia, so convergence is guaranteed. Unconverged runs can be returned
    only when ``max_passes`` is set.
    """
    active_runs = dict(enumerate(initial_centres))
    results: dict[int, Clustering] = {}
    for _ in itertools.islice(itertools.count(), max_passes):
        for (run, centres), sums in zip(
            [*active_runs.items()], _tally(points, [*active_runs.values()])
        ):
            results[run] = Clustering(
                centres, sums[:, 0].astype(int), centroids.inertia(sums)
            )
            shifts = centroids.compute_centroid_shifts(sums)
            active_runs[run] = centres + shifts
            if np.linalg.norm(shifts, axis=1).max() <= tolerance:
                del active_runs[run]
        if not active_runs:
            break
    return list(results.values())


def _clustering_sort_key(clustering: Clustering) -> tuple[int, float]:
    """Rank runs by most non-empty clusters, then lowest inertia.

    Inertia is rounded so that floating-point noise does not break ties.
    """
    return -np.count_nonzero(clustering.sizes), float(f"{clustering.inertia:.9g}")


def _centres_to_literal(centre_sets: Sequence[np.ndarray]) -> Column:
    """Encode all centres as one literal so that every pass reuses the same generated code."""
    centres_json = json.dumps([centres.tolist() for centres in centre_sets])
    return from_json(lit(centres_json), "array<array<array<double>>>")


def _find_nearest_centre(centres: Column, dimensions: int) -> Column:
    """Return the nearest ``centre`` index and its ``squared`` distance. Ties use the lowest index."""

    def compute_distance(centre: Column, index: Column) -> Column:
        offsets = (col("point")[axis] - centre[axis] for axis in range(dimensions))
        return struct(
            sum(offset * offset for offset in offsets).alias("squared"),
            index.alias("centre"),
        )

    return array_min(transform(centres, compute_distance))


def _squared_distance(centres: np.ndarray) -> Column:
    return _find_nearest_centre(_centres_to_literal([centres])[0], centres.shape[1])[
        "squared"
    ]


def _tally(points: DataFrame, centre_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute the per-cluster sums of ``centroids.tally`` for every centre set in a single pass."""
    dimensions = centre_sets[0].shape[1]
    points_by_run = points.select(
        "point",
        "weight",
        posexplode(_centres_to_literal(centre_sets)).alias("run", "set"),
    )
    assigned = points_by_run.select(
        "*", inline(array(_find_nearest_centre(col("set"), dimensions)))
    )
    terms = [
        "1",
        "squared",
        *(f"point[{axis}] - set[centre][{axis}]" for axis in range(dimensions)),
    ]
    totals = assigned.groupBy("run", "centre").agg(
        *(expr(f"sum(weight * ({term}))") for term in terms)
    )
    sums_by_run = [np.zeros((len(centres), len(terms))) for centres in centre_sets]
    for run, centre, *sums in totals.collect():
        sums_by_run[run][centre] = sums
    return sums_by_run


def _sample_candidates(points: DataFrame, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample a bounded number of weighted seed candidates, as in k-means|| (Bahmani et al. 2012).

    Each round favours points far from those already sampled, so small distant clusters are found.
    """
    sampled_points: list[list[float]] = []
    for round_index in range(_CANDIDATE_DRAWS):
        sampling_weight = col("weight") * (
            _squared_distance(np.array(sampled_points)) if sampled_points else 1.0
        )
        uniform = (
            pmod(xxhash64("identity", lit(seed), lit(round_index)), 2**52) + 1
        ) / 2**52
        sampling_keys = points.select(
            "point", try_divide(-log(uniform), sampling_weight).alias("wait")
        )
        sampled_rows = sampling_keys.orderBy(asc_nulls_last("wait")).take(
            _CANDIDATES_PER_DRAW
        )
        new_points = [row["point"] for row in sampled_rows if row["wait"] is not None]
        sampled_points += new_points
        if len(new_points) < _CANDIDATES_PER_DRAW:
            break
    candidates = np.array(sampled_points)
    (sums,) = _tally(points, [candidates])
    return candidates + centroids.compute_centroid_shifts(sums), sums[:, 0]


def _init_centres(
    candidates: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Return one run's initial centres from the best of several k-means++ fits on the candidates."""
    trials = []
    for _ in range(_SEEDINGS_PER_START):
        centre_indices, sampling_weights = [], weights
        while len(centre_indices) < count and sampling_weights.any():
            centre_indices.append(
                rng.choice(len(candidates), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = (
                weights
                * centroids.find_nearest_centroids(
                    candidates, candidates[centre_indices]
                )[1]
            )
        centres = candidates[centre_indices]
        for _ in range(_SEEDING_PASSES):
            sums = centroids.tally(candidates, weights, centres)
            shifts = centroids.compute_centroid_shifts(sums)
            if np.abs(shifts).max() < 1e-9:
                break
            centres = centres + shifts
        trials.append(Clustering(centres, sums[:, 0], centroids.inertia(sums)))
    return min(trials, key=_clustering_sort_key).centres
