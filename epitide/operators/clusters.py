"""K-means clustering of areas by their outcome rates.

The rates differ by orders of magnitude, so distances are computed on z-scores. These operators
fit eagerly and return a materialized result.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, col, inline, lit

from epitide.files import materialize, stores_result
from epitide.model import N_CLUSTERS_PARAM, COUNTRY_KEY
from epitide.operators import kmeans
from epitide.operators.outcomes import FEATURES, standardize

NUM_INITS = 10
SEED = 42
REPRODUCIBLE_MAX_ITER = 300


@stores_result
def cluster_areas(
    features: DataFrame,
    n_clusters: int = N_CLUSTERS_PARAM.default,
    area: Sequence[str] = COUNTRY_KEY,
    starts: int = NUM_INITS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each area a ``cluster``. Return no rows if there are fewer areas than clusters."""
    N_CLUSTERS_PARAM.check(n_clusters)
    vectors = _with_feature_vectors(features)
    if vectors.count() < n_clusters:
        return _empty_result(vectors, features.columns, cluster="int")
    points = kmeans.deduplicate_points(vectors, area)
    best_run = kmeans.fit_best_clusterings(points, [n_clusters], starts, seed)[
        n_clusters
    ]
    cluster = kmeans.assign_nearest_centres([best_run.centres])[0]
    return vectors.select(*features.columns, cluster.alias("cluster"))


@stores_result
def sweep_cluster_counts(
    features: DataFrame,
    counts: Iterable[int] = range(N_CLUSTERS_PARAM.least, N_CLUSTERS_PARAM.most + 1),
    area: Sequence[str] = COUNTRY_KEY,
    starts: int = NUM_INITS,
    seed: int = SEED,
) -> DataFrame:
    """Return the cluster assignments and inertia for each cluster count.

    Counts greater than the number of distinct points are skipped.
    """
    counts = list(counts)
    for k in counts:
        N_CLUSTERS_PARAM.check(k)
    vectors = _with_feature_vectors(features)
    points = kmeans.deduplicate_points(vectors, area)
    n_distinct = points.count()
    if feasible_counts := [k for k in counts if k <= n_distinct]:
        best_runs = kmeans.fit_best_clusterings(points, feasible_counts, starts, seed)
        run_results = arrays_zip(
            lit([*best_runs]).alias("n_clusters"),
            kmeans.assign_nearest_centres(
                [run.centres for run in best_runs.values()]
            ).alias("cluster"),
            lit([run.inertia for run in best_runs.values()]).alias("inertia"),
        )
        assignments = vectors.select(*area, inline(run_results))
    else:
        assignments = _empty_result(
            vectors, area, n_clusters="int", cluster="int", inertia="double"
        )
    return assignments.select("n_clusters", *area, "cluster", "inertia")


@stores_result
def repeatable_clusters(
    features: DataFrame, n_clusters: int = N_CLUSTERS_PARAM.default
) -> DataFrame:
    """Cluster countries deterministically, starting from the one with the fewest cases per capita.

    By design, it runs at most ``REPRODUCIBLE_MAX_ITER`` iterations, even if it has not converged.
    """
    N_CLUSTERS_PARAM.check(n_clusters)
    vectors = _with_feature_vectors(features)
    if vectors.count() < n_clusters:
        return _empty_result(vectors, COUNTRY_KEY, cluster="int", cluster_size="bigint")
    seed_point = vectors.orderBy("cases_per_100k", "country_region").first()["point"]
    initial_centres = kmeans.init_farthest_first(
        vectors, seed_point, n_clusters, tie="country_region"
    )
    points = kmeans.deduplicate_points(vectors, COUNTRY_KEY)
    (result,) = kmeans.run_lloyd_iterations(
        points, [initial_centres], 1e-12, max_passes=REPRODUCIBLE_MAX_ITER
    )

    cluster = kmeans.assign_nearest_centres([result.centres])[0]
    cluster_size = lit(result.sizes.tolist()).cast("array<bigint>")[col("cluster")]
    return vectors.select(*COUNTRY_KEY, cluster.alias("cluster")).withColumn(
        "cluster_size", cluster_size
    )


def _with_feature_vectors(features: DataFrame) -> DataFrame:
    scaled = standardize(materialize(features, "features"))
    return scaled.select(*features.columns, array(*FEATURES.values()).alias("point"))


def _empty_result(
    df: DataFrame, passthrough_cols: Sequence[str], **new_col_types: str
) -> DataFrame:
    null_cols = [
        lit(None).cast(data_type).alias(name)
        for name, data_type in new_col_types.items()
    ]
    return df.select(*passthrough_cols, *null_cols).limit(0)
