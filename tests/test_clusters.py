import numpy as np
import pytest

from epitide.functions import centroids
from epitide.operators import clusters, kmeans
from epitide.operators.outcomes import FEATURES, standardize
from epitide.queries import enrichment, models
from tests.compare import assert_same_rows, sorted_rows, run_sql


def make_features_df(spark, points):
    rows = [(f"c{index:05}", *map(float, point)) for index, point in enumerate(points)]
    schema = ", ".join(
        ["country_region string", *(f"{name} double" for name in FEATURES)]
    )
    return spark.createDataFrame(rows, schema)


def standardize_features(table):
    points = np.column_stack([table[name] for name in FEATURES])
    stddev = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(stddev > 0, stddev, 1)


def distances_to_centres(points, centres):
    return np.linalg.norm(points[:, None] - np.array(centres), axis=2)


def run_lloyd_kmeans(points, centres):
    labels = None
    while not np.array_equal(
        labels, labels := distances_to_centres(points, centres).argmin(axis=1)
    ):
        centres = [
            (
                points[labels == cluster_id].mean(axis=0)
                if cluster_id in labels
                else centre
            )
            for cluster_id, centre in enumerate(centres)
        ]
    return labels


def inertia(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def assert_good_clustering(points, labels, n_clusters):
    assert set(labels) == set(range(n_clusters))
    distances = distances_to_centres(
        points, [points[labels == n].mean(axis=0) for n in range(n_clusters)]
    )
    assert (
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 0.01
    ).all()
    rng = np.random.default_rng(0)
    restarts = [
        run_lloyd_kmeans(points, rng.choice(points, n_clusters, replace=False))
        for _ in range(40)
    ]
    assert (
        inertia(points, labels)
        <= 1.05 * min(inertia(points, restart) for restart in restarts) + 1e-9
    )


@pytest.mark.parametrize("data", ["larger_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (models.country_clusters, enrichment.OUTCOME_FEATURES_SQL),
        (models.county_clusters, enrichment.COUNTY_OUTCOME_FEATURES_SQL),
    ],
    ids=["countries", "counties"],
)
def test_clusters_converge_with_inertia_near_best_random_restart(
    spark, request, data, query, sql
):
    data_dir = request.getfixturevalue(data)
    result = query(spark, data_dir).toArrow()
    features = result.drop_columns("cluster")
    assert_same_rows(features, run_sql(data_dir, sql).select(features.column_names))
    assert_good_clustering(
        standardize_features(result), result["cluster"].to_numpy(), 4
    )


@pytest.mark.parametrize("data", ["larger_dir", "awkward_dir"])
def test_sweep_reports_inertia_for_each_cluster_count(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = run_sql(data_dir, enrichment.OUTCOME_FEATURES_SQL).sort_by(
        "country_region"
    )
    sweep_pdf = (
        models.cluster_count_sweep(spark, data_dir)
        .toPandas()
        .sort_values("country_region")
    )
    distinct_count = len(np.unique(standardize_features(features), axis=0))
    assert set(sweep_pdf["n_clusters"]) == set(range(2, min(distinct_count, 10) + 1))
    for n_clusters, rows in sweep_pdf.groupby("n_clusters"):
        labels = rows["cluster"].to_numpy()
        assert_good_clustering(standardize_features(features), labels, n_clusters)
        assert rows["inertia"].to_numpy() == pytest.approx(
            inertia(standardize_features(features), labels)
        )


@pytest.mark.parametrize("data", ["larger_dir", "awkward_dir"])
def test_repeatable_clusters_match_lloyd_with_farthest_first_init(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = run_sql(data_dir, enrichment.OUTCOME_FEATURES_SQL).sort_by(
        "country_region"
    )
    points = standardize_features(features)
    centres = [points[points[:, 0].argmin()]]
    while len(centres) < 4:
        centres.append(
            points[distances_to_centres(points, centres).min(axis=1).argmax()]
        )
    labels = run_lloyd_kmeans(points, centres)

    expected = zip(
        features["country_region"].to_pylist(), labels, np.bincount(labels)[labels]
    )
    assert sorted_rows(models.country_clusters_repeatable(spark, data_dir)) == list(
        expected
    )


def test_finds_small_outlier_clusters_when_points_far_outnumber_seed_candidates(spark):
    true_labels = np.repeat([0, 1, 2, 3], [6000, 3000, 3, 2])
    centres = np.array([[0, 0, 0], [50, 0, 0], [0, 9000, 0], [0, 0, 9000]])
    points = centres[true_labels] + np.random.default_rng(2).normal(
        size=(len(true_labels), 3)
    )
    predicted_labels = [
        row[-1]
        for row in sorted_rows(clusters.cluster_areas(make_features_df(spark, points)))
    ]
    assert (
        len(set(zip(true_labels, predicted_labels))) == len(set(predicted_labels)) == 4
    )


def test_unimodal_data_converges_to_same_clusters_after_repartition(spark):
    features_df = make_features_df(
        spark, np.random.default_rng(4).lognormal(size=(1500, 3))
    )
    result = clusters.cluster_areas(features_df).toArrow()
    assert_good_clustering(
        standardize_features(result), result["cluster"].to_numpy(), 4
    )
    assert_same_rows(clusters.cluster_areas(features_df.repartition(3)), result)


def test_lloyd_runs_to_convergence_over_hundreds_of_iterations(monkeypatch):
    points = np.linspace(0, 1, 50_000)[:, None]
    iterations = []

    def fake_tally(_points, centre_sets):
        iterations.append(centre_sets)
        return [
            centroids.tally(points, np.ones(len(points)), centres)
            for centres in centre_sets
        ]

    monkeypatch.setattr(kmeans, "_tally", fake_tally)
    (result,) = kmeans.run_lloyd_iterations(None, [points[:16]], tolerance=1e-9)
    assert len(iterations) > 300
    assert (
        np.abs(
            centroids.compute_centroid_shifts(fake_tally(None, [result.centres])[0])
        ).max()
        <= 1e-9
    )


def test_duplicates_of_three_points_form_three_clusters(spark):
    features_df = make_features_df(spark, [[0.1, 7, 1], [0.2, 7, 1], [0.7, 7, 3]] * 3)
    assert {row[-1] for row in sorted_rows(clusters.cluster_areas(features_df))} == {
        0,
        1,
        2,
    }
    assert {
        row[0] for row in sorted_rows(clusters.sweep_cluster_counts(features_df))
    } == {2, 3}
    assignments = [
        row[1:] for row in sorted_rows(clusters.repeatable_clusters(features_df))
    ]
    assert assignments == [(0, 3), (2, 3), (1, 3)] * 3


def test_fewer_areas_than_clusters_returns_no_rows(spark):
    features_df = make_features_df(spark, np.eye(3))
    assert clusters.cluster_areas(features_df).isEmpty()
    assert clusters.repeatable_clusters(features_df).isEmpty()
    assert clusters.sweep_cluster_counts(make_features_df(spark, [])).isEmpty()


@pytest.mark.parametrize("count", [1, 11])
def test_rejects_out_of_range_cluster_count(spark, count):
    with pytest.raises(ValueError, match="from 2 to 10"):
        clusters.cluster_areas(make_features_df(spark, []), count)


def test_z_scores_use_population_stddev_and_are_zero_for_constant_features(spark):
    z_scores_df = standardize(
        make_features_df(spark, [[0, 0.1, 5], [1, 0.1, 5], [2, 0.1, 5]])
    )
    assert [row[4] for row in sorted_rows(z_scores_df)] == pytest.approx(
        [-1.224745, 0, 1.224745]
    )
    assert {row[5:] for row in sorted_rows(z_scores_df)} == {(0, 0)}
