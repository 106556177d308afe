"""Test customer clustering against a brute-force NumPy implementation of k-means."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import lit

from tellerlens.models import cluster_reports, clusters, log_clusters
from tellerlens.models.clusters import ClusterModel
from tellerlens.models.features import Scaling, standardize
from tellerlens.operators.kpis import RFM_MEASURES
from tellerlens.queries.catalog import QUERIES
from tellerlens.queries.modelling import TYPICAL_CUSTOMERS
from tellerlens.runtime import create_local_df
from tests.support import QueryResults, assert_same_rows, configured


def customers(spark, points):
    schema = "customerId bigint, recency_days int, frequency bigint, monetary double"
    df = create_local_df(
        spark, ((key, *point) for key, point in enumerate(points)), schema
    )
    return df.withColumn("avg_txn_amount", lit(1.0))


def to_rfm_matrix(rows, prefix=""):
    return numpy.array(
        [[row[prefix + name] for name in RFM_MEASURES] for row in rows], dtype=float
    )


def squared_distances(points, centroids, training_points):
    differences = (points[:, None] - centroids[None]) / training_points.std(
        axis=0, ddof=1
    )
    return (differences**2).sum(axis=2)


def assert_valid_centroids(points, centroid_rows):
    """Check cluster sizes, centroid bounds and convergence, then return the k-means cost."""
    centroids = to_rfm_matrix(centroid_rows)
    distances = squared_distances(points, centroids, points)
    nearest = distances.argmin(axis=1)
    assert [row.customers for row in centroid_rows] == list(numpy.bincount(nearest))
    assert (points.min(axis=0) <= centroids).all() and (
        centroids <= points.max(axis=0)
    ).all()
    means = numpy.array(
        [points[nearest == n].mean(axis=0) for n in range(len(centroids))]
    )
    cost = distances.min(axis=1).sum()
    assert squared_distances(points, means, points).min(axis=1).sum() >= 0.9 * cost
    return cost


@pytest.fixture(scope="module")
def planted(spark):
    """Generate 40 customers near each typical customer; the true cluster is customerId % 5."""
    rng = random.Random(5)
    points = [
        (
            int(days) + rng.randint(0, 2),
            int(count) + rng.randint(0, 1),
            spend + rng.randint(0, 50),
        )
        for _ in range(40)
        for days, count, spend in TYPICAL_CUSTOMERS.values()
    ]
    return customers(spark, points)


@pytest.fixture(scope="module")
def sample(spark, sample_bank):
    """Return query results. Each query fits its own model, so agreement also checks determinism."""
    names = [name for name in QUERIES if "cluster" in name or "kmeans" in name]
    return QueryResults(spark, sample_bank, [*names, "high_value_flag", "rfm_segments"])


@pytest.fixture(scope="module")
def members(sample):
    return sample["clustering_job"]


@pytest.fixture(scope="module")
def clustered(members):
    return [row for row in members if row.cluster is not None]


def test_recovers_synthetic_clusters_with_expected_ids(planted):
    assignments = cluster_reports.assign_clusters(
        planted, clusters.fit(planted)
    ).collect()
    assert [row.cluster for row in assignments] == [
        row.customerId % 5 for row in assignments
    ]


def test_well_separated_clusters_are_stable_across_seeds(planted):
    report_df = cluster_reports.label_stability(planted, seeds=[1, 2])
    labels = cluster_reports.LABELS.items()
    assert_same_rows(
        report_df, [(n, label, 40, 2, 1.0, 1.0, 40) for n, label in labels]
    )


def test_label_stability_counts_unchanged_assignments(spark):
    rng = random.Random(2)
    points = [(rng.randrange(300), rng.randrange(99), rng.random()) for _ in range(300)]
    rfm = customers(spark, points)

    def fit_predict(seed):
        centroids = numpy.array(
            [c for _, c in sorted(clusters.fit(rfm, seed=seed).centres.items())]
        )
        return squared_distances(
            numpy.array(points), centroids, numpy.array(points)
        ).argmin(axis=1)

    baseline = fit_predict(clusters.SEED)
    unchanged = numpy.array([fit_predict(seed) == baseline for seed in (1, 2)])
    assert not unchanged.all()
    for row in cluster_reports.label_stability(rfm, seeds=[1, 2]).collect():
        matches = unchanged[:, baseline == row.cluster]
        expected = (
            matches.mean(),
            matches.mean(axis=1).min(),
            matches.all(axis=0).sum(),
        )
        assert (row.kept_share, row.worst_kept_share, row.always_kept) == pytest.approx(
            expected
        )


def test_fit_is_independent_of_partitioning(spark, clustered):
    rfm = customers(spark, [[row[name] for name in RFM_MEASURES] for row in clustered])
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_model = clusters.fit(rfm.orderBy("monetary").repartition(7))
    assert repartitioned_model.centres == clusters.fit(rfm).centres


@pytest.mark.parametrize(
    ("points", "numbers"),
    [
        ([(1, 1, 0.1)], {4}),
        ([(1, 1, 0.1), (2, 2, 0.2)], {4, 3}),
        ([(1, 1, 0.1)] * 30, {4}),
        ([(1, 1, 0.1), (2, 1, 0.1), (1, 1, 0.7)] * 30, {4, 3, 1}),
        (
            [(1, 1, 1.0)] * 200 + [(1, 1, 100.0**n) for n in range(1, 5)],
            {0, 1, 2, 3, 4},
        ),
    ],
    ids=[
        "one customer",
        "two customers",
        "one point",
        "three points",
        "outliers upon outliers",
    ],
)
def test_fits_fewer_clusters_only_with_too_few_distinct_points(spark, points, numbers):
    invalid_points = [(5, 5, None), (5, 5, math.nan), (5, 5, -math.inf)]
    rfm = customers(spark, points + invalid_points)
    sizes = Counter(row.cluster for row in clusters.fit(rfm).assign(rfm).collect())
    assert sizes.pop(None) == len(invalid_points)
    assert set(sizes) == numbers


def test_adds_missing_centroids_within_twenty_iterations(spark, planted, monkeypatch):
    iterations = []
    original_fit = KMeans.fit
    original_refit = clusters.refit

    def fit_two_centroids(self, vectors):
        """Simulate an initial fit that uses all its iterations and finds only two centroids."""
        iterations.append(self.getMaxIter())
        centroids = original_fit(self, vectors).clusterCenters()[:2]
        summary = SimpleNamespace(numIter=self.getMaxIter())
        return SimpleNamespace(clusterCenters=lambda: centroids, summary=summary)

    def spy_refit(*args):
        model, num_iterations = original_refit(*args)
        iterations.append(num_iterations)
        return model, num_iterations

    monkeypatch.setattr(KMeans, "fit", fit_two_centroids)
    monkeypatch.setattr(clusters, "refit", spy_refit)
    assert len(set(clusters.fit(planted).centres.values())) == 5
    assert iterations == [19, 1]


def test_standardize_handles_variance_overflow(spark):
    scaled = standardize(
        customers(spark, [(1, 1, amount) for amount in (1.0, 2.0, 3.0, 1e200)])
    )
    assert_same_rows(scaled.select("z_monetary"), [(-0.5,)] * 3 + [(1.5,)])


def test_log_transform_prevents_singleton_outlier_cluster(spark):
    rng = random.Random(3)
    centroids = [
        (10, 30, 3e3),
        (500, 2, 40),
        (200, 6, 300),
        (5, 2_000, 2e4),
        (10, 60, 2e6),
    ]
    points = [
        (
            days + rng.randint(0, 9),
            count + rng.randint(0, 1),
            spend * rng.uniform(0.8, 1.2),
        )
        for _ in range(200)
        for days, count, spend in centroids
    ]
    rfm = customers(spark, [*points, (0, 300_000, 1e9), (1, 1, None), (1, 1, math.inf)])
    rows_by_id = {
        row.customerId: row for row in log_clusters.memberships(rfm).collect()
    }
    assert all(rows_by_id[key].cluster == key % 5 for key in range(1_000))
    assert rows_by_id[1_000].cluster in (3, 4) and rows_by_id[1_000].monetary == 1e9
    assert rows_by_id[1_001].cluster is None and rows_by_id[1_002].cluster is None
    assert (
        1
        in Counter(
            row.cluster for row in clusters.fit(rfm).assign(rfm).collect()
        ).values()
    )


def test_log_clusters_are_compact_converged_and_numbered_by_means(sample):
    rows = [
        row for row in sample["outlier_resistant_clusters"] if row.cluster is not None
    ]
    points = to_rfm_matrix(rows)
    cluster_ids = numpy.array([row.cluster for row in rows])
    points[:, 1:] = numpy.sign(points[:, 1:]) * numpy.log1p(abs(points[:, 1:]))
    means = numpy.array([points[cluster_ids == n].mean(axis=0) for n in range(5)])
    distances = squared_distances(points, means, points)
    cost = distances[numpy.arange(len(rows)), cluster_ids].sum()
    assert (
        cost <= 0.5 * 3 * (len(rows) - 1) and distances.min(axis=1).sum() >= 0.9 * cost
    )
    assert numpy.bincount(cluster_ids).min() > 1
    assert means[:, 2].argmax() == 4 and means[:4, 1].argmax() == 3
    assert means[1, 0] >= means[2, 0] >= means[0, 0]


def test_centroid_of_identical_points_is_exact(spark):
    points = [(1, 1, 0.1), (9, 9, 0.7)]
    assert sorted(clusters.fit(customers(spark, points * 3)).centres.values()) == points


def test_constant_features_are_scaled_to_zero(spark):
    scaled = standardize(
        customers(spark, [(n, 7, 0.1) for n in (1, 2, 3)]).repartition(5)
    )
    assert_same_rows(
        scaled, [(0, -1.0, 0.0, 0.0), (1, 0.0, 0.0, 0.0), (2, 1.0, 0.0, 0.0)]
    )


def test_ties_resolve_to_lowest_cluster_id(spark):
    model = ClusterModel(
        Scaling(2, (0.0,) * 3, (1.0,) * 3), {7: (1, 0, 0), 3: (3, 0, 0)}
    )
    assert model.assign(customers(spark, [(2, 0, 0.0)])).first().cluster == 3


def test_model_round_trips_through_warehouse(spark, warehouse, planted):
    model = ClusterModel(Scaling.fit(planted), TYPICAL_CUSTOMERS)
    warehouse.replace("model", model.to_table(spark))
    assert ClusterModel.from_table(warehouse.read("model")) == model


def test_customers_are_assigned_to_nearest_centroid(sample, clustered):
    centroids = sorted(sample["kmeans_centroids"])
    points = to_rfm_matrix(clustered)
    assert assert_valid_centroids(points, centroids) <= 0.6 * 3 * (len(points) - 1)
    nearest = squared_distances(points, to_rfm_matrix(centroids), points).argmin(axis=1)
    for row, cluster_id in zip(clustered, nearest):
        expected = (cluster_id, cluster_reports.LABELS[cluster_id], cluster_id == 4)
        assert (row.cluster, row.cluster_label, row.is_high_value) == expected


@pytest.mark.parametrize(
    "name", ["customer_clusters", "cluster_labels", "high_value_flag"]
)
def test_customer_queries_match_clustering_job(sample, members, name):
    expected = [[row[column] for column, _ in sample.columns(name)] for row in members]
    assert_same_rows(sample[name], expected)


def test_counts_and_profiles_match_clustering_job(sample, members):
    label_counts = Counter(row.cluster_label for row in members)
    assert_same_rows(sample["cluster_label_counts"], label_counts.items())
    profiles = sample["cluster_profile"]
    for profile in profiles:
        cluster_rows = [row for row in members if row.cluster == profile.cluster]
        assert profile.customers == len(cluster_rows)
        means = pytest.approx(
            to_rfm_matrix(cluster_rows).mean(axis=0), abs=0.0051, nan_ok=True
        )
        assert to_rfm_matrix([profile], "avg_")[0] == means
    expected_summary = [
        (*row[:2], row.summary_recency_days, row.summary_frequency, row.avg_monetary)
        for row in profiles
    ]
    assert_same_rows(sample["cluster_summary"], expected_summary)


def test_summary_applies_double_rounding_to_mean(spark):
    rfm = customers(spark, [(2, 1, 1.0)] * 249 + [(1, 1, 1.0)] * 751)
    profile_df = cluster_reports.profile_clusters(rfm.withColumn("cluster", lit(0)))
    summary = cluster_reports.with_summary(profile_df).first()
    assert (summary.avg_recency_days, summary.summary_recency_days) == (1.25, 1.3)


def test_crosstab_matches_segments_and_clusters(sample, members):
    labels = {row.customerId: row.cluster_label for row in members}
    rows = [row for row in sample["rfm_segments"] if row.customerId is not None]
    expected = []
    for cell in {(row.segment, labels.get(row.customerId)) for row in rows}:
        amounts = [
            row.monetary
            for row in rows
            if (row.segment, labels.get(row.customerId)) == cell
        ]
        spend = [amount for amount in amounts if amount is not None]
        share = len(amounts) / sum(row.segment == cell[0] for row in rows)
        expected.append(
            (*cell, len(amounts), math.fsum(spend) if spend else None, share)
        )
    assert_same_rows(sample["segment_cluster_crosstab"], expected)


def test_scatter_points_match_clustering_job(sample, clustered):
    sampled = sample["cluster_scatter_points"]
    sizes = Counter(row.cluster for row in clustered)
    assert Counter(row.cluster for row in set(sampled)) == {
        n: min(sizes[n], 500) for n in sizes
    }
    assert set(sampled) <= {
        (row.customerId, row.frequency, row.monetary, n, row.cluster_label, sizes[n])
        for row in clustered
        for n in [row.cluster]
    }


def test_scatter_sampling_is_uniform_and_deterministic(spark):
    df = spark.range(20_000).selectExpr(
        "id AS customerId", "id AS frequency", "1D AS monetary", "0 AS cluster"
    )
    sampled = cluster_reports.sample_scatter_points(df).collect()
    assert_same_rows(cluster_reports.sample_scatter_points(df.repartition(3)), sampled)
    quintile_counts = Counter(row.customerId // 4_000 for row in sampled)
    assert len(sampled) == 500
    assert all(70 <= quintile_counts[quintile] <= 130 for quintile in range(5))


def test_cluster_count_selection_reports_actual_cost(sample, clustered):
    rows = sorted(sample["cluster_count_selection"])
    points = to_rfm_matrix(clustered)
    for k in range(2, 9):
        centroids = [row for row in rows if row.k == k]
        cost = assert_valid_centroids(points, centroids)
        assert [row.cluster for row in centroids] == list(range(k))
        assert centroids == sorted(centroids, key=lambda row: row.monetary)
        assert sum(row.cost for row in centroids) == pytest.approx(cost)
        explained_share = 1 - cost / (3 * (len(points) - 1))
        assert [row.explained_share for row in centroids] == pytest.approx(
            [explained_share] * k
        )
        assert k < 5 or explained_share >= 0.4


def test_warm_start_follows_lloyds_algorithm(sample, clustered):
    points = to_rfm_matrix(clustered)
    centroids = numpy.array(list(TYPICAL_CUSTOMERS.values()))
    iterations, max_shift = 0, math.inf
    while max_shift > 1e-4 and iterations < 20:
        nearest = squared_distances(points, centroids, points).argmin(axis=1)
        previous = centroids.copy()
        for cluster_id in set(nearest):
            centroids[cluster_id] = points[nearest == cluster_id].mean(axis=0)
        max_shift = math.sqrt(
            squared_distances(previous, centroids, points).diagonal().max()
        )
        iterations += 1
    sizes = numpy.bincount(
        squared_distances(points, centroids, points).argmin(axis=1), minlength=5
    )
    expected = [
        (n, *centroids[n].tolist(), int(sizes[n]), iterations) for n in range(5)
    ]
    assert_same_rows(sample["kmeans_warm_start"], expected)


def test_rescoring_reuses_fitted_centroids_and_scaling(sample, members, clustered):
    centroids = to_rfm_matrix(sorted(sample["kmeans_centroids"]))
    rescored = sample["cluster_model_rescoring"]
    previous_clusters = {row.customerId: row.cluster for row in members}
    assert {row.customerId for row in rescored} >= set(previous_clusters)
    assert all(
        row.previous_cluster == previous_clusters.get(row.customerId)
        for row in rescored
    )
    assert sum(row.frequency for row in rescored) > sum(
        row.frequency for row in members
    )

    valid_rows = [row for row in rescored if row.monetary is not None]
    nearest = squared_distances(
        to_rfm_matrix(valid_rows), centroids, to_rfm_matrix(clustered)
    ).argmin(axis=1)
    assert [row.cluster for row in valid_rows] == list(nearest)
    assert (to_rfm_matrix(valid_rows, "centre_") == centroids[nearest]).all()
