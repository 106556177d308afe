"""Queries for customer clustering, lapse (churn) risk and spend forecasting."""

from datetime import date, timedelta

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit, posexplode

from tellerlens.functions.dates import month_start
from tellerlens.models import cluster_reports, clusters, features, lapse, log_clusters
from tellerlens.models.clusters import ClusterModel
from tellerlens.operators import kpis, reports
from tellerlens.operators.activity import roll_up
from tellerlens.operators.kpis import RFM_MEASURES
from tellerlens.plans import clustering, forecasting, retention
from tellerlens.queries.extract import Extract
from tellerlens.runtime import materialize

# Reference centroid for each cluster label, as (recency_days, frequency, monetary).
TYPICAL_CUSTOMERS = {
    0: (10.0, 20.0, 2_000.0),
    1: (300.0, 2.0, 100.0),
    2: (90.0, 6.0, 500.0),
    3: (3.0, 120.0, 6_000.0),
    4: (8.0, 40.0, 50_000.0),
}


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Explode feature vectors to one row per `slot` for inspection, excluding non-finite spend."""
    valid_rfm = Extract(spark, folder).anchored_rfm().filter(features.HAS_FINITE_SPEND)
    return features.with_feature_vector(valid_rfm, RFM_MEASURES).select(
        "customerId", posexplode(vector_to_array("features")).alias("slot", "value")
    )


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize recency, frequency and monetary value to z-scores."""
    return features.standardize(Extract(spark, folder).anchored_rfm())


def kmeans_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means and return the five centroids with their customer counts."""
    rfm = Extract(spark, folder).anchored_rfm()
    return cluster_reports.build_centre_report(rfm, clusters.fit(rfm)).drop("cost")


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means and return each customer's cluster assignment and measures."""
    rfm = Extract(spark, folder).anchored_rfm()
    return cluster_reports.assign_clusters(rfm, clusters.fit(rfm))


def cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's cluster and its business label."""
    assignments = customer_clusters(spark, folder).select("customerId", "cluster")
    return cluster_reports.with_label(assignments)


def high_value_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return all customers with a flag set to 1 for those in the highest-spending cluster."""
    assignments = customer_clusters(spark, folder).select("customerId", "cluster")
    return cluster_reports.with_high_value_flag(assignments)


def cluster_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per cluster label, sorted by descending count."""
    return reports.value_counts(cluster_labels(spark, folder), "cluster_label")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's size and mean measures, in both detailed and summary form."""
    profile = cluster_reports.profile_clusters(customer_clusters(spark, folder))
    return cluster_reports.with_summary(profile).orderBy("cluster")


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Select the summary columns of the cluster profile."""
    return cluster_profile(spark, folder).selectExpr(
        "cluster",
        "customers",
        "summary_recency_days AS avg_recency_days",
        "summary_frequency AS avg_frequency",
        "avg_monetary",
    )


def cluster_scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 500 customers per cluster for a scatter plot of frequency against spend."""
    return cluster_reports.sample_scatter_points(customer_clusters(spark, folder))


def segment_cluster_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate rule-based segments against k-means clusters."""
    extract = Extract(spark, folder)
    # Segments include null-timestamp transactions and clusters do not; aggregate once for both.
    has_timestamp = isnotnull("txn_time").alias("timed")
    totals = materialize(
        roll_up(extract.per_transaction("customerId"), "customerId", has_timestamp)
    )
    rfm = kpis.compute_rfm_as_of_latest_date(
        totals.filter("timed AND customerId IS NOT NULL")
    )
    assignments = cluster_reports.assign_clusters(rfm, clusters.fit(rfm))
    return cluster_reports.segment_crosstab(extract.segments(totals), assignments)


def cluster_count_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cluster compactness for k = 2 to 8 to check whether k = 5 suits the data."""
    return cluster_reports.compare_cluster_counts(Extract(spark, folder).anchored_rfm())


def cluster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how many customers per cluster keep their label across five other random seeds."""
    return cluster_reports.label_stability(Extract(spark, folder).anchored_rfm())


def nearest_centroid_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to the nearest `TYPICAL_CUSTOMERS` centroid without fitting k-means."""
    rfm = Extract(spark, folder).anchored_rfm()
    model = ClusterModel(features.Scaling.fit(rfm), TYPICAL_CUSTOMERS)
    assignments = model.assign(rfm).selectExpr(
        "customerId", "cluster", "sqrt(squared_distance) AS distance"
    )
    return cluster_reports.with_high_value_flag(cluster_reports.with_label(assignments))


def kmeans_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return k-means centroids warm-started from `TYPICAL_CUSTOMERS`, preserving cluster IDs."""
    rfm = Extract(spark, folder).anchored_rfm()
    initial_model = ClusterModel(features.Scaling.fit(rfm), TYPICAL_CUSTOMERS)
    model, iterations = clusters.refit(rfm, initial_model)
    return cluster_reports.build_centre_report(rfm, model).select(
        "cluster",
        *(
            expr(f"IF(abs({name}) <= 1e-6, 0D, {name}) AS {name}")
            for name in RFM_MEASURES
        ),
        "customers",
        lit(iterations).alias("rounds"),
    )


def cluster_model_rescoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a cluster model, then use it to rescore customers after a month of new data."""
    extract = Extract(spark, folder)
    warehouse = extract.empty_warehouse()
    clustering.fit_and_save_model(warehouse, extract.anchored_rfm())
    return clustering.rescore(
        warehouse, kpis.anchored_rfm(extract.all_transactions, extract.accounts)
    )


def outlier_resistant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and label customers on log-scaled features so outliers don't get their own cluster."""
    assignments = log_clusters.memberships(Extract(spark, folder).anchored_rfm())
    return cluster_reports.with_high_value_flag(cluster_reports.with_label(assignments))


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted and actual 90-day spend, and their prior 90-day spend."""
    extract = Extract(spark, folder)
    cutoffs = _get_backtest_dates(extract.run_date)
    return forecasting.backtest(
        extract.empty_warehouse(), extract.transactions, extract.accounts, *cutoffs
    )


def lapse_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted probability of 90-day inactivity and the actual outcome."""
    extract = Extract(spark, folder)
    cutoffs = _get_backtest_dates(extract.run_date)
    return retention.backtest(
        extract.empty_warehouse(), extract.transactions, extract.accounts, *cutoffs
    )


def lapse_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the lapse model on a later holdout quarter against a recency-only baseline."""
    extract = Extract(spark, folder)
    cutoffs = _get_backtest_dates(extract.run_date)
    return lapse.quality(
        materialize(
            lapse.predict_lapse_risk(extract.transactions, extract.accounts, *cutoffs)
        )
    )


def _get_backtest_dates(run_date: date) -> tuple[date, date]:
    """Return the latest month-start training and scoring cutoffs with complete outcome windows."""
    horizon = timedelta(days=lapse.HORIZON_DAYS)
    scoring_cutoff = month_start(run_date - horizon)
    return month_start(scoring_cutoff - horizon), scoring_cutoff
