"""Cluster customers by behaviour and rescore them later with the saved model."""

from pyspark.sql import DataFrame

from tellerlens.models import cluster_reports, clusters, log_clusters
from tellerlens.models.clusters import ClusterModel
from tellerlens.operators import activity, kpis, reports
from tellerlens.plans import totals
from tellerlens.runtime import run_concurrently
from tellerlens.sources.tables import (
    GOLD_CLUSTER_PROFILE,
    GOLD_CUSTOMER_CLUSTERS,
    SILVER_ACCOUNTS,
)
from tellerlens.sources.warehouse import Warehouse

MODEL_TABLE = "model_customer_clusters"
TOP_SPENDERS_TABLE = "report_top_spenders"
SUMMARY_TABLE = "report_cluster_summary"
LABEL_COUNTS_TABLE = "report_cluster_labels"
RESCORING_TABLE = "report_cluster_rescoring"
LOG_CLUSTERS_TABLE = "gold_customer_log_clusters"

TOP_SPENDERS_LIMIT = 10


def run(warehouse: Warehouse, stored: totals.AccountTotals | None = None) -> DataFrame:
    """Fit and save the clusters and reports; return customers with label and high-value flag."""
    rfm = _load_anchored_rfm(warehouse, stored)
    top_spenders = reports.top_customers(rfm, TOP_SPENDERS_LIMIT)
    run_concurrently(
        warehouse.spark,
        lambda: fit_and_save_model(warehouse, rfm),
        lambda: warehouse.replace(TOP_SPENDERS_TABLE, top_spenders),
    )
    assignments = warehouse.read(GOLD_CUSTOMER_CLUSTERS)
    labelled = cluster_reports.with_label(assignments)
    profile = cluster_reports.profile_clusters(assignments)
    warehouse.replace_all(
        {
            GOLD_CLUSTER_PROFILE: profile,
            SUMMARY_TABLE: cluster_reports.with_summary(profile),
            LABEL_COUNTS_TABLE: reports.value_counts(labelled, "cluster_label"),
        }
    )
    return cluster_reports.with_high_value_flag(labelled)


def fit_and_save_model(warehouse: Warehouse, rfm: DataFrame) -> None:
    """Fit and save a model (scaling, centroids and cluster ids) and its cluster assignments."""
    model = clusters.fit(rfm)
    warehouse.replace_all(
        {
            MODEL_TABLE: model.to_table(warehouse.spark),
            GOLD_CUSTOMER_CLUSTERS: cluster_reports.assign_clusters(rfm, model),
        }
    )


def rescore(warehouse: Warehouse, rfm: DataFrame | None = None) -> DataFrame:
    """Score customers with the saved model and report their new and training-time clusters.

    The model is not retrained. By default, RFM measures come from the current silver tables.
    """
    rfm = _load_anchored_rfm(warehouse) if rfm is None else rfm
    model = ClusterModel.from_table(warehouse.read(MODEL_TABLE))
    previous_assignments = warehouse.read(GOLD_CUSTOMER_CLUSTERS).selectExpr(
        "customerId", "cluster AS previous_cluster"
    )
    assignments = model.assign(
        rfm.join(previous_assignments, "customerId", "left")
    ).select("customerId", *kpis.RFM_MEASURES, "previous_cluster", "cluster")
    warehouse.replace(RESCORING_TABLE, cluster_reports.with_centre(assignments, model))
    return warehouse.read(RESCORING_TABLE)


def run_log_scaled(warehouse: Warehouse) -> DataFrame:
    """Write and return a second labelled clustering, log-scaled so outliers do not dominate."""
    assignments = cluster_reports.with_label(
        log_clusters.memberships(_load_anchored_rfm(warehouse))
    )
    warehouse.replace(
        LOG_CLUSTERS_TABLE, cluster_reports.with_high_value_flag(assignments)
    )
    return warehouse.read(LOG_CLUSTERS_TABLE)


def _load_anchored_rfm(
    warehouse: Warehouse, stored: totals.AccountTotals | None = None
) -> DataFrame:
    stored = stored or totals.get_with_rollup(warehouse)
    timestamped_totals = activity.roll_up(stored.overall.filter("timed"), "accountId")
    return kpis.compute_anchored_rfm_from_totals(
        timestamped_totals, warehouse.read(SILVER_ACCOUNTS)
    )
