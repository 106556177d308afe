"""Queries that run each batch job in a new namespace containing only its required inputs."""

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerlens.functions.money import ExactAmount
from tellerlens.operators.activity import TOTAL, aggregate_by_account
from tellerlens.plans import (
    analyst,
    audit,
    charts,
    clustering,
    csv_load,
    gold,
    quarantine,
    refresh,
    segmentation,
    silver,
    totals,
    validation,
)
from tellerlens.queries.extract import Extract
from tellerlens.runtime import materialize
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Warehouse

ACCOUNT_TYPE_QUERY = f"""
    WITH totals AS (
        SELECT accountType,
               count(DISTINCT customerId) AS customers,
               count(DISTINCT accountId) AS accounts,
               count(*) AS transactions,
               count(amount) AS amounts,
               sum({ExactAmount.of("amount").units}) AS {TOTAL.units},
               sum({ExactAmount.of("amount").millionths}) AS {TOTAL.millionths}
        FROM {analyst.ENRICHED_VIEW}
        GROUP BY accountType)
    SELECT accountType, customers, accounts, transactions,
           {TOTAL.value()} AS total_amount, {TOTAL.mean("amounts")} AS avg_txn_amount
    FROM totals
"""


class _SimulatedFailure(Exception):
    """Raised to interrupt a refresh partway through."""


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bronze transactions by table name from a namespace."""
    return (
        Extract(spark, folder)
        .bronze_warehouse("transactions")
        .read(tables.BRONZE_TRANSACTIONS)
    )


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Create or overwrite the customer measures table and read it back."""
    return _build_warehouse_with_measures(Extract(spark, folder)).read(
        tables.GOLD_CUSTOMER_RFM
    )


def temp_view(spark: SparkSession, folder: str) -> DataFrame:
    """Read the enriched transactions through the temporary view that analysts query."""
    extract = Extract(spark, folder)
    analyst.register_enriched_view(extract.transactions, extract.accounts)
    return spark.table(analyst.ENRICHED_VIEW)


def table_from_query(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table of measures per account type from an analyst's SQL query."""
    extract = Extract(spark, folder)
    analyst.register_enriched_view(extract.transactions, extract.accounts)
    return analyst.create_table_from_query(
        extract.empty_warehouse(), "account_type_summary", ACCOUNT_TYPE_QUERY
    )


def table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit a namespace in which segmentation and clustering have not run yet."""
    return audit.run(_build_warehouse_with_aggregates(Extract(spark, folder)))


def bronze_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run all checks on the bronze tables and return a single report."""
    extract = Extract(spark, folder)
    return validation.run(extract.bronze_warehouse(), extract.run_date)


def silver_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver tables and return their quality report."""
    extract = Extract(spark, folder)
    return silver.run(extract.bronze_warehouse(), extract.run_date)


def gold_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold customer, branch and monthly tables and return all their rows."""
    extract = Extract(spark, folder)
    return gold.run(
        extract.silver_warehouse("accounts", "transactions"), extract.run_date
    )


def segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the segments and report their size, value, ranking and uplift."""
    return segmentation.run(_build_warehouse_with_measures(Extract(spark, folder)))


def bi_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data for the monthly, branch and distribution charts from the gold aggregates."""
    extract = Extract(spark, folder)
    warehouse = extract.empty_warehouse()
    monthly_totals = materialize(aggregate_by_account(extract.transactions, "month"))
    gold.write_aggregates(warehouse, monthly_totals, extract.accounts, extract.run_date)
    return charts.run(warehouse)


def clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each customer's cluster assignment, label and high-value flag."""
    return clustering.run(
        Extract(spark, folder).silver_warehouse("accounts", "transactions")
    )


def full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from bronze and return the audit of the nine output tables."""
    extract = Extract(spark, folder)
    return refresh.run(extract.bronze_warehouse(), extract.run_date)


def full_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure in the next day's refresh, resume it, and return the segments.

    The failure occurs after the customer measures are written but before the segments are updated.
    """
    extract = Extract(spark, folder)
    warehouse = _build_warehouse_with_aggregates(extract)
    segmentation.write_segments(warehouse)

    def fail_after_measures(table: str) -> None:
        if table == tables.GOLD_CUSTOMER_RFM:
            raise _SimulatedFailure

    next_day = extract.run_date + timedelta(days=1)
    with suppress(_SimulatedFailure):
        refresh.run(
            Warehouse(spark, warehouse.namespace, fail_after_measures), next_day
        )
    refresh.run(warehouse, next_day)
    return warehouse.read(tables.GOLD_CUSTOMER_SEGMENTS)


def transaction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw transactions quarantined for a missing account, amount or timestamp."""
    return quarantine.run(
        Extract(spark, folder).bronze_warehouse("accounts", "transactions")
    )


def bronze_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV exports and return every line as a loaded or rejected record."""
    extract = Extract(spark, folder)
    return csv_load.run(
        extract.empty_warehouse(), extract.raw(tables.TRANSACTION_LINES)
    )


def _build_warehouse_with_measures(extract: Extract) -> Warehouse:
    warehouse = extract.empty_warehouse()
    warehouse.replace(tables.GOLD_CUSTOMER_RFM, extract.rfm())
    return warehouse


def _build_warehouse_with_aggregates(extract: Extract) -> Warehouse:
    warehouse = extract.silver_warehouse()
    accounts = warehouse.read(tables.SILVER_ACCOUNTS)
    gold.write_aggregates(
        warehouse, totals.get_or_refresh(warehouse), accounts, extract.run_date
    )
    return warehouse
