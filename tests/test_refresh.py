"""Tests for the full refresh: output tables, idempotency and resuming after a failure."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tellerlens.plans import (
    audit,
    campaigns,
    charts,
    clustering,
    gold,
    refresh,
    segmentation,
    silver,
    trends,
    validation,
)
from tellerlens.queries import (
    jobs_sql,
    measures_sql,
    quality_sql,
    records_sql,
    segments_sql,
)
from tellerlens.queries.catalog import QUERIES
from tellerlens.queries.extract import RUN_DATE, Extract
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    get_reference_sql,
    stopping,
)

REFERENCE_SQL_BY_TABLE = {
    validation.CHECKS: jobs_sql.BRONZE_VALIDATION_JOB,
    validation.REPEATED_IDS: quality_sql.BRONZE_DUPLICATE_KEYS,
    validation.ORPHANS["accounts"]: quality_sql.BRONZE_ORPHAN_ACCOUNTS,
    validation.ORPHANS["transactions"]: quality_sql.BRONZE_ORPHAN_TRANSACTIONS,
    tables.SILVER_ACCOUNTS: records_sql.SILVER_ACCOUNTS,
    tables.SILVER_CUSTOMERS: records_sql.SILVER_CUSTOMERS,
    tables.SILVER_TRANSACTIONS: records_sql.SILVER_TRANSACTIONS,
    silver.CHECKS: jobs_sql.SILVER_BUILD_JOB,
    silver.ORPHANS["accounts"]: quality_sql.SILVER_ORPHAN_ACCOUNTS,
    silver.ORPHANS["transactions"]: quality_sql.SILVER_ORPHAN_TRANSACTIONS,
    tables.GOLD_CUSTOMER_RFM: measures_sql.CUSTOMER_RFM,
    tables.GOLD_BRANCH_SUMMARY: measures_sql.BRANCH_SUMMARY,
    tables.GOLD_MONTHLY_TREND: measures_sql.MONTHLY_TREND,
    gold.TOP_CUSTOMERS_TABLE: measures_sql.TOP_CUSTOMERS,
    gold.TOP_BRANCHES_TABLE: measures_sql.TOP_BRANCHES,
    tables.GOLD_CUSTOMER_SEGMENTS: segments_sql.RFM_SEGMENTS,
    segmentation.REPORT_TABLE: jobs_sql.SEGMENTATION_JOB,
    clustering.TOP_SPENDERS_TABLE: measures_sql.TOP_CUSTOMERS_ANCHORED,
}


@pytest.fixture(scope="module")
def refreshed(spark, messy_bank):
    """Return a fully refreshed warehouse. It is shared, so tests must leave it in that state."""
    warehouse = Extract(spark, messy_bank).bronze_warehouse()
    refresh.run(warehouse, RUN_DATE)
    return warehouse


@pytest.fixture(scope="module")
def uninterrupted(refreshed):
    return {table: refreshed.read(table).collect() for table in audit.EXPECTED_TABLES}


def refresh_and_list_written_tables(warehouse, run_date, stop_after=None, **options):
    """Run a refresh and return the names of the tables it wrote."""
    written_tables = set()

    def record_write(table):
        written_tables.add(table)
        if table == stop_after:
            raise SimulatedJobFailure

    refresh.run(
        Warehouse(warehouse.spark, warehouse.namespace, record_write),
        run_date,
        **options
    )
    return written_tables


def assert_tables_equal(warehouse, expected):
    for table, rows in expected.items():
        assert_same_rows(warehouse.read(table), rows)


@pytest.mark.parametrize("table", REFERENCE_SQL_BY_TABLE)
def test_output_table_matches_reference_sql(refreshed, messy_bank, table):
    assert_matches_sql(refreshed.read(table), REFERENCE_SQL_BY_TABLE[table], messy_bank)


def test_audit_reports_row_and_column_counts(refreshed, uninterrupted):
    column_counts = [7, 13, 8, 5, 6, 4, 9, 6, 5]
    expected = zip(uninterrupted.items(), column_counts, strict=True)
    assert_same_rows(
        audit.run(refreshed), [(t, True, len(rows), n) for (t, rows), n in expected]
    )
    profiles = uninterrupted[tables.GOLD_CLUSTER_PROFILE]
    assert {row.cluster for row in profiles} == {None, 0, 1, 2, 3, 4}
    assignments = uninterrupted[tables.GOLD_CUSTOMER_CLUSTERS]
    assert sum(row.customers for row in profiles) == len(assignments)


def test_charts_write_rfm_metrics_without_changing_existing_tables(
    refreshed, uninterrupted, messy_bank
):
    charts.run(refreshed)
    metrics_df, summary_df = map(
        refreshed.read, [charts.ANONYMOUS_MEASURES_TABLE, charts.MEASURE_SUMMARY_TABLE]
    )
    assert_matches_sql(metrics_df, measures_sql.RFM_METRICS, messy_bank)
    assert_matches_sql(summary_df, measures_sql.RFM_SUMMARY_STATS, messy_bank)
    assert_tables_equal(refreshed, uninterrupted)


def test_campaign_and_trend_reports_match_catalog_queries(spark, refreshed, messy_bank):
    audit_rows = (
        campaigns.run(refreshed).union(trends.run(refreshed, RUN_DATE)).collect()
    )
    assert len(audit_rows) == 12
    for row in audit_rows:
        name = row.table_name.removeprefix("report_")
        report_df = refreshed.read(row.table_name)
        if get_reference_sql(name):
            assert_matches_sql(report_df, get_reference_sql(name), messy_bank)
        else:
            assert_same_rows(report_df, QUERIES[name](spark, messy_bank))


def test_rescoring_unchanged_tables_preserves_cluster_assignments(
    refreshed, uninterrupted
):
    rescored_df = clustering.rescore(refreshed).select(
        "customerId", "previous_cluster", "cluster"
    )
    assignments = uninterrupted[tables.GOLD_CUSTOMER_CLUSTERS]
    assert_same_rows(
        rescored_df, [(row.customerId, row.cluster, row.cluster) for row in assignments]
    )


def test_strict_mode_failure_leaves_tables_unchanged(refreshed, uninterrupted):
    with pytest.raises(Exception, match="Unreadable"):
        silver.run(refreshed, RUN_DATE, strict=True)
    assert_tables_equal(refreshed, uninterrupted)


def test_disabling_resume_reruns_completed_stages(spark, small_bank):
    warehouse = Extract(spark, small_bank).bronze_warehouse()
    with stopping(silver, "run"):
        refresh.run(warehouse, RUN_DATE)
    with stopping(validation, "run"):
        refresh.run(warehouse, RUN_DATE, resume=False)


def test_rerun_overwrites_all_tables_idempotently(refreshed, uninterrupted):
    assert refresh_and_list_written_tables(refreshed, RUN_DATE) >= set(
        audit.EXPECTED_TABLES
    )
    assert_tables_equal(refreshed, uninterrupted)


def test_resume_skips_only_completed_stages_with_intact_tables(
    refreshed, uninterrupted
):
    with pytest.raises(SimulatedJobFailure):
        refresh_and_list_written_tables(
            refreshed, RUN_DATE, stop_after=tables.GOLD_CUSTOMER_SEGMENTS
        )
    # Simulate a gold table losing rows after the gold stage completed.
    refreshed.replace(
        tables.GOLD_MONTHLY_TREND, refreshed.read(tables.GOLD_MONTHLY_TREND).limit(1)
    )
    rebuilt_tables = refresh_and_list_written_tables(refreshed, RUN_DATE) & set(
        audit.EXPECTED_TABLES
    )
    assert rebuilt_tables == set(audit.EXPECTED_TABLES) - set(
        tables.SILVER_TABLES.values()
    )
    assert_tables_equal(refreshed, uninterrupted)


def test_resume_ignores_incomplete_run_for_earlier_date(refreshed, uninterrupted):
    with pytest.raises(SimulatedJobFailure):
        refresh_and_list_written_tables(
            refreshed, RUN_DATE - timedelta(400), stop_after=tables.GOLD_CUSTOMER_RFM
        )
    assert (
        refreshed.read(tables.GOLD_CUSTOMER_RFM).agg(F.min("recency_days")).first()[0]
        < -300
    )
    assert refresh_and_list_written_tables(refreshed, RUN_DATE) >= set(
        audit.EXPECTED_TABLES
    )
    assert_tables_equal(refreshed, uninterrupted)
