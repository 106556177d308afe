"""Build the customer, branch and monthly aggregates from the silver accounts and transactions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tellerlens.operators import activity, kpis, reports
from tellerlens.operators.rows import union_with_table_name
from tellerlens.plans import analyst, audit, silver, totals
from tellerlens.runtime import materialize, run_concurrently
from tellerlens.sources.tables import (
    GOLD_BRANCH_SUMMARY,
    GOLD_CUSTOMER_RFM,
    GOLD_MONTHLY_TREND,
)
from tellerlens.sources.warehouse import Warehouse

AGGREGATE_TABLES = (GOLD_CUSTOMER_RFM, GOLD_BRANCH_SUMMARY, GOLD_MONTHLY_TREND)
TOP_CUSTOMERS_TABLE = "report_top_customers"
TOP_BRANCHES_TABLE = "report_top_branches"


def run(
    warehouse: Warehouse, run_date: date, stored: totals.AccountTotals | None = None
) -> DataFrame:
    """Write the aggregates and the top customer and branch reports; return all aggregate rows."""
    transactions, accounts = silver.read_transactions_and_accounts(warehouse)
    monthly_totals, overall_totals = stored or totals.get_with_rollup(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: analyst.register_enriched_view(transactions, accounts, overall_totals),
        lambda: write_aggregates(
            warehouse, monthly_totals, accounts, run_date, overall_totals
        ),
    )
    audit.require_tables(warehouse, AGGREGATE_TABLES)
    warehouse.replace_all(
        {
            TOP_CUSTOMERS_TABLE: reports.top_customers(
                warehouse.read(GOLD_CUSTOMER_RFM)
            ),
            TOP_BRANCHES_TABLE: reports.get_top_branches(
                warehouse.read(GOLD_BRANCH_SUMMARY)
            ),
        }
    )
    return read_aggregates(warehouse, AGGREGATE_TABLES)


def write_aggregates(
    warehouse: Warehouse,
    monthly_totals: DataFrame,
    accounts: DataFrame,
    run_date: date,
    overall_totals: DataFrame | None = None,
) -> None:
    """Create or replace the three aggregates from stored totals per account id and month.

    Customer RFM is written first because segmentation depends on it. If `overall_totals` is given
    for the same transactions, `monthly_totals` is scanned once and not shuffled.
    """
    overall_totals = monthly_totals if overall_totals is None else overall_totals
    totals_by_id = activity.roll_up(overall_totals, "accountId").drop("total_amount")
    by_account = materialize(activity.join_accounts(totals_by_id, accounts))
    warehouse.replace(GOLD_CUSTOMER_RFM, kpis.customer_rfm(by_account, run_date))
    by_month = activity.get_matched_totals(monthly_totals, accounts, overall_totals)
    warehouse.replace_all(
        {
            GOLD_BRANCH_SUMMARY: kpis.branch_summary(by_account),
            GOLD_MONTHLY_TREND: kpis.compute_monthly_trend(by_month),
        }
    )


def read_aggregates(
    warehouse: Warehouse, tables: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Union a customer, a branch and a monthly table, using common names for their measures."""
    column_mapping = {
        "frequency": "transactions",
        "monetary": "total_amount",
        "avg_txn_amount": "avg_amount",
    }
    dfs_by_table = {
        table: warehouse.read(table).withColumnsRenamed(column_mapping)
        for table in tables
    }
    return union_with_table_name(dfs_by_table).select(
        "table_name",
        "customerId",
        "branchNumber",
        "month",
        "recency_days",
        "customers",
        "accounts",
        *column_mapping.values(),
        *extra_columns,
    )
