"""Build marketing campaign lists and breakdowns from the stored customer segments."""

from pyspark.sql import DataFrame

from tellerlens.models.cluster_reports import segment_crosstab
from tellerlens.operators import activity, targeting
from tellerlens.plans import audit, silver
from tellerlens.runtime import materialize
from tellerlens.sources.tables import (
    GOLD_CUSTOMER_CLUSTERS,
    GOLD_CUSTOMER_SEGMENTS,
    SILVER_CUSTOMERS,
)
from tellerlens.sources.warehouse import Warehouse


def run(warehouse: Warehouse) -> DataFrame:
    """Write the campaign reports from the latest refresh and return an audit of the new tables."""
    transactions, accounts = silver.read_transactions_and_accounts(warehouse)
    customers = warehouse.read(SILVER_CUSTOMERS)
    segments = warehouse.read(GOLD_CUSTOMER_SEGMENTS)
    cluster_assignments = warehouse.read(GOLD_CUSTOMER_CLUSTERS)
    spending = activity.per_transaction(
        transactions, accounts, "customerId", "branchNumber"
    )
    monthly_totals = materialize(
        activity.roll_up(spending, "customerId", "branchNumber", "month")
    )
    merchant_totals = materialize(
        activity.roll_up(spending, "customerId", "merchantId")
    )
    reports = {
        "report_customer_overview": targeting.customer_overview(
            customers, accounts, segments
        ),
        "report_segment_demographics": targeting.summarize_demographics(
            customers, segments
        ),
        "report_branch_segment_mix": targeting.compute_branch_mix(
            monthly_totals, segments
        ),
        "report_segment_monthly_trend": targeting.compute_monthly_spending(
            monthly_totals, segments
        ),
        "report_top_merchants_by_segment": targeting.get_top_merchants(
            merchant_totals, segments
        ),
        "report_at_risk_customers_by_branch": targeting.build_call_lists(
            accounts, segments
        ),
        "report_segment_cluster_crosstab": segment_crosstab(
            segments, cluster_assignments
        ),
    }
    warehouse.replace_all(reports)
    return audit.run(warehouse, list(reports))
