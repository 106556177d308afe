"""Write monthly trend reports for segments, cohorts and branches."""

from datetime import date

from pyspark.sql import DataFrame

from tellerlens.functions.dates import month_start
from tellerlens.operators import activity, history, kpis, sketches
from tellerlens.plans import audit, totals
from tellerlens.runtime import materialize
from tellerlens.sources.tables import SILVER_ACCOUNTS
from tellerlens.sources.warehouse import Warehouse

SNAPSHOTS_TABLE = "report_rfm_monthly_backfill"


def run(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Build the report tables from the monthly account totals and return their audit."""
    monthly_totals = totals.get_or_refresh(warehouse)
    accounts = warehouse.read(SILVER_ACCOUNTS)
    monthly_activity = materialize(activity.join_accounts(monthly_totals, accounts))
    warehouse.replace(
        SNAPSHOTS_TABLE,
        history.segment_snapshots(
            monthly_activity, history.last_twelve_month_starts(run_date)
        ),
    )

    migration_period = month_start(run_date, -history.MIGRATION_MONTHS), month_start(
        run_date
    )
    snapshots = warehouse.read(SNAPSHOTS_TABLE)
    reports = {
        "report_segment_migration": history.segment_migration(
            snapshots, *migration_period
        ),
        "report_cohort_retention": history.cohort_retention(monthly_activity),
        "report_branch_monthly_trend": kpis.branch_monthly_trend(monthly_activity),
        "report_monthly_active_customers_approx": sketches.active_customers(
            monthly_activity
        ),
    }
    warehouse.replace_all(reports)
    return audit.run(warehouse, [SNAPSHOTS_TABLE, *reports])
