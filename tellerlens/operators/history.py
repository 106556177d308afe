"""Customer history: point-in-time segment snapshots, segment migration and cohort retention.

All are derived from activity with a `customerId` and a `month` (see `activity.per_transaction`).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from tellerlens.functions.dates import month_start
from tellerlens.functions.money import exact_sum
from tellerlens.operators.activity import merge_aggregates, roll_up
from tellerlens.operators.kpis import rfm_columns
from tellerlens.operators.rows import filter_not_null
from tellerlens.operators.scoring import segment_customers
from tellerlens.operators.targeting import customer_share
from tellerlens.runtime import materialize

MIGRATION_MONTHS = 6


def last_twelve_month_starts(run_date: date) -> list[date]:
    """Return the first day of each of the last twelve months, most recent first."""
    return [month_start(run_date, -offset) for offset in range(12)]


def rfm_snapshots(activity: DataFrame, month_starts: Sequence[date]) -> DataFrame:
    """Compute customer RFM measures as of each `snapshot_date`, in one pass over the history.

    Activity is aggregated under the first snapshot that includes it. A running total over each
    customer's few rows is then forward-filled to every snapshot until their next row.
    """
    if any(day.day != 1 for day in month_starts):
        raise ValueError("Snapshots are taken on the first day of a month.")
    dates = sorted(set(month_starts))
    first_snapshot_index = coalesce(
        *(when(col("month") < day, index) for index, day in enumerate(dates))
    )
    indexed_activity = filter_not_null(
        activity.withColumn("first", first_snapshot_index), "first"
    )
    increments = roll_up(indexed_activity, "customerId", "first")
    window_spec = "PARTITION BY customerId ORDER BY first"
    span = expr(f"lead(first, 1, {len(dates)}) OVER ({window_spec}) - first")
    return (
        increments.select(
            "customerId",
            "first",
            span.alias("span"),
            *merge_aggregates(over=window_spec),
        )
        .withColumn(
            "snapshot_date", explode(F.slice(lit(dates), col("first") + 1, "span"))
        )
        .select("snapshot_date", "customerId", *rfm_columns(col("snapshot_date")))
    )


def segment_snapshots(activity: DataFrame, month_starts: Sequence[date]) -> DataFrame:
    """Return `rfm_snapshots` with scores and segments, scoring each snapshot independently."""
    return segment_customers(
        materialize(rfm_snapshots(activity, month_starts)), "snapshot_date"
    )


def segment_migration(
    snapshots: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count customers per segment transition. New customers have a null `from_segment`."""
    from_snapshot = snapshots.filter(col("snapshot_date") == from_date).selectExpr(
        "customerId", "segment AS from_segment"
    )
    to_snapshot = snapshots.filter(col("snapshot_date") == to_date).selectExpr(
        "customerId", "segment AS to_segment", "monetary"
    )
    return (
        to_snapshot.filter(isnotnull("customerId"))
        .join(from_snapshot, "customerId", "left")
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"), exact_sum("monetary").alias("total_spend"))
        .select(
            "from_segment",
            "to_segment",
            "customers",
            customer_share("from_segment").alias("share"),
            "total_spend",
        )
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first transaction month.

    Both windows hold one row per month, regardless of transaction volume or cohort size.
    """
    dated_activity = filter_not_null(activity.filter(isnotnull("customerId")), "month")
    cohort_months = (
        roll_up(dated_activity, "customerId", "month")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerId"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"), *merge_aggregates())
    )
    # All members are active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_months.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "INT(months_between(month, cohort_month)) AS months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "total_amount",
    )
