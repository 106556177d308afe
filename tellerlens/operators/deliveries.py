"""Operators for feeds that record each row's arrival date in `delivery_date`."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, isnull, when

from tellerlens.functions.dates import utc_date
from tellerlens.functions.money import exact_sum
from tellerlens.operators.rows import union_all


def filter_by_delivery_date(
    feed: DataFrame, after: date | None, through: date
) -> DataFrame:
    """Return rows delivered in (`after`, `through`], with no lower bound if `after` is None."""
    delivered = feed.filter(f"delivery_date <= DATE '{through}'")
    return (
        delivered
        if after is None
        else delivered.filter(f"delivery_date > DATE '{after}'")
    )


def split_delivery_dates(*feeds: DataFrame) -> list[tuple[date | None, date]]:
    """Split the feeds' delivery date range into two halves, each as (after, through)."""
    delivery_dates = union_all(feed.select("delivery_date") for feed in feeds)
    bounds = delivery_dates.agg(F.min("delivery_date"), F.max("delivery_date")).first()
    min_date, max_date = (bound or date.min for bound in bounds)
    midpoint = min_date + (max_date - min_date) // 2
    return [(None, midpoint), (midpoint, max_date)]


def compute_delivery_lag(transactions: DataFrame) -> DataFrame:
    """Aggregate typed transactions by the days between transaction date and delivery date.

    `arrived_share` is the cumulative share of dated transactions delivered within that lag. It shows
    how long late-arriving data affects daily or monthly figures. Undated ones form a null-lag row.
    """
    lag_totals = transactions.groupBy(
        datediff("delivery_date", utc_date("txn_time")).alias("days_late")
    ).agg(count("*").alias("transactions"), exact_sum("amount").alias("total_amount"))
    dated_count = F.sum(when(isnotnull("days_late"), col("transactions")))
    # The window stays small: it has one row per distinct lag in days.
    window = Window.partitionBy(isnull("days_late"))
    return lag_totals.withColumn(
        "arrived_share",
        dated_count.over(window.orderBy("days_late")) / dated_count.over(window),
    )
