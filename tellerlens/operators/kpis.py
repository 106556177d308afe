"""Customer, branch and monthly KPIs, computed from activity aggregates (see `operators.activity`).

Totals are signed and ignore currency. Transactions with a null amount or timestamp are still
counted, and a null customer, branch or month forms its own group.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    lag,
    lit,
    unix_date,
    when,
)

from tellerlens.functions.dates import utc_date, utc_midnight
from tellerlens.operators.activity import (
    aggregate_by_account,
    merge_aggregates,
    mean_amount,
    aggregate_by_dimension,
    roll_up,
    join_accounts,
)
from tellerlens.operators.enrichment import owned
from tellerlens.operators.rows import filter_not_null
from tellerlens.runtime import materialize

RFM_MEASURES = ("recency_days", "frequency", "monetary")
CUSTOMER_MEASURES = (*RFM_MEASURES, "avg_txn_amount")
SPENDING_DIMENSIONS = ("categoryTags", "merchantId", "locationRegion", "locationCity")


def days_since_last_transaction(as_of: date | Column) -> Column:
    """Return the number of calendar days from `last_txn_time` to `as_of`."""
    return datediff(lit(as_of), utc_date("last_txn_time"))


def rfm_columns(as_of: date | Column) -> list[Column]:
    """Return `CUSTOMER_MEASURES` columns for per-customer activity, as of a date or date column."""
    return [
        days_since_last_transaction(as_of).alias("recency_days"),
        col("transactions").alias("frequency"),
        col("total_amount").alias("monetary"),
        mean_amount().alias("avg_txn_amount"),
    ]


def customer_rfm(activity: DataFrame, run_date: date) -> DataFrame:
    """Compute recency, frequency, monetary value and mean transaction amount per customer."""
    return roll_up(activity, "customerId").select("customerId", *rfm_columns(run_date))


def anchored_rfm(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute and materialize the RFM features used for model training.

    Unlike `customer_rfm`, this excludes transactions with a null customer or timestamp and measures
    recency from the latest remaining date, so the result does not depend on the run date.
    """
    return compute_anchored_rfm_from_totals(
        aggregate_by_account(filter_not_null(transactions, "txn_time")), accounts
    )


def compute_anchored_rfm_from_totals(
    account_totals: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute `anchored_rfm` from per-account totals of transactions with a non-null timestamp."""
    customer_activity = join_accounts(account_totals, owned(accounts))
    return compute_rfm_as_of_latest_date(
        materialize(roll_up(customer_activity, "customerId"))
    )


def compute_rfm_as_of_latest_date(totals: DataFrame) -> DataFrame:
    """Compute RFM as of the latest transaction date. Reads the per-customer `totals` twice."""
    (latest_epoch_day,) = totals.agg(
        unix_date(utc_date(F.max("last_txn_time")))
    ).first()
    return totals.select(
        "customerId", *rfm_columns(date_from_unix_date(lit(latest_epoch_day)))
    )


def summarize_by_group(activity: DataFrame, *keys: str) -> DataFrame:
    """Compute exact distinct customer and account counts and transaction metrics per group."""
    return _summary(
        activity, keys, count_distinct("customerId"), count_distinct("accountId")
    )


def branch_summary(activity: DataFrame) -> DataFrame:
    return summarize_by_group(activity, "branchNumber")


def compute_monthly_trend(activity: DataFrame) -> DataFrame:
    """Compute monthly transaction count, total and mean amount, keyed by month-start timestamp."""
    return roll_up(activity, "month").select(
        utc_midnight("month").alias("month"),
        "transactions",
        "total_amount",
        mean_amount().alias("avg_amount"),
    )


def branch_monthly_trend(activity: DataFrame) -> DataFrame:
    """Summarize each branch by month, adding the previous calendar month's total if present."""
    branch_window = Window.partitionBy("branchNumber").orderBy("month")
    is_consecutive_month = lag("month").over(branch_window) == add_months("month", -1)
    return summarize_by_group(activity, "branchNumber", "month").withColumn(
        "previous_total",
        when(is_consecutive_month, lag("total_amount").over(branch_window)),
    )


def spend_by_dimension(
    transactions: DataFrame,
    accounts: DataFrame,
    dimensions: Sequence[str] = SPENDING_DIMENSIONS,
) -> DataFrame:
    """Compute the group summary for each value of each string dimension, from account totals.

    Accounts are unique per value in those totals, as are customers after the roll-up, so plain
    counts are exact. This avoids two distinct counts, which would triple the rows before the shuffle.
    """
    keys = ("dimension", "value")
    by_customer = (
        aggregate_by_dimension(transactions, accounts, dimensions, "customerId")
        .groupBy(*keys, "customerId")
        .agg(count_if("first_listing").alias("accounts"), *merge_aggregates())
    )
    summary = _summary(by_customer, keys, count("customerId"), F.sum("accounts"))
    return summary.withColumn("dimension", lit(list(dimensions))[col("dimension")])


def _summary(
    activity: DataFrame,
    keys: Sequence[str],
    customer_count: Column,
    account_count: Column,
) -> DataFrame:
    return (
        activity.groupBy(*keys)
        .agg(
            customer_count.alias("customers"),
            account_count.alias("accounts"),
            *merge_aggregates(),
        )
        .select(
            *keys,
            "customers",
            "accounts",
            "transactions",
            "total_amount",
            mean_amount().alias("avg_txn_amount"),
        )
    )
