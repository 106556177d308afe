"""Queries that update tables incrementally from batch deliveries, CDC feeds and streams.

Deliveries are processed in two batches, split by delivery date. Streaming input is split in half,
and the streaming job is restarted between the halves.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from tellerlens.functions.dates import month_start
from tellerlens.operators.cleaning import clean_transactions
from tellerlens.operators.deliveries import (
    filter_by_delivery_date,
    split_delivery_dates,
    compute_delivery_lag,
)
from tellerlens.plans import upserts
from tellerlens.plans.incremental import (
    IncrementalBranchSummary,
    IncrementalCustomerRfm,
    IncrementalDeliveryChecks,
    IncrementalMonthlyTrend,
    IncrementalTable,
)
from tellerlens.queries.extract import Extract
from tellerlens.runtime import new_scratch_path
from tellerlens.sources import tables
from tellerlens.streaming import landing, sinks


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of delivery lag in days, which shows when figures are final."""
    raw = Extract(spark, folder).raw(tables.NEW_TRANSACTIONS)
    return compute_delivery_lag(clean_transactions(raw, keep=["delivery_date"]))


def silver_accounts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver accounts after merging all CDC batches."""
    extract = Extract(spark, folder)
    warehouse = extract.silver_warehouse("accounts")
    changes = extract.raw(tables.ACCOUNT_UPDATES)
    for period in split_delivery_dates(changes):
        upserts.merge_accounts(warehouse, filter_by_delivery_date(changes, *period))
    return warehouse.read(tables.SILVER_ACCOUNTS)


def silver_customers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver customers after merging all CDC batches."""
    extract = Extract(spark, folder)
    warehouse = extract.silver_warehouse("customers")
    changes = extract.raw(tables.CUSTOMER_UPDATES)
    for period in split_delivery_dates(changes):
        upserts.merge_customers(
            warehouse, filter_by_delivery_date(changes, *period), extract.run_date
        )
    return warehouse.read(tables.SILVER_CUSTOMERS)


def customer_rfm_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer measures as of the next month start, updated incrementally."""
    extract = Extract(spark, folder)
    target = IncrementalCustomerRfm(
        extract.silver_warehouse("accounts"), month_start(extract.run_date, 1)
    )
    return _run_incremental_updates(extract, target).drop("last_txn_time")


def monthly_trend_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Update the monthly trend incrementally, assigning late rows to their transaction month."""
    extract = Extract(spark, folder)
    return _run_incremental_updates(
        extract, IncrementalMonthlyTrend(extract.silver_warehouse("accounts"))
    )


def branch_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Update the branch summary with new transactions and opened, closed or moved accounts."""
    extract = Extract(spark, folder)
    target = IncrementalBranchSummary(extract.silver_warehouse("accounts"))
    target.load(extract.transactions)
    changes = extract.raw(tables.ACCOUNT_UPDATES)
    deliveries = extract.raw(tables.NEW_TRANSACTIONS)
    for after_date, through_date in split_delivery_dates(changes, deliveries):
        target.change_accounts(
            filter_by_delivery_date(changes, after_date, through_date)
        )
        target.catch_up(deliveries, through_date)
    return target.read()


def stream_silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream cleaned transactions into a table and return its contents."""
    extract = Extract(spark, folder)
    warehouse = extract.empty_warehouse()
    _run_stream(
        extract,
        tables.BRONZE_TRANSACTIONS,
        partial(sinks.append_typed, warehouse=warehouse),
    )
    return warehouse.read(sinks.LIVE_TRANSACTIONS)


def stream_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer measures and latest activity, maintained by a streaming job."""
    extract = Extract(spark, folder)
    return _run_streaming_updates(
        extract,
        IncrementalCustomerRfm(extract.silver_warehouse("accounts"), extract.run_date),
    )


def stream_branch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the branch summary with exact distinct counts, maintained by a streaming job."""
    extract = Extract(spark, folder)
    return _run_streaming_updates(
        extract, IncrementalBranchSummary(extract.silver_warehouse("accounts"))
    )


def stream_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trend, maintained by a streaming job that restates earlier months."""
    extract = Extract(spark, folder)
    target = IncrementalMonthlyTrend(extract.silver_warehouse("accounts"))
    return _run_streaming_updates(extract, target).drop("added_transactions")


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction quality metrics per delivery date, maintained by a streaming job."""
    extract = Extract(spark, folder)
    target = IncrementalDeliveryChecks(extract.silver_warehouse("accounts"))
    return _run_streaming_updates(extract, target, tables.NEW_TRANSACTIONS)


def _run_incremental_updates(extract: Extract, live: IncrementalTable) -> DataFrame:
    live.load(extract.transactions)
    deliveries = extract.raw(tables.NEW_TRANSACTIONS)
    for _, through_date in split_delivery_dates(deliveries):
        live.catch_up(deliveries, through_date)
    return live.read()


def _run_streaming_updates(
    extract: Extract, live: IncrementalTable, table: str = tables.BRONZE_TRANSACTIONS
) -> DataFrame:
    _run_stream(extract, table, partial(sinks.keep_current, live=live))
    return live.read()


def _run_stream(
    extract: Extract, table: str, start_query: Callable[..., StreamingQuery]
) -> None:
    """Replay all rows of a raw table through a streaming job."""
    df = extract.raw(table)
    in_first_half = xxhash64("accountId", "originationDateTime") < 0
    scratch_path = new_scratch_path(extract.spark)
    landing.replay(
        [df.filter(in_first_half), df.filter(~in_first_half)],
        f"{scratch_path}/landing",
        table,
        partial(start_query, checkpoint=f"{scratch_path}/checkpoint"),
    )
