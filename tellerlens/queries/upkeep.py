"""Maintenance jobs that run between refreshes. Each is run here in a new namespace."""

from pyspark.sql import DataFrame, SparkSession

from tellerlens.functions.dates import month_start
from tellerlens.operators import activity, kpis
from tellerlens.operators.deliveries import (
    filter_by_delivery_date,
    split_delivery_dates,
)
from tellerlens.plans import (
    account_history,
    erasure,
    incremental_refresh,
    masters,
    publication,
    refresh,
    upserts,
)
from tellerlens.queries.extract import Extract
from tellerlens.sources import tables


def incremental_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run two incremental refreshes on all four feeds and return the gold results.

    The result holds the segment, branch and monthly aggregates as of the next month start.
    The first run happens midway through the deliveries, when only part of that day's transactions
    and some of the CSV exports have landed.
    """
    extract = Extract(spark, folder)
    warehouse = extract.bronze_warehouse()
    run_date = month_start(extract.run_date, 1)
    refresh.run(warehouse, extract.run_date)

    first_batch = {name: extract.raw(name) for name in tables.FEEDS}
    csv_lines = first_batch.pop(tables.TRANSACTION_LINES)
    (_, cutoff_date), _ = split_delivery_dates(*first_batch.values())
    first_batch = {
        name: filter_by_delivery_date(feed, None, cutoff_date)
        for name, feed in first_batch.items()
    }
    landed_filter = (
        f"delivery_date < DATE '{cutoff_date}' OR hash(originationDateTime) < 0"
    )
    first_batch[tables.NEW_TRANSACTIONS] = first_batch[tables.NEW_TRANSACTIONS].filter(
        landed_filter
    )
    first_batch[tables.TRANSACTION_LINES] = csv_lines.filter("hash(file_name) < 0")
    incremental_refresh.run(
        warehouse, min(max(cutoff_date, extract.run_date), run_date), first_batch
    )

    warehouse.attach_raw(folder, tables.FEEDS)
    return incremental_refresh.run(warehouse, run_date)


def master_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build one standardized master record per customer ID and per account ID."""
    extract = Extract(spark, folder)
    return masters.run(
        extract.silver_warehouse("customers", "accounts"), extract.run_date
    )


def segment_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish next month's segments and return the inserted, deleted and updated customers."""
    extract = Extract(spark, folder)
    warehouse = extract.silver_warehouse("accounts")
    publication.publish(warehouse, extract.segments())
    accounts = upserts.merge_accounts(warehouse, extract.raw(tables.ACCOUNT_UPDATES))
    updated_activity = activity.per_account(extract.all_transactions, accounts)
    rfm = kpis.customer_rfm(updated_activity, month_start(extract.run_date, 1))
    warehouse.replace(tables.GOLD_CUSTOMER_RFM, rfm)
    return publication.run(warehouse)


def account_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of account owner and branch, with transactions per period."""
    extract = Extract(spark, folder)
    warehouse = extract.bronze_warehouse("accounts")
    changes = extract.raw(tables.ACCOUNT_UPDATES)
    for date_range in split_delivery_dates(changes):
        account_history.extend(warehouse, filter_by_delivery_date(changes, *date_range))
    return account_history.write_tenure_report(warehouse, extract.all_transactions)


def customer_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Erase deleted customers and report what was removed from each of twelve stored tables."""
    extract = Extract(spark, folder)
    warehouse = extract.empty_warehouse()
    warehouse.replace_all(
        {table: extract.raw(table) for table in tables.BRONZE_TABLES.values()}
    )
    warehouse.attach_raw(folder, [tables.CUSTOMER_UPDATES])
    refresh.run(warehouse, extract.run_date)
    return erasure.run(warehouse, extract.run_date)
