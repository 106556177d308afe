"""Incrementally update the nine refresh tables from the feeds, without rescanning the history.

Each step is either idempotent or commits its progress atomically with its data. An interrupted
run can therefore be restarted safely, and results do not depend on how the feeds are batched.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tellerlens.plans import audit, csv_load, gold, intake, restatement, totals, upserts
from tellerlens.runtime import map_concurrently
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Warehouse

_REPORTED_TABLES = (
    tables.GOLD_CUSTOMER_SEGMENTS,
    tables.GOLD_BRANCH_SUMMARY,
    tables.GOLD_MONTHLY_TREND,
)


def run(
    warehouse: Warehouse, run_date: date, feeds: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Ingest new feed data and return the customer segments, branch summary and monthly trend.

    `feeds` maps names in `tables.FEEDS` to the rows received so far, and defaults to the namespace's
    tables of those names. Late-arriving rows for an already ingested delivery date are included.
    An account's full history is attributed to its latest owner and branch, and the history of a
    deleted account is excluded.
    """
    audit.require_tables(warehouse, list(tables.SILVER_TABLES.values()))
    if feeds is None:
        feeds = {
            name: warehouse.read(name)
            for name in tables.FEEDS
            if warehouse.exists(name)
        }
    map_concurrently(
        warehouse.spark,
        lambda name: _ingest_feed(warehouse, name, feeds[name], run_date),
        feeds,
    )
    totals.apply_new_batches(warehouse)
    restatement.run(warehouse, run_date)
    return gold.read_aggregates(
        warehouse, _REPORTED_TABLES, "r_score", "f_score", "m_score", "segment"
    )


def _ingest_feed(
    warehouse: Warehouse, name: str, feed: DataFrame, run_date: date
) -> None:
    """Ingest one feed. CDC records and CSV lines are keyed and safe to replay; transactions are not."""
    if name == tables.NEW_TRANSACTIONS:
        return intake.ingest_deliveries(warehouse, tables.DELIVERED_TRANSACTIONS, feed)
    handler = {
        tables.ACCOUNT_UPDATES: upserts.merge_accounts,
        tables.CUSTOMER_UPDATES: partial(upserts.merge_customers, run_date=run_date),
        tables.TRANSACTION_LINES: csv_load.run,
    }[name]
    group_col = "file_name" if name == tables.TRANSACTION_LINES else "delivery_date"
    with intake.unseen(warehouse, f"{name}_taken", feed, group_col) as pending_df:
        handler(warehouse, pending_df)
