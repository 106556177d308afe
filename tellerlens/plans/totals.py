"""Pre-aggregated activity per account id and month, from which all gold tables are derived.

One scan of the silver transactions feeds the customer, branch and monthly measures and the
clusters; a null month marks transactions without a timestamp. The totals do not depend on the
accounts table, so they stay valid when an owner or branch changes. A key may have several rows,
which are additive.

Only the monthly measures need the monthly grain, whose row count is a large fraction of the
transaction count. Everything else reads a rollup table with one or two rows per account id.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tellerlens.operators import activity
from tellerlens.plans import silver
from tellerlens.runtime import map_concurrently, materialize
from tellerlens.sources.tables import SILVER_TRANSACTIONS
from tellerlens.sources.warehouse import Warehouse

MONTHLY_TABLE = "account_month_totals"
OVERALL_TABLE = "account_overall_totals"


class AccountTotals(NamedTuple):
    """Activity per account id at two grains: by `month`, and by `timed` (has a timestamp)."""

    months: DataFrame
    overall: DataFrame


def get_or_refresh(warehouse: Warehouse) -> DataFrame:
    """Return the monthly totals, recomputing only if the silver transactions may have changed."""
    if not warehouse.is_current(MONTHLY_TABLE, SILVER_TRANSACTIONS):
        monthly_totals = activity.aggregate_by_account(
            warehouse.read(SILVER_TRANSACTIONS), "month"
        )
        warehouse.replace(
            MONTHLY_TABLE, monthly_totals, warehouse.built_from(SILVER_TRANSACTIONS)
        )
    return warehouse.read(MONTHLY_TABLE)


def get_with_rollup(warehouse: Warehouse) -> AccountTotals:
    """Return the monthly totals and their all-time rollup, refreshing either table if stale."""
    monthly_totals = get_or_refresh(warehouse)
    if not warehouse.is_current(OVERALL_TABLE, SILVER_TRANSACTIONS):
        warehouse.replace(
            OVERALL_TABLE,
            _roll_up_months(monthly_totals),
            warehouse.built_from(SILVER_TRANSACTIONS),
        )
    return AccountTotals(monthly_totals, warehouse.read(OVERALL_TABLE))


@contextmanager
def losing_accounts(
    warehouse: Warehouse, rest: Callable[[DataFrame], DataFrame]
) -> Iterator[None]:
    """Wrap a block that deletes all silver transactions of some accounts, then delete their totals.

    `rest` filters a DataFrame to the remaining account ids. An interruption leaves the totals
    stale, which `get_or_refresh` detects.
    """
    up_to_date_tables = _list_up_to_date_tables(warehouse)
    yield
    lineage = warehouse.built_from(SILVER_TRANSACTIONS)
    for table in up_to_date_tables:
        warehouse.replace(table, rest(warehouse.read(table)), lineage)


def apply_new_batches(warehouse: Warehouse) -> None:
    """Append new ingest batches to the silver transactions and update the totals incrementally.

    An interruption between the two steps leaves the totals stale, which `get_or_refresh` detects.
    """
    up_to_date_tables = _list_up_to_date_tables(warehouse)
    new_transactions = silver.append_new_batches(warehouse)
    if up_to_date_tables and new_transactions is not None:
        monthly_totals = materialize(
            activity.aggregate_by_account(new_transactions, "month")
        )
        increments = {
            MONTHLY_TABLE: monthly_totals,
            OVERALL_TABLE: _roll_up_months(monthly_totals),
        }
        lineage = warehouse.built_from(SILVER_TRANSACTIONS)
        map_concurrently(
            warehouse.spark,
            lambda table: warehouse.append(table, increments[table], lineage),
            up_to_date_tables,
        )


def _list_up_to_date_tables(warehouse: Warehouse) -> list[str]:
    return [
        table
        for table in (MONTHLY_TABLE, OVERALL_TABLE)
        if warehouse.is_current(table, SILVER_TRANSACTIONS)
    ]


def _roll_up_months(monthly_totals: DataFrame) -> DataFrame:
    has_timestamp = isnotnull("month").alias("timed")
    return activity.roll_up(monthly_totals, "accountId", has_timestamp).drop(
        "total_amount"
    )
