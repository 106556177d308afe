"""Maintain an SCD Type 2 history of each account's owner and branch (see `operators.tenures`).

A separate table stores the latest change per account id and day. Each batch uses it to recompute
tenures for the affected ids only, so batches may be replayed, split or delivered out of order.
"""

from pyspark.sql import DataFrame

from tellerlens.operators.cleaning import clean_accounts
from tellerlens.operators.joins import semi_join
from tellerlens.operators.tenures import (
    with_transaction_totals,
    get_latest_daily_changes,
    build_tenures,
)
from tellerlens.plans import intake
from tellerlens.runtime import materialize
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Warehouse

HISTORY_TABLE = "account_history"
DAILY_CHANGES_TABLE = "account_history_changes"
TENURE_REPORT_TABLE = "report_account_tenures"


def run(warehouse: Warehouse) -> DataFrame:
    """Ingest the namespace's new account changes and attribute silver transactions to tenures."""
    feed = warehouse.read(tables.ACCOUNT_UPDATES)
    with intake.unseen(
        warehouse, f"{HISTORY_TABLE}_taken", feed, "delivery_date"
    ) as changes:
        extend(warehouse, changes)
    return write_tenure_report(warehouse, warehouse.read(tables.SILVER_TRANSACTIONS))


def extend(warehouse: Warehouse, raw_changes: DataFrame) -> None:
    """Apply a batch of raw account changes, seeding the history from bronze on the first run."""
    batch = get_latest_daily_changes(
        clean_accounts(raw_changes, keep=list(tables.CDC_COLUMNS))
    )
    if not warehouse.exists(HISTORY_TABLE):
        warehouse.replace(DAILY_CHANGES_TABLE, batch)
        initial_state = clean_accounts(warehouse.read(tables.BRONZE_ACCOUNTS))
        warehouse.replace(
            HISTORY_TABLE,
            build_tenures(initial_state, warehouse.read(DAILY_CHANGES_TABLE)),
        )
        return
    affected_ids = materialize(batch.select("id").distinct())
    existing_changes = semi_join(
        warehouse.read(DAILY_CHANGES_TABLE), affected_ids, "id"
    )
    daily_changes = materialize(
        get_latest_daily_changes(existing_changes.unionByName(batch))
    )
    initial_state = semi_join(
        warehouse.read(HISTORY_TABLE).filter("valid_from IS NULL"), affected_ids, "id"
    )
    warehouse.patch(DAILY_CHANGES_TABLE, "id", affected_ids, daily_changes)
    warehouse.patch(
        HISTORY_TABLE, "id", affected_ids, build_tenures(initial_state, daily_changes)
    )


def write_tenure_report(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Write and return the tenures with totals of the cleaned transactions in each period."""
    warehouse.replace(
        TENURE_REPORT_TABLE,
        with_transaction_totals(warehouse.read(HISTORY_TABLE), transactions),
    )
    return warehouse.read(TENURE_REPORT_TABLE)
