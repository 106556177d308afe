"""Upsert silver accounts and customers from CDC feeds that may contain late or duplicate changes.

Each table has a `<table>_changes` state table with the latest change per id, including deletes.
This prevents a late-arriving change from overwriting a newer one or restoring a deleted id. Both
steps of a merge are idempotent, so an interrupted batch can simply be reapplied. A refresh rebuilds
the table from bronze; the next merge then reapplies all changes in the state table.

For large tables, a merge looks up only the ids in the batch and writes only those that change.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tellerlens.functions.dates import plausible_age
from tellerlens.operators.changes import (
    apply_changes,
    get_latest_changes,
    get_upserted_rows,
)
from tellerlens.operators.cleaning import clean_accounts, clean_customers
from tellerlens.operators.joins import fits_broadcast, semi_join
from tellerlens.runtime import materialize
from tellerlens.sources.tables import CDC_COLUMNS, SILVER_ACCOUNTS, SILVER_CUSTOMERS
from tellerlens.sources.warehouse import Warehouse


def changes_table_name(table: str) -> str:
    return f"{table}_changes"


def merge_accounts(warehouse: Warehouse, raw_changes: DataFrame) -> DataFrame:
    """Apply a batch of raw account changes and return the updated table."""
    changes = clean_accounts(raw_changes, keep=list(CDC_COLUMNS))
    _merge(warehouse, SILVER_ACCOUNTS, changes, lambda df: df)
    return warehouse.read(SILVER_ACCOUNTS)


def merge_customers(
    warehouse: Warehouse, raw_changes: DataFrame, run_date: date
) -> DataFrame:
    """Apply a batch of raw customer changes and return the table with ages as of `run_date`."""
    changes = clean_customers(raw_changes, run_date, keep=list(CDC_COLUMNS)).drop("age")
    age = plausible_age("birthDate", run_date)
    _merge(warehouse, SILVER_CUSTOMERS, changes, lambda df: df.withColumn("age", age))
    customers = warehouse.read(SILVER_CUSTOMERS)
    stale_age_rows = customers.filter(~age.eqNullSafe(col("age")))
    if not stale_age_rows.isEmpty():
        updated_rows = semi_join(customers, stale_age_rows, "id").withColumn("age", age)
        warehouse.patch(SILVER_CUSTOMERS, "id", stale_age_rows, updated_rows)
    return warehouse.read(SILVER_CUSTOMERS)


def _merge(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    add_derived_columns: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge `changes` into `table`. `add_derived_columns` adds the columns the feed lacks."""
    state_table = changes_table_name(table)
    target = warehouse.read(table)
    state = (
        warehouse.read(state_table)
        if warehouse.exists(state_table)
        else changes.limit(0)
    )
    previously_merged = "update_id" in target.columns and warehouse.exists(state_table)
    if not previously_merged or fits_broadcast(target):
        warehouse.replace(state_table, get_latest_changes(state.unionByName(changes)))
        warehouse.replace(
            table,
            add_derived_columns(apply_changes(target, warehouse.read(state_table))),
        )
        return
    applied_changes = semi_join(state, changes, "id")
    new_changes = materialize(
        get_latest_changes(applied_changes.unionByName(changes)).subtract(
            applied_changes
        )
    )
    if not new_changes.isEmpty():
        # Update the state table last, so a retry after a failure still treats these changes as new.
        warehouse.patch(
            table,
            "id",
            new_changes,
            add_derived_columns(get_upserted_rows(new_changes)),
        )
        warehouse.patch(state_table, "id", new_changes, new_changes)
