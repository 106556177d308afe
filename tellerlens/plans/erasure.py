"""Erase deleted customers and their accounts and transactions from all tables a refresh writes.

A customer is erased if their latest CDC record is a delete. Transactions are retained for account
ids shared with a remaining account row, and null keys never match. Transactions are deleted before
their accounts, so rerunning an interrupted job finds the same rows and completes the erasure.

External files attached to the namespace, the feeds, and other jobs' tables (change logs, live
tables, master tables, histories, campaign lists) are not modified. Erase the feeds upstream so a
later update cannot reintroduce the rows, then rebuild the other tables.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, count, lit

from tellerlens.functions.money import exact_sum
from tellerlens.operators.changes import get_latest_changes
from tellerlens.operators.joins import MAX_BROADCAST_KEYS, join_skewed, semi_join
from tellerlens.operators.rows import union_with_table_name
from tellerlens.plans import audit, restatement, silver, totals, validation
from tellerlens.runtime import materialize, run_concurrently
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Warehouse

REPORT_TABLE = "report_erasure"
REPORTED_TABLES = (*tables.BRONZE_TABLES.values(), *audit.EXPECTED_TABLES)

_UNFINISHED_PROPERTY = "tellerlens.unfinished"
_AMOUNT_COLUMNS = ("amount", "monetary", "total_amount")


def run(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Erase customers deleted in `customer_updates` and report before/after row counts per table.

    Previous versions of each rewritten table are dropped, so in-flight reads of them will fail.
    """
    if _UNFINISHED_PROPERTY not in warehouse.properties(REPORT_TABLE):
        counts_before = audit.run(warehouse, REPORTED_TABLES).selectExpr(
            "table_name", "row_count AS rows_before"
        )
        warehouse.replace(REPORT_TABLE, counts_before, {_UNFINISHED_PROPERTY: "true"})
    changes = warehouse.read(tables.CUSTOMER_UPDATES).select("id", *tables.CDC_COLUMNS)
    deleted_ids = materialize(
        get_latest_changes(changes).filter("is_deleted").select("id")
    )

    no_history_warehouse = warehouse.without_history()
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda: _erase_bronze(no_history_warehouse, deleted_ids),
        lambda: _erase_silver(no_history_warehouse, deleted_ids),
    )
    account_totals = totals.get_with_rollup(no_history_warehouse)
    run_concurrently(
        spark,
        lambda: validation.run(no_history_warehouse, run_date),
        lambda: silver.run_quality_checks(no_history_warehouse, account_totals.overall),
        lambda: restatement.run(no_history_warehouse, run_date),
    )

    totals_after = union_with_table_name(
        {
            table: _summarize_remaining_rows(warehouse.read(table))
            for table in REPORTED_TABLES
        }
    )
    warehouse.replace(
        REPORT_TABLE, warehouse.read(REPORT_TABLE).join(totals_after, "table_name")
    )
    return warehouse.read(REPORT_TABLE)


def _erase_bronze(warehouse: Warehouse, customer_ids: DataFrame) -> None:
    account_ids = _find_exclusively_owned_accounts(
        warehouse.read(tables.BRONZE_ACCOUNTS), customer_ids
    )
    _delete_by_key(warehouse, tables.BRONZE_TRANSACTIONS, "accountId", account_ids)
    _delete_by_key(warehouse, tables.BRONZE_ACCOUNTS, "cust_id", customer_ids)
    _delete_by_key(warehouse, tables.BRONZE_CUSTOMERS, "id", customer_ids)


def _erase_silver(warehouse: Warehouse, customer_ids: DataFrame) -> None:
    account_ids = _find_exclusively_owned_accounts(
        warehouse.read(tables.SILVER_ACCOUNTS), customer_ids
    )
    for ingest_table in filter(warehouse.exists, tables.TRANSACTION_INGEST_TABLES):
        _delete_by_key(warehouse, ingest_table, "accountId", account_ids)
    with totals.losing_accounts(
        warehouse, lambda df: _exclude_keys(df, "accountId", account_ids)
    ):
        _delete_by_key(warehouse, tables.SILVER_TRANSACTIONS, "accountId", account_ids)
    _delete_by_key(warehouse, tables.SILVER_ACCOUNTS, "cust_id", customer_ids)
    _delete_by_key(warehouse, tables.SILVER_CUSTOMERS, "id", customer_ids)


def _find_exclusively_owned_accounts(
    accounts: DataFrame, customer_ids: DataFrame
) -> DataFrame:
    """Return the account ids that belong only to the given customers."""
    owned_ids = materialize(
        semi_join(accounts, customer_ids.toDF("cust_id"), "cust_id").select("id")
    )
    shared_ids = semi_join(
        _exclude_keys(accounts, "cust_id", customer_ids), owned_ids, "id"
    ).select("id")
    return materialize(owned_ids.subtract(shared_ids))


def _delete_by_key(
    warehouse: Warehouse, table: str, key: str, keys_to_delete: DataFrame
) -> None:
    remaining_df = _exclude_keys(warehouse.read(table), key, keys_to_delete)
    warehouse.replace(table, remaining_df, warehouse.properties(table))


def _exclude_keys(df: DataFrame, key: str, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join with the single-column `excluded_keys`, broadcast if small to avoid a shuffle."""
    if excluded_keys.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(excluded_keys.toDF(key)), key, "left_anti").select(
            df.columns
        )
    return join_skewed(df, excluded_keys.toDF(key), key, "left_anti")


def _summarize_remaining_rows(df: DataFrame) -> DataFrame:
    total = lit(None).cast("double")
    for name in set(df.columns).intersection(_AMOUNT_COLUMNS):
        finite_expr = f"IF(abs({name}) < double('Infinity'), {name}, NULL)"
        total = coalesce(exact_sum(finite_expr), lit(0.0))
    return df.agg(count("*").alias("rows_after"), total.alias("amount_after"))
