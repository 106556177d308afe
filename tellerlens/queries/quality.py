"""Data quality checks for the bronze and silver layers."""

from pyspark.sql import DataFrame, SparkSession

from tellerlens.operators import checks, quality
from tellerlens.operators.reconciliation import reconcile_amounts
from tellerlens.operators.rows import union_with_table_name
from tellerlens.queries.extract import Extract
from tellerlens.sources import tables
from tellerlens.sources.files import read_raw


def bronze_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each bronze table."""
    return quality.count_rows_by_table(Extract(spark, folder).bronze())


def bronze_nulls_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of per-column null counts for bronze accounts."""
    return _count_raw_nulls(spark, folder, "accounts")


def bronze_nulls_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of per-column null counts for bronze customers."""
    return _count_raw_nulls(spark, folder, "customers")


def bronze_nulls_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of per-column null counts for bronze transactions."""
    return _count_raw_nulls(spark, folder, "transactions")


def bronze_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts for all three bronze tables, one row per column."""
    return union_with_table_name(
        {
            entity: _count_raw_nulls(spark, folder, entity).unpivot(
                [], None, "metric", "null_count"
            )
            for entity in tables.BRONZE_TABLES
        }
    )


def bronze_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate account IDs, which cause fan-out when joined to transactions."""
    return quality.find_duplicates(
        read_raw(spark, folder, tables.BRONZE_ACCOUNTS), "id"
    )


def bronze_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate customer IDs."""
    return quality.find_duplicates(
        read_raw(spark, folder, tables.BRONZE_CUSTOMERS), "id"
    )


def bronze_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate account and customer IDs in a single report."""
    return checks.find_duplicate_ids(
        Extract(spark, folder).bronze(*checks.KEYED_ENTITIES)
    )


def bronze_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns with conflicting values for an ID, which deduplication alone cannot resolve."""
    bronze_dfs = Extract(spark, folder).bronze(*checks.KEYED_ENTITIES)
    return union_with_table_name(
        {
            entity: quality.find_key_conflicts(df, "id")
            for entity, df in bronze_dfs.items()
        }
    )


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transactions. They have no primary key, so all columns are compared."""
    raw_df = read_raw(spark, folder, tables.BRONZE_TRANSACTIONS)
    return quality.find_duplicates(raw_df, *raw_df.columns)


def bronze_range_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max balance in bronze accounts."""
    return _compute_raw_ranges(spark, folder, "accounts")


def bronze_range_age_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max age and income in bronze customers, including implausible values."""
    return _compute_raw_ranges(spark, folder, "customers")


def bronze_range_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max date and amount in bronze transactions."""
    return _compute_raw_ranges(spark, folder, "transactions")


def bronze_range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the min and max values of all three bronze tables into one row."""
    return quality.combine_profiles(
        _compute_raw_ranges(spark, folder, entity) for entity in tables.BRONZE_TABLES
    )


def bronze_orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bronze accounts with no matching customer."""
    return checks.orphan_rows(
        Extract(spark, folder).bronze("accounts", "customers"), "accounts"
    )


def bronze_orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find bronze transactions with no matching account."""
    bronze_dfs = Extract(spark, folder).bronze("transactions", "accounts")
    return checks.orphan_rows(bronze_dfs, "transactions")


def parse_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report raw values that fail to parse so they can be fixed in the source systems."""
    return checks.find_parse_failures(Extract(spark, folder).bronze())


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts for the persisted bronze and silver tables."""
    warehouse = Extract(spark, folder).silver_warehouse()
    return checks.reconcile_row_counts(
        warehouse.read_all(tables.BRONZE_TABLES),
        warehouse.read_all(tables.SILVER_TABLES),
    )


def silver_nulls_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Count null IDs, customer IDs, balances and opening dates in silver accounts."""
    return Extract(spark, folder).accounts.agg(*checks.typed_null_counts("accounts"))


def silver_nulls_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count null IDs, ages (missing or out of range) and incomes in silver customers."""
    return Extract(spark, folder).customers.agg(*checks.typed_null_counts("customers"))


def silver_nulls_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count null account IDs, amounts and timestamps in silver transactions."""
    return Extract(spark, folder).transactions.agg(
        *checks.typed_null_counts("transactions")
    )


def silver_range_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max balance in silver accounts."""
    return Extract(spark, folder).accounts.agg(*checks.typed_ranges("accounts"))


def silver_range_age_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max income and valid age in silver customers."""
    return Extract(spark, folder).customers.agg(*checks.typed_ranges("customers"))


def silver_range_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max date and amount in silver transactions."""
    return Extract(spark, folder).transactions.agg(*checks.typed_ranges("transactions"))


def silver_orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find silver accounts with no matching customer."""
    extract = Extract(spark, folder)
    return quality.orphans(extract.accounts, "cust_id", extract.customers)


def silver_orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find silver transactions with no matching account; these are excluded from all aggregates."""
    extract = Extract(spark, folder)
    return quality.orphans(extract.transactions, "accountId", extract.accounts)


def amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile totals by stage, showing the effect of orphans, duplicate accounts and nulls."""
    extract = Extract(spark, folder)
    return reconcile_amounts(extract.transactions, extract.accounts)


def _count_raw_nulls(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    raw_df = read_raw(spark, folder, tables.BRONZE_TABLES[entity])
    return raw_df.agg(*checks.raw_null_counts(raw_df))


def _compute_raw_ranges(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    extract = Extract(spark, folder)
    raw_df = extract.raw(tables.BRONZE_TABLES[entity])
    return raw_df.agg(*checks.raw_ranges(entity, raw_df, extract.run_date))
