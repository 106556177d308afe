"""Data quality checks in DuckDB SQL."""

from tellerlens.queries.measures_sql import round_to_cents, total
from tellerlens.queries.records_sql import (
    ENRICHED_TRANSACTIONS,
    SILVER_ACCOUNTS,
    SILVER_CUSTOMERS,
    SILVER_TRANSACTIONS,
    TRANSACTION_FEATURES,
    day,
    instant,
    integer,
    number,
    years_since,
)


def union_with_table_name(**queries: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS table_name, * FROM ({query})"
        for name, query in queries.items()
    )


def count_rows(query: str, alias: str = "row_count") -> str:
    return f"SELECT count(*) AS {alias} FROM ({query})"


def _count_nulls(columns: str, query: str) -> str:
    return rf"""
        SELECT count(*) - count(COLUMNS(*)) AS "null_\0" FROM (SELECT {columns} FROM ({query}))"""


def _compute_min_max(query: str, **expressions: str) -> str:
    aggregates = (
        f"min({expr}) AS min_{name}, max({expr}) AS max_{name}"
        for name, expr in expressions.items()
    )
    return f"SELECT {', '.join(aggregates)} FROM ({query})"


def _find_duplicates(columns: str, table: str) -> str:
    return f"SELECT {columns}, count(*) AS cnt FROM {table} GROUP BY ALL HAVING cnt > 1"


def _find_key_conflicts(table: str) -> str:
    return f"""
        SELECT id, column_name, count(DISTINCT [value]) AS versions
        FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
        WHERE id IS NOT NULL GROUP BY ALL HAVING versions > 1"""


def _find_orphans(child_query: str, foreign_key: str, parent_query: str) -> str:
    return f"""
        SELECT * FROM ({child_query}) child
        ANTI JOIN ({parent_query}) parent ON child.{foreign_key} = parent.id"""


def _find_parse_failures(table: str, **parsers) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, {column} AS raw_value, count(*) AS row_count
            FROM {table} WHERE {column} IS NOT NULL AND {parse(column)} IS NULL GROUP BY ALL"""
        for column, parse in parsers.items()
    )


def _summarize_stages(**stage_queries: str) -> str:
    return " UNION ALL ".join(f"""SELECT '{stage}' AS stage, count(*) AS transactions,
                   coalesce({total("IF(isfinite(amount), amount, NULL)")}, 0) AS total_amount
            FROM ({query})""" for stage, query in stage_queries.items())


BRONZE_ROW_COUNTS = union_with_table_name(
    accounts=count_rows("FROM bronze_accounts"),
    customers=count_rows("FROM bronze_customers"),
    transactions=count_rows("FROM bronze_transactions"),
)

BRONZE_NULLS_ACCOUNTS = _count_nulls("*", "FROM bronze_accounts")

BRONZE_NULLS_CUSTOMERS = _count_nulls(
    "* RENAME (addresses_principalResidence_province AS province)",
    "FROM bronze_customers",
)

BRONZE_NULLS_TRANSACTIONS = _count_nulls("*", "FROM bronze_transactions")

_UNPIVOT_CLAUSE = "ON COLUMNS(*) INTO NAME metric VALUE null_count"

BRONZE_NULL_PROFILE = union_with_table_name(
    accounts=f"UNPIVOT ({BRONZE_NULLS_ACCOUNTS}) {_UNPIVOT_CLAUSE}",
    customers=f"UNPIVOT ({BRONZE_NULLS_CUSTOMERS}) {_UNPIVOT_CLAUSE}",
    transactions=f"UNPIVOT ({BRONZE_NULLS_TRANSACTIONS}) {_UNPIVOT_CLAUSE}",
)

BRONZE_DUPLICATE_ACCOUNTS = _find_duplicates("id", "bronze_accounts")

BRONZE_DUPLICATE_CUSTOMERS = _find_duplicates("id", "bronze_customers")

BRONZE_DUPLICATE_KEYS = union_with_table_name(
    accounts=BRONZE_DUPLICATE_ACCOUNTS, customers=BRONZE_DUPLICATE_CUSTOMERS
)

BRONZE_KEY_CONFLICTS = union_with_table_name(
    accounts=_find_key_conflicts("bronze_accounts"),
    customers=_find_key_conflicts("bronze_customers"),
)

DUPLICATE_TRANSACTIONS = _find_duplicates("*", "bronze_transactions")

BRONZE_RANGE_BALANCE = _compute_min_max(SILVER_ACCOUNTS, balance="balance")

BRONZE_RANGE_AGE_INCOME = _compute_min_max(
    SILVER_CUSTOMERS,
    age_years=years_since("birthDate"),
    totalIncome=round_to_cents("totalIncome"),
)

BRONZE_RANGE_TRANSACTIONS = _compute_min_max(
    SILVER_TRANSACTIONS, txn_date="txn_time::DATE", amount=round_to_cents("amount")
)

BRONZE_RANGE_PROFILE = f"""
    SELECT * FROM ({BRONZE_RANGE_BALANCE})
    POSITIONAL JOIN ({BRONZE_RANGE_AGE_INCOME}) POSITIONAL JOIN ({BRONZE_RANGE_TRANSACTIONS})"""

BRONZE_ORPHAN_ACCOUNTS = _find_orphans(
    "FROM bronze_accounts", "cust_id", "FROM bronze_customers"
)

BRONZE_ORPHAN_TRANSACTIONS = _find_orphans(
    "FROM bronze_transactions", "accountId", "FROM bronze_accounts"
)

PARSE_FAILURE_REPORT = union_with_table_name(
    accounts=_find_parse_failures(
        "bronze_accounts", branchNumber=integer, openDate=day, balance=number
    ),
    customers=_find_parse_failures(
        "bronze_customers", birthDate=day, totalIncome=number
    ),
    transactions=_find_parse_failures(
        "bronze_transactions", currencyAmount=number, originationDateTime=instant
    ),
)

LAYER_RECONCILIATION = union_with_table_name(
    accounts_bronze=count_rows("FROM bronze_accounts"),
    accounts_silver=count_rows(SILVER_ACCOUNTS),
    customers_bronze=count_rows("FROM bronze_customers"),
    customers_silver=count_rows(SILVER_CUSTOMERS),
    transactions_bronze=count_rows("FROM bronze_transactions"),
    transactions_silver=count_rows(SILVER_TRANSACTIONS),
)

SILVER_NULLS_ACCOUNTS = _count_nulls(
    "id AS accountId, cust_id AS customerId, balance, openDate", SILVER_ACCOUNTS
)

SILVER_NULLS_CUSTOMERS = _count_nulls(
    "id AS customerId, age, totalIncome", SILVER_CUSTOMERS
)

SILVER_NULLS_TRANSACTIONS = _count_nulls(
    "accountId, amount, txn_time", SILVER_TRANSACTIONS
)

SILVER_RANGE_BALANCE = BRONZE_RANGE_BALANCE

SILVER_RANGE_AGE_INCOME = _compute_min_max(
    SILVER_CUSTOMERS, age="age", income="totalIncome"
)

SILVER_RANGE_TRANSACTIONS = _compute_min_max(
    SILVER_TRANSACTIONS, txn_date="txn_time::DATE", amount="amount"
)

SILVER_ORPHAN_ACCOUNTS = _find_orphans(SILVER_ACCOUNTS, "cust_id", SILVER_CUSTOMERS)

SILVER_ORPHAN_TRANSACTIONS = _find_orphans(
    SILVER_TRANSACTIONS, "accountId", SILVER_ACCOUNTS
)

AMOUNT_RECONCILIATION = _summarize_stages(
    silver=SILVER_TRANSACTIONS,
    orphans=SILVER_ORPHAN_TRANSACTIONS,
    extra_matches=f"""
        FROM ({SILVER_TRANSACTIONS})
        JOIN (FROM bronze_accounts QUALIFY row_number() OVER (PARTITION BY id) > 1)
          ON accountId = id""",
    enriched=ENRICHED_TRANSACTIONS,
    null_customer=f"FROM ({ENRICHED_TRANSACTIONS}) WHERE customerId IS NULL",
    null_time=f"FROM ({ENRICHED_TRANSACTIONS}) WHERE customerId IS NOT NULL AND txn_time IS NULL",
    features=TRANSACTION_FEATURES,
)
