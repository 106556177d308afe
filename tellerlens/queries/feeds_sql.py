"""Reference DuckDB SQL that computes the expected results of the feed queries from scratch."""

from tellerlens.queries import measures_sql as measures
from tellerlens.queries import records_sql as records

_CHANGE_COLUMNS = "update_id, delivery_date, is_deleted"

_DELIVERED_TRANSACTIONS = records.typed_transactions("new_transactions")
ALL_TRANSACTIONS = f"{records.SILVER_TRANSACTIONS} UNION ALL {_DELIVERED_TRANSACTIONS}"
_ALL_ENRICHED = records.enriched(ALL_TRANSACTIONS, records.SILVER_ACCOUNTS)


def _upsert_sql(table: str, changes: str) -> str:
    return f"""
        WITH deciding AS (
                 FROM ({changes}) WHERE id IS NOT NULL
                 QUALIFY row_number()
                         OVER (PARTITION BY id ORDER BY update_id DESC, delivery_date DESC) = 1)
        SELECT *, NULL::BIGINT AS update_id FROM ({table}) ANTI JOIN deciding USING (id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (delivery_date, is_deleted) FROM deciding WHERE NOT is_deleted"""


DELIVERY_LATENESS = f"""
    WITH delays AS (
             SELECT (delivery_date - txn_time::DATE)::INTEGER AS days_late, amount,
                    IF(days_late IS NULL, NULL,
                       cume_dist() OVER (PARTITION BY days_late IS NULL ORDER BY days_late))
                    AS share
             FROM ({records.typed_transactions("new_transactions", "delivery_date")}))
    SELECT days_late, count(*) AS transactions, {measures.total("amount")} AS total_amount,
           max(share) AS arrived_share
    FROM delays GROUP BY days_late"""

ACCOUNT_CHANGES = records.typed_accounts("account_updates", _CHANGE_COLUMNS)

SILVER_ACCOUNTS_UPSERT = _upsert_sql(records.SILVER_ACCOUNTS, ACCOUNT_CHANGES)

SILVER_CUSTOMERS_UPSERT = _upsert_sql(
    records.SILVER_CUSTOMERS,
    records.typed_customers("customer_updates", _CHANGE_COLUMNS),
)

CUSTOMER_RFM_INCREMENTAL = measures.aggregate_by_customer(
    _ALL_ENRICHED, "DATE '2024-05-01'"
)

MONTHLY_TREND_INCREMENTAL = f"""
    SELECT later.*, later.transactions - coalesce(earlier.transactions, 0) AS added_transactions
    FROM ({measures.aggregate_by_month(_ALL_ENRICHED)}) later
    LEFT JOIN ({measures.MONTHLY_TREND}) earlier ON later.month IS NOT DISTINCT FROM earlier.month
"""

BRANCH_SUMMARY_INCREMENTAL = measures.aggregate_by_group(
    records.enriched(ALL_TRANSACTIONS, SILVER_ACCOUNTS_UPSERT), "branchNumber"
)

STREAM_SILVER_TRANSACTIONS = records.SILVER_TRANSACTIONS

STREAM_CUSTOMER_RFM = f"""
    SELECT customerId, {measures.rfm_measures(records.RUN_DATE)}, max(txn_time) AS last_txn_time
    FROM ({records.ENRICHED_TRANSACTIONS}) GROUP BY customerId"""

STREAM_BRANCH_SUMMARY = measures.BRANCH_SUMMARY

STREAM_MONTHLY_TREND = measures.MONTHLY_TREND

STREAM_QUALITY_MONITOR = f"""
    SELECT delivery_date, count(*) AS row_count, count(*) - count(accountId) AS null_accountId,
           count(*) - count(amount) AS null_amount, count(*) - count(txn_time) AS null_txn_time,
           count(*) - count(id) AS orphan_rows, min(amount) AS min_amount,
           max(amount) AS max_amount, min(txn_time::DATE) AS min_txn_date,
           max(txn_time::DATE) AS max_txn_date
    FROM ({records.typed_transactions("new_transactions", "delivery_date")})
    LEFT JOIN (SELECT DISTINCT id FROM bronze_accounts) ON accountId = id
    GROUP BY delivery_date"""
