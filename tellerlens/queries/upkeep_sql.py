"""Expected output of the maintenance jobs, computed from scratch in DuckDB SQL."""

from tellerlens.queries import feeds_sql as feeds
from tellerlens.queries import jobs_sql as jobs
from tellerlens.queries import measures_sql as measures
from tellerlens.queries import records_sql as records
from tellerlens.queries import segments_sql as segments

_NEXT_MONTH = "DATE '2024-05-01'"


def _build_next_month_segments_sql(enriched_sql: str) -> str:
    return segments.build_segments_sql(
        segments.build_rfm_scores_sql(
            measures.aggregate_by_customer(enriched_sql, _NEXT_MONTH)
        )
    )


_EXPORTED_TRANSACTIONS = records.typed_transactions(
    f"(FROM ({jobs.BRONZE_CSV_LOAD}) WHERE status = 'loaded')"
)
_ALL_ENRICHED_TRANSACTIONS = records.enriched(
    f"{feeds.ALL_TRANSACTIONS} UNION ALL {_EXPORTED_TRANSACTIONS}",
    feeds.SILVER_ACCOUNTS_UPSERT,
)

INCREMENTAL_REFRESH_JOB = f"""
    WITH enriched AS MATERIALIZED ({_ALL_ENRICHED_TRANSACTIONS})
    SELECT 'gold_customer_segments' AS table_name, customerId, NULL AS branchNumber, NULL AS month,
           recency_days, NULL AS customers, NULL AS accounts, frequency AS transactions,
           monetary AS total_amount, avg_txn_amount AS avg_amount,
           r_score, f_score, m_score, segment
    FROM ({_build_next_month_segments_sql("FROM enriched")})
    UNION ALL BY NAME
    SELECT 'gold_branch_summary' AS table_name, * RENAME (avg_txn_amount AS avg_amount)
    FROM ({measures.aggregate_by_group("FROM enriched", "branchNumber")})
    UNION ALL BY NAME
    SELECT 'gold_monthly_trend' AS table_name, * FROM ({measures.aggregate_by_month("FROM enriched")})"""


def _build_master_records_sql(
    entity: str, source_sql: str, labels: str, others: str, verbatim: str = ""
) -> str:
    """Build a query for one master record per ID, using each column's most common non-null value.

    `labels`, `others` and `verbatim` are whitespace-separated lists of column names.
    """
    text_columns = f"{labels} {verbatim}".split()
    trim_exprs = (f"nullif(trim({name}, ' '), '') AS {name}" for name in text_columns)
    canonical_case_exprs = (
        f"""(SELECT other.{name} FROM trimmed other WHERE lower(other.{name}) = lower(own.{name})
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {name}"""
        for name in labels.split()
    )
    mode_exprs = (
        f"""(SELECT other.{name} FROM standard other
             WHERE other.id = ids.id AND other.{name} IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {name}"""
        for name in f"{labels} {others} {verbatim}".split()
    )
    return f"""
        WITH trimmed AS MATERIALIZED (SELECT * REPLACE ({", ".join(trim_exprs)}) FROM ({source_sql})),
             standard AS MATERIALIZED (SELECT * REPLACE ({", ".join(canonical_case_exprs)}) FROM trimmed own),
             ids AS (SELECT id, count(*) AS records FROM standard WHERE id IS NOT NULL GROUP BY id)
        SELECT '{entity}' AS table_name, id, records, {", ".join(mode_exprs)} FROM ids"""


_MASTER_CUSTOMERS = _build_master_records_sql(
    "customers",
    records.SILVER_CUSTOMERS,
    labels="""type gender workActivity occupationIndustry relationshipStatus habitationStatus
              province schoolAttendance""",
    others="birthDate totalIncome",
    verbatim="schools",
)
_MASTER_ACCOUNTS = _build_master_records_sql(
    "accounts",
    records.SILVER_ACCOUNTS,
    "type currency",
    "cust_id branchNumber openDate balance",
)
_AGE_YEARS = records.years_since("birthDate")

MASTER_RECORDS_JOB = f"""
    SELECT table_name, id, records, type, gender, birthDate,
           IF({_AGE_YEARS} BETWEEN 18 AND 100, {_AGE_YEARS}, NULL) AS age, workActivity, occupationIndustry,
           totalIncome, relationshipStatus, habitationStatus, province, schoolAttendance, schools,
           cust_id, branchNumber, openDate, balance, currency
    FROM (({_MASTER_CUSTOMERS}) UNION ALL BY NAME ({_MASTER_ACCOUNTS}))"""

_NEXT_MONTH_SEGMENTS = _build_next_month_segments_sql(
    records.enriched(feeds.ALL_TRANSACTIONS, feeds.SILVER_ACCOUNTS_UPSERT)
)

SEGMENT_PUBLISH_JOB = f"""
    SELECT customerId,
           IF(o.segment IS NULL, 'insert', IF(n.segment IS NULL, 'delete', 'update')) AS change,
           o.r_score AS old_r_score, o.f_score AS old_f_score, o.m_score AS old_m_score,
           o.segment AS old_segment,
           n.r_score AS new_r_score, n.f_score AS new_f_score, n.m_score AS new_m_score,
           n.segment AS new_segment
    FROM ({segments.RFM_SEGMENTS}) o FULL JOIN ({_NEXT_MONTH_SEGMENTS}) n USING (customerId)
    WHERE customerId IS NOT NULL
      AND (o.r_score = n.r_score AND o.f_score = n.f_score AND o.m_score = n.m_score) IS NOT TRUE"""

# Snapshot the accounts at each delivery date, then merge consecutive identical snapshots into
# validity periods (gaps and islands).
ACCOUNT_HISTORY_JOB = f"""
    WITH changes AS MATERIALIZED ({feeds.ACCOUNT_CHANGES}),
         days AS MATERIALIZED (
             SELECT day, row_number() OVER calendar AS number, lead(day) OVER calendar AS next_day
             FROM (SELECT delivery_date AS day FROM changes UNION SELECT NULL)
             WINDOW calendar AS (ORDER BY day NULLS FIRST)),
         deciding AS MATERIALIZED (
             FROM days JOIN changes ON delivery_date <= day
             QUALIFY row_number() OVER (PARTITION BY number, id
                                        ORDER BY update_id DESC, delivery_date DESC) = 1),
         listed AS (
             SELECT number, day, next_day, id, cust_id, branchNumber
             FROM (FROM days, ({records.SILVER_ACCOUNTS})) ANTI JOIN deciding USING (number, id)
             UNION
             SELECT number, day, next_day, id, cust_id, branchNumber
             FROM deciding WHERE NOT is_deleted),
         runs AS (
             SELECT *, number - row_number() OVER (PARTITION BY id, cust_id, branchNumber
                                                   ORDER BY number) AS run
             FROM listed WHERE id IS NOT NULL),
         periods AS (
             SELECT id, cust_id, branchNumber, first(day ORDER BY number) AS valid_from,
                    last(next_day ORDER BY number) AS valid_to
             FROM runs GROUP BY id, cust_id, branchNumber, run)
    SELECT id, cust_id, branchNumber, valid_from, valid_to, count(txn_time) AS transactions,
           {measures.total("amount")} AS total_amount
    FROM periods LEFT JOIN ({feeds.ALL_TRANSACTIONS})
      ON accountId = id AND txn_time::DATE >= coalesce(valid_from, '-infinity')
                        AND txn_time::DATE < coalesce(valid_to, 'infinity')
    GROUP BY ALL"""
