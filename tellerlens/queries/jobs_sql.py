"""Expected outputs of the batch jobs, expressed in DuckDB SQL."""

from tellerlens.queries import measures_sql as measures
from tellerlens.queries import quality_sql as quality
from tellerlens.queries import records_sql as records
from tellerlens.queries import segments_sql as segments
from tellerlens.queries.quality_sql import union_with_table_name, count_rows


def _unpivot_metrics_sql(*profile_queries: str) -> str:
    """Build SQL that unpivots single-row queries into a report with one row per metric."""
    return " UNION ALL ".join(
        f"""SELECT metric, IF(metric LIKE '%_txn_date', NULL, text)::DOUBLE AS number_value,
                   IF(metric LIKE '%_txn_date', text, NULL)::DATE AS date_value
            FROM (SELECT COLUMNS(*)::VARCHAR FROM ({query}))
            UNPIVOT INCLUDE NULLS (text FOR metric IN (COLUMNS(*)))"""
        for query in profile_queries
    )


def _audit_row_sql(query: str, column_count: int) -> str:
    return f"SELECT true AS present, count(*) AS row_count, {column_count} AS column_count FROM ({query})"


def _chart_points_sql(series: str, label_col: str, value_col: str, query: str) -> str:
    return f"""
        SELECT '{series}' AS series, position, {label_col}::VARCHAR AS label, NULL::DOUBLE AS lower,
               NULL::DOUBLE AS upper, {value_col}::DOUBLE AS value
        FROM ({query})"""


TABLE_SCAN = "SELECT * FROM bronze_transactions"

TABLE_OVERWRITE = measures.CUSTOMER_RFM

TEMP_VIEW = records.ENRICHED_TRANSACTIONS

TABLE_FROM_QUERY = measures.aggregate_by_group(
    records.ENRICHED_TRANSACTIONS, "accountType"
)

TABLE_AUDIT = union_with_table_name(
    silver_accounts=_audit_row_sql(records.SILVER_ACCOUNTS, 7),
    silver_customers=_audit_row_sql(records.SILVER_CUSTOMERS, 13),
    silver_transactions=_audit_row_sql(records.SILVER_TRANSACTIONS, 8),
    gold_customer_rfm=_audit_row_sql(measures.CUSTOMER_RFM, 5),
    gold_branch_summary=_audit_row_sql(measures.BRANCH_SUMMARY, 6),
    gold_monthly_trend=_audit_row_sql(measures.MONTHLY_TREND, 4),
    gold_customer_segments="SELECT false AS present",
    gold_customer_clusters="SELECT false AS present",
    gold_cluster_profile="SELECT false AS present",
)

BRONZE_VALIDATION_JOB = union_with_table_name(
    accounts=_unpivot_metrics_sql(
        count_rows("FROM bronze_accounts"),
        quality.BRONZE_NULLS_ACCOUNTS,
        quality.BRONZE_RANGE_BALANCE,
        count_rows(quality.BRONZE_DUPLICATE_ACCOUNTS, "duplicate_ids"),
        count_rows(quality.BRONZE_ORPHAN_ACCOUNTS, "orphan_rows"),
    ),
    customers=_unpivot_metrics_sql(
        count_rows("FROM bronze_customers"),
        quality.BRONZE_NULLS_CUSTOMERS,
        quality.BRONZE_RANGE_AGE_INCOME,
        count_rows(quality.BRONZE_DUPLICATE_CUSTOMERS, "duplicate_ids"),
    ),
    transactions=_unpivot_metrics_sql(
        count_rows("FROM bronze_transactions"),
        quality.BRONZE_NULLS_TRANSACTIONS,
        quality.BRONZE_RANGE_TRANSACTIONS,
        count_rows(quality.BRONZE_ORPHAN_TRANSACTIONS, "orphan_rows"),
    ),
)

SILVER_BUILD_JOB = union_with_table_name(
    accounts=_unpivot_metrics_sql(
        count_rows("FROM bronze_accounts", "bronze_rows"),
        count_rows(records.SILVER_ACCOUNTS, "silver_rows"),
        quality.SILVER_NULLS_ACCOUNTS,
        quality.SILVER_RANGE_BALANCE,
        count_rows(quality.SILVER_ORPHAN_ACCOUNTS, "orphan_rows"),
    ),
    customers=_unpivot_metrics_sql(
        count_rows("FROM bronze_customers", "bronze_rows"),
        count_rows(records.SILVER_CUSTOMERS, "silver_rows"),
        quality.SILVER_NULLS_CUSTOMERS,
        quality.SILVER_RANGE_AGE_INCOME,
    ),
    transactions=_unpivot_metrics_sql(
        count_rows("FROM bronze_transactions", "bronze_rows"),
        count_rows(records.SILVER_TRANSACTIONS, "silver_rows"),
        quality.SILVER_NULLS_TRANSACTIONS,
        quality.SILVER_RANGE_TRANSACTIONS,
        count_rows(quality.SILVER_ORPHAN_TRANSACTIONS, "orphan_rows"),
    ),
)

GOLD_BUILD_JOB = f"""
    SELECT 'gold_customer_rfm' AS table_name, customerId, NULL AS branchNumber, NULL AS month,
           recency_days, NULL AS customers, NULL AS accounts, frequency AS transactions,
           monetary AS total_amount, avg_txn_amount AS avg_amount
    FROM ({measures.CUSTOMER_RFM})
    UNION ALL BY NAME
    SELECT 'gold_branch_summary' AS table_name, * RENAME (avg_txn_amount AS avg_amount)
    FROM ({measures.BRANCH_SUMMARY})
    UNION ALL BY NAME
    SELECT 'gold_monthly_trend' AS table_name, * FROM ({measures.MONTHLY_TREND})"""

SEGMENTATION_JOB = f"""
    SELECT segment, count AS members, coalesce(standing.customers, 0) AS customers,
           standing.total_spend, avg_spend, overall_avg_spend, delta_vs_overall, above_below,
           what_if_10pct_uplift
    FROM ({segments.SEGMENT_COUNTS})
    LEFT JOIN ({segments.SEGMENT_VS_OVERALL}) standing USING (segment)
    LEFT JOIN ({segments.WHAT_IF_UPLIFT}) USING (segment)"""

BI_REPORT_JOB = " UNION ALL ".join(
    [
        _chart_points_sql(
            "monthly_spend", "month", "total_amount", measures.MONTHLY_VOLUME_AND_SPEND
        ),
        _chart_points_sql(
            "monthly_transactions",
            "month",
            "transactions",
            measures.MONTHLY_VOLUME_AND_SPEND,
        ),
        _chart_points_sql(
            "branch_total", "branchNumber", "total_amount", measures.BRANCH_RANKING
        ),
        _chart_points_sql(
            "top_branch_total",
            "branchNumber",
            "total_amount",
            measures.TOP_BRANCHES_ROUNDED,
        ),
        f"SELECT metric, bin + 1, NULL, lower, upper, count FROM ({measures.RFM_HISTOGRAM})",
    ]
)

FULL_REFRESH_RESTART = segments.build_segments_sql(
    segments.build_rfm_scores_sql(
        measures.aggregate_by_customer(
            records.ENRICHED_TRANSACTIONS, "DATE '2024-04-02'"
        )
    )
)

TRANSACTION_QUARANTINE = f"""
    SELECT * FROM (
        SELECT *, NOT EXISTS (FROM bronze_accounts WHERE id = accountId) AS no_account,
               {records.number("currencyAmount")} IS NULL AS no_amount,
               {records.instant("originationDateTime")} IS NULL AS no_time
        FROM bronze_transactions)
    WHERE no_account OR no_amount OR no_time"""

BRONZE_CSV_LOAD = r"""
    WITH split AS (
             SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
                       AS parts
             FROM transaction_lines
             WHERE raw_line NOT IN ('', 'accountId,description,currencyAmount,originationDateTime,'
                                        || 'categoryTags,locationRegion,locationCity,merchantId')),
         unquoted AS (
             SELECT *, [nullif(IF(part LIKE '"%', replace(part[2:-2], '""', '"'), part), '')
                        FOR part IN parts] AS fields
             FROM split),
         checked AS (
             SELECT file_name, line_no,
                    IF(array_to_string(parts, ',') = raw_line AND len(parts) = 8
                       AND (fields[1] IS NULL OR regexp_full_match(fields[1], '-?\d+')
                                                 AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL),
                       fields, NULL) AS f
             FROM unquoted)
    SELECT file_name, line_no, IF(f IS NULL, 'rejected', 'loaded') AS status,
           f[1]::BIGINT AS accountId, f[2] AS description, f[3] AS currencyAmount,
           f[4] AS originationDateTime, f[5] AS categoryTags, f[6] AS locationRegion,
           f[7] AS locationCity, f[8] AS merchantId
    FROM checked"""
