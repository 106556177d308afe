"""DuckDB SQL equivalents of the RFM scoring, segmentation and segment report queries."""

from tellerlens.queries.measures_sql import (
    CUSTOMER_RFM,
    MONTH_AS_DATE,
    order_by_amount,
    round_to_cents,
    to_decimal,
    mean,
    rfm_measures,
    total,
)
from tellerlens.queries.records_sql import (
    ENRICHED_TRANSACTIONS,
    RUN_DATE,
    SILVER_ACCOUNTS,
    SILVER_CUSTOMERS,
)


def build_rfm_scores_sql(rfm_sql: str, partition_clause: str = "") -> str:
    recency, frequency, monetary = (
        f"(ntile(5) OVER ({partition_clause} ORDER BY {metric} NULLS FIRST, customerId NULLS FIRST))::INT"
        for metric in ("recency_days", "frequency", round_to_cents("monetary"))
    )
    return f"""
        SELECT *, 6 - {recency} AS r_score, {frequency} AS f_score, {monetary} AS m_score
        FROM ({rfm_sql})"""


def build_segments_sql(scores_sql: str) -> str:
    return f"""
        SELECT *, CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
                       WHEN r_score >= 4 THEN IF(f_score >= 3, 'Loyal', 'New / Promising')
                       WHEN r_score <= 2 AND m_score >= 4 THEN 'At Risk (High Value)'
                       ELSE 'Standard' END AS segment
        FROM ({scores_sql})"""


def _format_money_sql(amount: str) -> str:
    cents = f"({to_decimal(amount)} * 100)"
    half_even_cents = f"IF(abs({cents} % 2) = 0.5, trunc({cents}), round({cents}))"
    return f"""
        CASE WHEN isfinite({amount}) THEN format('{{:,.2f}}', {half_even_cents}::DOUBLE / 100)
             WHEN isnan({amount}) THEN 'NaN'
             WHEN {amount} > 0 THEN '∞'
             WHEN {amount} < 0 THEN '-∞' END"""


RFM_SCORES = build_rfm_scores_sql(CUSTOMER_RFM)

RFM_SEGMENTS = build_segments_sql(RFM_SCORES)

SEGMENT_COUNTS = f"SELECT segment, count(*) AS count FROM ({RFM_SEGMENTS}) GROUP BY ALL"

_SEGMENT_TOTALS = f"""
    SELECT segment, count(DISTINCT customerId) AS customers, {total("monetary")} AS total_spend,
           {mean("monetary")} AS avg_spend_per_customer
    FROM ({RFM_SEGMENTS}) WHERE customerId IS NOT NULL GROUP BY ALL"""

SEGMENT_VALUE = f"""
    SELECT *, {_format_money_sql("total_spend")} AS total_spend_text,
           {_format_money_sql("avg_spend_per_customer")} AS avg_spend_text
    FROM ({_SEGMENT_TOTALS})"""

SEGMENT_VALUE_FORMATTED = f"""
    SELECT segment, customers, total_spend_text AS total_spend,
           avg_spend_text AS avg_spend_per_customer
    FROM ({SEGMENT_VALUE})"""

SEGMENT_VALUE_ROUNDED = f"""
    SELECT segment, customers, {round_to_cents("total_spend")} AS total_spend,
           {round_to_cents("avg_spend_per_customer")} AS avg_spend_per_customer
    FROM ({_SEGMENT_TOTALS})"""

WHAT_IF_UPLIFT = f"""
    SELECT *, coalesce(round({to_decimal("total_spend")} * 1.1, 2)::DOUBLE, total_spend)
              AS what_if_10pct_uplift
    FROM ({SEGMENT_VALUE_ROUNDED})"""

SEGMENT_VS_OVERALL = f"""
    WITH compared AS (
             SELECT segment, customers, avg_spend_per_customer AS avg_spend, total_spend,
                    (SELECT {mean("monetary")} FROM ({CUSTOMER_RFM})) AS overall_avg_spend
             FROM ({SEGMENT_VALUE_ROUNDED}))
    SELECT *, coalesce(round({to_decimal("avg_spend")} - {to_decimal("overall_avg_spend")}, 2)::DOUBLE,
                       avg_spend - overall_avg_spend) AS delta_vs_overall,
           IF(delta_vs_overall >= 0, 'Above avg', 'Below avg') AS above_below
    FROM compared"""

CUSTOMER_OVERVIEW = f"""
    WITH holdings AS (
             SELECT cust_id, count(DISTINCT id) AS accounts, {total("balance")} AS total_balance
             FROM ({SILVER_ACCOUNTS}) GROUP BY ALL)
    SELECT id AS customerId, type, age, province, totalIncome, coalesce(accounts, 0) AS accounts,
           total_balance, recency_days, coalesce(frequency, 0) AS frequency, monetary, segment
    FROM ({SILVER_CUSTOMERS})
    LEFT JOIN holdings ON id = cust_id
    LEFT JOIN ({RFM_SEGMENTS}) segments ON id = segments.customerId"""

SEGMENT_DEMOGRAPHICS = f"""
    WITH traits AS (
             SELECT DISTINCT id,
                    unnest(['province', 'gender', 'workActivity', 'age_decade']) AS attribute,
                    unnest([province, gender, workActivity, (age - age % 10)::VARCHAR]) AS value
             FROM ({SILVER_CUSTOMERS}))
    SELECT segment, attribute, value, count(*) AS customers, {total("monetary")} AS total_spend,
           {mean("monetary")} AS avg_spend
    FROM traits JOIN ({RFM_SEGMENTS}) ON id = customerId GROUP BY ALL"""

_SEGMENTED_TRANSACTIONS = (
    f"({ENRICHED_TRANSACTIONS}) JOIN ({RFM_SEGMENTS}) USING (customerId)"
)

_SEGMENT_ACTIVITY = f"""
    count(DISTINCT customerId) AS customers, count(*) AS transactions,
    {total("amount")} AS total_amount"""

BRANCH_SEGMENT_MIX = f"""
    SELECT *, customers / sum(customers) OVER (PARTITION BY branchNumber) AS customer_share
    FROM (SELECT branchNumber, segment, {_SEGMENT_ACTIVITY}
          FROM {_SEGMENTED_TRANSACTIONS} GROUP BY ALL)"""

SEGMENT_MONTHLY_TREND = f"""
    SELECT segment, {MONTH_AS_DATE}, {_SEGMENT_ACTIVITY}, {mean("amount")} AS avg_amount
    FROM {_SEGMENTED_TRANSACTIONS} GROUP BY ALL"""

TOP_MERCHANTS_BY_SEGMENT = f"""
    SELECT segment,
           (row_number() OVER (PARTITION BY segment {order_by_amount("total_amount", "merchantId")})
           )::INTEGER AS position,
           * EXCLUDE (segment)
    FROM (SELECT segment, merchantId, {_SEGMENT_ACTIVITY}
          FROM {_SEGMENTED_TRANSACTIONS} WHERE merchantId <> '' GROUP BY ALL)
    QUALIFY position <= 10"""

AT_RISK_CUSTOMERS_BY_BRANCH = f"""
    SELECT branchNumber,
           (row_number() OVER (PARTITION BY branchNumber {order_by_amount("monetary", "customerId")})
           )::INTEGER AS position,
           * EXCLUDE (branchNumber)
    FROM (SELECT DISTINCT branchNumber, customerId, recency_days, frequency, monetary
          FROM ({RFM_SEGMENTS}) JOIN ({SILVER_ACCOUNTS}) ON customerId = cust_id
          WHERE segment = 'At Risk (High Value)')"""

_RFM_SNAPSHOTS = f"""
    SELECT snapshot_date, customerId, {rfm_measures("snapshot_date")}
    FROM (SELECT ({RUN_DATE} - to_months(range::INTEGER))::DATE AS snapshot_date FROM range(12))
    JOIN ({ENRICHED_TRANSACTIONS}) ON txn_time < snapshot_date
    GROUP BY snapshot_date, customerId"""

RFM_MONTHLY_BACKFILL = build_segments_sql(
    build_rfm_scores_sql(_RFM_SNAPSHOTS, "PARTITION BY snapshot_date")
)

SEGMENT_MIGRATION = f"""
    WITH snapshots AS (FROM ({RFM_MONTHLY_BACKFILL}) WHERE customerId IS NOT NULL)
    SELECT earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS customers,
           count(*) / sum(count(*)) OVER (PARTITION BY earlier.segment) AS share,
           {total("later.monetary")} AS total_spend
    FROM snapshots later LEFT JOIN snapshots earlier
         ON later.customerId = earlier.customerId AND earlier.snapshot_date = DATE '2023-10-01'
    WHERE later.snapshot_date = {RUN_DATE}
    GROUP BY earlier.segment, later.segment"""
