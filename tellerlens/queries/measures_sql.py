"""Customer, branch and monthly measures in DuckDB SQL, using decimal arithmetic for amounts."""

from tellerlens.queries.records_sql import (
    ENRICHED_TRANSACTIONS,
    RUN_DATE,
    SILVER_TRANSACTIONS,
    TRANSACTION_FEATURES,
)


def _decimal_quotient(amount: str, divisor: str) -> str:
    total_micros = (
        f"sum(TRY_CAST({amount} AS DECIMAL(28, 6)) * 1000000)::HUGEINT::DOUBLE"
    )
    return f"IF(bool_and(isfinite({amount})), {total_micros} / ({divisor} * 1e6), sum({amount}))"


def total(amount: str) -> str:
    return _decimal_quotient(amount, "1")


def mean(amount: str) -> str:
    return _decimal_quotient(amount, f"count({amount})")


def to_decimal(amount: str) -> str:
    """Build SQL that casts a double to decimal via a string; non-finite values become null."""
    return f"TRY_CAST(({amount})::VARCHAR AS DECIMAL(34, 18))"


def round_to_cents(amount: str) -> str:
    return f"coalesce(round({to_decimal(amount)}, 2)::DOUBLE, {amount})"


def order_by_amount(amount: str, tiebreaker: str) -> str:
    return (
        f"ORDER BY {round_to_cents(amount)} DESC NULLS LAST, {tiebreaker} NULLS FIRST"
    )


def rank_by_amount(query: str, amount: str, tiebreaker: str) -> str:
    return f"""
        SELECT (row_number() OVER ({order_by_amount(amount, tiebreaker)}))::INTEGER AS position, *
        FROM ({query})"""


def rfm_measures(as_of: str, timestamp_col: str = "txn_time") -> str:
    return f"""
        ({as_of} - max({timestamp_col})::DATE)::INTEGER AS recency_days, count(*) AS frequency,
        {total("amount")} AS monetary, {mean("amount")} AS avg_txn_amount"""


def aggregate_by_customer(enriched_query: str, as_of: str) -> str:
    return f"SELECT customerId, {rfm_measures(as_of)} FROM ({enriched_query}) GROUP BY customerId"


def aggregate_by_group(enriched_query: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(DISTINCT customerId) AS customers,
               count(DISTINCT accountId) AS accounts, count(*) AS transactions,
               {total("amount")} AS total_amount, {mean("amount")} AS avg_txn_amount
        FROM ({enriched_query}) GROUP BY ALL"""


def aggregate_by_month(enriched_query: str) -> str:
    return f"""
        SELECT date_trunc('month', txn_time)::TIMESTAMP AS month, count(*) AS transactions,
               {total("amount")} AS total_amount, {mean("amount")} AS avg_amount
        FROM ({enriched_query}) GROUP BY ALL"""


CUSTOMER_RFM = aggregate_by_customer(ENRICHED_TRANSACTIONS, RUN_DATE)

TOP_CUSTOMERS = (
    f"{rank_by_amount(CUSTOMER_RFM, 'monetary', 'customerId')} QUALIFY position <= 20"
)

RFM_DATA_ANCHORED = f"""
    WITH features AS ({TRANSACTION_FEATURES})
    SELECT customerId, {rfm_measures("(SELECT max(txn_ts)::DATE FROM features)", "txn_ts")}
    FROM features GROUP BY customerId"""

TOP_CUSTOMERS_ANCHORED = f"""
    {rank_by_amount(RFM_DATA_ANCHORED, "monetary", "customerId")} QUALIFY position <= 10"""

RFM_METRICS = f"SELECT * EXCLUDE (customerId) FROM ({CUSTOMER_RFM})"

RFM_SUMMARY_STATS = f"""
    WITH measures AS (SELECT COLUMNS(*)::DOUBLE FROM ({RFM_METRICS})),
         squares AS (SELECT pow(COLUMNS(*) - avg(COLUMNS(*)) OVER (), 2) FROM measures)
    SELECT 'count' AS summary, count(COLUMNS(*))::DOUBLE FROM measures
    UNION ALL SELECT 'min', min(COLUMNS(*)) FROM measures
    UNION ALL SELECT 'max', max(COLUMNS(*)) FROM measures
    UNION ALL SELECT 'mean', avg(COLUMNS(*)) FROM measures
    UNION ALL SELECT 'stddev', pow(sum(COLUMNS(*)) / nullif(count(COLUMNS(*)) - 1, 0), 0.5)
              FROM squares"""

RFM_HISTOGRAM = f"""
    WITH measures AS (SELECT COLUMNS(* EXCLUDE (avg_txn_amount))::DOUBLE FROM ({RFM_METRICS})),
         millionths AS (
             SELECT metric, (TRY_CAST(value AS DECIMAL(28, 6)) * 1000000)::HUGEINT AS value
             FROM (UNPIVOT measures ON COLUMNS(*) INTO NAME metric VALUE value)
             WHERE isfinite(value)),
         ranges AS (
             SELECT metric, min(value) - IF(min(value) = max(value), 500000, 0) AS low,
                    coalesce(nullif(max(value) - min(value), 0), 1000000) AS width
             FROM millionths GROUP BY metric),
         bins AS (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges)
    SELECT bins.metric, bin, (30 * low + bin * width)::DOUBLE / 30e6 AS lower,
           (30 * low + (bin + 1) * width)::DOUBLE / 30e6 AS upper, count(value) AS count
    FROM bins LEFT JOIN millionths
         ON bins.metric = millionths.metric AND bin = least((value - low) * 30 // width, 29)
    GROUP BY ALL"""

BRANCH_SUMMARY = aggregate_by_group(ENRICHED_TRANSACTIONS, "branchNumber")

BRANCH_RANKING_UNROUNDED = rank_by_amount(
    BRANCH_SUMMARY, "total_amount", "branchNumber"
)

BRANCH_RANKING = f"""
    SELECT * REPLACE ({round_to_cents("total_amount")} AS total_amount,
                      {round_to_cents("avg_txn_amount")} AS avg_txn_amount)
    FROM ({BRANCH_RANKING_UNROUNDED})"""

TOP_BRANCHES = f"SELECT * FROM ({BRANCH_RANKING_UNROUNDED}) WHERE position <= 20"

TOP_BRANCHES_ROUNDED = f"SELECT * FROM ({BRANCH_RANKING}) WHERE position <= 20"

MONTH_AS_DATE = "date_trunc('month', txn_time)::DATE AS month"

BRANCH_MONTHLY_TREND = f"""
    WITH months AS ({aggregate_by_group(ENRICHED_TRANSACTIONS, f"branchNumber, {MONTH_AS_DATE}")})
    SELECT this.*, earlier.total_amount AS previous_total
    FROM months this LEFT JOIN months earlier
         ON this.branchNumber IS NOT DISTINCT FROM earlier.branchNumber
        AND this.month = earlier.month + INTERVAL 1 MONTH"""

SPEND_BY_DIMENSION = " UNION ALL ".join(
    aggregate_by_group(
        ENRICHED_TRANSACTIONS, f"'{column}' AS dimension, {column} AS value"
    )
    for column in ("categoryTags", "merchantId", "locationRegion", "locationCity")
)

SPEND_BY_CURRENCY = aggregate_by_group(
    f"""SELECT *, cust_id AS customerId
        FROM ({SILVER_TRANSACTIONS}) JOIN bronze_accounts ON accountId = id""",
    "currency",
)

MONTHLY_TREND = aggregate_by_month(ENRICHED_TRANSACTIONS)

MONTHLY_SPEND_SERIES = f"""
    SELECT (row_number() OVER (ORDER BY month NULLS FIRST))::INTEGER AS position,
           * REPLACE (month::DATE AS month)
    FROM ({MONTHLY_TREND})"""

MONTHLY_VOLUME_AND_SPEND = f"""
    SELECT * REPLACE ({round_to_cents("total_amount")} AS total_amount) FROM ({MONTHLY_SPEND_SERIES})"""

COHORT_RETENTION = f"""
    WITH features AS (
             SELECT *, date_trunc('month', min(txn_ts) OVER (PARTITION BY customerId))::DATE
                       AS cohort_month
             FROM ({TRANSACTION_FEATURES})),
         cohorts AS (
             SELECT cohort_month, count(DISTINCT customerId) AS cohort_size
             FROM features GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, txn_ts)::INTEGER AS months_since,
           cohort_size, count(DISTINCT customerId) AS active_customers,
           count(DISTINCT customerId) / cohort_size AS retention, {total("amount")} AS total_amount
    FROM features JOIN cohorts USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size"""
