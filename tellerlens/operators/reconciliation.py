"""Reconcile counts and totals across the typed transactions, the aggregates and the model input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from tellerlens.functions.money import ExactAmount
from tellerlens.operators.enrichment import select_account_attributes

# SQL for how many times a transaction appears in each stage: (with a timestamp, without one).
# `listed` is the number of matching account rows, and `owned` is how many of those have a customer.
_STAGE_WEIGHTS = {
    "silver": ("1", "1"),
    "orphans": ("INT(listed = 0)", "INT(listed = 0)"),
    "extra_matches": ("greatest(listed - 1, 0)", "greatest(listed - 1, 0)"),
    "enriched": ("listed", "listed"),
    "null_customer": ("(listed - owned)", "(listed - owned)"),
    "null_time": ("0", "owned"),
    "features": ("owned", "0"),
}
_TIMED_AMOUNT = ExactAmount("timed_units", "timed_millionths")
_UNTIMED_AMOUNT = ExactAmount("untimed_units", "untimed_millionths")


def reconcile_amounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the transaction count and the sum of finite amounts at seven stages, such that

        silver - orphans + extra_matches = enriched
        enriched - null_customer - null_time = features

    Each table is read once and aggregated by account id; the stages themselves are never built.
    """
    is_finite = "abs(amount) < double('Infinity')"
    totals = transactions.groupBy("accountId").agg(
        count("txn_time").alias("timed_rows"),
        count_if(isnull("txn_time")).alias("untimed_rows"),
        *ExactAmount.of(f"IF({is_finite} AND txn_time IS NOT NULL, amount, 0D)")
        .summed()
        .named(_TIMED_AMOUNT),
        *ExactAmount.of(f"IF({is_finite} AND txn_time IS NULL, amount, 0D)")
        .summed()
        .named(_UNTIMED_AMOUNT),
    )
    account_row_counts = (
        select_account_attributes(accounts, "customerId")
        .groupBy("accountId")
        .agg(count("*").alias("listed"), count("customerId").alias("owned"))
    )
    stages = [
        struct(
            lit(stage).alias("stage"),
            expr(
                f"sum({timed_weight} * timed_rows + {untimed_weight} * untimed_rows)"
            ).alias("transactions"),
            expr(_weighted_total_sql(timed_weight, untimed_weight)).alias(
                "total_amount"
            ),
        )
        for stage, (timed_weight, untimed_weight) in _STAGE_WEIGHTS.items()
    ]
    return (
        totals.join(account_row_counts, "accountId", "left")
        .fillna(0, ["listed", "owned"])
        .agg(array(*stages).alias("stages"))
        .select(inline("stages"))
        .fillna(0)
    )


def _weighted_total_sql(timed_weight: str, untimed_weight: str) -> str:
    return (
        _TIMED_AMOUNT.times(timed_weight)
        .plus(_UNTIMED_AMOUNT.times(untimed_weight))
        .summed()
        .value()
    )
