"""Activity: transaction measures that support partial aggregation.

An activity row summarizes any number of transactions. It has its keys and these measures:

- `transactions`: the transaction count
- `amounts`: the count of non-null amounts
- `total_units`, `total_millionths`: the exact sum of those amounts, null if there are none
- `last_txn_time`: the latest transaction time

Rolling up activity produces activity again, with the sum also exposed as `total_amount`. Totals can
therefore be computed before a join, shared among reports, or stored and merged with later
deliveries, and each aggregate is defined only once. Catalyst prunes unused measures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    posexplode,
    row_number,
)

from tellerlens.functions.dates import utc_month
from tellerlens.functions.money import ExactAmount
from tellerlens.operators.enrichment import select_account_attributes
from tellerlens.operators.joins import (
    hot_keys,
    join_skewed,
    get_partition_count,
    with_match_count,
)
from tellerlens.operators.rows import union_all

TOTAL = ExactAmount("total_units", "total_millionths")
SUMS = ("transactions", "amounts", *TOTAL)
MEASURES = (*SUMS, "last_txn_time")

# Small enough for a task to aggregate by several dimensions without spilling.
_TRANSACTIONS_PER_TASK = 250_000


def of(transactions: DataFrame) -> DataFrame:
    """Add the activity measures and `month` to typed or enriched transactions."""
    return transactions.withColumns(
        {
            "month": utc_month("txn_time"),
            "transactions": expr("1L"),
            "amounts": expr("IF(amount IS NULL, 0L, 1L)"),
            **dict(zip(TOTAL, map(expr, ExactAmount.of("amount")), strict=True)),
            "last_txn_time": col("txn_time"),
        }
    )


def merge_aggregates(over: str | None = None) -> list[Column]:
    """Return the aggregates that merge activity rows, optionally over a SQL window spec."""
    over_clause = "" if over is None else f" OVER ({over})"
    return [
        *(expr(f"sum({name}){over_clause} AS {name}") for name in SUMS),
        expr(f"{TOTAL.summed(over).value()} AS total_amount"),
        expr(f"max(last_txn_time){over_clause} AS last_txn_time"),
    ]


def roll_up(activity: DataFrame, *keys: Column | str) -> DataFrame:
    return activity.groupBy(*keys).agg(*merge_aggregates())


def mean_amount() -> Column:
    return expr(TOTAL.mean("amounts"))


def aggregate_by_account(transactions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate typed transactions by `accountId` and `keys`, including unknown accounts."""
    return roll_up(of(transactions), "accountId", *keys).drop("total_amount")


def join_accounts(
    totals: DataFrame, accounts: DataFrame, *attributes: str
) -> DataFrame:
    """Join totals to each matching account row, adding its customer, branch and `attributes`.

    `totals` must have one row per account, or at most one per account and month.
    """
    account_attrs = select_account_attributes(
        accounts, "customerId", "branchNumber", *attributes
    )
    return join_skewed(account_attrs, totals, "accountId")


def per_account(
    transactions: DataFrame, accounts: DataFrame, *attributes: str
) -> DataFrame:
    """Return activity for reports by customer, branch or additional account `attributes`.

    Transactions are pre-aggregated in the shuffle that the join needs anyway, so even the
    highest-volume account enters the join as a single row.
    """
    return join_accounts(aggregate_by_account(transactions), accounts, *attributes)


def matched(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return activity scaled by account match count, for reports that need no account columns."""
    return _scale_by_row_count(of(_with_account_row_count(transactions, accounts)))


def get_matched_totals(
    totals: DataFrame, accounts: DataFrame, account_ids: DataFrame | None = None
) -> DataFrame:
    """Like `matched`, but for activity. `account_ids`, if given, must list its every `accountId`."""
    return _scale_by_row_count(_with_account_row_count(totals, accounts, account_ids))


def per_transaction(
    transactions: DataFrame, accounts: DataFrame, *attributes: str
) -> DataFrame:
    """Return activity for reports by both account `attributes` and month, merchant, etc."""
    joined = join_skewed(
        transactions, _count_account_duplicates(accounts, attributes), "accountId"
    )
    return _scale_by_row_count(of(joined))


def aggregate_by_dimension(
    transactions: DataFrame,
    accounts: DataFrame,
    dimensions: Sequence[str],
    *attributes: str,
) -> DataFrame:
    """Aggregate activity by account and `value` of several string columns, indexed by `dimension`.

    An account appears once per distinct combination of `attributes`, with `first_listing` true for
    one of them. Transactions are shuffled once, before being exploded by dimension, then aggregated
    and joined within those partitions. A hot account would overload a task, so its transactions are
    pre-aggregated. That still leaves one row per merchant, so its join is also salted.
    """
    keys = ["dimension", "value"]
    row_num = row_number().over(
        Window.partitionBy("accountId").orderBy("accountId", *attributes)
    )

    def aggregate_and_join(
        txns: DataFrame, account_rows: DataFrame, salted_ids: set
    ) -> DataFrame:
        exploded = of(txns).select(
            "accountId", *MEASURES, posexplode(array(*dimensions)).alias(*keys)
        )
        return join_skewed(
            roll_up(exploded, "accountId", *keys).drop("total_amount"),
            _count_account_duplicates(account_rows, attributes).withColumn(
                "first_listing", row_num == 1
            ),
            "accountId",
            find_hot=lambda: salted_ids,
            deal_by=keys,
        )

    hot_ids = hot_keys(transactions, "accountId") - {None}
    is_hot = col("accountId").isin(hot_ids)
    non_hot_txns = transactions.filter(isnotnull("accountId") & ~is_hot)
    num_partitions = get_partition_count(transactions, _TRANSACTIONS_PER_TASK)
    parts = [
        aggregate_and_join(
            non_hot_txns.repartition(num_partitions, "accountId"), accounts, set()
        )
    ]
    if hot_ids:
        hot_accounts = accounts.filter(col("id").isin(hot_ids))
        parts.append(
            aggregate_and_join(transactions.filter(is_hot), hot_accounts, hot_ids)
        )
    return _scale_by_row_count(union_all(parts))


def _count_account_duplicates(
    accounts: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Collapse duplicate account rows into a count, to scale measures without join fan-out."""
    return (
        select_account_attributes(accounts, *attributes)
        .groupBy("accountId", *attributes)
        .agg(count("*").alias("copies"))
    )


def _with_account_row_count(
    df: DataFrame, accounts: DataFrame, account_ids: DataFrame | None = None
) -> DataFrame:
    with_counts = with_match_count(
        df, select_account_attributes(accounts), "accountId", "copies", keys=account_ids
    )
    return with_counts.filter("copies > 0")


def _scale_by_row_count(activity: DataFrame) -> DataFrame:
    return activity.withColumns({name: expr(f"{name} * copies") for name in SUMS})
