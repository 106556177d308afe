"""Account holder and branch history (SCD Type 2) at daily granularity.

A tenure is a maximal continuous period in which an account `id` has a given `cust_id` and
`branchNumber`, either of which may be null. `valid_from` is inclusive, and null if the tenure
predates all changes. `valid_to` is exclusive, and null if the tenure is current.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tellerlens.functions.dates import utc_date
from tellerlens.operators import activity
from tellerlens.operators.joins import join_skewed
from tellerlens.operators.rows import filter_not_null

HOLDER_COLUMNS = ("cust_id", "branchNumber")
VALIDITY_COLUMNS = ("valid_from", "valid_to")


def get_latest_daily_changes(changes: DataFrame) -> DataFrame:
    """Return the latest typed change per id and `delivery_date`, with the columns tenures need."""
    latest_change = F.max(struct("update_id", "is_deleted", *HOLDER_COLUMNS)).alias(
        "change"
    )
    by_day = (
        changes.filter(isnotnull("id"))
        .groupBy("id", "delivery_date")
        .agg(latest_change)
    )
    return by_day.select("id", "delivery_date", "change.*")


def build_tenures(initial_snapshot: DataFrame, daily_changes: DataFrame) -> DataFrame:
    """Build tenures from the initial account snapshot and the output of `get_latest_daily_changes`.

    A change takes effect on its delivery date, unless a higher `update_id` was delivered earlier.
    The windows process one row per id and day, however often an id changes.
    """
    account_window = Window.partitionBy("id").orderBy("valid_from")
    holder = struct(*HOLDER_COLUMNS)
    versions = (
        daily_changes.withColumnRenamed("delivery_date", "valid_from")
        .withColumn("newest", F.max("update_id").over(account_window))
        .filter("update_id = newest")
        .withColumn("holder", when(~col("is_deleted"), holder))
        .withColumn("is_first", row_number().over(account_window) == 1)
        .withColumn("before", lag("holder").over(account_window))
        .filter("is_first OR NOT holder <=> before")
        .withColumn("valid_to", lead("valid_from").over(account_window))
        .select("id", "holder", *VALIDITY_COLUMNS, "is_first")
    )
    initial_holders = (
        initial_snapshot.filter(isnotnull("id"))
        .select("id", holder.alias("holder"))
        .distinct()
    )
    first_changes = versions.filter("is_first").withColumnRenamed(
        "holder", "next_holder"
    )
    # An account's first change closes all its initial tenures, except one with the same holder.
    initial_tenures = join_skewed(
        initial_holders, first_changes, "id", "left", deal_by=["holder"]
    ).selectExpr(
        "id",
        "holder",
        "DATE(NULL) AS valid_from",
        "IF(holder = next_holder, valid_to, valid_from) AS valid_to",
    )
    initial_keys = initial_holders.withColumn("is_first", lit(True))
    later_tenures = versions.join(
        initial_keys, initial_keys.columns, "left_anti"
    ).filter("holder IS NOT NULL")
    return initial_tenures.unionByName(later_tenures.drop("is_first")).select(
        "id", "holder.*", *VALIDITY_COLUMNS
    )


def with_transaction_totals(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the `transactions` count and `total_amount` for each tenure's account and period.

    Transactions are pre-aggregated by day, and totals are computed once per distinct account and
    period. This avoids join fan-out for accounts with many transactions or many holders.
    """
    dated_transactions = filter_not_null(transactions, "txn_time").withColumn(
        "day", utc_date("txn_time")
    )
    join_condition = (
        "id = accountId AND (day < valid_from OR day >= valid_to) IS NOT TRUE"
    )
    period_key = struct("id", *VALIDITY_COLUMNS)
    daily_totals = (
        history.select("id", *VALIDITY_COLUMNS)
        .distinct()
        .join(
            activity.aggregate_by_account(dated_transactions, "day"),
            expr(join_condition),
        )
    )
    period_totals = activity.roll_up(
        daily_totals, period_key.cast("string").alias("span")
    )
    keyed_history = history.withColumn("span", period_key.cast("string"))
    return (
        join_skewed(
            keyed_history, period_totals, "span", "left", deal_by=HOLDER_COLUMNS
        )
        .select(*history.columns, "transactions", "total_amount")
        .fillna(0, "transactions")
    )
