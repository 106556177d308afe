"""Approximate distinct counts. Only sketches of bounded size are shuffled, never the ids.

Theta sketches are used because they depend only on the set of ids: row order and duplicates do not
affect the estimate. They are exact up to 16,384 ids, with a standard error of 0.8% above that.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tellerlens.operators.activity import TOTAL, merge_aggregates, mean_amount
from tellerlens.operators.rows import filter_not_null

_LOG2_ENTRIES = 14

# Number of tasks that merge each month's sketches. Every input partition yields one per month.
_MERGE_PARALLELISM = 64


def branch_summary(activity: DataFrame) -> DataFrame:
    """Summarize branches with approximate customer and account counts; other measures are exact."""
    return (
        activity.groupBy("branchNumber")
        .agg(
            theta_sketch_estimate(_sketch_agg("customerId")).alias("customers"),
            theta_sketch_estimate(_sketch_agg("accountId")).alias("accounts"),
            *merge_aggregates(),
        )
        .withColumn("avg_txn_amount", mean_amount())
        .drop("amounts", *TOTAL, "last_txn_time")
    )


def active_customers(activity: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct customer counts.

    Each month is sketched once; longer periods are unions of the monthly sketches.
    """
    month_window = Window.orderBy(expr("year(month) * 12 + month(month)"))
    transaction_count = F.sum("transactions").alias("transactions")
    sketch_union = theta_union_agg("sketch", _LOG2_ENTRIES)

    def estimate_active_since(month_offset: int) -> Column:
        period_window = month_window.rangeBetween(month_offset, Window.currentRow)
        return theta_sketch_estimate(sketch_union.over(period_window))

    return (
        filter_not_null(activity.filter(isnotnull("customerId")), "month")
        .groupBy("month", pmod(spark_partition_id(), lit(_MERGE_PARALLELISM)))
        .agg(transaction_count, _sketch_agg("customerId").alias("sketch"))
        .groupBy("month")
        .agg(transaction_count, sketch_union.alias("sketch"))
        .select(
            "month",
            "transactions",
            theta_sketch_estimate("sketch").alias("active_1m"),
            estimate_active_since(-2).alias("active_3m"),
            estimate_active_since(Window.unboundedPreceding).alias("active_ever"),
        )
    )


def _sketch_agg(id_col: str) -> Column:
    return theta_sketch_agg(id_col, _LOG2_ENTRIES)
