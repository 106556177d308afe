"""Segment breakdowns by customer profile, branch, month and merchant, for campaign planning.

`segments` is the output of `scoring.segment_customers`. Its null `customerId` row never matches a
join, so all reports exclude it. `activity` is read more than once and should be materialized.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tellerlens.functions.money import ExactAmount, exact_sum
from tellerlens.operators.activity import TOTAL, merge_aggregates, mean_amount, roll_up
from tellerlens.operators.joins import hot_keys, join_skewed
from tellerlens.operators.kpis import RFM_MEASURES
from tellerlens.operators.ranking import (
    POSITION,
    amount_sort_order,
    get_top_n_per_group,
    with_position,
)
from tellerlens.operators.rows import with_pushdown_barrier
from tellerlens.operators.scoring import AT_RISK

# Customer attributes that segments are broken down by, as SQL over the typed customers.
_DEMOGRAPHICS = {
    "province": "province",
    "gender": "gender",
    "workActivity": "workActivity",
    "age_decade": "age DIV 10 * 10",
}


def customer_share(group_col: str) -> Column:
    """Return each row's share of its group's `customers`. Intended for groups with few rows."""
    return col("customers") / F.sum("customers").over(Window.partitionBy(group_col))


def customer_overview(
    customers: DataFrame, accounts: DataFrame, segments: DataFrame
) -> DataFrame:
    """Enrich all customer records, including inactive ones, with holdings, RFM and segment."""
    holdings = accounts.groupBy(col("cust_id").alias("customerId")).agg(
        count_distinct("id").alias("accounts"),
        exact_sum("balance").alias("total_balance"),
    )
    customer_metrics = holdings.join(
        segments.select("customerId", *RFM_MEASURES, "segment"), "customerId", "left"
    )
    profiles = customers.selectExpr(
        "id AS customerId", "type", "age", "province", "totalIncome"
    )
    return join_skewed(profiles, customer_metrics, "customerId", "left").fillna(
        0, ["accounts", "frequency"]
    )


def summarize_demographics(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate customer count and spend by segment, demographic attribute and value.

    A customer with conflicting records is counted once under each distinct value.
    """
    profiles = customers.selectExpr(
        "id AS customerId",
        *(f"STRING({sql}) AS {name}" for name, sql in _DEMOGRAPHICS.items()),
    )
    customer_spend = segments.select("customerId", "segment", "monetary")
    return (
        join_skewed(profiles, customer_spend, "customerId")
        .unpivot(customer_spend.columns, list(_DEMOGRAPHICS), "attribute", "value")
        .distinct()
        .groupBy("segment", "attribute", "value")
        .agg(
            count("*").alias("customers"),
            *ExactAmount.of("monetary").summed().named(TOTAL),
            count("monetary").alias("spenders"),
        )
        .withColumn("total_spend", expr(TOTAL.value()))
        .withColumn("avg_spend", expr(TOTAL.mean("spenders")))
        .drop("spenders", *TOTAL)
    )


def compute_branch_mix(activity: DataFrame, segments: DataFrame) -> DataFrame:
    """Break down each branch's active customers and amounts by segment."""
    return _aggregate_by_segment(activity, segments, "branchNumber").select(
        "branchNumber",
        "segment",
        "customers",
        "transactions",
        "total_amount",
        customer_share("branchNumber").alias("customer_share"),
    )


def compute_monthly_spending(activity: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate monthly spend by each customer's current segment."""
    return _aggregate_by_segment(activity, segments, "month").select(
        "segment",
        "month",
        "customers",
        "transactions",
        "total_amount",
        mean_amount().alias("avg_amount"),
    )


def get_top_merchants(
    activity: DataFrame, segments: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` merchants by total spend for each segment."""
    merchants = _aggregate_by_segment(
        activity.filter("merchantId <> ''"), segments, "merchantId"
    )
    return get_top_n_per_group(
        merchants, ["segment"], amount_sort_order("total_amount", "merchantId"), n
    ).select(
        "segment", POSITION, "merchantId", "customers", "transactions", "total_amount"
    )


def build_call_lists(
    accounts: DataFrame, segments: DataFrame, segment: str = AT_RISK
) -> DataFrame:
    """List each branch's account holders in `segment`, ranked by monetary value."""
    members = with_pushdown_barrier(segments, "segment").filter(
        col("segment") == segment
    )
    customer_branches = accounts.selectExpr("cust_id AS customerId", "branchNumber")
    contacts = join_skewed(
        customer_branches, members.select("customerId", *RFM_MEASURES), "customerId"
    ).distinct()
    return with_position(
        contacts, amount_sort_order("monetary", "customerId"), ["branchNumber"]
    ).select("branchNumber", POSITION, "customerId", *RFM_MEASURES)


def _aggregate_by_segment(
    activity: DataFrame, segments: DataFrame, key: str
) -> DataFrame:
    """Aggregate activity and count distinct `customers` by segment and `key`.

    Activity is rolled up to one row per customer and `key` value before the join, so a row count
    gives the distinct customer count. Customers with very many values are salted to avoid skew.
    """
    totals = roll_up(activity, "customerId", key)
    labels = segments.select("customerId", "segment")
    find_hot_customers = partial(hot_keys, activity, "customerId")
    return (
        join_skewed(
            totals, labels, "customerId", find_hot=find_hot_customers, deal_by=[key]
        )
        .groupBy("segment", key)
        .agg(count("*").alias("customers"), *merge_aggregates())
    )
