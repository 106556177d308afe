"""Segment value reports. Each takes the segmented customers and returns one row per segment.

The null `customerId` row aggregates all accounts without an owner. It counts as a segment member
and toward the overall mean, but is excluded from segment values because no campaign can reach it.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, isnotnull, when

from tellerlens.functions.money import (
    ExactAmount,
    difference_to_cents,
    format_money,
    product_to_cents,
    to_cents,
)

UPLIFT_PERCENT = 10

_COMPARISON_COLUMNS = ("overall_avg_spend", "delta_vs_overall", "above_below")
_MEMBER_SPEND = ExactAmount("member_units", "member_millionths")
_SPEND = ExactAmount("spend_units", "spend_millionths")


def segment_value(segments: DataFrame, rounded: bool = False) -> DataFrame:
    """Compute each segment's customer count, total spend and mean spend, largest total first."""
    formatter = to_cents if rounded else col
    return (
        _aggregate_segments(segments)
        .filter("customers > 0")
        .select(
            "segment",
            "customers",
            formatter("total_spend").alias("total_spend"),
            formatter("avg_spend").alias("avg_spend_per_customer"),
        )
        .orderBy(desc("total_spend"), "segment")
    )


def with_formatted_amounts(report: DataFrame) -> DataFrame:
    """Add the total and mean spend from `segment_value` as formatted strings for display."""
    return report.withColumns(
        {
            "total_spend_text": format_money("total_spend"),
            "avg_spend_text": format_money("avg_spend_per_customer"),
        }
    )


def with_uplift(report: DataFrame, percent: int = UPLIFT_PERCENT) -> DataFrame:
    """Add the projected `total_spend` after a `percent` uplift: the new total, not the increase."""
    factor = 1 + Decimal(percent) / 100
    return report.withColumn(
        f"what_if_{percent}pct_uplift", product_to_cents("total_spend", factor)
    )


def compare_to_overall(segments: DataFrame) -> DataFrame:
    """Compare each segment's mean spend with the overall mean, highest first."""
    return (
        _compute_overall_comparison(segments)
        .filter("customers > 0")
        .select(
            "segment", "customers", "avg_spend", "total_spend", *_COMPARISON_COLUMNS
        )
        .orderBy(desc("avg_spend"), "segment")
    )


def build_segment_report(
    segments: DataFrame, percent: int = UPLIFT_PERCENT
) -> DataFrame:
    """Report each segment's size, spend, comparison to the overall mean and uplift in one pass."""
    report = _compute_overall_comparison(segments).select(
        "segment",
        "members",
        "customers",
        "total_spend",
        "avg_spend",
        *(
            expr(f"IF(customers > 0, {name}, NULL) AS {name}")
            for name in _COMPARISON_COLUMNS
        ),
    )
    return with_uplift(report, percent)


def _aggregate_segments(segments: DataFrame) -> DataFrame:
    return (
        segments.withColumn("spend", when(isnotnull("customerId"), col("monetary")))
        .groupBy("segment")
        .agg(
            count("*").alias("members"),
            count("monetary").alias("spending_members"),
            *ExactAmount.of("monetary").summed().named(_MEMBER_SPEND),
            count("customerId").alias("customers"),
            count("spend").alias("spending_customers"),
            *ExactAmount.of("spend").summed().named(_SPEND),
        )
        .withColumn("total_spend", expr(_SPEND.value()))
        .withColumn("avg_spend", expr(_SPEND.mean("spending_customers")))
    )


def _compute_overall_comparison(segments: DataFrame) -> DataFrame:
    """Compute rounded totals and `_COMPARISON_COLUMNS`. The windows process one row per segment."""
    overall_spend = ExactAmount("all_units", "all_millionths")
    spender_count = expr("sum(spending_members) OVER () AS all_spenders")
    return (
        _aggregate_segments(segments)
        .select("*", *_MEMBER_SPEND.summed(over="").named(overall_spend), spender_count)
        .withColumns(
            {"total_spend": to_cents("total_spend"), "avg_spend": to_cents("avg_spend")}
        )
        .withColumn("overall_avg_spend", expr(overall_spend.mean("all_spenders")))
        .withColumn(
            "delta_vs_overall", difference_to_cents("avg_spend", "overall_avg_spend")
        )
        .withColumn(
            "above_below", expr("IF(delta_vs_overall >= 0, 'Above avg', 'Below avg')")
        )
    )
