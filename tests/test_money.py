import math
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellerlens.functions import money
from tellerlens.models import cluster_reports
from tellerlens.operators import activity, kpis, reports, segment_reports
from tellerlens.operators.activity import TOTAL
from tellerlens.runtime import create_local_df
from tests.support import assert_same_rows


def aggregate_amounts(spark, groups, partitions=1):
    """Return the total, mean and rounded mean of each list of amounts."""
    rows = [(key, amount) for key, amounts in enumerate(groups) for amount in amounts]
    aggregated_df = (
        create_local_df(spark, rows, "key int, amount double")
        .repartition(partitions)
        .groupBy("key")
        .agg(
            *money.ExactAmount.of("amount").summed().named(TOTAL),
            F.count("amount").alias("n"),
        )
        .selectExpr(
            "key", f"{TOTAL.value()} AS total", "n", f"{TOTAL.mean('n')} AS mean"
        )
    )
    return sorted(aggregated_df.withColumn("rounded", money.to_cents("mean")).collect())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    groups=st.lists(st.lists(st.integers(-(10**13), 10**13), min_size=1), min_size=1),
    partitions=st.integers(1, 7),
)
def test_sums_and_means_are_correctly_rounded_doubles(spark, groups, partitions):
    amounts = [[millionths / 10**6 for millionths in group] for group in groups]
    for row, group in zip(
        aggregate_amounts(spark, amounts, partitions), groups, strict=True
    ):
        assert row.total == float(Fraction(sum(group), 10**6))
        assert row.mean == float(Fraction(sum(group), 10**6 * len(group)))


def test_half_cent_means_round_away_from_zero(spark):
    rng = random.Random(1)
    groups = [[rng.randrange(-99_999, 99_999) for _ in range(6)] for _ in range(2_000)]
    actual = aggregate_amounts(
        spark, [[cents / 100 for cents in group] for group in groups], partitions=5
    )
    expected = [
        (Decimal(sum(g)) / 600).quantize(Decimal("0.01"), ROUND_HALF_UP) for g in groups
    ]
    assert [row.rounded for row in actual] == [float(mean) for mean in expected]


def make_large_total_groups():
    """Generate lists of cents whose mean falls exactly on a half cent.

    Absolute totals range from 1e10 to 1e13 currency units.
    """
    rng, groups = random.Random(2), []
    for _ in range(300):
        size = 2 * rng.randint(1, 150)
        mean = int(10 ** rng.uniform(12, 15)) // size
        cents = [rng.randrange(mean) for _ in range(size - 1)]
        sign = rng.choice([1, -1])
        groups.append(
            [sign * c for c in (*cents, mean * size + size // 2 - sum(cents))]
        )
    return groups


def round_to_cents(amount, rounding=ROUND_HALF_UP):
    return amount.quantize(Decimal("0.01"), rounding)


def mean_of(cents):
    return Decimal(sum(cents)) / (100 * len(cents))


def test_branch_means_round_correctly_for_large_totals(spark):
    groups = make_large_total_groups()
    rows = [
        (3 * n + i % 3, c / 100, None)
        for n, g in enumerate(groups)
        for i, c in enumerate(g)
    ]
    transactions_df = create_local_df(
        spark, rows, "accountId long, amount double, txn_time timestamp"
    )
    accounts_df = spark.range(900).selectExpr(
        "id", "id AS cust_id", "id DIV 3 AS branchNumber"
    )
    summary_df = kpis.branch_summary(activity.per_account(transactions_df, accounts_df))
    actual = sorted(reports.round_branch_amounts(summary_df).collect())
    assert [(row.total_amount, row.avg_txn_amount) for row in actual] == [
        (sum(group) / 100, float(round_to_cents(mean_of(group)))) for group in groups
    ]


def test_segment_and_cluster_means_round_correctly_for_large_totals(spark):
    groups = make_large_total_groups()
    rows = [(key, cents / 100) for key, group in enumerate(groups) for cents in group]
    customers_df = create_local_df(
        spark, rows, "segment int, monetary double"
    ).selectExpr(
        "*",
        "segment AS cluster",
        "1 AS customerId",
        "1 AS recency_days",
        "1 AS frequency",
    )
    means = list(map(mean_of, groups))
    overall_mean = mean_of(sum(groups, []))
    report = sorted(segment_reports.build_segment_report(customers_df).collect())
    for row, mean, group in zip(report, means, groups, strict=True):
        assert row.avg_spend == float(round_to_cents(mean))
        assert row.delta_vs_overall == float(
            round_to_cents(round_to_cents(mean) - overall_mean)
        )
        assert row.what_if_10pct_uplift == float(
            round_to_cents(sum(group) * Decimal("0.011"))
        )
    formatted_df = segment_reports.with_formatted_amounts(
        segment_reports.segment_value(customers_df)
    )
    assert [row.avg_spend_text for row in sorted(formatted_df.collect())] == [
        f"{round_to_cents(mean, ROUND_HALF_EVEN):,}" for mean in means
    ]
    profile = sorted(cluster_reports.profile_clusters(customers_df).collect())
    assert [row.avg_monetary for row in profile] == [
        float(round_to_cents(mean)) for mean in means
    ]


def test_mean_rounding_preserves_cent_precision_over_trillions_of_rows(spark):
    count = 4 * 10**12
    rows = [(count // 1000 * 100_005.0, cents * 1e4, count) for cents in (-1, 0, 1)]
    sums_df = create_local_df(
        spark, rows, "total_units double, total_millionths double, amounts long"
    )
    assert sums_df.select(money.to_cents(activity.mean_amount())).collect() == [
        (100.0,),
        (100.01,),
        (100.01,),
    ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1.0, None, math.nan], math.nan),
        ([1.0, math.inf], math.inf),
        ([math.inf, -math.inf], math.nan),
        ([1e305, 1e305], 2e305),
        ([1e-20, 1e-20], 2e-20),
        ([0.123456789, 1.0], 1.123456789),
        ([1e12, 0.01, -1e12], 0.01),
        ([987_654_321_098.123, -987_654_321_098.0], 0.123),
    ],
)
def test_sum_handles_edge_case_amounts(spark, amounts, total):
    (row,) = aggregate_amounts(spark, [amounts])
    assert row.total == pytest.approx(total, rel=1e-15, abs=0, nan_ok=True)


def test_total_and_mean_are_null_when_all_amounts_are_null(spark):
    assert aggregate_amounts(spark, [[None]]) == [(0, None, 0, None, None)]


def test_products_and_differences_use_decimal_rounding(spark):
    rows = [(0.35, 0.015), (-1.15, 0.005), (math.inf, 1.0), (None, 1.0)]
    actual_df = create_local_df(spark, rows, "amount double, baseline double").select(
        money.product_to_cents("amount", Decimal("1.1")),
        money.difference_to_cents("amount", "baseline"),
    )
    assert actual_df.collect() == [
        (0.39, 0.34),
        (-1.27, -1.16),
        (math.inf, math.inf),
        (None, None),
    ]


def test_format_money_rounds_half_to_even(spark):
    expected = {
        -1234.5: "-1,234.50",
        2.675: "2.68",
        2.665: "2.66",
        1e6: "1,000,000.00",
        None: None,
    }
    amounts_df = create_local_df(
        spark, [(amount,) for amount in expected], "amount double"
    )
    assert_same_rows(
        amounts_df.select("amount", money.format_money("amount")), expected.items()
    )
