"""Test histograms against NumPy and approximate aggregates against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise

import numpy
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tellerlens.operators import activity, distributions, kpis, scoring, sketches
from tellerlens.queries import measures, measures_sql, records_sql, segments
from tellerlens.runtime import create_local_df
from tests.support import assert_same_rows, run_sql


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.fixture(params=["sample_bank", "messy_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd(spark):
    """Build activity with too many customers for a sketch to count exactly, and no April rows."""
    df = spark.range(400_000).selectExpr(
        "id AS accountId",
        "abs(hash(id)) % 150000 AS customerId",
        "INT(id % 3 = 0) AS branchNumber",
        "1D AS amount",
        "make_timestamp(2024, element_at(array(1, 2, 3, 5), INT(id % 4) + 1), 9, 0, 0, 0) txn_time",
    )
    return activity.of(df)


@pytest.mark.parametrize("finite", [[float(n * n) for n in range(-9, 31)], [4.0, 4.0]])
def test_histogram_matches_numpy(spark, finite):
    values = [*finite, None, math.nan, math.inf]
    df = create_local_df(
        spark, [(value, None) for value in values], "x double, empty double"
    )
    bins = distributions.histogram(df, ["x", "empty"]).orderBy("bin").collect()
    counts, edges = numpy.histogram(finite, bins=30)
    assert [row["count"] for row in bins] == list(counts)
    assert [bins[0].lower, *(row.upper for row in bins)] == pytest.approx(edges)


def test_value_on_bin_edge_falls_in_upper_bin(spark):
    df = create_local_df(
        spark, [((10 + 7 * step) / 100,) for step in range(31)], "x double"
    )
    bins = distributions.histogram(df, ["x"]).orderBy("bin").collect()
    assert [row["count"] for row in bins] == [1] * 29 + [2]


def test_percentile_rank_error_is_within_tolerance(spark, bank):
    customers = measures.customer_rfm(spark, bank).collect()
    estimates = measures.rfm_quantiles_approx(spark, bank).collect()
    assert len(estimates) == len(kpis.CUSTOMER_MEASURES) * len(distributions.PERCENTS)
    for metric, percent, value, count in estimates:
        values = [row[metric] for row in customers if row[metric] is not None]
        values = sorted(filter(math.isfinite, values))
        assert count == len(values)
        assert value in values
        assert bisect_left(values, value) <= (percent / 100 + 0.001) * count + 1
        assert bisect_right(values, value) >= (percent / 100 - 0.001) * count - 1


def test_approximate_scores_preserve_ties_and_balance_quintiles(spark, bank):
    scored_df = segments.rfm_scores_approx(spark, bank)
    assert_same_rows(scored_df, scoring.with_segment(scored_df.drop("segment")))
    rows = scored_df.withColumns(
        {"monetary": F.round("monetary", 2), "r_score": 6 - col("r_score")}
    ).collect()

    def sort_key(value):
        return (0, 0) if value is None else (2, 0) if math.isnan(value) else (1, value)

    for measure, score_col in zip(kpis.RFM_MEASURES, ["r_score", "f_score", "m_score"]):
        ordered = sorted((sort_key(row[measure]), row[score_col]) for row in rows)
        sorted_values = [value for value, _ in ordered]
        for (value, quintile), (next_value, next_quintile) in pairwise(ordered):
            assert (
                next_quintile == quintile
                if next_value == value
                else next_quintile >= quintile
            )
        for value, quintile in ordered:
            assert bisect_left(sorted_values, value) / len(rows) <= quintile / 5 + 0.01
            assert (
                bisect_right(sorted_values, value) / len(rows)
                >= (quintile - 1) / 5 - 0.01
            )


def test_branch_estimates_are_exact_for_small_branches(spark, bank):
    _, exact = run_sql(measures_sql.BRANCH_SUMMARY, bank)
    assert_same_rows(measures.branch_summary_approx(spark, bank), exact)


def test_branch_estimates_are_within_tolerance_for_large_branches(crowd):
    estimates = sorted(sketches.branch_summary(crowd).collect())
    exact_rows = sorted(kpis.branch_summary(crowd).collect())
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert_close_count(estimate.customers, exact.customers)
        assert_close_count(estimate.accounts, exact.accounts)


def assert_active_customers(estimates, transactions):
    by_month = defaultdict(list)
    for customer_id, txn_time in transactions:
        by_month[txn_time.year * 12 + txn_time.month].append(customer_id)
    assert len(estimates) == len(by_month)
    for row in estimates:
        month = row.month.year * 12 + row.month.month
        assert row.transactions == len(by_month[month])
        for estimate, lookback in zip(row[2:], [1, 3, math.inf], strict=True):
            active_ids = (
                ids for other, ids in by_month.items() if 0 <= month - other < lookback
            )
            assert_close_count(estimate, len(set().union(*active_ids)))


def test_active_customers(spark, bank):
    txns = [row[:2] for row in run_sql(records_sql.TRANSACTION_FEATURES, bank)[1]]
    assert_active_customers(
        measures.monthly_active_customers_approx(spark, bank).collect(), txns
    )


def test_active_customers_at_high_cardinality(crowd):
    columns = crowd.select("customerId", "month").toArrow().to_pydict()
    assert_active_customers(
        sketches.active_customers(crowd).collect(), zip(*columns.values())
    )


@pytest.mark.parametrize(
    "estimate", [sketches.branch_summary, sketches.active_customers]
)
def test_estimates_are_unaffected_by_duplicates_and_row_order(crowd, estimate):
    additive_cols = ["transactions", "total_amount"]
    doubled_df = crowd.union(crowd).repartition(5)
    assert_same_rows(
        estimate(doubled_df).drop(*additive_cols), estimate(crowd).drop(*additive_cols)
    )
