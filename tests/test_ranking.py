"""Tests that distributed row numbers and ntiles match Spark's single-task window functions."""

import math
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, ntile, row_number

from tellerlens.operators import ranking, scoring
from tellerlens.operators.tiles import with_tiles
from tellerlens.runtime import create_local_df
from tests.support import NO_COALESCE_CONF, assert_same_rows, configured

EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    1e-300,
    -1e300,
    1.004,
    1.0,
    -1.0,
]
ORDER = ("amount", "key")


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: about half the rows share one branch and a third share one amount."""
    rng = random.Random(3)
    keys = [None, -(2**63), 2**63 - 1, *rng.sample(range(-5_000, 5_000), 1_500)]
    return create_local_df(
        spark,
        (
            (
                rng.choice([1, 1, 1, 2, 3, None]),
                rng.choice(
                    [5.0, rng.choice(EDGE_CASE_VALUES), rng.randrange(-900, 900) / 100]
                ),
                key,
            )
            for key in keys
        ),
        "branch int, amount double, key bigint",
    )


def with_ntile(df, num_tiles, *partition_cols):
    return df.withColumn(
        "tile",
        ntile(num_tiles).over(Window.partitionBy(*partition_cols).orderBy(*ORDER)),
    )


def with_row_number(df, partition_cols):
    window = Window.partitionBy(*partition_cols).orderBy(
        *ranking.amount_sort_order(*ORDER)
    )
    return df.select(row_number().over(window).alias("position"), "*")


@pytest.mark.parametrize("within", [[], ["branch"]])
def test_with_position_matches_row_number(rows, within):
    actual_df = ranking.with_position(rows, ranking.amount_sort_order(*ORDER), within)
    assert_same_rows(actual_df, with_row_number(rows, within))


@pytest.mark.parametrize("trimmed_up_to", ["1000", "5"])
def test_top_n_per_group_matches_row_number(spark, rows, trimmed_up_to):
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trimmed_up_to}
    ):
        actual_df = ranking.get_top_n_per_group(
            rows, ["branch"], ranking.amount_sort_order(*ORDER), 300
        )
        assert_same_rows(
            actual_df, with_row_number(rows, ["branch"]).filter("position <= 300")
        )


def test_amounts_rank_by_cents_with_nan_first_and_null_last(spark):
    ranked_rows = [
        (math.nan, 9),
        (math.inf, 8),
        (1.0, None),
        (1.001, 1),
        (1.004, 2),
        (None, 0),
    ]
    df = create_local_df(spark, reversed(ranked_rows), "amount double, key bigint")
    actual = ranking.get_top_n(df, ranking.amount_sort_order(*ORDER), 5).collect()
    assert [(row.position, row.key) for row in actual] == [
        (1, 9),
        (2, 8),
        (3, None),
        (4, 1),
        (5, 2),
    ]


@pytest.mark.parametrize(
    "max_sorted", [1, 10_000], ids=["cells cut further", "cells sorted whole"]
)
@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_with_tiles_matches_ntile_per_group(rows, max_sorted, key_type):
    rows = rows.fillna(0, "branch").withColumn("key", col("key").cast(key_type))
    actual_df = with_tiles(
        rows, {"tile": col("amount")}, "key", 40, "branch", max_sorted
    )
    assert_same_rows(actual_df, with_ntile(rows, 40, "branch"))


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    amounts=st.lists(st.sampled_from(EDGE_CASE_VALUES) | st.floats(), max_size=25),
    tiles=st.integers(2, 7),
    max_sorted=st.sampled_from([0, 100]),
)
def test_with_tiles_matches_ntile_on_small_inputs(spark, amounts, tiles, max_sorted):
    df = create_local_df(spark, enumerate(amounts), "key bigint, amount double")
    actual_df = with_tiles(
        df, {"tile": col("amount")}, "key", tiles, max_sorted=max_sorted
    )
    assert_same_rows(actual_df, with_ntile(df, tiles))


def test_every_rfm_score_combination_maps_to_expected_segment(spark):
    def get_expected_segment(r, f, m):
        if r >= 4:
            return (
                "Champions"
                if min(f, m) >= 4
                else "Loyal" if f >= 3 else "New / Promising"
            )
        return "At Risk (High Value)" if r <= 2 and m >= 4 else "Standard"

    score_combinations = list(product(range(1, 6), repeat=3))
    scored_df = create_local_df(
        spark, score_combinations, "r_score int, f_score int, m_score int"
    )
    actual_df = scoring.with_segment(scored_df)
    assert_same_rows(
        actual_df,
        [(*scores, get_expected_segment(*scores)) for scores in score_combinations],
    )
