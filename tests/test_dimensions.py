"""Test that spend by dimension is exact and avoids shuffling transactions once per dimension."""

import re

import pytest

from tellerlens.operators import kpis
from tellerlens.runtime import create_local_df
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    get_query_plan,
)

ACCOUNT_OWNERS = [
    (1, 10),
    (1, 10),
    (1, 11),
    (2, 10),
    (3, None),
    (3, 12),
    (4, None),
    (None, 13),
]


def spend(spark, rows, owners):
    schema = (
        "accountId long, shop string, city string, amount double, txn_time timestamp"
    )
    transactions_df = create_local_df(spark, [(*row, None) for row in rows], schema)
    accounts_df = create_local_df(spark, owners, "id long, cust_id long")
    return kpis.spend_by_dimension(transactions_df, accounts_df, ["shop", "city"])


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
@pytest.mark.parametrize("repeats", [1, 500])
def test_shared_duplicate_and_high_volume_accounts_are_counted_once(
    spark, settings, repeats
):
    rows = [(1, "a", None, 1.5)] * repeats + [(2, "a", "", 2.0), (3, "A", None, 4.0)]
    rows += [(4, "b", "a", None), (5, "c", "c", 1.0), (None, "c", "c", 1.0)]
    count, total = 3 * repeats, 4.5 * repeats
    with configured(spark, settings):
        assert_same_rows(
            spend(spark, rows, ACCOUNT_OWNERS),
            [
                ("shop", "a", 2, 2, count + 1, total + 2, (total + 2) / (count + 1)),
                ("shop", "A", 1, 1, 2, 8.0, 4.0),
                ("shop", "b", 0, 1, 1, None, None),
                ("city", None, 3, 2, count + 2, total + 8, (total + 8) / (count + 2)),
                ("city", "", 1, 1, 1, 2.0, 2.0),
                ("city", "a", 0, 1, 1, None, None),
            ],
        )


def test_only_customer_aggregates_are_shuffled_by_dimension_value(spark):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(
            spend(spark, [(1, "a", "b", 1.0), (2, "a", "c", 2.0)], ACCOUNT_OWNERS)
        )
    value_shuffles = [
        keys
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
        if "value" in keys
    ]
    assert len(value_shuffles) == 2 and "accountId" not in "".join(value_shuffles)
    assert "Expand" not in plan
