"""Test that incremental tables reach the same state regardless of batching, replays or failures."""

import re
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from tellerlens.functions.dates import today
from tellerlens.operators import activity, kpis
from tellerlens.plans import segmentation, silver, upserts
from tellerlens.plans.incremental import (
    IncrementalBranchSummary,
    IncrementalCustomerRfm,
    IncrementalMonthlyTrend,
)
from tellerlens.queries import feeds_sql, segments_sql
from tellerlens.queries.extract import RUN_DATE, Extract
from tellerlens.runtime import materialize, create_local_df
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    configured,
    executed_plans,
    stopping,
)


def april_date(day):
    return date(2024, 4, day)


@pytest.fixture
def data(spark, messy_bank):
    return Extract(spark, messy_bank)


@pytest.mark.parametrize(
    ("live_table", "statement"),
    [
        (
            partial(IncrementalCustomerRfm, run_date=date(2024, 5, 1)),
            feeds_sql.CUSTOMER_RFM_INCREMENTAL,
        ),
        (IncrementalMonthlyTrend, feeds_sql.MONTHLY_TREND_INCREMENTAL),
    ],
    ids=["customers", "months"],
)
def test_deliveries_apply_exactly_once_without_rereading_history(
    data, live_table, statement
):
    warehouse = data.silver_warehouse("accounts", "transactions")
    target = live_table(warehouse)
    target.load(warehouse.read(tables.SILVER_TRANSACTIONS))
    warehouse.replace(tables.SILVER_TRANSACTIONS, data.transactions.limit(0))

    deliveries = data.raw(tables.NEW_TRANSACTIONS)
    target.catch_up(deliveries, april_date(2))
    with stopping(Warehouse, "_point", at_call=2):
        target.catch_up(deliveries, april_date(4))
    for day in (4, 4, 1, 30, 30):
        live_table(warehouse).catch_up(deliveries, april_date(day))
    assert_matches_sql(target.read().drop("last_txn_time"), statement, data.folder)


def test_handles_late_arriving_full_and_partial_days(spark, data):
    target = IncrementalMonthlyTrend(data.silver_warehouse("accounts"))
    target.load(data.transactions)
    deliveries = data.raw(tables.NEW_TRANSACTIONS)
    on_time_df = deliveries.filter("day(delivery_date) NOT IN (2, 3)")
    partial_df = deliveries.filter(
        "day(delivery_date) = 3 AND hash(currencyAmount) < 0"
    ).distinct()
    target.catch_up(on_time_df.union(partial_df), april_date(30))
    with stopping(Warehouse, "_point", at_call=2):
        target.catch_up(deliveries, april_date(30))
    for _ in range(2):
        target.catch_up(deliveries, april_date(30))
    assert_matches_sql(target.read(), feeds_sql.MONTHLY_TREND_INCREMENTAL, data.folder)


def find_fully_shuffled_tables(plans):
    """Return the stored tables shuffled without first being filtered by a broadcast semi-join."""
    shuffled_tables = set()
    for plan in plans:
        stack = []
        for line in plan.splitlines():
            depth = re.match(r"[ :+-]*", line).end()
            stack = [node for node in stack if node[0] < depth] + [(depth, line)]
            if scan := re.search(r"FileScan \w+ \S+\.(\w+)__v", line):
                path = "\n".join(text for _, text in stack)
                operators = re.findall(
                    r"BroadcastHashJoin.*LeftSemi|Exchange (?:hash|range)", path
                )
                if operators and operators[-1].startswith("Exchange"):
                    shuffled_tables.add(scan[1])
    return shuffled_tables


def test_single_row_batch_avoids_full_table_shuffle_and_rewrite(spark, data):
    warehouse = data.silver_warehouse("accounts")
    customers = IncrementalCustomerRfm(warehouse, RUN_DATE)
    branches = IncrementalBranchSummary(warehouse)
    changes = data.raw(tables.ACCOUNT_UPDATES)
    update_row = (
        500,
        april_date(9),
        False,
        2001,
        7,
        "2000",
        None,
        None,
        None,
        None,
        None,
    )
    update_df = create_local_df(
        spark, [update_row], tables.get_raw_schema(tables.ACCOUNT_UPDATES)
    )
    batch_df = materialize(data.transactions.filter("accountId = 2001").limit(1))
    table_names = [
        customers.table,
        branches.table,
        branches.summary,
        tables.SILVER_ACCOUNTS,
    ]
    with configured(spark, NO_BROADCAST_CONF):
        upserts.merge_accounts(warehouse, changes)
        with executed_plans() as load_plans:
            for target in (customers, branches):
                target.load(data.transactions)
        snapshots = {table: warehouse.read(table) for table in table_names}
        row_counts = [snapshot.count() for snapshot in snapshots.values()]
        with executed_plans() as merge_plans:
            for target in (customers, branches, IncrementalMonthlyTrend(warehouse)):
                target.add(batch_df, "feed", 0)
            branches.change_accounts(update_df)
    assert tables.SILVER_ACCOUNTS in find_fully_shuffled_tables(load_plans)
    assert find_fully_shuffled_tables(merge_plans) == set()
    assert [len(snapshot.collect()) for snapshot in snapshots.values()] == row_counts
    for table, snapshot in snapshots.items():
        assert set(snapshot.inputFiles()) < set(warehouse.read(table).inputFiles())
    full_inputs = data.transactions.union(batch_df), warehouse.read(
        tables.SILVER_ACCOUNTS
    )
    assert_same_rows(
        branches.read(), kpis.branch_summary(activity.per_account(*full_inputs))
    )
    assert branches.read().filter("branchNumber = 2001").isEmpty()


def test_transactions_may_arrive_before_their_accounts(data):
    target = IncrementalBranchSummary(data.silver_warehouse("accounts"))
    target.load(data.transactions)
    deliveries = data.raw(tables.NEW_TRANSACTIONS)
    with stopping(IncrementalBranchSummary, "publish"):
        target.catch_up(deliveries, april_date(30))
    upserts.merge_accounts(target.warehouse, data.raw(tables.ACCOUNT_UPDATES))
    target.catch_up(deliveries, april_date(30))
    assert_matches_sql(target.read(), feeds_sql.BRANCH_SUMMARY_INCREMENTAL, data.folder)


def test_table_rejects_second_feed(data):
    target = IncrementalMonthlyTrend(data.silver_warehouse("accounts"))
    target.add(data.transactions, "first", 0)
    with pytest.raises(ValueError, match="is fed by first"):
        target.add(data.transactions, "second", 1)


def test_recency_is_refreshed_for_customers_not_in_batch(spark, small_bank):
    data = Extract(spark, small_bank)
    warehouse = data.silver_warehouse("accounts")
    IncrementalCustomerRfm(warehouse, RUN_DATE).load(data.transactions)
    start_date = today()
    with configured(spark, NO_BROADCAST_CONF):
        IncrementalCustomerRfm(warehouse).add(
            data.transactions.filter("accountId = 103"), "feed", 0
        )
    rows = warehouse.read(IncrementalCustomerRfm.table).collect()
    (as_of,) = {row.last_txn_time.date() + timedelta(row.recency_days) for row in rows}
    assert start_date <= as_of <= today()


def test_incremental_rfm_table_can_be_segmented(data):
    target = IncrementalCustomerRfm(data.silver_warehouse("accounts"), RUN_DATE)
    target.load(data.transactions)
    segmentation.write_segments(target.warehouse, target.table)
    segments_df = target.warehouse.read(tables.GOLD_CUSTOMER_SEGMENTS)
    assert_matches_sql(segments_df, segments_sql.RFM_SEGMENTS, data.folder)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF], ids=["small", "large"])
def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(
    spark, data, settings
):
    warehouse = data.silver_warehouse("accounts")
    changes = data.raw(tables.ACCOUNT_UPDATES)
    newer = changes.filter(col("update_id") >= 60)
    older = changes.filter(col("update_id") < 60)
    with configured(spark, settings):
        for batch_df in (newer, older):
            with stopping(Warehouse, "_point", at_call=2):
                upserts.merge_accounts(warehouse, batch_df)
            upserts.merge_accounts(warehouse, batch_df)
        merged_df = upserts.merge_accounts(warehouse, older)
    assert_matches_sql(merged_df, feeds_sql.SILVER_ACCOUNTS_UPSERT, data.folder)

    for table in spark.catalog.listTables(warehouse.namespace, "silver*"):
        assert "iban" not in warehouse.read(table.name).columns


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF], ids=["small", "large"])
def test_all_ages_are_recomputed_as_of_latest_merge(spark, data, settings):
    warehouse = data.bronze_warehouse("customers")
    initial_run_date = date(2020, 1, 1)
    silver.write_tables(warehouse, initial_run_date, ["customers"])
    changes = data.raw(tables.CUSTOMER_UPDATES)
    upserts.merge_customers(
        warehouse, changes.filter("update_id < 40"), initial_run_date
    )
    with configured(spark, settings):
        merged_df = upserts.merge_customers(
            warehouse, changes.filter("update_id >= 40"), RUN_DATE
        )
    assert_matches_sql(merged_df, feeds_sql.SILVER_CUSTOMERS_UPSERT, data.folder)
