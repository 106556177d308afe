"""Tests that maintenance jobs give the same tables regardless of batching, reruns or failures."""

import math
import re
from datetime import date, datetime
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, isnotnull

from tellerlens.models import spend_forecast
from tellerlens.operators.mastering import build_master_records
from tellerlens.plans import (
    account_history,
    csv_load,
    erasure,
    incremental_refresh,
    masters,
    publication,
    refresh,
    totals,
)
from tellerlens.queries import upkeep_sql
from tellerlens.queries.extract import RUN_DATE, Extract
from tellerlens.runtime import materialize, create_local_df
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Warehouse
from tests import banks
from tests.support import (
    NO_BROADCAST_CONF,
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    configured,
    executed_plans,
    stopping,
)

MAY_START = date(2024, 5, 1)
CUTOFF_DATES = date(2023, 10, 1), date(2024, 1, 1)


@pytest.fixture
def data(spark, messy_bank):
    return Extract(spark, messy_bank)


def make_warehouse_failing_after(warehouse, table):
    def fail_after_write(written_table):
        if written_table == table:
            raise SimulatedJobFailure

    return Warehouse(warehouse.spark, warehouse.namespace, fail_after_write)


def get_scanned_monthly_totals_versions(plans):
    return sorted(
        re.findall(rf"FileScan \w+ \S+\.{totals.MONTHLY_TABLE}__(v\d+)", "".join(plans))
    )


def test_incremental_refresh_handles_late_data_and_failures_without_scanning_history(
    spark, data
):
    warehouse = data.bronze_warehouse()
    refresh.run(warehouse, RUN_DATE)
    initial_profile_version = warehouse.version(tables.GOLD_CLUSTER_PROFILE)
    partial_feeds = {
        name: data.raw(name).distinct().filter("hash(*) < 0") for name in tables.FEEDS
    }
    with pytest.raises(SimulatedJobFailure):
        incremental_refresh.run(
            make_warehouse_failing_after(warehouse, tables.SILVER_TRANSACTIONS),
            MAY_START,
            partial_feeds,
        )
    incremental_refresh.run(warehouse, date(2024, 4, 9), partial_feeds)
    warehouse.attach_raw(data.folder, tables.FEEDS)
    with configured(spark, NO_BROADCAST_CONF), executed_plans() as plans:
        actual_df = incremental_refresh.run(warehouse, MAY_START)
    assert_matches_sql(actual_df, upkeep_sql.INCREMENTAL_REFRESH_JOB, data.folder)
    assert not re.search(
        r"FileScan \w+ \S+\.(bronze|silver)_transactions", "".join(plans)
    )
    assert warehouse.read(csv_load.REJECTED_TABLE).count() > 0
    assert warehouse.version(tables.GOLD_CLUSTER_PROFILE) > initial_profile_version


def test_incremental_refresh_scans_monthly_totals_only_for_trend(spark, data):
    warehouse = data.bronze_warehouse()
    refresh.run(warehouse, RUN_DATE)
    warehouse.attach_raw(data.folder, [tables.NEW_TRANSACTIONS])
    with configured(spark, NO_BROADCAST_CONF), executed_plans() as plans:
        incremental_refresh.run(warehouse, MAY_START)
    assert get_scanned_monthly_totals_versions(plans) == ["v1", "v2"]
    assert_same_rows(
        warehouse.read(totals.OVERALL_TABLE)
        .groupBy("accountId", "timed")
        .sum("transactions"),
        data.all_transactions.groupBy("accountId", isnotnull("txn_time")).count(),
    )


def test_csv_load_is_counted_once_in_monthly_trend(spark, small_bank):
    warehouse = Extract(spark, small_bank).bronze_warehouse()
    csv_lines = [("a.csv", 1, "103,,12.5,2030-01-02,,,,")]
    csv_load.run(
        warehouse,
        create_local_df(
            spark, csv_lines, tables.get_raw_schema(tables.TRANSACTION_LINES)
        ),
    )
    for job in (refresh.run, incremental_refresh.run):
        job(warehouse, RUN_DATE)
        added_rows = (
            warehouse.read(tables.GOLD_MONTHLY_TREND)
            .filter("year(month) = 2030")
            .collect()
        )
        assert added_rows == [(datetime(2030, 1, 1), 1, 12.5, 12.5)]


def test_master_records_use_mode_after_normalization_and_break_ties_by_lowest_value(
    spark,
):
    rows = [(1, "ÉCO", "x", math.nan), (1, " éco ", "X", 2.0)]
    rows += [(1, "b", "x ", None), (1, "b", "", None)]
    rows += [(None, "Éco", "X", 1.0)] * 2 + [
        (1, "Éco", None, None),
        (2, " ", None, None),
    ]
    df = create_local_df(
        spark, rows, "id long, label string, note string, amount double"
    )
    actual_df = build_master_records(df, verbatim=["note"])
    assert sorted(actual_df.collect()) == [
        (1, 5, "Éco", "x", 2.0),
        (2, 1, None, None, None),
    ]


def test_records_with_null_id_are_quarantined(data):
    warehouse = data.silver_warehouse("customers", "accounts")
    record_counts = dict(
        masters.run(warehouse, RUN_DATE).groupBy("table_name").sum("records").collect()
    )
    for entity, missing_id_df in warehouse.read_all(masters.MISSING_ID_TABLES).items():
        silver_df = warehouse.read(tables.SILVER_TABLES[entity])
        assert_same_rows(missing_id_df, silver_df.filter("id IS NULL"))
        assert 0 < missing_id_df.count() == silver_df.count() - record_counts[entity]


def test_publish_is_atomic_idempotent_and_supports_rollback(spark, warehouse):
    schema = """customerId long, monetary double,
        r_score int, f_score int, m_score int, segment string"""
    unchanged_rows = [(None, math.nan, 1, 1, 1, "Standard")]
    old_rows = [
        *unchanged_rows,
        (1, 1.0, 1, 1, 1, "A"),
        (2, 1.0, 1, 1, 1, "A"),
        (3, 1.0, 1, 1, 1, "A"),
    ]
    new_rows = [
        *unchanged_rows,
        (2, 9.0, 1, 1, 1, "A"),
        (3, 1.0, 1, 2, 1, "A"),
        (4, 1.0, 5, 5, 5, "B"),
    ]
    old_df = create_local_df(spark, old_rows, schema)
    new_df = create_local_df(spark, new_rows, schema)
    table = tables.GOLD_CUSTOMER_SEGMENTS

    def get_change_types(changes_df):
        return dict(changes_df.select("customerId", "change").collect())

    assert set(get_change_types(publication.publish(warehouse, old_df)).values()) == {
        "insert"
    }
    snapshot_df = warehouse.read(table)
    with stopping(Warehouse, "_point"):
        publication.publish(warehouse, new_df)
    assert_same_rows(warehouse.read(table), old_rows)
    with pytest.raises(SimulatedJobFailure):
        publication.publish(make_warehouse_failing_after(warehouse, table), new_df)
    version = warehouse.version(table)
    for _ in range(2):
        assert get_change_types(publication.publish(warehouse, new_df)) == {
            1: "delete",
            3: "update",
            4: "insert",
        }
    assert warehouse.version(table) == version
    assert_same_rows(snapshot_df, old_rows)
    assert get_change_types(publication.withdraw(warehouse)) == {
        1: "insert",
        3: "update",
        4: "delete",
    }
    assert_same_rows(warehouse.read(table), old_rows)


def test_account_history_handles_out_of_order_batches_replays_and_failures(data):
    warehouse = data.bronze_warehouse("accounts")
    changes_df = data.raw(tables.ACCOUNT_UPDATES)
    account_history.extend(warehouse, changes_df.filter("update_id % 10 > 0"))
    late_changes_df = changes_df.filter("update_id % 10 = 0")
    with stopping(Warehouse, "_point", at_call=2):
        account_history.extend(warehouse, late_changes_df)
    for _ in range(2):
        account_history.extend(warehouse, late_changes_df)
    report_df = account_history.write_tenure_report(warehouse, data.all_transactions)
    assert_matches_sql(report_df, upkeep_sql.ACCOUNT_HISTORY_JOB, data.folder)


def get_expected_after_erasure(bank):
    """Return the bronze tables expected after erasure, plus the erased customer and account IDs."""
    customers, accounts, transactions = (
        bank[tables.BRONZE_TABLES[entity]]
        for entity in ("customers", "accounts", "transactions")
    )
    changes = sorted(
        bank[tables.CUSTOMER_UPDATES], key=itemgetter("update_id", "delivery_date")
    )
    is_deleted_by_id = {
        change["id"]: change["is_deleted"]
        for change in changes
        if change["id"] is not None
    }
    erased_customer_ids = {key for key in is_deleted_by_id if is_deleted_by_id[key]}
    remaining_accounts = [
        row for row in accounts if row["cust_id"] not in erased_customer_ids
    ]
    erased_account_ids = (
        {row["id"] for row in accounts}
        - {row["id"] for row in remaining_accounts}
        - {None}
    )
    expected_bronze = {
        tables.BRONZE_CUSTOMERS: [
            row for row in customers if row["id"] not in erased_customer_ids
        ],
        tables.BRONZE_ACCOUNTS: remaining_accounts,
        tables.BRONZE_TRANSACTIONS: [
            row for row in transactions if row["accountId"] not in erased_account_ids
        ],
    }
    return expected_bronze, erased_customer_ids, erased_account_ids


def test_erasure_matches_refresh_of_remaining_data_and_purges_ids_from_files(
    data, warehouse, tmp_path
):
    expected_bronze, erased_customer_ids, erased_account_ids = (
        get_expected_after_erasure(banks.messy())
    )
    (tmp_path / "rest").mkdir()
    expected_warehouse = Extract(
        data.spark, banks.write(tmp_path / "rest", expected_bronze)
    ).bronze_warehouse()
    warehouse.replace_all(
        {table: data.raw(table) for table in tables.BRONZE_TABLES.values()}
    )
    warehouse.attach_raw(data.folder, [tables.CUSTOMER_UPDATES])
    for target_warehouse in (expected_warehouse, warehouse):
        refresh.run(target_warehouse, RUN_DATE)
    counts_before = {
        table: warehouse.read(table).count() for table in erasure.REPORTED_TABLES
    }

    with stopping(Warehouse, "forget_previous", at_call=3):
        erasure.run(warehouse, RUN_DATE)
    report = {row.table_name: row for row in erasure.run(warehouse, RUN_DATE).collect()}
    for table in erasure.REPORTED_TABLES:
        expected_rows = expected_warehouse.read(table).collect()
        assert_same_rows(warehouse.read(table), expected_rows)
        assert report[table][1:3] == (counts_before[table], len(expected_rows))
    amounts = [
        row.amount
        for row in expected_warehouse.read(tables.SILVER_TRANSACTIONS).collect()
    ]
    total = math.fsum(amount for amount in amounts if amount and math.isfinite(amount))
    assert report[tables.SILVER_TRANSACTIONS].amount_after == pytest.approx(
        total, abs=1e-6
    )
    assert report[tables.GOLD_CLUSTER_PROFILE].amount_after is None

    erased_ids = {
        "id": erased_customer_ids | erased_account_ids,
        "cust_id": erased_customer_ids,
        "customerId": erased_customer_ids,
        "accountId": erased_account_ids,
    }
    assert erased_customer_ids and erased_account_ids
    for file in (tmp_path / "namespace").rglob("*.parquet"):
        for column, values in pq.read_table(file).to_pydict().items():
            assert column not in erased_ids or erased_ids[column].isdisjoint(
                values
            ), file
    assert (
        erasure.run(warehouse, RUN_DATE).filter("rows_before != rows_after").isEmpty()
    )


def test_erasure_filters_totals_without_reaggregating(spark, data, warehouse):
    warehouse.replace_all(
        {table: data.raw(table) for table in tables.BRONZE_TABLES.values()}
    )
    warehouse.attach_raw(data.folder, [tables.CUSTOMER_UPDATES])
    refresh.run(warehouse, RUN_DATE)
    with configured(spark, NO_BROADCAST_CONF), executed_plans() as plans:
        erasure.run(warehouse, RUN_DATE)
    assert not re.search(r"hashpartitioning\(accountId#\w+, month", "".join(plans))
    assert get_scanned_monthly_totals_versions(plans) == ["v1", "v2"]
    expected_counts_df = (
        warehouse.read(tables.SILVER_TRANSACTIONS).groupBy("accountId").count()
    )
    for table in (totals.MONTHLY_TABLE, totals.OVERALL_TABLE):
        assert_same_rows(
            warehouse.read(table).groupBy("accountId").sum("transactions"),
            expected_counts_df,
        )


def test_spend_forecast_beats_naive_baselines(spark, sample_bank):
    data = Extract(spark, sample_bank)
    forecast_df = spend_forecast.forecast(
        data.transactions, data.accounts, *CUTOFF_DATES
    )
    metrics = spend_forecast.evaluate_forecast(forecast_df).first()
    assert metrics.customers > 500
    assert metrics.forecast_error < min(
        metrics.previous_spend_error, metrics.zero_error
    )


def test_spend_forecast_has_correct_totals_and_no_data_leakage(data):
    cutoff = datetime(2024, 1, 1)
    joined_df = data.transactions.join(
        data.accounts, expr("accountId = id AND cust_id IS NOT NULL")
    )
    timestamped_rows = joined_df.filter("txn_time IS NOT NULL").collect()
    transactions = [
        (row.cust_id, (row.txn_time - cutoff).days, row.amount)
        for row in timestamped_rows
    ]

    def sum_spend(customer_id, day_offsets):
        amounts = (
            amount
            for key, offset, amount in transactions
            if key == customer_id and offset in day_offsets
        )
        return math.fsum(
            amount for amount in amounts if amount and math.isfinite(amount)
        )

    forecast_df = materialize(
        spend_forecast.forecast(data.transactions, data.accounts, *CUTOFF_DATES)
    )
    existing_customer_ids = {key for key, offset, _ in transactions if offset < 0}
    assert_same_rows(
        forecast_df.drop("predicted_spend"),
        [
            (key, sum_spend(key, range(-90, 0)), sum_spend(key, range(90)))
            for key in existing_customer_ids
        ],
    )
    assert all(math.isfinite(row.predicted_spend) for row in forecast_df.collect())
    pre_cutoff_df = data.transactions.filter(col("txn_time") < cutoff)
    pre_cutoff_forecast_df = spend_forecast.forecast(
        pre_cutoff_df, data.accounts, *CUTOFF_DATES
    )
    assert_same_rows(
        pre_cutoff_forecast_df.drop("actual_spend"), forecast_df.drop("actual_spend")
    )
