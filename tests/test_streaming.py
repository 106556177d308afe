"""Tests for exactly-once output when a stream fails between writing and committing a batch."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tellerlens.plans import incremental
from tellerlens.queries import feeds_sql
from tellerlens.queries.extract import RUN_DATE, Extract
from tellerlens.sources import tables
from tellerlens.streaming import landing, sinks
from tests.support import SimulatedJobFailure, assert_matches_sql


@pytest.fixture
def data(spark, messy_bank):
    return Extract(spark, messy_bank)


def read_in_three_batches(data, table, landing_dir):
    data.raw(table).repartition(3).write.parquet(str(landing_dir))
    return landing.read_landing(data.spark, str(landing_dir), table, files_per_batch=1)


@pytest.mark.parametrize(
    ("live_table", "statement"),
    [
        (
            partial(incremental.IncrementalCustomerRfm, run_date=RUN_DATE),
            feeds_sql.STREAM_CUSTOMER_RFM,
        ),
        (incremental.IncrementalBranchSummary, feeds_sql.STREAM_BRANCH_SUMMARY),
        (incremental.IncrementalMonthlyTrend, feeds_sql.STREAM_MONTHLY_TREND),
        (incremental.IncrementalDeliveryChecks, feeds_sql.STREAM_QUALITY_MONITOR),
    ],
    ids=["customers", "branches", "months", "checks"],
)
def test_replayed_batch_is_applied_exactly_once(
    data, tmp_path, monkeypatch, live_table, statement
):
    incremental_table = live_table(data.silver_warehouse("accounts"))
    stream_df = read_in_three_batches(
        data, incremental_table.source, tmp_path / "landing"
    )
    seen_batch_ids = []
    original_add = incremental_table.add

    def add_then_fail_once(batch_df, stream_id, batch_id):
        original_add(batch_df, stream_id, batch_id)
        seen_batch_ids.append(batch_id)
        if seen_batch_ids == [0, 1]:
            raise SimulatedJobFailure

    monkeypatch.setattr(incremental_table, "add", add_then_fail_once)
    checkpoint = str(tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException):
        sinks.keep_current(stream_df, incremental_table, checkpoint).awaitTermination()
    sinks.keep_current(stream_df, incremental_table, checkpoint).awaitTermination()

    assert seen_batch_ids == [0, 1, 1, 2]
    assert_matches_sql(
        incremental_table.read().drop("added_transactions"), statement, data.folder
    )


def test_typed_rows_are_appended_exactly_once(data, warehouse, tmp_path):
    stream_df = read_in_three_batches(
        data, tables.BRONZE_TRANSACTIONS, tmp_path / "landing"
    )
    checkpoint = tmp_path / "checkpoint"
    sinks.append_typed(stream_df, warehouse, str(checkpoint)).awaitTermination()
    # Delete the last batch's commit files to simulate a crash between the write and the commit.
    for commit_file in ("2", ".2.crc"):
        (checkpoint / "commits" / commit_file).unlink()
    sinks.append_typed(stream_df, warehouse, str(checkpoint)).awaitTermination()

    assert (checkpoint / "commits" / "2").exists()
    actual_df = warehouse.read(sinks.LIVE_TRANSACTIONS)
    assert_matches_sql(actual_df, feeds_sql.STREAM_SILVER_TRANSACTIONS, data.folder)


def test_appended_rows_are_visible_while_stream_is_running(data, warehouse, tmp_path):
    source_df = data.raw(tables.BRONZE_TRANSACTIONS)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_df = landing.read_landing(
        data.spark, str(landing_dir), tables.BRONZE_TRANSACTIONS
    )
    query = sinks.append_typed(
        stream_df, warehouse, str(tmp_path / "checkpoint"), "100 milliseconds"
    )
    try:
        for num_writes in (1, 2):
            source_df.write.mode("append").parquet(str(landing_dir))
            query.processAllAvailable()
            assert (
                warehouse.read(sinks.LIVE_TRANSACTIONS).count()
                == num_writes * source_df.count()
            )
    finally:
        query.stop()


def test_restart_with_new_checkpoint_is_rejected(data, tmp_path):
    incremental_table = incremental.IncrementalMonthlyTrend(
        data.silver_warehouse("accounts")
    )
    data.raw(incremental_table.source).write.parquet(str(tmp_path / "landing"))
    stream_df = landing.read_landing(
        data.spark, str(tmp_path / "landing"), incremental_table.source
    )
    sinks.keep_current(
        stream_df, incremental_table, str(tmp_path / "first")
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="is fed by stream"):
        sinks.keep_current(
            stream_df, incremental_table, str(tmp_path / "second")
        ).awaitTermination()
