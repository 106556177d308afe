"""CLI tests. Commands run in the test SparkSession so that they share a catalog."""

import uuid

import pytest

from tellerlens.cli import main
from tellerlens.operators.activity import TOTAL
from tellerlens.plans import csv_load, retention
from tellerlens.queries import feeds_sql, measures_sql
from tellerlens.queries.catalog import QUERIES
from tellerlens.queries.extract import RUN_DATE_SETTING
from tellerlens.sources import tables
from tellerlens.sources.files import read_raw
from tellerlens.sources.warehouse import Warehouse
from tests.support import assert_matches_sql


@pytest.fixture
def namespace(spark):
    return Warehouse(spark, f"cli_{uuid.uuid4().hex}")


@pytest.fixture
def command(namespace, messy_bank, tmp_path):
    def run(*args, run_date="2024-04-01"):
        warehouse_args = [
            "--namespace",
            namespace.namespace,
            "--location",
            str(tmp_path / "tables"),
        ]
        main(
            [
                *map(str, args),
                *warehouse_args,
                "--raw-folder",
                messy_bank,
                "--run-date",
                run_date,
            ]
        )

    return run


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_prints_results(spark, small_bank, capsys):
    main(["query", "segment_value", small_bank])
    assert "Champions" in capsys.readouterr().out


def test_query_writes_output_for_custom_run_date(spark, small_bank, tmp_path):
    output_path = str(tmp_path / "answer")
    try:
        main(
            [
                "query",
                "customer_rfm",
                small_bank,
                "--run-date",
                "2024-04-11",
                "--output",
                output_path,
            ]
        )
    finally:
        spark.conf.unset(RUN_DATE_SETTING)
    assert (
        spark.read.parquet(output_path).filter("customerId = 1").first().recency_days
        == 12
    )


def test_jobs_and_analyst_queries_share_a_namespace(command, namespace, messy_bank):
    command("run", "silver", "gold", "lapse")
    command(
        "sql",
        "busy",
        "SELECT customerId, count(*) AS frequency FROM tx_enriched GROUP BY 1",
    )
    expected_sql = f"SELECT customerId, frequency FROM ({measures_sql.CUSTOMER_RFM})"
    assert_matches_sql(namespace.read("busy"), expected_sql, messy_bank)
    rfm_df = namespace.read(tables.GOLD_CUSTOMER_RFM)
    assert_matches_sql(rfm_df, measures_sql.CUSTOMER_RFM, messy_bank)
    assert "lapsed" not in namespace.read(retention.RISK_TABLE).columns
    assert namespace.read(retention.QUALITY_TABLE).count() == 1


def test_jobs_between_refreshes_resolve_their_inputs(command, namespace, messy_bank):
    jobs = (
        "silver",
        "gold",
        "publish",
        "history",
        "masters",
        "forecast",
        "log-cluster",
    )
    command("run", *jobs)
    tenures_df = namespace.read("report_account_tenures")
    assert tenures_df.filter("valid_from IS NOT NULL").count() > 0
    assert (
        namespace.read("gold_spend_forecast")
        .filter("predicted_spend IS NULL")
        .isEmpty()
    )
    assert (
        namespace.read("gold_customer_log_clusters")
        .select("cluster")
        .distinct()
        .count()
        == 6
    )


def test_catch_up_and_upsert_process_incremental_batches(
    command, namespace, messy_bank
):
    command("run", "silver")
    command("catch-up", "checks", run_date="2024-05-01")
    command("upsert", run_date="2024-05-01")
    command("catch-up", "branches", run_date="2024-05-01")
    branches_df = namespace.read("live_branch_summary")
    checks_df = namespace.read("live_delivery_checks")
    assert_matches_sql(branches_df, feeds_sql.BRANCH_SUMMARY_INCREMENTAL, messy_bank)
    assert_matches_sql(checks_df, feeds_sql.STREAM_QUALITY_MONITOR, messy_bank)


def test_streaming_table_can_switch_source_with_reload(
    spark, command, namespace, messy_bank, tmp_path
):
    landing_dir = tmp_path / "landing"
    read_raw(spark, messy_bank, tables.BRONZE_TRANSACTIONS).write.parquet(
        str(landing_dir)
    )
    command("run", "silver")
    for table in ("transactions", "customers"):
        command(
            "stream", table, "--landing", landing_dir, "--checkpoint", tmp_path / table
        )
    transactions_df = namespace.read("live_transactions")
    customers_df = namespace.read("live_customer_rfm")
    assert_matches_sql(
        transactions_df, feeds_sql.STREAM_SILVER_TRANSACTIONS, messy_bank
    )
    assert_matches_sql(
        customers_df.drop("amounts", *TOTAL), feeds_sql.STREAM_CUSTOMER_RFM, messy_bank
    )

    with pytest.raises(ValueError, match="Reload"):
        command("catch-up", "customers", run_date="2024-05-01")
    command("catch-up", "customers", "--reload", run_date="2024-05-01")
    reloaded_df = namespace.read("live_customer_rfm").drop(
        "amounts", *TOTAL, "last_txn_time"
    )
    assert_matches_sql(reloaded_df, feeds_sql.CUSTOMER_RFM_INCREMENTAL, messy_bank)


def test_load_csv_loads_valid_rows_and_rejects_malformed_rows(
    command, namespace, tmp_path
):
    # Both rows are synthetic; the second is intentionally truncated.
    (tmp_path / "export.csv").write_text('7,"Tea, green",2.50,2024-04-02,,,,\n8,cut\n')
    command("load-csv", tmp_path / "export.csv")
    loaded_df = namespace.read(csv_load.LOADED_TABLE).select(
        "line_no", "accountId", "description"
    )
    assert loaded_df.collect() == [(1, 7, "Tea, green")]
    assert namespace.read(csv_load.REJECTED_TABLE).select("line_no").collect() == [(2,)]
