"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import ntile

from tellerlens.plans import analyst, gold, refresh
from tellerlens.queries.catalog import QUERIES
from tellerlens.queries.extract import RUN_DATE, Extract
from tellerlens.runtime import materialize
from tests.support import NO_BROADCAST_CONF, configured, executed_plans, get_query_plan


def find_bottlenecks(plans):
    """Find Python UDFs, cross or nested loop joins, and single-partition shuffles in the plans.

    Single-partition shuffles of partial global aggregates are ignored.
    """
    single_partition_pattern = r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\], functions=\[partial_).*"
    return re.findall(
        f"{single_partition_pattern}|Cartesian|NestedLoop|EvalPython|InPandas",
        "\n".join(plans),
    )


@pytest.fixture
def plan(spark, sample_bank):
    def get_plan(name):
        with configured(spark, NO_BROADCAST_CONF):
            return get_query_plan(QUERIES[name](spark, sample_bank))

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "rfm_segments",
        "rfm_monthly_backfill",
        "at_risk_customers_by_branch",
        "customer_overview",
        "rfm_data_anchored",
        "standardized_features",
        "nearest_centroid_scoring",
        "master_records_job",
        "account_history_job",
        "customer_value_forecast",
    ],
)
def test_customer_queries_avoid_single_partition_shuffles_cross_joins_and_udfs(
    spark, sample_bank, name
):
    with configured(spark, NO_BROADCAST_CONF), executed_plans() as plans:
        QUERIES[name](spark, sample_bank).collect()
    assert find_bottlenecks(plans) == []


def test_find_bottlenecks_detects_global_window_before_checkpoint(spark, sample_bank):
    quintile = ntile(5).over(Window.orderBy("monetary"))
    with executed_plans() as plans:
        materialize(
            Extract(spark, sample_bank).rfm().withColumn("score", quintile)
        ).collect()
    assert find_bottlenecks(plans[:-1]) and not find_bottlenecks(plans[-1:])


def test_refresh_scans_transactions_at_most_nine_times(spark, small_bank):
    with configured(spark, NO_BROADCAST_CONF), executed_plans() as plans:
        refresh.run(Extract(spark, small_bank).bronze_warehouse(), RUN_DATE)
    scans = re.findall(
        r"FileScan \w+ \S+\.(?:bronze|silver)_transactions", "".join(plans)
    )
    assert 2 <= len(scans) <= 9


def test_salted_view_pushes_filters_down_to_raw_and_silver_transactions(
    spark, sample_bank
):
    data = Extract(spark, sample_bank)
    register_fns = [
        lambda: analyst.register_enriched_view(data.transactions, data.accounts),
        lambda: gold.run(data.silver_warehouse("accounts", "transactions"), RUN_DATE),
    ]
    for register_view in register_fns:
        with configured(spark, NO_BROADCAST_CONF):
            register_view()
            query_plan = get_query_plan(
                spark.sql("SELECT customerId FROM tx_enriched WHERE merchantId = 'm'")
            )
        assert "_salt" in query_plan and "EqualTo(merchantId,m)" in query_plan
        assert "ReadSchema: struct<accountId:bigint,merchantId:string>" in query_plan


@pytest.mark.parametrize("name", ["spend_by_dimension", "branch_monthly_trend"])
def test_transactions_are_aggregated_before_join_and_distinct_counts(plan, name):
    operators = re.findall(
        r"^\(\d+\) (\w*Join|Expand|HashAggregate)", plan(name), re.MULTILINE
    )
    assert operators.index("HashAggregate") < operators.index("SortMergeJoin")
    assert "Expand Expand" not in " ".join(operators)


def test_top_merchants_by_segment_scans_amounts_once(spark, sample_bank):
    with configured(spark, NO_BROADCAST_CONF), executed_plans() as plans:
        QUERIES["top_merchants_by_segment"](spark, sample_bank).collect()
    assert len(re.findall(r"FileScan .*currencyAmount", "".join(plans))) == 1


def test_branch_summary_prunes_transactions_to_two_columns(plan):
    assert "ReadSchema: struct<accountId:bigint,currencyAmount:string>" in plan(
        "branch_summary"
    )


def test_customer_rfm_shuffles_each_table_once_then_by_customer(plan):
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)", plan("customer_rfm"))
    assert sorted(shuffle_keys) == ["accountId", "accountId", "customerId"]


def test_orphan_check_does_not_shuffle_transactions(plan):
    assert "hashpartitioning" not in plan("bronze_orphan_transactions")


def test_settlement_account_join_key_is_salted(plan):
    assert re.search(
        r"hashpartitioning\(accountId#\w+, _salt", plan("enriched_transactions")
    )


@pytest.mark.parametrize(
    "name", ["transaction_features", "cohort_retention", "customer_rfm"]
)
def test_timestamps_are_parsed_once(plan, name):
    assert plan(name).count("as timestamp) END") == 1


@pytest.mark.parametrize(
    ("name", "early_cut"),
    [
        ("top_customers", "TakeOrderedAndProject"),
        ("top_merchants_by_segment", "10, Partial"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(plan, name, early_cut):
    assert early_cut in plan(name)
