"""Tests against hand-calculated results for the small bank dataset."""

from datetime import date, datetime

import pytest

from tellerlens.operators import history, segment_reports
from tellerlens.queries import jobs, measures, quality, records, segments
from tellerlens.queries.extract import Extract
from tellerlens.runtime import create_local_df
from tests.support import assert_same_rows


def test_derived_age(spark, small_bank):
    ages_df = records.derived_age(spark, small_bank).select("id", "age")
    null_age_rows = [(3, None), (4, None), (5, None)]
    assert_same_rows(
        ages_df, [(1, 44), (2, 18), (6, 33), (7, 48), (7, 48), *null_age_rows]
    )


def test_rfm_metrics_scores_and_segments(spark, small_bank):
    assert_same_rows(
        segments.rfm_segments(spark, small_bank),
        [
            (None, 72, 1, 30.0, 30.0, 2, 1, 1, "Standard"),
            (1, 2, 4, 650.0, 162.5, 5, 5, 4, "Champions"),
            (2, 3, 1, 40.0, 40.0, 5, 1, 2, "New / Promising"),
            (3, 4, 2, 50.0, 25.0, 4, 3, 2, "Loyal"),
            (4, 87, 1, 900.0, 900.0, 1, 2, 5, "At Risk (High Value)"),
            (5, 41, 3, 60.0, 30.0, 3, 4, 3, "Standard"),
            (6, 31, 1, None, None, 4, 2, 1, "New / Promising"),
            (9, 60, 1, 70.0, 70.0, 3, 3, 3, "Standard"),
        ],
    )


def test_anchor_date_ignores_orphan_transactions(spark, small_bank):
    assert_same_rows(
        measures.rfm_data_anchored(spark, small_bank).drop("avg_txn_amount"),
        [
            (1, 0, 3, 600.0),
            (2, 1, 1, 40.0),
            (3, 2, 2, 50.0),
            (4, 85, 1, 900.0),
            (5, 39, 3, 60.0),
            (6, 29, 1, None),
            (9, 58, 1, 70.0),
        ],
    )


def test_branch_summary(spark, small_bank):
    assert_same_rows(
        measures.branch_summary(spark, small_bank),
        [
            (None, 1, 1, 1, 900.0, 900.0),
            (10, 4, 4, 8, 520.0, 520 / 7),
            (20, 3, 4, 5, 380.0, 95.0),
        ],
    )


def test_monthly_trend(spark, small_bank):
    assert_same_rows(
        measures.monthly_trend(spark, small_bank),
        [
            (None, 1, 50.0, 50.0),
            (datetime(2024, 1, 1), 3, 1030.0, 1030 / 3),
            (datetime(2024, 2, 1), 5, 330.0, 82.5),
            (datetime(2024, 3, 1), 5, 390.0, 97.5),
        ],
    )


def test_segment_report(spark, small_bank):
    overall_mean = 1800 / 7
    assert_same_rows(
        jobs.segmentation_job(spark, small_bank),
        [
            (
                "At Risk (High Value)",
                1,
                1,
                900.0,
                900.0,
                overall_mean,
                642.86,
                "Above avg",
                990.0,
            ),
            ("Champions", 1, 1, 650.0, 650.0, overall_mean, 392.86, "Above avg", 715.0),
            ("Standard", 3, 2, 130.0, 65.0, overall_mean, -192.14, "Below avg", 143.0),
            ("Loyal", 1, 1, 50.0, 50.0, overall_mean, -207.14, "Below avg", 55.0),
            (
                "New / Promising",
                2,
                2,
                40.0,
                40.0,
                overall_mean,
                -217.14,
                "Below avg",
                44.0,
            ),
        ],
    )


def test_segment_with_only_null_customer_id_has_null_spend_metrics(spark):
    rows = [(None, 90.0, "Loyal"), (1, 10.0, "Standard"), (2, None, "Champions")]
    customers_df = create_local_df(
        spark, rows, "customerId bigint, monetary double, segment string"
    )
    assert_same_rows(
        segment_reports.build_segment_report(customers_df),
        [
            ("Loyal", 1, 0, None, None, None, None, None, None),
            ("Standard", 1, 1, 10.0, 10.0, 50.0, -40.0, "Below avg", 11.0),
            ("Champions", 1, 1, None, None, 50.0, None, "Below avg", None),
        ],
    )
    segment_names = [
        row.segment for row in segment_reports.segment_value(customers_df).collect()
    ]
    assert segment_names == ["Standard", "Champions"]


def test_rfm_snapshots_include_only_transactions_before_snapshot_date(
    spark, small_bank
):
    activity_df = Extract(spark, small_bank).per_transaction("customerId")
    snapshot_dates = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    snapshots_df = history.rfm_snapshots(activity_df, snapshot_dates).filter(
        "customerId IN (1, 4, 6)"
    )
    assert_same_rows(
        snapshots_df.drop("avg_txn_amount"),
        [
            (snapshot_dates[1], 1, 22, 1, 100.0),
            (snapshot_dates[2], 1, 1, 2, 300.0),
            (snapshot_dates[3], 1, 2, 3, 600.0),
            (snapshot_dates[1], 4, 27, 1, 900.0),
            (snapshot_dates[2], 4, 56, 1, 900.0),
            (snapshot_dates[3], 4, 87, 1, 900.0),
            (snapshot_dates[3], 6, 31, 1, None),
        ],
    )
    with pytest.raises(ValueError, match="first day"):
        history.rfm_snapshots(activity_df, [date(2024, 3, 2)])


def test_amount_reconciliation(spark, small_bank):
    assert_same_rows(
        quality.amount_reconciliation(spark, small_bank),
        [
            ("silver", 15, 2779.0),
            ("orphans", 2, 1004.0),
            ("extra_matches", 1, 25.0),
            ("enriched", 14, 1800.0),
            ("null_customer", 1, 30.0),
            ("null_time", 1, 50.0),
            ("features", 12, 1720.0),
        ],
    )
