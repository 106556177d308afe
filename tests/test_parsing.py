"""Tests for parsing raw strings. All inputs, including the malformed ones, are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tellerlens.functions import dates, parsing
from tellerlens.operators.cleaning import parse_column
from tellerlens.runtime import create_local_df
from tests.support import assert_same_rows, configured

SAMPLE_TIMESTAMP = datetime(2023, 5, 4, 10, 11, 12)
TIME_ZONES = ["UTC", "Etc/UTC", "America/New_York", "Asia/Kathmandu", "Pacific/Apia"]


def assert_parses(spark, parse_fn, valid_cases, invalid_inputs):
    expected = valid_cases | dict.fromkeys([None, "", " ", "N/A", *invalid_inputs])
    raw_df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert_same_rows(raw_df.select("text", parse_fn("text")), expected.items())


def test_parse_int(spark):
    valid_cases = {
        "412": 412,
        "00412": 412,
        " 12 ": 12,
        "+3": 3,
        "-2147483648": -(2**31),
    }
    assert_parses(
        spark,
        parsing.parse_int,
        valid_cases,
        ["412.0", "BR-412", "1e2", "2147483648", "-"],
    )


def test_parse_number(spark):
    valid_cases = {
        "12": 12.0,
        " +12.50 ": 12.5,
        "-.5": -0.5,
        "1250E-2": 12.5,
        "1.005": 1.005,
    }
    non_finite_cases = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}
    invalid_inputs = ["1,200.50", "12,50", "$12", "(12.5)", "1 200", "--1"]
    assert_parses(
        spark, parsing.parse_number, valid_cases | non_finite_cases, invalid_inputs
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_parse_date(spark, zone):
    valid_cases = {
        "3/4/2020": date(2020, 3, 4),
        "03/04/2020": date(2020, 3, 4),
        "2/29/2020": date(2020, 2, 29),
        "12/30/2011": date(2011, 12, 30),
        "1/1/0001": date.min,
    }
    invalid_inputs = [
        "2/30/2020",
        "25/3/2020",
        "3/4/20",
        "2020-03-04",
        "3/4/2020 0:00",
        "1/1/0000",
    ]
    padded_inputs = [" 3/4/2020", "3/4/2020 ", "3/4/2020\n", "003/4/2020", "3/4/+12020"]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert_parses(
            spark, parsing.parse_date, valid_cases, invalid_inputs + padded_inputs
        )


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_timestamps_parse_as_utc_in_any_session_time_zone(spark, zone):
    valid_cases = {
        "2023-05-04T10:11:12Z": SAMPLE_TIMESTAMP,
        "2023-05-04 10:11:12": SAMPLE_TIMESTAMP,
        " 2023-05-04T10:11:12 ": SAMPLE_TIMESTAMP,
        "2023-05-04T05:11:12-05:00": SAMPLE_TIMESTAMP,
        "2023-05-04 15:41:12+05:30": SAMPLE_TIMESTAMP,
        "2023-05-04T10:11:12.123456789Z": SAMPLE_TIMESTAMP.replace(microsecond=123456),
        "2023-05-04 10:11:12.5": SAMPLE_TIMESTAMP.replace(microsecond=500000),
        " 2023-05-04 ": datetime(2023, 5, 4),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    invalid_inputs = [
        "5/4/2023 10:11",
        "2023-02-30T10:11:12Z",
        "0000-00-00 00:00:00",
        "pending",
    ]
    edge_case_inputs = [
        "10:11:12",
        "10:11:12-05:00",
        "12345",
        "now",
        "2023-05-04T10:11:12ZZ",
    ]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert_parses(
            spark, parsing.parse_instant, valid_cases, invalid_inputs + edge_case_inputs
        )


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_dates_and_months_use_utc_in_any_session_time_zone(spark, zone):
    near_midnight = [("2020-01-31T23:30:00-05:00",), ("1969-12-31 23:59:59.5",)]
    raw_df = create_local_df(spark, near_midnight, "t string")
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        timestamp = parsing.parse_instant("t")
        actual_df = raw_df.select(
            dates.utc_date(timestamp), dates.utc_midnight(dates.utc_month(timestamp))
        )
        assert_same_rows(
            actual_df,
            [
                (date(2020, 2, 1), datetime(2020, 2, 1)),
                (date(1969, 12, 31), datetime(1969, 12, 1)),
            ],
        )


def test_plausible_age_boundaries(spark):
    run_date = date(2024, 4, 1)
    expected_ages = {-1: None, 6569: None, 6570: 18, 36864: 100, 36865: None}
    births_df = create_local_df(
        spark,
        [(n, run_date - timedelta(n)) for n in expected_ages],
        "days int, born date",
    )
    assert_same_rows(
        births_df.select("days", dates.plausible_age("born", run_date)),
        expected_ages.items(),
    )


def test_strict_mode_raises_on_malformed_value_but_accepts_null(spark):
    raw_df = create_local_df(spark, [("1.5",), (None,), ("$12",)], "balance string")
    valid_df = raw_df.filter(~col("balance").eqNullSafe("$12"))
    assert_same_rows(
        valid_df.select(parse_column(raw_df, "balance", strict=True)), [(1.5,), (None,)]
    )
    with pytest.raises(SparkRuntimeException, match=r"Unreadable balance: '\$12'"):
        raw_df.select(parse_column(raw_df, "balance", strict=True)).collect()


def test_parse_column_accepts_already_typed_columns(spark):
    schema = "branchNumber bigint, openDate date, originationDateTime timestamp"
    raw_df = spark.createDataFrame([(12, date(2020, 3, 4), SAMPLE_TIMESTAMP)], schema)
    assert_same_rows(
        raw_df.select(*(parse_column(raw_df, name) for name in raw_df.columns)), raw_df
    )
