"""Test helpers for comparing results, injecting failures and temporarily overriding Spark config."""

import importlib
import io
import itertools
import math
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from functools import cache

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tellerlens.queries.catalog import QUERIES
from tellerlens.sources.files import get_raw_path
from tellerlens.sources.tables import RAW_TABLES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Small test data would otherwise end up in a single partition after every shuffle.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


class QueryResults:
    """Results of built-in queries on one data folder, run concurrently because they are small.

    A failed query raises its exception when its result is accessed.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Iterable[str]):
        def run_query(name):
            result_df = QUERIES[name](spark, folder)
            return result_df.dtypes, result_df.collect()

        self.folder = folder
        with ThreadPoolExecutor(6) as pool:
            self._results = {name: pool.submit(run_query, name) for name in names}

    def __getitem__(self, name: str) -> list[Row]:
        return self._results[name].result()[1]

    def columns(self, name: str) -> list[tuple[str, str]]:
        return self._results[name].result()[0]


class SimulatedJobFailure(Exception):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def stopping(owner: object, method: str, at_call: int = 1):
    """Inject a failure just before the given call to a method and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == at_call:
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(owner, method, fail_on_nth_call)
        yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                map(_to_approx, expected_row)
            ), f"{actual_row} instead of {expected_row}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def executed_plans():
    """Capture the physical plan of every DataFrame the block fetches, checkpoints or writes."""
    plans = []

    def patch_action(owner, method, get_df):
        original = getattr(owner, method)

        def record_plan_and_call(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        patch.setattr(owner, method, record_plan_and_call)

    with pytest.MonkeyPatch.context() as patch:
        for action in (
            "checkpoint",
            "collect",
            "isEmpty",
            "toArrow",
            "toLocalIterator",
        ):
            patch_action(ClassicDataFrame, action, lambda df: df)
        patch_action(ClassicDataFrame, "count", lambda df: df.groupBy().count())
        for action in ("insertInto", "parquet", "save"):
            patch_action(DataFrameWriter, action, lambda writer: writer._df)
        yield plans


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    sql_module = importlib.import_module(f"{QUERIES[query_name].__module__}_sql")
    return getattr(sql_module, query_name.upper(), None)


def run_sql(sql: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL on a folder of tables; return the schema (with Spark type names) and rows."""
    with _connect_duckdb(folder).cursor() as cursor:
        result = cursor.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, folder)
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual, expected_rows)


@cache
def _connect_duckdb(folder: str):
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.read_parquet(get_raw_path(folder, table)).create_view(table)
    return connection


def _to_approx(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-12, abs=1e-11, nan_ok=True)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return non_float_keys, [value is None for value in row], float_keys
