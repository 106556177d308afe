"""DataFrame helpers for unions, filtering and partition compaction."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, isnotnull, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending each one's mapping key as a `table_name` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on an expensive column, such as a parsed timestamp.

    Catalyst would push filters below the projection that computes the column, re-evaluating it for
    each filter for little gain. A generator prevents this without changing the rows.
    """
    return df.withColumn(column, explode(array(column)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where an expensive column is not null, without re-evaluating the column."""
    return with_pushdown_barrier(df, column).filter(isnotnull(column))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance the partitions of a heavily filtered table to avoid writing many small files."""
    return df.hint("rebalance")
