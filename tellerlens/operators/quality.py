"""Generic data quality checks. They report issues without rejecting or repairing rows."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tellerlens.operators.joins import (
    MAX_BROADCAST_KEYS,
    hot_keys,
    join_skewed,
    get_partition_count,
    with_match_count,
)
from tellerlens.operators.rows import union_with_table_name, union_all
from tellerlens.runtime import materialize, create_local_df

# Keeps each task's aggregation state to tens of megabytes.
HASHES_PER_TASK = 500_000


def count_rows(rows: DataFrame, name: str) -> DataFrame:
    return rows.agg(count("*").alias(name))


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_table_name(
        {name: count_rows(df, "row_count") for name, df in tables.items()}
    )


def null_count_aggs(columns: Mapping[str, str]) -> list[Column]:
    """Return a `null_<name>` count for each name and column. Empty strings and NaN are not null."""
    return [
        count_if(isnull(column)).alias(f"null_{name}")
        for name, column in columns.items()
    ]


def min_max_aggs(
    name: str,
    value: Column | str,
    formatter: Callable[[Column], Column] = lambda col: col,
) -> list[Column]:
    """Return `min_<name>` and `max_<name>` with `formatter` applied. NaN sorts highest."""
    return [
        formatter(F.min(value)).alias(f"min_{name}"),
        formatter(F.max(value)).alias(f"max_{name}"),
    ]


def find_duplicates(rows: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their row count (`cnt`). Nulls compare as equal.

    Counting holds all of a task's distinct keys in memory, so composite and string keys are
    prefiltered by hash and only candidate duplicates are compared on the full key.
    """
    key_types = [dtype for _, dtype in rows.select(*keys).dtypes]
    if len(key_types) > 1 or "string" in key_types:
        rows = _filter_duplicate_candidates(rows, xxhash64(*keys))
    return rows.groupBy(*keys).agg(count("*").alias("cnt")).filter("cnt > 1")


def find_key_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """Return each non-null key's conflicting columns and their distinct value count (`versions`).

    Null counts as a distinct value. Only rows with duplicate keys are compared.
    """
    duplicate_rows = join_skewed(
        rows, find_duplicates(rows, key).select(key), key, "left_semi"
    )
    value_cols = (F.col(name).cast("string") for name in rows.drop(key).columns)
    return (
        duplicate_rows.select(key, *value_cols)
        .unpivot(key, None, "column_name", "value")
        .distinct()
        .groupBy(key, "column_name")
        .agg(count("*").alias("versions"))
        .filter("versions > 1")
    )


def with_orphan_flag(
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    flag_col: str,
    key: str = "id",
    in_use: DataFrame | None = None,
) -> DataFrame:
    """Return each child row once, with `flag_col` true if its foreign key is null or unmatched.

    `in_use` is an optional smaller DataFrame that contains every foreign key in `children`.
    """
    parent_keys = parents.select(F.col(key).alias(foreign_key))
    counted = with_match_count(
        children, parent_keys, foreign_key, flag_col, keys=in_use
    )
    return counted.withColumn(flag_col, F.col(flag_col) == 0)


def orphans(
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    key: str = "id",
    in_use: DataFrame | None = None,
) -> DataFrame:
    """Return the full child rows whose foreign key is null or matches no parent."""
    flag_col = "_is_orphan"
    flagged = with_orphan_flag(children, foreign_key, parents, flag_col, key, in_use)
    return flagged.filter(flag_col).drop(flag_col)


def combine_profiles(profiles: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(profiles)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def build_metric_report(profiles: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Build a long-format report from (table name, single-row metrics DataFrame) pairs.

    Each column becomes a row: `table_name`, `metric`, and its `number_value` or `date_value`.
    """
    return union_all(_unpivot_metrics(table, profile) for table, profile in profiles)


def _filter_duplicate_candidates(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Keep all rows with a duplicate hash, plus some false positives, without shuffling the rows.

    As in a Bloom filter, each duplicate hash sets a bit in a bitmap of 64-bit words. The bitmap's
    size is bounded, so it can always be broadcast; the false positive rate rises as it fills.
    """

    def word_index(value: Column) -> Column:
        return pmod(shiftright(value, 6), lit(MAX_BROADCAST_KEYS))

    def bit_mask(value: Column) -> Column:
        return call_function("shiftleft", expr("1L"), value.bitwiseAND(63).cast("int"))

    duplicate_hashes = _find_duplicate_hashes(rows.select(key_hash.alias("_hash")))
    bitmap = duplicate_hashes.groupBy(word_index(F.col("_hash")).alias("_word")).agg(
        bit_or(bit_mask(F.col("_hash"))).alias("_bits")
    )
    is_set = (word_index(key_hash) == F.col("_word")) & (
        bit_mask(key_hash).bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(broadcast(materialize(bitmap)), is_set, "left_semi")


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Find duplicate hashes, scaling the partition count to the input size.

    Hot hashes are known duplicates, so they skip the shuffle.
    """
    hot_hashes = hot_keys(hashes, "_hash")
    num_partitions = get_partition_count(hashes, HASHES_PER_TASK)
    remaining_hashes = hashes.filter(~F.col("_hash").isin(hot_hashes)).repartition(
        num_partitions, "_hash"
    )
    known_duplicates = create_local_df(
        hashes.sparkSession, zip(hot_hashes), "_hash bigint"
    )
    return (
        find_duplicates(remaining_hashes, "_hash")
        .select("_hash")
        .union(known_duplicates)
    )


def _unpivot_metrics(table: str, profile: DataFrame) -> DataFrame:
    metrics = ", ".join(
        f"named_struct('metric', '{name}',"
        f" 'number_value', DOUBLE({'NULL' if dtype == 'date' else name}),"
        f" 'date_value', DATE({name if dtype == 'date' else 'NULL'}))"
        for name, dtype in profile.dtypes
    )
    return profile.select(
        lit(table).alias("table_name"), expr(f"inline(array({metrics}))")
    )
