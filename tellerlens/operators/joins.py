"""Equi-joins that keep partitions balanced when the join key is skewed."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tellerlens.runtime import materialize

# This many (key, count) pairs take up a few tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000

_SALT = "_salt"
_MIN_SALTS = 64

# Expected number of sampled rows for a key that is right at the salting threshold.
_TARGET_SAMPLE_HITS = 100


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    both_sides: bool = False,
    find_hot: Callable[[], set] | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Run a skew-aware `rows.join(lookup, key, how)`, with the columns of `rows` first, in order.

    If Spark will broadcast a side, there is no shuffle and skew is harmless. Otherwise each hot key
    is salted across many tasks and its lookup rows are replicated for every salt. With
    `both_sides`, keys that are hot in `lookup` are also salted, with the sides reversed.

    `find_hot` returns the hot keys of `rows`, for callers with a cheaper method than sampling.
    `deal_by` lists columns to hash for the salt, which should vary among the rows of a key.
    """
    supported_joins = (
        ("inner", "left") if both_sides else ("inner", "left", "left_semi", "left_anti")
    )
    if how not in supported_joins:
        raise ValueError(f"Salting would repeat rows of a {how} join.")
    left_hot_keys, right_hot_keys = set(), set()
    if not (fits_broadcast(lookup) or (how == "inner" and fits_broadcast(rows))):
        left_hot_keys = find_hot() if find_hot else hot_keys(rows, key)
        if both_sides:
            right_hot_keys = hot_keys(lookup, key) - left_hot_keys - {None}
    if left_hot_keys or right_hot_keys:
        joined = _salted_join(
            rows, lookup, key, how, left_hot_keys, right_hot_keys, deal_by
        )
    else:
        joined = rows.join(lookup, key, how)
    lookup_columns = [name for name in joined.columns if name not in rows.columns]
    return joined.select(*rows.columns, *lookup_columns)


def with_match_count(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    output_col: str,
    max_keys: int = MAX_BROADCAST_KEYS,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add the number of matching `lookup` rows as `output_col`, keeping each input row once.

    Nearly every foreign key has exactly one match. If `lookup` is too large to broadcast, keys
    with zero or multiple matches are therefore found from the key columns alone. If there are at
    most `max_keys`, they are broadcast instead; otherwise `rows` is shuffled.

    `keys` is an optional smaller table containing every key of `rows`, to scan in its place.
    """
    counts = (
        lookup.filter(isnotnull(key)).groupBy(key).agg(F.count("*").alias(output_col))
    )
    if fits_broadcast(counts):
        return join_skewed(rows, counts, key, "left").fillna(0, output_col)
    key_frequencies = (
        (rows if keys is None else keys).groupBy(key).agg(F.count("*").alias("_uses"))
    )
    key_stats = materialize(
        key_frequencies.join(counts, key, "left").fillna(0, output_col)
    )
    anomalous_keys = key_stats.filter(col(output_col) != 1).select(key, output_col)
    if anomalous_keys.count() <= max_keys:
        joined = rows.join(broadcast(anomalous_keys), key, "left")
    else:
        find_hot = (
            partial(heavy_keys, key_stats, key, "_uses") if keys is None else None
        )
        joined = join_skewed(rows, anomalous_keys, key, "left", find_hot=find_hot)
    return joined.select(
        *rows.columns,
        coalesce(output_col, isnotnull(key).cast("long")).alias(output_col),
    )


def semi_join(
    rows: DataFrame, lookup: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Run a null-safe left semi join, broadcasting `lookup` if it has at most `max_keys` rows."""
    keys = lookup.select(col(key).alias("_other_key"))
    if lookup.count() <= max_keys:
        keys = broadcast(keys)
    return rows.join(keys, col(key).eqNullSafe(col("_other_key")), "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Check the estimated size against the session's broadcast threshold, as the planner does."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def hot_keys(rows: DataFrame, key: str) -> set:
    """Estimate which keys, including null, would each fill at least half a shuffle partition.

    Uses a sample of the key column, sized by the partition count rather than the table size.
    This also limits the result to about two keys per partition. A wrong estimate affects
    performance, never correctness.
    """
    sample_size = 2 * _get_shuffle_partitions(rows) * _TARGET_SAMPLE_HITS
    sample = rows.select(key).sample(
        sample_size / max(rows.count(), sample_size), seed=0
    )
    frequent_keys = (
        sample.groupBy(key).count().filter(col("count") >= _TARGET_SAMPLE_HITS)
    )
    return {row[key] for row in frequent_keys.collect()}


def heavy_keys(counts: DataFrame, key: str, count: str) -> set:
    """Compute a table's `hot_keys` exactly, from pre-aggregated row counts in column `count`."""
    (total_rows,) = counts.agg(F.sum(count)).first()
    threshold = max(
        (total_rows or 0) / (2 * _get_shuffle_partitions(counts)), _TARGET_SAMPLE_HITS
    )
    totals = counts.groupBy(key).agg(F.sum(count).alias(count))
    return {row[key] for row in totals.filter(col(count) >= threshold).collect()}


def get_partition_count(rows: DataFrame, rows_per_partition: int) -> int:
    """Return the shuffle partition count, increased if needed to meet `rows_per_partition`."""
    return max(
        _get_shuffle_partitions(rows), math.ceil(rows.count() / rows_per_partition)
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    left_hot_keys: set,
    right_hot_keys: set,
    deal_by: Sequence[str],
) -> DataFrame:
    salted_lookup = _add_salt(
        lookup, key, dealt=right_hot_keys, copied=left_hot_keys - {None}
    )
    joined = _add_salt(
        rows, key, dealt=left_hot_keys, copied=right_hot_keys, deal_by=deal_by
    ).join(salted_lookup.withColumn("_matched", lit(True)), [key, _SALT], how)
    if right_hot_keys:
        # Keys that are hot in the lookup always match, so drop replicas whose salt found no match.
        joined = joined.filter(col("_matched") | ~_null_safe_isin(key, right_hot_keys))
    return joined.drop(_SALT, "_matched")


def _add_salt(
    rows: DataFrame, key: str, dealt: set, copied: set, deal_by: Sequence[str] = ()
) -> DataFrame:
    """Spread `dealt` keys across salts and replicate `copied` keys to every salt; others get 0."""
    num_salts = max(_get_shuffle_partitions(rows), _MIN_SALTS)
    row_salt = (
        pmod(_deterministic_row_hash(rows, deal_by), lit(num_salts))
        if dealt
        else lit(0)
    )
    salted = rows.withColumn(
        _SALT, when(_null_safe_isin(key, dealt), row_salt).otherwise(0)
    )
    if not copied:
        return salted
    max_salt = when(_null_safe_isin(key, copied), num_salts - 1).otherwise(col(_SALT))
    return salted.withColumn(_SALT, explode(sequence(_SALT, max_salt)))


def _deterministic_row_hash(rows: DataFrame, deal_by: Sequence[str]) -> Column:
    """Return a value that varies among the rows of a key and is stable across task retries.

    The source file split distinguishes even identical rows. So does the input partition id, but
    it blocks Catalyst's predicate pushdown, so it is only used when there are no input files.
    """
    if deal_by:
        return F.hash(*deal_by)
    if not rows.inputFiles():
        return spark_partition_id()
    if (
        rows._jdf.queryExecution()
        .analyzed()
        .metadataOutput()
        .mkString()
        .count("_metadata")
        == 1
    ):
        return F.hash("_metadata.file_path", "_metadata.file_block_start")
    return F.hash(*rows.columns)


def _null_safe_isin(key: str, values: set) -> Column:
    return when(isnull(key), None in values).otherwise(col(key).isin(values - {None}))


def _get_shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
