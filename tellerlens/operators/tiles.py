"""Exact `ntile` over a table of any size.

A global window would sort all rows in a single task. This module finds only the tile boundaries
and compares each row against them, which avoids both a full sort and a self-join.

An *entry* is a (value, row key) pair, and a *series* is the entries of one measure in one group.
The boundary search narrows in steps, using exact counts rather than approximations:

1. Bucket each series by value (the `cell` column) and count the rows. This gives the bucket that
   contains each tile's first entry, and the entry's rank within that bucket.
2. If those buckets are still too large, range-partition them and count again. The row key is part
   of the range, so even a heavily skewed value is split across partitions.
3. Sort the remaining buckets or slices and select the entries at the target ranks (`places`).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    expr,
    isnull,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
)

_SERIES_KEYS = ("group", "measure")

# Log-scale buckets, each about 2% wide. Null maps to the lowest bucket and NaN to the highest.
_BUCKET_EXPR = "INT(50 * least(greatest(signum(entry.value) * log1p(abs(entry.value)), -999), 999))"

MAX_SORTED_PER_TASK = 250_000


def with_tiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    key: str,
    num_tiles: int,
    group_col: str | None = None,
    max_sorted: int = MAX_SORTED_PER_TASK,
) -> DataFrame:
    """Add an `ntile(num_tiles)` column for each numeric measure, ordered by the measure and `key`.

    `df` is scanned several times and should be stored or materialized. `key` must be unique within
    a group, and `group_col` must be a low-cardinality, non-null column such as a snapshot date.
    """
    if num_tiles < 2:
        raise ValueError("There must be at least two tiles.")
    group = col(group_col) if group_col else lit(0)
    measures_df = df.withColumns(
        {name: value.cast("double") for name, value in measures.items()}
    )
    entries = (
        struct(col(name).alias("value"), col(key).alias("key")) for name in measures
    )
    series = measures_df.select(
        group.alias("group"), posexplode(array(*entries)).alias("measure", "entry")
    )

    boundaries = [defaultdict(list) for _ in measures]
    for row in _collect_tile_boundaries(series, num_tiles, max_sorted):
        boundaries[row.measure][row.group].append(struct(*map(lit, row.entry)))
    lookup_type = "map<{group}, array<{entry}>>".format(**dict(series.dtypes))

    def build_tile_column(name: str, boundaries_by_group: Mapping) -> Column:
        pairs = (
            (lit(value), array(*bounds))
            for value, bounds in boundaries_by_group.items()
        )
        group_bounds = create_map(*chain(*pairs)).cast(lookup_type)[group]
        lower_bounds = F.filter(
            group_bounds, lambda bound: _sorts_at_or_after(col(name), col(key), bound)
        )
        return coalesce(array_size(lower_bounds), lit(0)) + 1

    return measures_df.withColumns(
        dict(zip(measures, map(build_tile_column, measures, boundaries)))
    )


def _sorts_at_or_after(value: Column, key: Column, boundary: Column) -> Column:
    """Return whether a row sorts at or after a boundary entry, with nulls first.

    Equivalent to a struct comparison, but several times cheaper per row.
    """
    tiebreak = coalesce(key >= boundary["key"], isnull(boundary["key"]))
    is_greater = coalesce(value > boundary["value"], isnull(boundary["value"]))
    return when(value.eqNullSafe(boundary["value"]), tiebreak).otherwise(is_greater)


def _collect_tile_boundaries(
    series: DataFrame, num_tiles: int, max_sorted: int
) -> list[Row]:
    """Collect the first entry of every tile except the first.

    Everything collected or broadcast here has fewer than `num_tiles` rows per series.
    """
    series = series.withColumn("cell", expr(_BUCKET_EXPR))
    boundary_ranks_expr = (
        f"transform(sequence(1, {num_tiles - 1}),"
        f" tile -> tile * (total DIV {num_tiles}) + least(tile, total % {num_tiles}) + 1)"
    )
    buckets = (
        series.groupBy(*_SERIES_KEYS, "cell")
        .agg(count("*").alias("size"))
        .withColumn("total", F.sum("size").over(Window.partitionBy(*_SERIES_KEYS)))
        .withColumn("places", expr(boundary_ranks_expr))
    )
    target_buckets = _select_parts_containing_ranks(
        buckets, _SERIES_KEYS, "cell"
    ).toArrow()

    partition_keys = [*_SERIES_KEYS, "cell"]
    candidates = series.join(
        broadcast(series.sparkSession.createDataFrame(target_buckets)), partition_keys
    )
    if max(target_buckets["size"].to_pylist(), default=0) > max_sorted:
        candidates = _filter_to_target_slices(candidates, partition_keys)
        partition_keys.append("slice")

    rank_window = Window.partitionBy(*partition_keys).orderBy(
        "entry.value", "entry.key"
    )
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter("array_contains(places, place)")
        .select(*_SERIES_KEYS, "entry")
        .collect()
    )


def _filter_to_target_slices(
    candidates: DataFrame, bucket_keys: list[str]
) -> DataFrame:
    """Filter candidates to the range partitions (slices) containing a target rank of their bucket.

    Slices are matched by min and max entry, which stay valid if Spark resamples the range bounds.
    """
    slices = (
        candidates.repartitionByRange(*bucket_keys, "entry.value", "entry.key")
        .groupBy(*bucket_keys, spark_partition_id().alias("slice"), "places")
        .agg(
            count("*").alias("size"),
            F.min("entry").alias("low"),
            F.max("entry").alias("high"),
        )
    )
    return (
        candidates.select(*bucket_keys, "entry")
        .join(
            broadcast(_select_parts_containing_ranks(slices, bucket_keys, "slice")),
            bucket_keys,
        )
        .filter("entry BETWEEN low AND high")
    )


def _select_parts_containing_ranks(
    parts: DataFrame, partition_keys: Sequence[str], order_col: str
) -> DataFrame:
    """Select the buckets or slices containing a target rank, with `places` made relative to each."""
    offset = F.sum("size").over(
        Window.partitionBy(*partition_keys).orderBy(order_col)
    ) - col("size")
    local_ranks_expr = "filter(transform(places, place -> place - before), place -> place BETWEEN 1 AND size)"
    return (
        parts.withColumn("before", offset)
        .withColumn("places", expr(local_ranks_expr))
        .filter("size(places) > 0")
    )
