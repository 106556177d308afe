"""Exact ranking and top-N selection without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tellerlens.functions.money import to_cents
from tellerlens.runtime import materialize

SortOrder = Sequence[Column | str]

POSITION = "position"


def amount_sort_order(amount_col: str, key: str) -> SortOrder:
    """Order by amount rounded to cents, descending (NaN first, null last), then `key` ascending."""
    return [to_cents(amount_col).desc(), asc(key)]


def get_top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top `n` rows with `position` prepended. Each task keeps only its local top `n`."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias(POSITION), "*")


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their `position` in the group prepended.

    Spark's window group limit trims each group to `n` rows before the shuffle, but only up to a
    configured threshold. Above it, this falls back to filtering the full ranking.
    """
    group_limit_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(group_limit_threshold):
        position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        ranked = df.select(position.alias(POSITION), "*")
    else:
        ranked = with_position(df, order, group_cols)
    return ranked.filter(col(POSITION) <= n)


def with_position(
    df: DataFrame,
    order: SortOrder,
    group_cols: Sequence[str] = (),
    data_type: str = "int",
) -> DataFrame:
    """Prepend `position`, the 1-based row number within each group. Null keys form their own group.

    Range partitioning splits large groups across partitions. A row's position is its local row
    number plus the group's row count in earlier partitions, so the window processes only one row
    per group and partition. The sorted rows are materialized because re-evaluating them would
    resample the range bounds.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    ).withColumn("_run", struct(*group_cols, "_slice"))
    cumulative_window = Window.partitionBy(
        *(col("_run")[name] for name in group_cols)
    ).orderBy("_run._slice")
    offsets = (
        sorted_df.groupBy("_run")
        .agg(count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            "_run",
            (F.sum("size").over(cumulative_window) - col("last_row")).alias("_shift"),
        )
    )
    position = (col("_row") + col("_shift")).cast(data_type)
    return sorted_df.join(offsets, "_run").select(position.alias(POSITION), *df.columns)
