"""Distributions of numeric columns: summary statistics, histograms and percentiles."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tellerlens.functions.quoting import double_literal
from tellerlens.runtime import create_local_df

HISTOGRAM_BINS = 30
PERCENTS = (1, 5, 20, 40, 50, 60, 80, 95, 99)

_STATISTICS = ("count", "min", "max", "mean", "stddev")

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def summary_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, min, max, mean and sample standard deviation, ignoring nulls.

    The result has the shape of `DataFrame.summary`, but with doubles instead of strings.
    """
    statistics = (
        struct(
            lit(statistic).alias("summary"),
            *(
                expr(f"DOUBLE({statistic}({column}))").alias(column)
                for column in columns
            ),
        )
        for statistic in _STATISTICS
    )
    return df.agg(array(*statistics).alias("statistics")).select(inline("statistics"))


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. Scans the input twice.
    """
    values = _unpivot_finite_values(df, columns)
    ranges = values.groupBy("metric").agg(F.min("value"), F.max("value")).collect()
    edges = {metric: _bin_edges(low, high, bins) for metric, low, high in ranges}
    bins_df = create_local_df(
        df.sparkSession,
        (
            (metric, bin_index, lower, upper)
            for metric in edges
            for bin_index, (lower, upper) in enumerate(pairwise(edges[metric]))
        ),
        "metric string, bin int, lower double, upper double",
    )
    bin_exprs = (
        when(col("metric") == metric, expr(_build_bin_sql(edges[metric], 0, bins)))
        for metric in edges
    )
    counts = values.groupBy("metric", coalesce(*bin_exprs, lit(0)).alias("bin")).count()
    return bins_df.join(broadcast(counts), ["metric", "bin"], "left").fillna(0, "count")


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate percentiles and the exact `count` of each column's finite values."""
    probabilities = [percent / 100 for percent in percents]
    return (
        _unpivot_finite_values(df, columns)
        .groupBy("metric")
        .agg(
            lit(list(percents)).alias("percent"),
            percentile_approx("value", probabilities, _PERCENTILE_ACCURACY).alias(
                "value"
            ),
            count("*").alias("count"),
        )
        .select("metric", inline(arrays_zip("percent", "value")), "count")
    )


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.unpivot([], list(columns), "metric", "value")
        .withColumn("value", col("value").cast("double"))
        .filter("abs(value) < double('Infinity')")
    )


def _build_bin_sql(edges: Sequence[float], start: int, end: int) -> str:
    """Build SQL that finds the bin of `value` by binary search over bins [`start`, `end`)."""
    if end - start == 1:
        return str(start)
    mid = (start + end) // 2
    lower_sql = _build_bin_sql(edges, start, mid)
    upper_sql = _build_bin_sql(edges, mid, end)
    return f"IF(value < {double_literal(edges[mid])}, {lower_sql}, {upper_sql})"


def _bin_edges(low: float, high: float, bins: int) -> list[float]:
    """Compute bin edges with exact fractions, so that a value on an edge compares equal to it."""
    start, end = Fraction(repr(low)), Fraction(repr(high))
    if start == end:
        start, end = start - Fraction(1, 2), end + Fraction(1, 2)
    return [float(start + (end - start) * step / bins) for step in range(bins + 1)]
