"""Recency, frequency and monetary (RFM) scoring and marketing segmentation.

Both scorers read their input more than once, so it should be stored or materialized.
"""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    percentile_approx,
    when,
)

from tellerlens.functions.money import to_cents
from tellerlens.operators.tiles import with_tiles

NUM_TILES = 5
AT_RISK = "At Risk (High Value)"

# Segment labels and their SQL conditions. The first matching rule applies.
SEGMENT_RULES = {
    "Champions": "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    "Loyal": "r_score >= 4 AND f_score >= 3",
    "New / Promising": "r_score >= 4 AND f_score <= 2",
    AT_RISK: "r_score <= 2 AND m_score >= 4",
    "Standard": "true",
}

# The relative rank error of an approximate cutoff is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def with_exact_scores(
    rfm: DataFrame, num_tiles: int = NUM_TILES, within: str | None = None
) -> DataFrame:
    """Add `r_score`, `f_score` and `m_score` as ntile buckets from 1 to `num_tiles` (best).

    Nulls sort lowest, so a customer with no timestamps gets the best recency score. Ties are broken
    by `customerId`, which is deterministic but may give equal values different scores.
    """
    return _invert_recency_score(
        with_tiles(rfm, _score_sort_columns(), "customerId", num_tiles, within),
        num_tiles,
    )


def with_approximate_scores(rfm: DataFrame, num_tiles: int = NUM_TILES) -> DataFrame:
    """Add RFM scores by approximate percentile without shuffling rows. Ties get the same score."""
    values = {
        score: _to_sortable_number(value)
        for score, value in _score_sort_columns().items()
    }
    percentiles = [tile / num_tiles for tile in range(1, num_tiles)]
    cutoff_row = rfm.agg(
        *(
            percentile_approx(value, percentiles, _PERCENTILE_ACCURACY)
            for value in values.values()
        )
    ).first()
    buckets = {
        score: sum(
            ((col(score) > cutoff).cast("int") for cutoff in cutoffs or ()), lit(1)
        )
        for score, cutoffs in zip(values, cutoff_row)
    }
    return _invert_recency_score(
        rfm.withColumns(values).withColumns(buckets), num_tiles
    )


def with_segment(
    scored: DataFrame, rules: Mapping[str, str] = SEGMENT_RULES
) -> DataFrame:
    """Add `segment`: the label of the first rule whose SQL condition is true."""
    labels = (when(expr(condition), label) for label, condition in rules.items())
    return scored.withColumn("segment", coalesce(*labels))


def segment_customers(rfm: DataFrame, within: str | None = None) -> DataFrame:
    """Add the exact scores and the segment."""
    return with_segment(with_exact_scores(rfm, within=within))


def diff_scores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers to `insert`, `delete` or `update` to turn `old` into `new`.

    Only scores are compared, not the underlying measures. Rows with a null `customerId` are excluded.
    """
    score_cols = list(_score_sort_columns())
    before, after = (
        df.filter("customerId IS NOT NULL").selectExpr(
            "customerId",
            *(f"{name} AS {prefix}_{name}" for name in (*score_cols, "segment")),
        )
        for prefix, df in (("old", old), ("new", new))
    )
    change_type = (
        "IF(old_segment IS NULL, 'insert', IF(new_segment IS NULL, 'delete', 'update'))"
    )
    return (
        before.join(after, "customerId", "full")
        .filter(" OR ".join(f"NOT old_{score} <=> new_{score}" for score in score_cols))
        .selectExpr(
            "customerId",
            f"{change_type} AS change",
            *before.columns[1:],
            *after.columns[1:],
        )
    )


def _score_sort_columns() -> dict[str, Column]:
    return {
        "r_score": col("recency_days"),
        "f_score": col("frequency"),
        "m_score": to_cents("monetary"),
    }


def _invert_recency_score(scored: DataFrame, num_tiles: int) -> DataFrame:
    return scored.withColumn("r_score", num_tiles + 1 - col("r_score"))


def _to_sortable_number(value: Column) -> Column:
    """Cast to a double for the percentile sketch, preserving order (null lowest, NaN highest)."""
    number = value.cast("double")
    max_double = sys.float_info.max
    return (
        when(isnull(number), -math.inf)
        .when(isnan(number), math.inf)
        .otherwise(greatest(least(number, lit(max_double)), lit(-max_double)))
    )
