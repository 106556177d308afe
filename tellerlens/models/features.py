"""Feature preparation for recency, frequency and monetary value (RFM) models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr

from tellerlens.functions.quoting import double_literal
from tellerlens.operators.kpis import RFM_MEASURES
from tellerlens.runtime import materialize

Point = tuple[float, ...]

STANDARDIZED = ("z_recency", "z_frequency", "z_monetary")

# Customers with null, NaN or infinite total spend cannot be represented in the feature space.
HAS_FINITE_SPEND = "abs(monetary) < double('Infinity')"

_MIN_TRAINING_PARTITIONS = 8
_TRAINING_ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class Scaling:
    """Means and sample standard deviations of the RFM measures over `customers` with finite spend.

    A constant measure has a standard deviation of 0 and is scaled to 0.
    """

    customers: int
    means: Point
    deviations: Point

    @classmethod
    def fit(cls, rfm: DataFrame) -> "Scaling":
        # Detect constant columns by min and max, since rounding can give them a tiny nonzero stddev.
        stddevs = (
            expr(
                f"IF(min({name}) < max({name}), {_overflow_safe_statistic('stddev', name)}, 0D)"
            )
            for name in RFM_MEASURES
        )
        means = (
            expr(f"coalesce({_overflow_safe_statistic('avg', name)}, 0D)")
            for name in RFM_MEASURES
        )
        stats = (
            rfm.filter(HAS_FINITE_SPEND)
            .agg(count("*"), array(*means), array(*stddevs))
            .first()
        )
        return cls(stats[0], _zero_non_finite(stats[1]), _zero_non_finite(stats[2]))

    def scale(self, point: Point) -> Point:
        return tuple(
            (value - mean) / stddev if stddev else 0.0
            for value, mean, stddev in zip(
                point, self.means, self.deviations, strict=True
            )
        )

    def unscale(self, point: Point) -> Point:
        return tuple(
            float(value) * stddev + mean
            for value, mean, stddev in zip(
                point, self.means, self.deviations, strict=True
            )
        )

    def transform(self, rfm: DataFrame) -> DataFrame:
        """Add the `STANDARDIZED` columns."""
        scaled_exprs = (
            (
                f"({name} - {double_literal(mean)}) / {double_literal(stddev)}"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(RFM_MEASURES, self.means, self.deviations)
        )
        return rfm.withColumns(dict(zip(STANDARDIZED, map(expr, scaled_exprs))))


def standardize(rfm: DataFrame, scaling: Scaling | None = None) -> DataFrame:
    """Return z-scores for customers with finite spend, fitting `scaling` on them if not given."""
    scaling = scaling or Scaling.fit(rfm)
    return scaling.transform(rfm.filter(HAS_FINITE_SPEND)).select(
        "customerId", *STANDARDIZED
    )


def with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble `columns` into the `features` vector column used by Spark ML estimators."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Materialize `df` with deterministic partitioning and row order.

    Spark ML generates random numbers per partition, so a seed alone does not make a fit
    reproducible when the input files, executors or shuffle settings change.
    """
    num_partitions = max(
        _MIN_TRAINING_PARTITIONS, row_count // _TRAINING_ROWS_PER_PARTITION
    )
    return materialize(
        df.repartition(num_partitions, "customerId").sortWithinPartitions("customerId")
    )


def _overflow_safe_statistic(statistic: str, column: str) -> str:
    """Build SQL for `statistic` that, on overflow, uses values scaled down by a power of two."""
    factor = double_literal(2.0**600)
    unscaled = f"{statistic}({column})"
    rescaled = f"{statistic}({column} / {factor}) * {factor}"
    return f"IF(abs({unscaled}) < double('Infinity'), {unscaled}, {rescaled})"


def _zero_non_finite(values: Sequence[float]) -> Point:
    return tuple(value if math.isfinite(value) else 0.0 for value in values)
