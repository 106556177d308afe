"""Behaviour clusters: k-means on standardized recency, frequency and monetary value.

The `rfm` input is scanned repeatedly, so it should be stored or materialized. The output of
`kpis.anchored_rfm` already meets this requirement.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr

from tellerlens.functions.money import ExactAmount
from tellerlens.functions.quoting import double_literal
from tellerlens.models.features import (
    STANDARDIZED,
    HAS_FINITE_SPEND,
    Point,
    Scaling,
    standardize,
    repartition_for_training,
    with_feature_vector,
)
from tellerlens.operators.kpis import RFM_MEASURES
from tellerlens.runtime import map_concurrently, create_local_df

CLUSTERS = 5
SEED = 42
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# K-means cluster ids are arbitrary. To give them a stable business meaning, each id below is
# assigned in order to the remaining centre with the highest value of the paired measure.
_NUMBERING = (
    (4, "monetary"),
    (3, "frequency"),
    (1, "recency_days"),
    (2, "recency_days"),
    (0, "recency_days"),
)

# Squared distances to a centre below this threshold are floating-point rounding error.
_SAME_POINT = 1e-24

_CENTRE_COLUMNS = "cluster int, recency_days double, frequency double, monetary double"
_SCALING_COLUMNS = (
    "fitted_customers bigint, means array<double>, deviations array<double>"
)


@dataclass(frozen=True)
class ClusterModel:
    """Centres in original units, keyed by cluster id, and the scaling used to compute distances."""

    scaling: Scaling
    centres: Mapping[int, Point]

    def assign(self, rfm: DataFrame, cluster: str = "cluster") -> DataFrame:
        """Add the nearest centre's id and the `squared_distance` to it. Ties go to the lower id.

        Both columns are null for customers without finite spend.
        """
        candidates = "".join(
            f"named_struct('squared', {self._squared_distance(centre)}, 'number', {cluster_id}), "
            for cluster_id, centre in self.centres.items()
        )
        # `least` requires two arguments and skips nulls, so pad in case there are fewer centres.
        null_struct = "CAST(NULL AS STRUCT<squared: DOUBLE, number: INT>)"
        nearest = expr(
            f"IF({HAS_FINITE_SPEND}, least({candidates}{null_struct}, {null_struct}), NULL)"
        )
        columns = {
            cluster: col("_nearest.number"),
            "squared_distance": col("_nearest.squared"),
        }
        return (
            self.scaling.transform(rfm)
            .withColumn("_nearest", nearest)
            .withColumns(columns)
            .drop(*STANDARDIZED, "_nearest")
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        rows = ((cluster_id, *centre) for cluster_id, centre in self.centres.items())
        return create_local_df(spark, rows, _CENTRE_COLUMNS)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row per centre so that it can be stored as a table."""
        scaling = (self.scaling.customers, self.scaling.means, self.scaling.deviations)
        rows = (
            (cluster_id, *centre, *scaling)
            for cluster_id, centre in self.centres.items()
        )
        return create_local_df(spark, rows, f"{_CENTRE_COLUMNS}, {_SCALING_COLUMNS}")

    @classmethod
    def from_table(cls, table: DataFrame) -> "ClusterModel":
        rows = table.collect()
        zeros = (0.0,) * len(RFM_MEASURES)
        scaling = Scaling(0, zeros, zeros)
        if rows:
            first = rows[0]
            scaling = Scaling(
                first.fitted_customers, tuple(first.means), tuple(first.deviations)
            )
        return cls(
            scaling,
            {row.cluster: tuple(row[name] for name in RFM_MEASURES) for row in rows},
        )

    def _squared_distance(self, centre: Point) -> str:
        return " + ".join(
            f"pow({name} - {double_literal(value)}, 2)"
            for name, value in zip(STANDARDIZED, self.scaling.scale(centre))
        )


def fit(rfm: DataFrame, num_clusters: int = CLUSTERS, seed: int = SEED) -> ClusterModel:
    """Fit the scaling and centres on all customers with finite spend.

    With five clusters, ids are assigned by business meaning; otherwise by ascending spend.
    """
    (model,) = fit_many(rfm, [(num_clusters, seed)])
    return by_meaning(model) if num_clusters == CLUSTERS else model


def fit_many(rfm: DataFrame, trials: Sequence[tuple[int, int]]) -> list[ClusterModel]:
    """Fit one model per (cluster count, seed) pair, with cluster ids ordered by ascending spend.

    Features are prepared once and the fits run concurrently. A model has fewer centres than
    requested only if there are too few distinct data points.
    """
    scaling = Scaling.fit(rfm)
    if not scaling.customers:
        return [ClusterModel(scaling, {}) for _ in trials]
    scaled_df = repartition_for_training(standardize(rfm, scaling), scaling.customers)
    features_df = with_feature_vector(scaled_df, STANDARDIZED).select("features")

    def fit_trial(trial: tuple[int, int]) -> ClusterModel:
        num_clusters, seed = trial
        # Reserve the last iteration for `_refine_centres`. The block solver fails on too few rows.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS - 1,
            tol=TOLERANCE,
            solver="row",
        )
        fitted = k_means.fit(features_df)
        centres = dict(enumerate(map(scaling.unscale, fitted.clusterCenters())))
        remaining_iterations = MAX_ITERATIONS - fitted.summary.numIter
        return _renumber_by_spend(
            _refine_centres(
                rfm, ClusterModel(scaling, centres), num_clusters, remaining_iterations
            )
        )

    return map_concurrently(rfm.sparkSession, fit_trial, trials)


def refit(
    rfm: DataFrame, model: ClusterModel, max_iterations: int = MAX_ITERATIONS
) -> tuple[ClusterModel, int]:
    """Warm-start k-means from `model` and return the updated model and the iteration count.

    Spark ML's estimator does not accept initial centres, so each iteration runs as one aggregation
    over the customers. Cluster ids are preserved, and centres of empty clusters are unchanged.
    """
    for iteration in range(1, max_iterations + 1):
        means = _compute_centres(rfm, model)
        scale = model.scaling.scale
        centre_shifts = [
            math.dist(scale(means[i]), scale(model.centres[i])) for i in means
        ]
        model = replace(model, centres={**model.centres, **means})
        if max(centre_shifts, default=0.0) <= TOLERANCE:
            return model, iteration
    return model, max_iterations


def by_meaning(model: ClusterModel, members: DataFrame | None = None) -> ClusterModel:
    """Renumber up to five clusters to match the business labels.

    Clusters are ranked by their centres, or by the means of their `members` if provided.
    """
    profiles = {
        **model.centres,
        **({} if members is None else _compute_centres(members, model)),
    }
    remaining_ids = sorted(profiles, key=profiles.get)
    centres = {}
    for new_id, measure in _NUMBERING[: len(remaining_ids)]:
        old_id = max(
            remaining_ids, key=lambda i: profiles[i][RFM_MEASURES.index(measure)]
        )
        centres[new_id] = model.centres[old_id]
        remaining_ids.remove(old_id)
    return replace(model, centres=centres)


def cluster_means(members: DataFrame) -> DataFrame:
    """Return the `customers` count and exact means per `cluster`, keeping the measures' names."""
    sums = {
        name: ExactAmount(f"{name}_units", f"{name}_millionths")
        for name in RFM_MEASURES
    }
    totals = members.groupBy("cluster").agg(
        count("*").alias("customers"),
        *(
            part
            for name in RFM_MEASURES
            for part in ExactAmount.of(name).summed().named(sums[name])
        ),
        *(count(name).alias(f"with_{name}") for name in RFM_MEASURES),
    )
    means = (f"{sums[name].mean(f'with_{name}')} AS {name}" for name in RFM_MEASURES)
    return totals.selectExpr("cluster", "customers", *means)


def _renumber_by_spend(model: ClusterModel) -> ClusterModel:
    sorted_centres = sorted(model.centres.values(), key=lambda centre: centre[::-1])
    return replace(model, centres=dict(enumerate(sorted_centres)))


def _refine_centres(
    rfm: DataFrame, model: ClusterModel, num_clusters: int, max_iterations: int
) -> ClusterModel:
    """Recompute each centre as its members' exact mean so that results are exactly reproducible.

    With extreme outliers, random initialization can produce too few centres. Missing centres are
    seeded from the customers farthest from any centre, then all centres are refitted for up to
    `max_iterations` iterations.
    """
    means = _compute_centres(rfm, model)
    if len(means) == num_clusters:
        return replace(model, centres=means)
    model = _renumber_by_spend(
        replace(
            model,
            centres={cluster_id: model.centres[cluster_id] for cluster_id in means},
        )
    )
    for cluster_id in range(len(model.centres), num_clusters):
        candidates = model.assign(rfm).filter(col("squared_distance") > _SAME_POINT)
        farthest = candidates.orderBy(desc("squared_distance"), "customerId").first()
        if farthest is None:
            break
        centre = tuple(float(farthest[name]) for name in RFM_MEASURES)
        model = replace(model, centres={**model.centres, cluster_id: centre})
    return refit(rfm, model, max_iterations)[0]


def _compute_centres(rfm: DataFrame, model: ClusterModel) -> dict[int, Point]:
    """Return the mean RFM values of each non-empty cluster."""
    means = cluster_means(model.assign(rfm.filter(HAS_FINITE_SPEND))).collect()
    return {row.cluster: tuple(row[name] for name in RFM_MEASURES) for row in means}
