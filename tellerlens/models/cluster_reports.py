"""Labels, profiles and diagnostics for the behaviour clusters."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    xxhash64,
)

from tellerlens.functions.money import exact_sum, to_cents
from tellerlens.models import clusters
from tellerlens.models.clusters import CLUSTERS, SEED, ClusterModel
from tellerlens.models.features import HAS_FINITE_SPEND
from tellerlens.operators.kpis import CUSTOMER_MEASURES, RFM_MEASURES
from tellerlens.operators.ranking import get_top_n_per_group
from tellerlens.operators.rows import union_all, filter_not_null
from tellerlens.operators.targeting import customer_share

# Business labels by cluster id.
LABELS = {
    0: "Active Regular (Core Base)",
    1: "Dormant / At-Risk",
    2: "Occasional / Cooling",
    3: "Super Active (High Frequency)",
    4: "VIP High-Value Spenders",
}
HIGH_VALUE_CLUSTER = 4


def assign_clusters(rfm: DataFrame, model: ClusterModel) -> DataFrame:
    return model.assign(rfm).select("customerId", "cluster", *CUSTOMER_MEASURES)


def with_label(df: DataFrame, labels: Mapping[int, str] = LABELS) -> DataFrame:
    """Add `cluster_label`, which is null for clusters missing from `labels`."""
    lookup = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return df.withColumn("cluster_label", try_element_at(lookup, col("cluster")))


def with_high_value_flag(
    df: DataFrame, cluster_id: int = HIGH_VALUE_CLUSTER
) -> DataFrame:
    return df.withColumn("is_high_value", expr(f"INT(cluster = {cluster_id})"))


def with_centre(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add `centre_<measure>` columns holding each row's cluster centre, in original units."""
    centres = model.centre_table(df.sparkSession)
    prefixed = centres.withColumnsRenamed(
        {name: f"centre_{name}" for name in RFM_MEASURES}
    )
    return df.join(broadcast(prefixed), "cluster", "left").select(
        *df.columns, *prefixed.columns[1:]
    )


def profile_clusters(members: DataFrame) -> DataFrame:
    """Return each cluster's size and the mean of each measure, rounded to two decimals."""
    return clusters.cluster_means(members).select(
        "cluster",
        "customers",
        *(to_cents(name).alias(f"avg_{name}") for name in RFM_MEASURES),
    )


def with_summary(profiles: DataFrame) -> DataFrame:
    """Add summary columns that re-round the average recency and frequency to one decimal."""
    return profiles.withColumns(
        {
            f"summary_{name}": F.round(f"avg_{name}", 1)
            for name in ("recency_days", "frequency")
        }
    )


def build_centre_report(rfm: DataFrame, model: ClusterModel) -> DataFrame:
    """Return every centre with its `customers` count and `cost` (sum of squared distances)."""
    cluster_stats = (
        filter_not_null(model.assign(rfm), "cluster")
        .groupBy("cluster")
        .agg(count("*").alias("customers"), F.sum("squared_distance").alias("cost"))
    )
    centres = model.centre_table(rfm.sparkSession)
    return centres.join(broadcast(cluster_stats), "cluster", "left").fillna(
        0, ["customers", "cost"]
    )


def sample_scatter_points(
    members: DataFrame, max_per_cluster: int = 500, seed: int = SEED
) -> DataFrame:
    """Sample uniformly within each cluster for plotting, so that small clusters stay visible.

    Customers are selected by a hash of their id, so the sample is deterministic.
    """
    clustered = filter_not_null(members, "cluster")
    sizes = clustered.groupBy("cluster").agg(count("*").alias("cluster_size"))
    sort_keys = [xxhash64("customerId", lit(seed)), "customerId"]
    sampled = get_top_n_per_group(clustered, ["cluster"], sort_keys, max_per_cluster)
    return with_label(sampled.join(broadcast(sizes), "cluster")).select(
        "customerId",
        "frequency",
        "monetary",
        "cluster",
        "cluster_label",
        "cluster_size",
    )


def segment_crosstab(segments: DataFrame, members: DataFrame) -> DataFrame:
    """Cross-tabulate customer counts and spend by rule-based segment and learned cluster."""
    crosstab = (
        segments.filter(isnotnull("customerId"))
        .join(members.select("customerId", "cluster"), "customerId", "left")
        .groupBy("segment", "cluster")
        .agg(count("*").alias("customers"), exact_sum("monetary").alias("total_spend"))
    )
    return with_label(crosstab).select(
        "segment",
        "cluster_label",
        "customers",
        "total_spend",
        customer_share("segment").alias("segment_share"),
    )


def compare_cluster_counts(
    rfm: DataFrame, k_values: Iterable[int] = range(2, 9)
) -> DataFrame:
    """Run `build_centre_report` for each cluster count `k` and add the explained variance ratio."""
    k_values = list(k_values)
    models = clusters.fit_many(rfm, [(k, SEED) for k in k_values])
    scaling = models[0].scaling
    # For n customers, each non-constant standardized measure has a sum of squares of n - 1.
    total_ss = (scaling.customers - 1) * sum(
        stddev > 0 for stddev in scaling.deviations
    )
    unexplained_share = try_divide(
        F.sum("cost").over(Window.partitionBy("k")), lit(total_ss)
    )
    return union_all(
        build_centre_report(rfm, model).select(lit(k).alias("k"), "*")
        for k, model in zip(k_values, models)
    ).withColumn("explained_share", 1 - unexplained_share)


def label_stability(rfm: DataFrame, seeds: Iterable[int] = range(1, 6)) -> DataFrame:
    """Measure how often each cluster's customers keep their label when refitted with other seeds.

    `kept_share` is the mean share across refits and `worst_kept_share` is the minimum.
    `always_kept` counts the customers who keep their label in every refit.
    """
    models = clusters.fit_many(rfm, [(CLUSTERS, seed) for seed in (SEED, *seeds)])
    baseline, *refits = map(clusters.by_meaning, models)
    assigned = baseline.assign(rfm.filter(HAS_FINITE_SPEND))
    for i, model in enumerate(refits):
        assigned = model.assign(assigned, f"refit_{i}")
    match_exprs = [f"refit_{i} = cluster" for i in range(len(refits))]
    match_counts = assigned.groupBy("cluster").agg(
        count("*").alias("customers"),
        array(*(count_if(expr(condition)) for condition in match_exprs)).alias("kept"),
        count_if(expr(" AND ".join(match_exprs))).alias("always_kept"),
    )
    return with_label(match_counts).selectExpr(
        "cluster",
        "cluster_label",
        "customers",
        "size(kept) AS refits",
        "reduce(kept, 0L, (total, n) -> total + n) / size(kept) / customers AS kept_share",
        "array_min(kept) / customers AS worst_kept_share",
        "always_kept",
    )
