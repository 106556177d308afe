"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tellerlens.runtime import materialize

# Retaining more than this fraction of edges after a contraction indicates a poor node ordering.
_SLOW_CONTRACTION_RATIO = 0.75


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component `label` for each `node` in the edge list (`a`, `b`).

    Each iteration merges nodes that share the same minimum neighbour, counting the node itself,
    which collapses stars and cliques immediately. This converges slowly on a sorted chain, so slow
    progress triggers a reordering of the nodes by hash. That makes the expected number of
    iterations logarithmic.

    Adjacency lists are never collected: the minimum is partially aggregated before the shuffle,
    and adaptive query execution splits joins that are skewed by high-degree nodes.
    """
    edges = materialize(edges.select("a", "b"))
    edge_count, seed, mappings = edges.count(), 0, []
    while edge_count or not mappings:
        mapping = materialize(_label_by_min_neighbour(edges, seed))
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping))
        previous_count = edge_count
        edge_count = edges.count()
        seed += edge_count > _SLOW_CONTRACTION_RATIO * previous_count
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("label", "later")
        labels = mapping.join(final_labels, "label", "left").select(
            "node", coalesce("later", "label").alias("label")
        )
    return labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(
            (xxhash64(col, lit(seed)) if seed else col).alias("rank"), col.alias("node")
        )
        for col in map(F.col, "ab")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("least")
    )
    return candidates.groupBy("node").agg(
        min_by("least.node", "least.rank").alias("label")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
