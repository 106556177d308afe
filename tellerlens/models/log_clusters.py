"""Customer behaviour clustering that is robust to very large accounts.

Frequency and spend are log-transformed. A customer a thousand times more active than the rest is
then a few standard deviations away instead of hundreds, and is still included in the fit.
"""

from pyspark.sql import DataFrame

from tellerlens.models import clusters
from tellerlens.models.cluster_reports import build_centre_report
from tellerlens.models.clusters import CLUSTERS, SEED, ClusterModel
from tellerlens.operators.kpis import CUSTOMER_MEASURES
from tellerlens.runtime import map_concurrently, materialize

NUM_INITS = 3


def memberships(
    rfm: DataFrame, seed: int = SEED, num_inits: int = NUM_INITS
) -> DataFrame:
    """Return each customer's original measures and `cluster` (null if spend is not finite).

    Fits `num_inits` models and selects the one with the fewest singleton clusters, breaking ties
    by lowest cost. Clusters are numbered by the business meaning of their members' means.
    """
    log_features = materialize(
        rfm.selectExpr(
            "customerId",
            f"struct({', '.join(CUSTOMER_MEASURES)}) AS measures",
            "recency_days",
            "log1p(frequency) AS frequency",
            "signum(monetary) * log1p(abs(monetary)) AS monetary",
        )
    )

    def score_model(model: ClusterModel) -> tuple[int, float]:
        centres = build_centre_report(log_features, model).collect()
        # Round because the last digits of a floating-point sum vary between runs.
        cost = round(
            sum(row.cost for row in centres) / max(model.scaling.customers, 1), 6
        )
        return sum(row.customers == 1 for row in centres), cost

    models = clusters.fit_many(
        log_features, [(CLUSTERS, seed + i) for i in range(num_inits)]
    )
    scores = map_concurrently(rfm.sparkSession, score_model, models)
    model = clusters.by_meaning(models[scores.index(min(scores))], members=log_features)
    return model.assign(log_features).select("customerId", "cluster", "measures.*")
