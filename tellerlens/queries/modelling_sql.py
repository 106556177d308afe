"""Model features and fixed-centroid scoring in DuckDB SQL. Fitted models have no SQL equivalent."""

from tellerlens.queries.measures_sql import RFM_DATA_ANCHORED

_USABLE_CTE = f"usable AS (FROM ({RFM_DATA_ANCHORED}) WHERE isfinite(monetary))"


def _z_score_sql(measure: str, table_alias: str = "usable") -> str:
    stddev = (
        f"(SELECT stddev({measure}) FROM usable HAVING min({measure}) < max({measure}))"
    )
    return f"coalesce(({table_alias}.{measure} - (SELECT avg({measure}) FROM usable)) / {stddev}, 0)"


FEATURE_VECTORS = f"""
    WITH {_USABLE_CTE}
    SELECT customerId, unnest([0, 1, 2]) AS slot,
           unnest([recency_days, frequency, monetary]) AS value
    FROM usable"""

STANDARDIZED_FEATURES = f"""
    WITH {_USABLE_CTE}
    SELECT customerId, {_z_score_sql("recency_days")} AS z_recency,
           {_z_score_sql("frequency")} AS z_frequency, {_z_score_sql("monetary")} AS z_monetary
    FROM usable"""

_SQUARED_DISTANCE = " + ".join(
    f"pow({_z_score_sql(measure)} - {_z_score_sql(measure, 'centres')}, 2)"
    for measure in ("recency_days", "frequency", "monetary")
)

NEAREST_CENTROID_SCORING = f"""
    WITH {_USABLE_CTE},
         centres (cluster, recency_days, frequency, monetary, cluster_label) AS (VALUES
             (0, 10, 20, 2000, 'Active Regular (Core Base)'),
             (1, 300, 2, 100, 'Dormant / At-Risk'),
             (2, 90, 6, 500, 'Occasional / Cooling'),
             (3, 3, 120, 6000, 'Super Active (High Frequency)'),
             (4, 8, 40, 50000, 'VIP High-Value Spenders')),
         nearest AS (
             SELECT customerId, cluster, sqrt({_SQUARED_DISTANCE}) AS distance, cluster_label
             FROM usable, centres
             QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY distance, cluster) = 1)
    SELECT customerId, cluster, distance, cluster_label, (cluster = 4)::INTEGER AS is_high_value
    FROM ({RFM_DATA_ANCHORED}) LEFT JOIN nearest USING (customerId)"""
