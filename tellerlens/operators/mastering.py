"""Build one master record per id from the most frequent value of each column.

Columns are unpivoted to one row per value, so the number of aggregations does not depend on table
width. Skewed ids and values are partially aggregated before every shuffle.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from tellerlens.operators.joins import join_skewed
from tellerlens.runtime import materialize

# Maps each column data type to the struct field that holds its unpivoted values.
_VALUE_FIELD_BY_TYPE = {
    "string": "text",
    "int": "whole",
    "bigint": "whole",
    "double": "number",
    "date": "day",
}
_VALUE_FIELDS = tuple(dict.fromkeys(_VALUE_FIELD_BY_TYPE.values()))


def build_master_records(df: DataFrame, verbatim: Collection[str] = ()) -> DataFrame:
    """Return the row count (`records`) and each column's most frequent value per non-null `id`.

    Strings are trimmed, and nulls and empty strings are ignored. Except in `verbatim` columns, case
    variants are normalized to their most frequent spelling across the whole column. All ties
    resolve to the lowest value, so the result does not depend on row order.
    """
    value_structs = array(*(_to_value_struct(name, dtype) for name, dtype in df.dtypes))
    value_counts = materialize(
        df.select("id", inline(value_structs))
        .filter(" OR ".join(f"{field} IS NOT NULL" for field in _VALUE_FIELDS))
        .groupBy("id", "column", *_VALUE_FIELDS)
        .agg(count("*").alias("votes"))
    )
    keyed_counts = value_counts.filter("id IS NOT NULL").withColumn(
        "spelling", _spelling_key()
    )
    normalized_counts = (
        join_skewed(
            keyed_counts,
            _build_spelling_map(value_counts, verbatim),
            "spelling",
            "left",
            deal_by=["id"],
        )
        .withColumn("text", coalesce("usual", "text"))
        .groupBy("id", "column", *_VALUE_FIELDS)
        .agg(F.sum("votes").alias("votes"))
    )
    mode_aggs = (
        _most_frequent_value(_VALUE_FIELD_BY_TYPE[dtype], col("column") == name)
        .cast(dtype)
        .alias(name)
        for name, dtype in df.dtypes
        if name != "id"
    )
    record_count = F.sum(when(col("column") == "id", col("votes"))).alias("records")
    return normalized_counts.groupBy("id").agg(record_count, *mode_aggs)


def _to_value_struct(name: str, dtype: str) -> Column:
    value = nullif(trim(name), lit("")) if dtype == "string" else col(name)
    fields = (
        (value if field == _VALUE_FIELD_BY_TYPE[dtype] else lit(None)).alias(field)
        for field in _VALUE_FIELDS
    )
    return struct(lit(name).alias("column"), *fields)


def _build_spelling_map(
    value_counts: DataFrame, verbatim: Collection[str]
) -> DataFrame:
    """Map each non-canonical `spelling` key to its canonical text (`usual`)."""
    spelling_counts = (
        value_counts.filter(isnotnull("text") & ~col("column").isin(list(verbatim)))
        .groupBy("column", "text")
        .agg(F.sum("votes").alias("votes"))
        .withColumn("folded", lower("text"))
    )
    canonical = spelling_counts.groupBy("column", "folded").agg(
        _most_frequent_value("text", lit(True)).alias("usual")
    )
    variants = spelling_counts.join(canonical, ["column", "folded"]).filter(
        "text != usual"
    )
    return variants.select(_spelling_key().alias("spelling"), "usual")


def _spelling_key() -> Column:
    return concat("column", lit(" "), "text")


def _most_frequent_value(field: str, condition: Column) -> Column:
    return F.min(when(condition, struct((-col("votes")).alias("rank"), field)))[field]
