"""Merge a change data capture (CDC) feed of inserts, updates and deletes into a table by `id`.

A change is a full record with `update_id` (higher is newer), `delivery_date` and `is_deleted`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, max_by, struct

from tellerlens.operators.joins import join_skewed


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per id, including deletes. Changes with a null id are ignored.

    Uses an aggregate so that frequently updated ids are partially aggregated before the shuffle.
    """
    latest = max_by(struct("*"), struct("update_id", "delivery_date"))
    return (
        changes.filter(isnotnull("id"))
        .groupBy("id")
        .agg(latest.alias("row"))
        .select("row.*")
    )


def apply_changes(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the output of `get_latest_changes` into `target`. Upserted rows carry their `update_id`.

    A change replaces or deletes all rows with its id. Other rows are kept, including duplicates
    and null ids.
    """
    unchanged = join_skewed(target, latest_changes.select("id"), "id", "left_anti")
    return unchanged.unionByName(
        get_upserted_rows(latest_changes), allowMissingColumns=True
    )


def get_upserted_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the inserts and updates in `latest_changes` as table rows."""
    return latest_changes.filter("NOT is_deleted").drop("delivery_date", "is_deleted")
