"""Publish new segments, along with a diff of changed customers for campaign systems.

Publishing is atomic, and the previous version can still be read or restored
(see `sources.warehouse`). The diff is always from the previous version to the current one.
"""

from pyspark.sql import DataFrame

from tellerlens.operators.scoring import diff_scores
from tellerlens.plans import segmentation
from tellerlens.sources.tables import GOLD_CUSTOMER_SEGMENTS
from tellerlens.sources.warehouse import Warehouse

CHANGES_TABLE = "gold_segment_changes"


def run(warehouse: Warehouse) -> DataFrame:
    """Publish segments computed from the stored customer measures and return the changes."""
    return publish(warehouse, segmentation.segment_from_measures(warehouse))


def publish(warehouse: Warehouse, segments: DataFrame) -> DataFrame:
    """Publish `segments` unless they match the current version, and return the changes table."""
    if not (
        warehouse.exists(GOLD_CUSTOMER_SEGMENTS)
        and _customer_tables_equal(warehouse.read(GOLD_CUSTOMER_SEGMENTS), segments)
    ):
        warehouse.replace(GOLD_CUSTOMER_SEGMENTS, segments)
    return _get_current_changes(warehouse)


def withdraw(warehouse: Warehouse) -> DataFrame:
    """Roll back the segments to the previous version and return the resulting changes."""
    warehouse.restore_previous(GOLD_CUSTOMER_SEGMENTS)
    return _get_current_changes(warehouse)


def _customer_tables_equal(left: DataFrame, right: DataFrame) -> bool:
    """Check that every row appears twice in the union. Assumes customers are unique per table."""
    return (
        left.unionByName(right)
        .groupBy(left.columns)
        .count()
        .filter("count != 2")
        .isEmpty()
    )


def _get_current_changes(warehouse: Warehouse) -> DataFrame:
    if not warehouse.is_current(CHANGES_TABLE, GOLD_CUSTOMER_SEGMENTS):
        current = warehouse.read(GOLD_CUSTOMER_SEGMENTS)
        previous = warehouse.read_previous(GOLD_CUSTOMER_SEGMENTS)
        changes = diff_scores(
            current.limit(0) if previous is None else previous, current
        )
        warehouse.replace(
            CHANGES_TABLE, changes, warehouse.built_from(GOLD_CUSTOMER_SEGMENTS)
        )
    return warehouse.read(CHANGES_TABLE)
