"""Restate the six gold tables after the silver accounts or transactions have changed."""

from datetime import date

from tellerlens.plans import clustering, gold, segmentation, totals
from tellerlens.runtime import run_concurrently
from tellerlens.sources.warehouse import Warehouse


def run(warehouse: Warehouse, run_date: date) -> None:
    """Rebuild the gold tables.

    Clustering needs only the totals, so its many short steps run concurrently with aggregation.
    """
    account_totals = totals.get_with_rollup(warehouse)

    def aggregate_and_segment() -> None:
        gold.run(warehouse, run_date, account_totals)
        segmentation.run(warehouse)

    run_concurrently(
        warehouse.spark,
        aggregate_and_segment,
        lambda: clustering.run(warehouse, account_totals),
    )
