"""Expose the enriched transactions as a SQL view and save analysts' query results as tables."""

from pyspark.sql import DataFrame

from tellerlens.operators.enrichment import enrich
from tellerlens.sources.warehouse import Warehouse

ENRICHED_VIEW = "tx_enriched"


def register_enriched_view(
    transactions: DataFrame, accounts: DataFrame, totals: DataFrame | None = None
) -> None:
    """Register the enriched transactions as the session's `tx_enriched` temporary view."""
    enrich(transactions, accounts, totals).createOrReplaceTempView(ENRICHED_VIEW)


def create_table_from_query(warehouse: Warehouse, table: str, query: str) -> DataFrame:
    """Create or replace a table from a SQL query and return the stored result."""
    warehouse.replace(table, warehouse.spark.sql(query))
    return warehouse.read(table)
