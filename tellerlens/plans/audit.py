"""Check which of the expected tables exist in a namespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tellerlens.operators.rows import union_all
from tellerlens.runtime import create_local_df
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Warehouse

EXPECTED_TABLES = (
    *tables.SILVER_TABLES.values(),
    tables.GOLD_CUSTOMER_RFM,
    tables.GOLD_BRANCH_SUMMARY,
    tables.GOLD_MONTHLY_TREND,
    tables.GOLD_CUSTOMER_SEGMENTS,
    tables.GOLD_CUSTOMER_CLUSTERS,
    tables.GOLD_CLUSTER_PROFILE,
)


def run(
    warehouse: Warehouse, expected_tables: Sequence[str] = EXPECTED_TABLES
) -> DataFrame:
    """Return each expected table's `present` flag and, if it exists, its row and column counts."""
    existing_tables = warehouse.read_all(
        {name: name for name in expected_tables if warehouse.exists(name)}
    )
    present_dfs = (
        df.agg(
            lit(name).alias("table_name"),
            lit(True).alias("present"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in existing_tables.items()
    )
    missing_df = create_local_df(
        warehouse.spark,
        (
            (name, False, None, None)
            for name in expected_tables
            if name not in existing_tables
        ),
        "table_name string, present boolean, row_count bigint, column_count int",
    )
    return union_all([*present_dfs, missing_df])


def require_tables(warehouse: Warehouse, expected_tables: Sequence[str]) -> None:
    """Raise `RuntimeError` if any expected table is missing."""
    missing = [name for name in expected_tables if not warehouse.exists(name)]
    if missing:
        raise RuntimeError(f"Missing from {warehouse.namespace}: {', '.join(missing)}")
