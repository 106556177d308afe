"""Access to an extract (a folder of raw tables) and the derived DataFrames that queries share."""

import uuid
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tellerlens.operators import activity, kpis, scoring
from tellerlens.operators.cleaning import (
    clean_accounts,
    clean_customers,
    clean_transactions,
)
from tellerlens.plans import silver
from tellerlens.runtime import materialize, new_scratch_path
from tellerlens.sources import tables
from tellerlens.sources.files import read_raw
from tellerlens.sources.warehouse import Warehouse

# Default as-of date for the predefined queries, and the session config key that overrides it.
RUN_DATE = date(2024, 4, 1)
RUN_DATE_SETTING = "spark.tellerlens.runDate"


class Extract:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.run_date = date.fromisoformat(
            spark.conf.get(RUN_DATE_SETTING, str(RUN_DATE))
        )

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.folder, table)

    def bronze(self, *entities: str) -> dict[str, DataFrame]:
        """Read the bronze tables for the given entities (all by default)."""
        return {
            entity: self.raw(tables.BRONZE_TABLES[entity])
            for entity in entities or tables.BRONZE_TABLES
        }

    @cached_property
    def accounts(self) -> DataFrame:
        return clean_accounts(self.raw(tables.BRONZE_ACCOUNTS))

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.raw(tables.BRONZE_CUSTOMERS), self.run_date)

    @cached_property
    def transactions(self) -> DataFrame:
        return clean_transactions(self.raw(tables.BRONZE_TRANSACTIONS))

    @cached_property
    def all_transactions(self) -> DataFrame:
        """The cleaned transactions, including those from later deliveries."""
        return self.transactions.union(
            clean_transactions(self.raw(tables.NEW_TRANSACTIONS))
        )

    def per_account(self, *attributes: str) -> DataFrame:
        return activity.per_account(self.transactions, self.accounts, *attributes)

    def per_transaction(self, *attributes: str) -> DataFrame:
        return activity.per_transaction(self.transactions, self.accounts, *attributes)

    def rfm(self) -> DataFrame:
        return kpis.customer_rfm(self.per_account(), self.run_date)

    def anchored_rfm(self) -> DataFrame:
        return kpis.anchored_rfm(self.transactions, self.accounts)

    def segments(self, customer_activity: DataFrame | None = None) -> DataFrame:
        """Segment the customers, reusing `customer_activity` if provided."""
        source = self.per_account() if customer_activity is None else customer_activity
        return scoring.segment_customers(
            materialize(kpis.customer_rfm(source, self.run_date))
        )

    def empty_warehouse(self) -> Warehouse:
        namespace = f"tellerlens_{uuid.uuid4().hex}"
        return Warehouse.create(self.spark, namespace, new_scratch_path(self.spark))

    def bronze_warehouse(self, *entities: str) -> Warehouse:
        """Create a namespace with the bronze tables for the given entities (all by default)."""
        warehouse = self.empty_warehouse()
        warehouse.attach_raw(
            self.folder, map(tables.BRONZE_TABLES.get, entities or tables.BRONZE_TABLES)
        )
        return warehouse

    def silver_warehouse(self, *entities: str) -> Warehouse:
        """Create a namespace with both the bronze and silver tables."""
        warehouse = self.bronze_warehouse(*entities)
        silver.write_tables(warehouse, self.run_date, entities or tables.SILVER_TABLES)
        return warehouse
