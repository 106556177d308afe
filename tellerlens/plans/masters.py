"""Build one standardized master record per customer and account id. Silver tables are unchanged."""

from datetime import date

from pyspark.sql import DataFrame

from tellerlens.functions.dates import plausible_age
from tellerlens.operators.mastering import build_master_records
from tellerlens.operators.rows import union_with_table_name, compact_partitions
from tellerlens.sources.tables import SILVER_ACCOUNTS, SILVER_CUSTOMERS
from tellerlens.sources.warehouse import Warehouse

MASTER_TABLES = {"customers": "master_customers", "accounts": "master_accounts"}
MISSING_ID_TABLES = {entity: f"{entity}_without_id" for entity in MASTER_TABLES}

_ACCOUNT_COLUMNS = (
    "id",
    "type",
    "cust_id",
    "branchNumber",
    "openDate",
    "balance",
    "currency",
)


def run(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Write the master tables and return their union. Records with a null id go to separate tables.

    Age is derived from the selected birth date. `schools` is free text, so its case is preserved.
    """
    customers = warehouse.read(SILVER_CUSTOMERS)
    accounts = warehouse.read(SILVER_ACCOUNTS)
    master_customers = build_master_records(
        customers.drop("update_id"), verbatim=["schools"]
    )
    warehouse.replace_all(
        {
            MASTER_TABLES["customers"]: master_customers.withColumn(
                "age", plausible_age("birthDate", run_date)
            ),
            MASTER_TABLES["accounts"]: build_master_records(
                accounts.select(*_ACCOUNT_COLUMNS)
            ),
            MISSING_ID_TABLES["customers"]: compact_partitions(
                customers.filter("id IS NULL")
            ),
            MISSING_ID_TABLES["accounts"]: compact_partitions(
                accounts.filter("id IS NULL")
            ),
        }
    )
    return union_with_table_name(warehouse.read_all(MASTER_TABLES))
