"""Load CSV exports into a raw transaction table and quarantine malformed lines.

The next full or incremental refresh adds the loaded records to the silver transactions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tellerlens.operators import csv_records
from tellerlens.operators.csv_records import LINE_KEY
from tellerlens.operators.joins import join_skewed
from tellerlens.operators.rows import compact_partitions
from tellerlens.plans import intake
from tellerlens.runtime import map_concurrently
from tellerlens.sources.tables import EXPORTED_TRANSACTIONS, TRANSACTION_COLUMNS
from tellerlens.sources.warehouse import Warehouse

LOADED_TABLE = EXPORTED_TRANSACTIONS
REJECTED_TABLE = "bronze_rejected_lines"


def run(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append valid records and rejected lines, and return the `status` of every stored line.

    `lines` has `file_name`, `line_no` and `raw_line`. Lines that are already stored are skipped,
    so reloading a file is idempotent and resumes an interrupted load.
    """
    validated = csv_records.validate_lines(lines)
    incoming = {
        LOADED_TABLE: csv_records.records(validated),
        REJECTED_TABLE: compact_partitions(csv_records.get_rejected_lines(validated)),
    }
    file_names = lines.select("file_name").distinct()

    def append_new_rows(table: str) -> None:
        append = (
            partial(intake.append, warehouse)
            if table == LOADED_TABLE
            else warehouse.append
        )
        append(table, _filter_new_rows(warehouse, table, incoming[table], file_names))

    map_concurrently(warehouse.spark, append_new_rows, incoming)
    loaded = warehouse.read(LOADED_TABLE).withColumn("status", lit("loaded"))
    rejected = warehouse.read(REJECTED_TABLE).withColumn("status", lit("rejected"))
    return loaded.unionByName(rejected, allowMissingColumns=True).select(
        *LINE_KEY, "status", *TRANSACTION_COLUMNS
    )


def _filter_new_rows(
    warehouse: Warehouse, table: str, df: DataFrame, file_names: DataFrame
) -> DataFrame:
    """Return the rows not yet in `table`, skipping the anti-join if all `file_names` are new."""
    if not warehouse.exists(table):
        return df
    existing_keys = join_skewed(
        warehouse.read(table).select(*LINE_KEY), file_names, "file_name", "left_semi"
    )
    return (
        df
        if existing_keys.isEmpty()
        else df.join(existing_keys, list(LINE_KEY), "left_anti")
    )
