"""Split the bronze transactions into accepted and quarantined rows."""

from pyspark.sql import DataFrame

from tellerlens.operators.checks import split_valid_invalid
from tellerlens.operators.rows import compact_partitions
from tellerlens.sources.tables import BRONZE_ACCOUNTS, BRONZE_TRANSACTIONS
from tellerlens.sources.warehouse import Warehouse

ACCEPTED_TABLE = "accepted_transactions"
QUARANTINE_TABLE = "quarantined_transactions"


def run(warehouse: Warehouse) -> DataFrame:
    """Write valid rows (typed) and invalid rows (raw, with flags), and return the invalid rows."""
    transactions = warehouse.read(BRONZE_TRANSACTIONS)
    accounts = warehouse.read(BRONZE_ACCOUNTS)
    accepted, quarantined = split_valid_invalid(transactions, accounts)
    warehouse.replace_all(
        {ACCEPTED_TABLE: accepted, QUARANTINE_TABLE: compact_partitions(quarantined)}
    )
    return warehouse.read(QUARANTINE_TABLE)
