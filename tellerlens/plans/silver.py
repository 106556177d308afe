"""Write the silver accounts, customers and transactions, then run data quality checks on them."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tellerlens.operators import checks
from tellerlens.operators.cleaning import (
    clean_accounts,
    clean_customers,
    clean_transactions,
)
from tellerlens.operators.quality import count_rows, build_metric_report
from tellerlens.operators.rows import compact_partitions, union_all
from tellerlens.plans import intake
from tellerlens.runtime import map_concurrently, materialize, run_concurrently
from tellerlens.sources.tables import (
    BRONZE_TABLES,
    SILVER_TABLES,
    TRANSACTION_INGEST_TABLES,
)
from tellerlens.sources.warehouse import Warehouse

CHECKS = "report_silver_checks"
ORPHANS = {entity: f"report_silver_orphan_{entity}" for entity in checks.FOREIGN_KEYS}


def run(
    warehouse: Warehouse,
    run_date: date,
    strict: bool = False,
    totals: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Write the silver tables and return their quality report.

    Jobs that need account totals anyway can pass `totals`, which is called between the two steps.
    """
    write_tables(warehouse, run_date, strict=strict)
    return run_quality_checks(warehouse, totals() if totals else None)


def write_tables(
    warehouse: Warehouse,
    run_date: date,
    entities: Iterable[str] = tuple(SILVER_TABLES),
    strict: bool = False,
) -> None:
    """Create or replace the silver tables. With `strict`, unparseable values fail the job.

    Transactions are read from the bronze table and any ingest tables in the namespace.
    """
    cleaners = {
        "accounts": clean_accounts,
        "customers": partial(clean_customers, run_date=run_date),
        "transactions": clean_transactions,
    }

    def write_entity(entity: str) -> None:
        cleaned = union_all(
            cleaners[entity](raw, strict=strict)
            for raw in _read_raw_sources(warehouse, entity)
        )
        batch_properties = (
            _get_intake_batch_properties(warehouse)
            if entity == "transactions"
            else None
        )
        warehouse.replace(SILVER_TABLES[entity], cleaned, batch_properties)

    map_concurrently(warehouse.spark, write_entity, entities)


def append_new_batches(warehouse: Warehouse) -> DataFrame | None:
    """Append unprocessed ingest batches to the silver transactions; return the new rows or None."""
    processed = warehouse.properties(SILVER_TABLES["transactions"])
    available = _get_intake_batch_properties(warehouse)
    new_batches = [
        clean_transactions(
            intake.rows_after(warehouse, table, int(processed.get(table, 0)))
        )
        for table in available
        if available[table] != processed.get(table)
    ]
    if not new_batches:
        return None
    warehouse.append(SILVER_TABLES["transactions"], union_all(new_batches), available)
    return union_all(new_batches)


def read_transactions_and_accounts(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the silver transactions and accounts, the inputs to all aggregates and models."""
    return warehouse.read(SILVER_TABLES["transactions"]), warehouse.read(
        SILVER_TABLES["accounts"]
    )


def run_quality_checks(
    warehouse: Warehouse, totals: DataFrame | None = None
) -> DataFrame:
    """Write the orphan rows and report them with bronze and silver row counts, nulls and ranges.

    Passing up-to-date account `totals` avoids shuffling the transactions' account ids to find
    orphans.
    """
    silver = warehouse.read_all(SILVER_TABLES)
    profile, orphan_counts = run_concurrently(
        warehouse.spark,
        lambda: materialize(_profile_tables(warehouse, silver)),
        lambda: _write_orphans(warehouse, silver, {"transactions": totals}),
    )
    warehouse.replace(CHECKS, profile.union(orphan_counts))
    return warehouse.read(CHECKS)


def _profile_tables(warehouse: Warehouse, silver: Mapping[str, DataFrame]) -> DataFrame:
    profiles = []
    for entity, df in silver.items():
        metrics = [*checks.typed_null_counts(entity), *checks.typed_ranges(entity)]
        raw_rows = union_all(
            raw.select() for raw in _read_raw_sources(warehouse, entity)
        )
        profiles.append((entity, count_rows(raw_rows, "bronze_rows")))
        profiles.append((entity, df.agg(count("*").alias("silver_rows"), *metrics)))
    return build_metric_report(profiles)


def _write_orphans(
    warehouse: Warehouse,
    silver: Mapping[str, DataFrame],
    in_use: Mapping[str, DataFrame | None],
) -> DataFrame:
    """Write the orphan rows and return their count per entity."""
    orphans = {
        entity: checks.orphan_rows(silver, entity, in_use.get(entity))
        for entity in ORPHANS
    }
    warehouse.replace_all(
        {ORPHANS[entity]: compact_partitions(df) for entity, df in orphans.items()}
    )
    stored_orphans = warehouse.read_all(ORPHANS)
    return build_metric_report(
        (entity, count_rows(df, "orphan_rows")) for entity, df in stored_orphans.items()
    )


def _read_raw_sources(warehouse: Warehouse, entity: str) -> list[DataFrame]:
    ingest_tables = filter(
        warehouse.exists, TRANSACTION_INGEST_TABLES if entity == "transactions" else ()
    )
    return [warehouse.read(table) for table in (BRONZE_TABLES[entity], *ingest_tables)]


def _get_intake_batch_properties(warehouse: Warehouse) -> dict[str, str]:
    """Return each ingest table's last batch id, as table properties for the silver transactions."""
    ingest_tables = filter(warehouse.exists, TRANSACTION_INGEST_TABLES)
    return {table: str(intake.last_batch(warehouse, table)) for table in ingest_tables}
