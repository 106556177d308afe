"""Validate the three bronze tables. Bad data is reported but not modified and never fails a job."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tellerlens.operators import checks
from tellerlens.operators.quality import count_rows, build_metric_report
from tellerlens.operators.rows import compact_partitions
from tellerlens.runtime import materialize, run_concurrently
from tellerlens.sources.tables import BRONZE_TABLES
from tellerlens.sources.warehouse import Warehouse

CHECKS = "report_bronze_checks"
REPEATED_IDS = "report_bronze_repeated_ids"
ORPHANS = {entity: f"report_bronze_orphan_{entity}" for entity in checks.FOREIGN_KEYS}


def run(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Write duplicate ids and orphan rows, and report them with row counts, nulls and ranges."""
    bronze = warehouse.read_all(BRONZE_TABLES)
    profile, findings = run_concurrently(
        warehouse.spark,
        lambda: materialize(_profile_tables(bronze, run_date)),
        lambda: _write_findings(warehouse, bronze),
    )
    warehouse.replace(CHECKS, profile.union(findings))
    return warehouse.read(CHECKS)


def _profile_tables(bronze: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    profiles = []
    for entity, df in bronze.items():
        metrics = [
            *checks.raw_null_counts(df),
            *checks.raw_ranges(entity, df, run_date),
        ]
        profiles.append((entity, df.agg(count("*").alias("row_count"), *metrics)))
    return build_metric_report(profiles)


def _write_findings(warehouse: Warehouse, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Write the duplicate ids and orphan rows, and return their counts per entity."""
    orphans = {
        ORPHANS[entity]: compact_partitions(checks.orphan_rows(bronze, entity))
        for entity in ORPHANS
    }
    warehouse.replace_all({REPEATED_IDS: checks.find_duplicate_ids(bronze), **orphans})
    counts = []
    duplicate_ids = warehouse.read(REPEATED_IDS)
    for entity in checks.KEYED_ENTITIES:
        entity_duplicates = duplicate_ids.filter(col("table_name") == entity)
        counts.append((entity, count_rows(entity_duplicates, "duplicate_ids")))
    for entity, df in warehouse.read_all(ORPHANS).items():
        counts.append((entity, count_rows(df, "orphan_rows")))
    return build_metric_report(counts)
