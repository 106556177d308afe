"""Resumable daily refresh of the silver and gold tables from the bronze tables.

After each stage, the output tables are tagged with a marker made of the run date and a run id. On
startup, an unfinished refresh for the same run date is resumed, skipping the leading stages whose
tables all have its marker. Tables from another date or run have a different marker, and rewriting
a table clears its marker, so neither is mistaken for completed output.
"""

import logging
import uuid
from datetime import date
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame

from tellerlens.functions.dates import today
from tellerlens.plans import (
    audit,
    clustering,
    gold,
    segmentation,
    silver,
    totals,
    validation,
)
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REFRESH_MARKER_PROPERTY = "tellerlens.refresh"

# The marker on the first table records whether the refresh has finished.
_FIRST_TABLE = validation.CHECKS
_FINISHED = "finished"


def run(
    warehouse: Warehouse, run_date: date | None = None, resume: bool = True
) -> DataFrame:
    """Run all stages in order for one run date (default today), and return the table audit.

    If the previous refresh finished, every table is rebuilt. Pass `resume=False` to force a rebuild
    after an unfinished refresh too, for example when the bronze tables have since been corrected.
    """
    run_date = run_date or today()
    stages = {
        (_FIRST_TABLE,): partial(validation.run, run_date=run_date),
        tuple(tables.SILVER_TABLES.values()): partial(_build_silver, run_date=run_date),
        gold.AGGREGATE_TABLES: partial(gold.run, run_date=run_date),
        (tables.GOLD_CUSTOMER_SEGMENTS,): segmentation.run,
        (tables.GOLD_CUSTOMER_CLUSTERS, tables.GOLD_CLUSTER_PROFILE): clustering.run,
    }

    marker = _get_refresh_marker(warehouse, _FIRST_TABLE)
    if resume and marker.startswith(f"{run_date}/"):
        log.info("Resuming the refresh for %s", run_date)
    else:
        marker = f"{run_date}/{uuid.uuid4().hex}"

    def is_stage_complete(outputs: tuple[str, ...]) -> bool:
        return all(_get_refresh_marker(warehouse, table) == marker for table in outputs)

    for outputs in dropwhile(is_stage_complete, stages):
        stages[outputs](warehouse)
        for table in outputs:
            warehouse.set_properties(table, {_REFRESH_MARKER_PROPERTY: marker})

    audit.require_tables(warehouse, audit.EXPECTED_TABLES)
    warehouse.set_properties(_FIRST_TABLE, {_REFRESH_MARKER_PROPERTY: _FINISHED})
    return audit.run(warehouse)


def _build_silver(warehouse: Warehouse, run_date: date) -> None:
    """Build silver, writing the totals for later stages early so the checks can reuse them."""
    silver.run(
        warehouse, run_date, totals=lambda: totals.get_with_rollup(warehouse).overall
    )


def _get_refresh_marker(warehouse: Warehouse, table: str) -> str:
    return warehouse.properties(table).get(_REFRESH_MARKER_PROPERTY, "")
