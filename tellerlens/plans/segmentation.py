"""Score and segment all customers, and report the value of each segment."""

from pyspark.sql import DataFrame

from tellerlens.operators.kpis import CUSTOMER_MEASURES
from tellerlens.operators.scoring import segment_customers
from tellerlens.operators.segment_reports import build_segment_report
from tellerlens.plans import audit
from tellerlens.sources.tables import GOLD_CUSTOMER_RFM, GOLD_CUSTOMER_SEGMENTS
from tellerlens.sources.warehouse import Warehouse

REPORT_TABLE = "report_segments"


def run(warehouse: Warehouse, measures: str = GOLD_CUSTOMER_RFM) -> DataFrame:
    write_segments(warehouse, measures)
    audit.require_tables(warehouse, [GOLD_CUSTOMER_SEGMENTS])
    warehouse.replace(
        REPORT_TABLE, build_segment_report(warehouse.read(GOLD_CUSTOMER_SEGMENTS))
    )
    return warehouse.read(REPORT_TABLE)


def write_segments(warehouse: Warehouse, measures: str = GOLD_CUSTOMER_RFM) -> None:
    """Create or replace the segment table from a stored table of customer `measures`."""
    warehouse.replace(
        GOLD_CUSTOMER_SEGMENTS, segment_from_measures(warehouse, measures)
    )


def segment_from_measures(
    warehouse: Warehouse, measures: str = GOLD_CUSTOMER_RFM
) -> DataFrame:
    return segment_customers(
        warehouse.read(measures).select("customerId", *CUSTOMER_MEASURES)
    )
