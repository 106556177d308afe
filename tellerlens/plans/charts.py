"""Build the datasets for the monthly, branch and customer distribution charts."""

from pyspark.sql import DataFrame

from tellerlens.operators.distributions import summary_statistics
from tellerlens.operators.kpis import CUSTOMER_MEASURES
from tellerlens.operators.reports import build_chart_series
from tellerlens.sources.tables import (
    GOLD_BRANCH_SUMMARY,
    GOLD_CUSTOMER_RFM,
    GOLD_MONTHLY_TREND,
)
from tellerlens.sources.warehouse import Warehouse

SERIES_TABLE = "report_chart_series"
ANONYMOUS_MEASURES_TABLE = "report_customer_measures"
MEASURE_SUMMARY_TABLE = "report_measure_summary"


def run(warehouse: Warehouse) -> DataFrame:
    """Write the chart series, the customer measures without ids, and their summary statistics."""
    measures = warehouse.read(GOLD_CUSTOMER_RFM).select(*CUSTOMER_MEASURES)
    monthly_trend = warehouse.read(GOLD_MONTHLY_TREND)
    branch_summary = warehouse.read(GOLD_BRANCH_SUMMARY)
    warehouse.replace_all(
        {
            SERIES_TABLE: build_chart_series(monthly_trend, branch_summary, measures),
            ANONYMOUS_MEASURES_TABLE: measures,
            MEASURE_SUMMARY_TABLE: summary_statistics(measures, CUSTOMER_MEASURES),
        }
    )
    return warehouse.read(SERIES_TABLE)
