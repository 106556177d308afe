"""Top-N reports, rankings and chart series over the customer, branch and monthly aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tellerlens.functions.dates import utc_date
from tellerlens.functions.money import to_cents
from tellerlens.operators.distributions import histogram
from tellerlens.operators.kpis import RFM_MEASURES
from tellerlens.operators.ranking import (
    POSITION,
    amount_sort_order,
    get_top_n,
    with_position,
)
from tellerlens.operators.rows import union_all

DEFAULT_TOP_N = 20


def top_customers(rfm: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    return get_top_n(rfm, amount_sort_order("monetary", "customerId"), n)


def get_top_branches(branches: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    return get_top_n(branches, amount_sort_order("total_amount", "branchNumber"), n)


def rank_branches(branches: DataFrame) -> DataFrame:
    """Rank all branches using the same ordering as `get_top_branches`."""
    return with_position(branches, amount_sort_order("total_amount", "branchNumber"))


def round_branch_amounts(branches: DataFrame) -> DataFrame:
    return branches.withColumns(
        {
            "total_amount": to_cents("total_amount"),
            "avg_txn_amount": to_cents("avg_txn_amount"),
        }
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows for each value of a column, most frequent first."""
    return df.groupBy(column).count().orderBy(desc("count"), column)


def build_monthly_series(monthly_trend: DataFrame, rounded: bool = False) -> DataFrame:
    """Number the monthly trend chronologically, null month first, and convert months to dates.

    There is only one row per month, so an unpartitioned window is safe.
    """
    return monthly_trend.select(
        row_number().over(Window.orderBy("month")).alias(POSITION),
        utc_date("month").alias("month"),
        "transactions",
        (to_cents if rounded else col)("total_amount").alias("total_amount"),
        "avg_amount",
    )


def build_chart_series(
    monthly_trend: DataFrame, branches: DataFrame, rfm: DataFrame
) -> DataFrame:
    """Build one long-format table of points for the monthly, branch and RFM distribution charts."""
    by_month = build_monthly_series(monthly_trend, rounded=True)
    ranking = rank_branches(round_branch_amounts(branches))
    histogram_points = histogram(rfm, RFM_MEASURES).selectExpr(
        "metric AS series",
        f"bin + 1 AS {POSITION}",
        "lower",
        "upper",
        "DOUBLE(count) AS value",
    )
    series = [
        _to_chart_points(by_month, "monthly_spend", "month", "total_amount"),
        _to_chart_points(by_month, "monthly_transactions", "month", "transactions"),
        _to_chart_points(ranking, "branch_total", "branchNumber", "total_amount"),
        _to_chart_points(
            ranking, "top_branch_total", "branchNumber", "total_amount"
        ).filter(col(POSITION) <= DEFAULT_TOP_N),
        histogram_points,
    ]
    return union_all(series).select(
        "series", POSITION, "label", "lower", "upper", "value"
    )


def _to_chart_points(
    df: DataFrame, series: str, label_col: str, value_col: str
) -> DataFrame:
    return df.selectExpr(
        f"'{series}' AS series",
        POSITION,
        f"STRING({label_col}) AS label",
        f"DOUBLE({value_col}) AS value",
    )
