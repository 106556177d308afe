"""Customer RFM scoring, marketing segmentation and segment report queries."""

from pyspark.sql import DataFrame, SparkSession

from tellerlens.functions.dates import month_start
from tellerlens.operators import history, reports, scoring, segment_reports, targeting
from tellerlens.operators.activity import roll_up
from tellerlens.queries.extract import Extract
from tellerlens.runtime import materialize


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 using exact quintiles."""
    return scoring.with_exact_scores(materialize(Extract(spark, folder).rfm()))


def rfm_scores_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Score and segment customers using approximate quantiles. Ties get the same score."""
    rfm = materialize(Extract(spark, folder).rfm())
    return scoring.with_segment(scoring.with_approximate_scores(rfm))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer with RFM metrics, scores and one of five marketing segments."""
    return Extract(spark, folder).segments()


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers in each segment, sorted by count descending."""
    return reports.value_counts(rfm_segments(spark, folder), "segment")


def segment_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and average spend per segment, as numbers and as formatted strings."""
    segment_spend = segment_reports.segment_value(rfm_segments(spark, folder))
    return segment_reports.with_formatted_amounts(segment_spend)


def segment_value_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and average spend per segment as formatted strings, such as '1,234.50'."""
    return segment_value(spark, folder).selectExpr(
        "segment",
        "customers",
        "total_spend_text AS total_spend",
        "avg_spend_text AS avg_spend_per_customer",
    )


def segment_value_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and average spend per segment, rounded to the nearest cent."""
    return segment_reports.segment_value(rfm_segments(spark, folder), rounded=True)


def what_if_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's current spend and its projected spend after a 10% uplift."""
    return segment_reports.with_uplift(segment_value_rounded(spark, folder))


def segment_vs_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each segment's average spend with the average across all customers."""
    return segment_reports.compare_to_overall(rfm_segments(spark, folder))


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one marketing record per customer, including customers with no transactions."""
    extract = Extract(spark, folder)
    return targeting.customer_overview(
        extract.customers, extract.accounts, extract.segments()
    )


def segment_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each segment by province, gender, work activity and age."""
    extract = Extract(spark, folder)
    return targeting.summarize_demographics(extract.customers, extract.segments())


def branch_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active customers and transaction amounts by branch and segment."""
    extract = Extract(spark, folder)
    activity = materialize(extract.per_account())
    return targeting.compute_branch_mix(activity, extract.segments(activity))


def segment_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly spend by each customer's current segment."""
    extract = Extract(spark, folder)
    activity = materialize(
        roll_up(extract.per_transaction("customerId"), "customerId", "month")
    )
    return targeting.compute_monthly_spending(activity, extract.segments(activity))


def top_merchants_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's top ten merchants by spend, for partner offers."""
    extract = Extract(spark, folder)
    activity = materialize(
        roll_up(extract.per_transaction("customerId"), "customerId", "merchantId")
    )
    return targeting.get_top_merchants(activity, extract.segments(activity))


def at_risk_customers_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Rank high-value customers with no recent activity within each branch."""
    extract = Extract(spark, folder)
    return targeting.build_call_lists(extract.accounts, extract.segments())


def rfm_monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill RFM metrics, scores and segments as of each of the last twelve month starts."""
    extract = Extract(spark, folder)
    month_starts = history.last_twelve_month_starts(extract.run_date)
    return history.segment_snapshots(
        extract.per_transaction("customerId"), month_starts
    )


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize customer transitions between segments over the last six months."""
    extract = Extract(spark, folder)
    end_date = month_start(extract.run_date)
    start_date = month_start(end_date, -history.MIGRATION_MONTHS)
    snapshots = history.segment_snapshots(
        extract.per_transaction("customerId"), [start_date, end_date]
    )
    return history.segment_migration(snapshots, start_date, end_date)
