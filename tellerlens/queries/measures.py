"""Customer, branch and monthly measures, and the rankings and distributions built on them."""

from pyspark.sql import DataFrame, SparkSession

from tellerlens.operators import distributions, history, kpis, reports, sketches
from tellerlens.operators.activity import aggregate_by_account, matched, join_accounts
from tellerlens.operators.kpis import CUSTOMER_MEASURES, RFM_MEASURES
from tellerlens.plans.clustering import TOP_SPENDERS_LIMIT
from tellerlens.operators.ranking import POSITION
from tellerlens.queries.extract import Extract
from tellerlens.runtime import materialize


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer as of the run date."""
    return Extract(spark, folder).rfm()


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 customers by total spend."""
    return reports.top_customers(customer_rfm(spark, folder))


def rfm_data_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer RFM measures as of the latest transaction date."""
    return Extract(spark, folder).anchored_rfm()


def top_customers_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 customers by total spend in the clustering input."""
    return reports.top_customers(rfm_data_anchored(spark, folder), TOP_SPENDERS_LIMIT)


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer measures without the customer ID."""
    return customer_rfm(spark, folder).select(*CUSTOMER_MEASURES)


def rfm_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of each customer measure."""
    return distributions.summary_statistics(
        customer_rfm(spark, folder), CUSTOMER_MEASURES
    )


def rfm_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram with 30 equal-width bins for each RFM measure."""
    return distributions.histogram(
        materialize(customer_rfm(spark, folder).select(*RFM_MEASURES)), RFM_MEASURES
    )


def rfm_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles, which show the spread when outliers distort a histogram."""
    rfm = customer_rfm(spark, folder)
    percentiles = distributions.approximate_percentiles(rfm, CUSTOMER_MEASURES)
    return percentiles.withColumnRenamed("count", "customers")


def branch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active customers, active accounts, transactions and amounts by branch."""
    return kpis.branch_summary(Extract(spark, folder).per_account())


def branch_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the branch summary with approximate distinct customer and account counts."""
    return sketches.branch_summary(Extract(spark, folder).per_account())


def top_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 branches by total amount."""
    return reports.get_top_branches(branch_summary(spark, folder))


def top_branches_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 branches by total amount, with amounts rounded to cents for charting."""
    return reports.round_branch_amounts(top_branches(spark, folder))


def branch_ranking_unrounded(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all branches by total amount."""
    return reports.rank_branches(branch_summary(spark, folder)).orderBy(POSITION)


def branch_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all branches by total amount, with amounts rounded to cents for reporting."""
    return reports.round_branch_amounts(branch_ranking_unrounded(spark, folder))


def branch_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity by branch and month, including the previous month's total."""
    extract = Extract(spark, folder)
    monthly_totals = aggregate_by_account(extract.transactions, "month")
    return kpis.branch_monthly_trend(join_accounts(monthly_totals, extract.accounts))


def spend_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity counts and amounts by each of category, merchant, region and city."""
    extract = Extract(spark, folder)
    return kpis.spend_by_dimension(extract.transactions, extract.accounts)


def spend_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity and amounts by account currency, since other totals mix currencies."""
    return kpis.summarize_by_group(
        Extract(spark, folder).per_account("currency"), "currency"
    )


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transaction count, total and mean amount per calendar month, sorted by month."""
    extract = Extract(spark, folder)
    trend = kpis.compute_monthly_trend(matched(extract.transactions, extract.accounts))
    return trend.repartition(1).sortWithinPartitions("month")


def monthly_spend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trend with row numbers and months cast to dates."""
    return reports.build_monthly_series(monthly_trend(spark, folder))


def monthly_volume_and_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly series with totals rounded to cents for charting."""
    return reports.build_monthly_series(monthly_trend(spark, folder), rounded=True)


def monthly_active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative active customer counts."""
    return sketches.active_customers(
        Extract(spark, folder).per_transaction("customerId")
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention rates for cohorts defined by first transaction month."""
    return history.cohort_retention(
        Extract(spark, folder).per_transaction("customerId")
    )
