"""Row-level queries for silver and enriched records."""

from pyspark.sql import DataFrame, SparkSession

from tellerlens.operators import enrichment
from tellerlens.queries.extract import Extract


def silver_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver accounts, which exclude the bank account number."""
    return Extract(spark, folder).accounts


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver customers with a derived age column."""
    return Extract(spark, folder).customers


def derived_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer record's birth date and age; ages outside 18 to 100 are null."""
    return Extract(spark, folder).customers.select("id", "birthDate", "age")


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver transactions with numeric amounts and UTC timestamps."""
    return Extract(spark, folder).transactions


def enriched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Join transactions to accounts to add the customer ID, branch and account type."""
    extract = Extract(spark, folder)
    return enrichment.enrich(extract.transactions, extract.accounts)


def transactions_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Left join transactions to accounts to add the customer ID, which is null if unmatched."""
    extract = Extract(spark, folder)
    return enrichment.with_customer(extract.transactions, extract.accounts)


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select model features from transactions with a non-null customer ID and timestamp."""
    extract = Extract(spark, folder)
    return enrichment.select_model_features(extract.transactions, extract.accounts)
