"""Row-level enrichment of typed transactions with account attributes.

Key uniqueness is not enforced: an account id that appears n times yields n rows per transaction.
Aggregations do not need these rows and use `operators.activity` instead.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tellerlens.operators.joins import heavy_keys, join_skewed
from tellerlens.operators.rows import filter_not_null

# Maps each enrichment attribute to its source column in the accounts table.
_ACCOUNT_ATTRIBUTES = {
    "customerId": "cust_id",
    "branchNumber": "branchNumber",
    "accountType": "type",
    "currency": "currency",
}


def select_account_attributes(accounts: DataFrame, *attributes: str) -> DataFrame:
    """Select `accountId` and the given attributes from account rows with a non-null id."""
    return accounts.filter(isnotnull("id")).selectExpr(
        "id AS accountId",
        *(f"{_ACCOUNT_ATTRIBUTES[name]} AS {name}" for name in attributes),
    )


def enrich(
    transactions: DataFrame, accounts: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Add customer, branch and account type to transactions, dropping those with no account.

    Pass stored account `totals` for the same transactions to save a scan in hot key detection.
    """
    lookup = select_account_attributes(
        accounts, "customerId", "branchNumber", "accountType"
    )
    find_hot = (
        None
        if totals is None
        else partial(heavy_keys, totals, "accountId", "transactions")
    )
    return join_skewed(
        transactions, lookup, "accountId", both_sides=True, find_hot=find_hot
    ).select(
        *lookup.columns,
        "amount",
        "txn_time",
        "categoryTags",
        "merchantId",
        "locationRegion",
        "locationCity",
    )


def with_customer(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `customerId` to all transactions, leaving it null where no account matches."""
    owners = select_account_attributes(accounts, "customerId")
    return join_skewed(transactions, owners, "accountId", "left", both_sides=True)


def owned(accounts: DataFrame) -> DataFrame:
    """Return accounts with a non-null `cust_id`, whether or not that customer exists."""
    return accounts.filter(isnotnull("cust_id"))


def select_model_features(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Select customer, timestamp and amount for transactions with a customer and a timestamp."""
    owners = select_account_attributes(owned(accounts), "customerId")
    matched = join_skewed(transactions, owners, "accountId", both_sides=True)
    timestamped = filter_not_null(matched, "txn_time")
    return timestamped.selectExpr("customerId", "txn_time AS txn_ts", "amount")
