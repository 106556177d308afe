"""Data quality checks for accounts, customers and transactions, before and after cleaning.

`entity` is one of those three names, and a *layer* maps each of them to its table.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tellerlens.functions.dates import age_in_years, utc_date
from tellerlens.functions.money import to_cents
from tellerlens.operators import quality
from tellerlens.operators.cleaning import (
    CONVERTED_COLUMNS,
    clean_transactions,
    parse_column,
)
from tellerlens.operators.quality import min_max_aggs
from tellerlens.operators.rows import union_with_table_name, filter_not_null
from tellerlens.sources.tables import RAW_PROVINCE_COLUMN

Layer = Mapping[str, DataFrame]

KEYED_ENTITIES = ("accounts", "customers")

# Maps each child entity to its (foreign key, parent entity).
FOREIGN_KEYS = {
    "accounts": ("cust_id", "customers"),
    "transactions": ("accountId", "accounts"),
}

# Typed columns that reports depend on, keyed by the label used for their null counts.
_REQUIRED_COLUMNS = {
    "accounts": {
        "accountId": "id",
        "customerId": "cust_id",
        "balance": "balance",
        "openDate": "openDate",
    },
    "customers": {"customerId": "id", "age": "age", "totalIncome": "totalIncome"},
    "transactions": {
        "accountId": "accountId",
        "amount": "amount",
        "txn_time": "txn_time",
    },
}


def raw_null_counts(raw: DataFrame) -> list[Column]:
    """Return null count aggregates for every raw column."""
    return quality.null_count_aggs(
        {
            "province" if column == RAW_PROVINCE_COLUMN else column: column
            for column in raw.columns
        }
    )


def raw_ranges(entity: str, raw: DataFrame, run_date: date) -> list[Column]:
    """Return min/max aggregates over a raw table's parsed values, without applying age limits."""
    if entity == "accounts":
        return min_max_aggs("balance", parse_column(raw, "balance"))
    if entity == "customers":
        return [
            *min_max_aggs(
                "age_years", age_in_years(parse_column(raw, "birthDate"), run_date)
            ),
            *min_max_aggs("totalIncome", parse_column(raw, "totalIncome"), to_cents),
        ]
    return [
        *min_max_aggs("txn_date", parse_column(raw, "originationDateTime"), utc_date),
        *min_max_aggs("amount", parse_column(raw, "currencyAmount"), to_cents),
    ]


def typed_null_counts(entity: str) -> list[Column]:
    """Return aggregates that count missing or unparseable required values in a typed table."""
    return quality.null_count_aggs(_REQUIRED_COLUMNS[entity])


def typed_ranges(entity: str) -> list[Column]:
    """Return unrounded min/max aggregates for a typed table."""
    if entity == "accounts":
        return min_max_aggs("balance", "balance")
    if entity == "customers":
        return [*min_max_aggs("age", "age"), *min_max_aggs("income", "totalIncome")]
    return [
        *min_max_aggs("txn_date", "txn_time", utc_date),
        *min_max_aggs("amount", "amount"),
    ]


def find_duplicate_ids(layer: Layer) -> DataFrame:
    """Return the account and customer ids that occur more than once in their table."""
    return union_with_table_name(
        {
            entity: quality.find_duplicates(layer[entity], "id")
            for entity in KEYED_ENTITIES
        }
    )


def orphan_rows(
    layer: Layer, entity: str, referenced_keys: DataFrame | None = None
) -> DataFrame:
    """Return accounts with no matching customer, or transactions with no matching account."""
    foreign_key, parent = FOREIGN_KEYS[entity]
    return quality.orphans(
        layer[entity], foreign_key, layer[parent], in_use=referenced_keys
    )


def reconcile_row_counts(bronze: Layer, silver: Layer) -> DataFrame:
    """Return row counts before and after cleaning, which are expected to match."""
    layers = {"bronze": bronze, "silver": silver}
    return quality.count_rows_by_table(
        {
            f"{entity}_{name}": layer[entity]
            for entity in bronze
            for name, layer in layers.items()
        }
    )


def find_parse_failures(bronze: Layer) -> DataFrame:
    """Return each distinct raw value that fails to parse, with its row count."""
    return union_with_table_name(
        {entity: _count_unparseable_values(raw) for entity, raw in bronze.items()}
    )


def split_valid_invalid(
    raw: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into valid typed rows and invalid raw rows with three error flags.

    `no_account`, `no_amount` and `no_time` flag values that are missing, unmatched or unparseable.
    """
    checked = quality.with_orphan_flag(raw, "accountId", accounts, "no_account")
    matched = clean_transactions(checked.filter("NOT no_account"))
    flagged = checked.withColumns(
        {
            "no_amount": isnull(parse_column(raw, "currencyAmount")),
            "no_time": isnull(parse_column(raw, "originationDateTime")),
        }
    )
    return (
        filter_not_null(filter_not_null(matched, "amount"), "txn_time"),
        flagged.filter("no_account OR no_amount OR no_time"),
    )


def _count_unparseable_values(raw: DataFrame) -> DataFrame:
    parsed_columns = [column for column in raw.columns if column in CONVERTED_COLUMNS]
    failure_exprs = (
        when(isnull(parse_column(raw, column)), col(column).cast("string")).alias(
            column
        )
        for column in parsed_columns
    )
    return (
        raw.select(*failure_exprs)
        .unpivot([], parsed_columns, "column_name", "raw_value")
        .filter(isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )
