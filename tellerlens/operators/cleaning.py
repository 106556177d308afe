"""Convert raw tables to typed tables.

Cleaning is a projection: no rows are dropped, merged or repaired, and unconverted strings pass
through. Unparseable values become null or, with `strict`, fail the job with the offending value.
`keep` lists additional input columns to pass through, such as change feed metadata.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    raise_error,
    when,
)

from tellerlens.functions.dates import plausible_age
from tellerlens.functions.parsing import (
    parse_date,
    parse_instant,
    parse_int,
    parse_number,
)
from tellerlens.sources.tables import RAW_PROVINCE_COLUMN

# Raw string columns to parse, and their target types.
CONVERTED_COLUMNS = {
    "branchNumber": "int",
    "openDate": "date",
    "balance": "double",
    "birthDate": "date",
    "totalIncome": "double",
    "currencyAmount": "double",
    "originationDateTime": "timestamp",
}

_PARSERS = {
    "int": parse_int,
    "double": parse_number,
    "date": parse_date,
    "timestamp": parse_instant,
}


def parse_column(raw: DataFrame, column: str, strict: bool = False) -> Column:
    """Parse one of `CONVERTED_COLUMNS` to its target type, unless it already has that type."""
    target_type = CONVERTED_COLUMNS[column]
    if raw.schema[column].dataType.simpleString() == target_type:
        return col(column)
    parsed = _PARSERS[target_type](column)
    if not strict:
        return parsed
    parse_error = raise_error(format_string(f"Unreadable {column}: '%s'", column))
    return coalesce(parsed, when(isnotnull(column), parse_error))


def clean_accounts(
    raw: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return typed accounts, dropping the bank account number."""
    return raw.select(
        parse_column(raw, "branchNumber", strict).alias("branchNumber"),
        "type",
        parse_column(raw, "openDate", strict).alias("openDate"),
        "id",
        parse_column(raw, "balance", strict).alias("balance"),
        "currency",
        "cust_id",
        *keep,
    )


def clean_customers(
    raw: DataFrame, run_date: date, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return typed customers, with their age as of `run_date` where it is plausible."""
    birth_date = parse_column(raw, "birthDate", strict)
    return raw.select(
        "id",
        "type",
        "gender",
        birth_date.alias("birthDate"),
        plausible_age(birth_date, run_date).alias("age"),
        "workActivity",
        "occupationIndustry",
        parse_column(raw, "totalIncome", strict).alias("totalIncome"),
        "relationshipStatus",
        "habitationStatus",
        col(RAW_PROVINCE_COLUMN).alias("province"),
        "schoolAttendance",
        "schools",
        *keep,
    )


def clean_transactions(
    raw: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return typed transactions with a numeric `amount` and a `txn_time`. Supports streaming."""
    return raw.select(
        "accountId",
        "description",
        parse_column(raw, "currencyAmount", strict).alias("amount"),
        parse_column(raw, "originationDateTime", strict).alias("txn_time"),
        "categoryTags",
        "locationRegion",
        "locationCity",
        "merchantId",
        *keep,
    )
