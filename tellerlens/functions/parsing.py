"""Parse raw strings into typed values. Null, empty or invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace, when

from tellerlens.functions.quoting import identifier

# Raw dates are M/d/yyyy. Year 0000 is not a valid calendar year.
_MONTH_DAY_YEAR = r"\A(\d{1,2})/(\d{1,2})/((?!0000)\d{4})\z"


def parse_int(column: str) -> Column:
    """Parse digits with an optional sign: '012' yields 12 and '12.0' yields null."""
    return col(column).try_cast("int")


def parse_number(column: str) -> Column:
    """Parse signed decimal or scientific notation, 'NaN' or 'Infinity' as a double.

    Thousands separators and currency symbols are not accepted.
    """
    return col(column).try_cast("double")


def parse_date(column: str) -> Column:
    """Parse an M/d/yyyy date with a four-digit year and no leading or trailing characters."""
    year_first = regexp_replace(column, _MONTH_DAY_YEAR, "$3-$1-$2")
    return when(col(column).rlike(_MONTH_DAY_YEAR), year_first.try_cast("date"))


def parse_instant(column: str) -> Column:
    """Parse an ISO date with optional time, fractional seconds and time zone (default UTC).

    The string must start with a four-digit year, because Spark's cast would otherwise resolve a
    time-only value like '10:11:12' to today's date. Non-UTC sessions append an explicit zone if it
    is missing. UTC sessions strip the 'Z' from the most common format to avoid a zone lookup.
    Catalyst prunes the unused branch.
    """
    quoted = identifier(column)
    return expr(rf"""
        CASE WHEN instr(ltrim({quoted}), '-') = 5 OR {quoted} RLIKE r'^\s*\d{{4}}-' THEN try_cast(
            CASE
                WHEN current_timezone() IN ('UTC', 'Etc/UTC') THEN
                    IF(octet_length({quoted}) = 20 AND {quoted} LIKE '%Z', left({quoted}, 19), {quoted})
                WHEN trim({quoted}) RLIKE r'^\s*[\d-]+$' THEN trim({quoted}) || 'T00:00:00Z'
                WHEN trim({quoted}) RLIKE r'[T ][\d:.]+$' THEN trim({quoted}) || 'Z'
                ELSE {quoted}
            END AS TIMESTAMP_LTZ)
        END
        """)
