"""Parse raw transactions from CSV exports, one record per line.

Lines are validated and split with regular expressions, because Spark's CSV parser accepts
unclosed quotes and alters fields that begin with a NUL character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from tellerlens.operators.ranking import POSITION, with_position
from tellerlens.operators.rows import with_pushdown_barrier
from tellerlens.sources.tables import TRANSACTION_COLUMNS

LINE_KEY = ("file_name", "line_no")

_HEADER = ",".join(TRANSACTION_COLUMNS)

# Matches a quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers keep
# matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{{len(TRANSACTION_COLUMNS) - 1}}}\z"
_ACCOUNT_ID = r"\A-?\d++\z"


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file `line_no` to the output of `sources.files.read_text`."""
    return with_position(lines, ["place"], ["file_name"], "bigint").selectExpr(
        "file_name", f"{POSITION} AS line_no", "raw_line"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with their parsed `fields` and any validation error in `defect`.

    Empty lines and headers are skipped wherever they appear.
    """
    line = col("raw_line")
    parsed = lines.filter(~line.isin("", _HEADER)).withColumn(
        "fields", _parse_fields(line)
    )
    account_id = get("fields", 0)
    is_valid_id = account_id.rlike(_ACCOUNT_ID) & isnotnull(
        account_id.try_cast("bigint")
    )
    reject_reason = when(
        size("fields") != len(TRANSACTION_COLUMNS), "malformed fields"
    ).when((account_id != "") & ~is_valid_id, "unreadable accountId")
    return with_pushdown_barrier(parsed, "fields").withColumn("defect", reject_reason)


def records(validated_lines: DataFrame) -> DataFrame:
    """Convert valid lines to raw transactions with source file and line. Empty fields are null."""
    columns = (
        f"CAST(nullif(fields[{index}], '') AS {data_type}) AS {name}"
        for index, (name, data_type) in enumerate(TRANSACTION_COLUMNS.items())
    )
    return validated_lines.filter(isnull("defect")).selectExpr(*LINE_KEY, *columns)


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter(isnotnull("defect")).select(
        *LINE_KEY, "raw_line", "defect"
    )


def _parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields. A malformed line with quotes yields an empty array."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_RECORD), transform(raw_fields, _unquote))
        .otherwise(array())
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
