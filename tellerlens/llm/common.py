"""Shared helpers for the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, broadcast, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tellerlens.runtime import materialize

# Assumes narrow rows of a few ids and hashes, totalling tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Each running task holds several off-heap copies of a batch, and the default size is 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Lazily decode each value, treating nulls as empty strings and replacing invalid UTF-8."""
    return (str(text.as_buffer() or b"", "utf-8", "replace") for text in texts)


def apply_text_udf(
    func: Callable[[str], object], result_type: str, text: Column
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, decoding values with `iter_strings`."""
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(func, iter_strings(texts))), arrow_type)

    return arrow_udf(apply, data_type)(text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` for a join, with a broadcast hint if it is within `MAX_BROADCAST_ROWS`.

    Expects narrow, fixed-width rows. Broadcasting avoids shuffling the other side of the join,
    which contains the texts. Otherwise both sides are shuffled.
    """
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )
