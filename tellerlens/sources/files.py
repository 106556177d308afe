"""Readers for raw files: a directory with one `<table>.parquet` per table, and text exports."""

import os.path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tellerlens.sources.tables import get_raw_schema


def get_raw_path(folder: str, table: str) -> str:
    """Return the absolute path or URI of a raw table.

    The catalog would resolve a relative path against its own location.
    """
    path = f"{str(folder).rstrip('/')}/{table}.parquet"
    return path if urlparse(path).scheme else os.path.abspath(path)


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table using its declared schema."""
    return spark.read.schema(get_raw_schema(table)).parquet(get_raw_path(folder, table))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `file_name`, `raw_line` and `place`, a sort key for line order.

    Large files are still split across multiple tasks.
    """
    sort_key = struct("_metadata.file_block_start", monotonically_increasing_id())
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        sort_key.alias("place"),
        col("value").alias("raw_line"),
    )
