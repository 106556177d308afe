"""Streaming source for a landing directory of raw Parquet files."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tellerlens.sources.tables import get_raw_schema


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the landing directory as a stream, using the declared schema of the raw `table`."""
    reader = spark.readStream.schema(get_raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay(
    batches: Iterable[DataFrame],
    landing_dir: str,
    table: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay stored data through a streaming job, as in a backfill.

    Each batch is written to the landing directory in turn. `start_query` then restarts the query,
    which resumes from its checkpoint, processes the available files and terminates.
    """
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_dir)
        start_query(
            read_landing(batch_df.sparkSession, landing_dir, table)
        ).awaitTermination()
