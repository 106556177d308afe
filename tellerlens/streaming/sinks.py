"""Exactly-once streaming sinks for raw transactions. Each query resumes from its checkpoint.

`checkpoint` is a directory on shared storage and must be unique to the query. With a trigger
`interval`, such as '5 minutes', a query runs until it is stopped. Without one, it processes the
available data and terminates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tellerlens.operators.cleaning import clean_transactions
from tellerlens.plans.incremental import IncrementalTable
from tellerlens.sources.warehouse import Warehouse

LIVE_TRANSACTIONS = "live_transactions"


def append_typed(
    raw: DataFrame, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Clean the transactions and append them to `live_transactions`.

    The file sink's metadata log hides a batch's files until it commits. This stream must be the
    table's only writer, since files that are not in the log are invisible to readers.
    """
    writer = _create_stream_writer(clean_transactions(raw), checkpoint, interval)
    return writer.format("parquet").toTable(warehouse.qualified(LIVE_TRANSACTIONS))


def keep_current(
    raw: DataFrame, live: IncrementalTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the incremental table `live`.

    Late data is always accepted, so a state store could never evict state and would only duplicate
    the table. The table holds the state instead, and each micro-batch gets the same skew handling
    as a batch job.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is checkpointed, so it survives restarts and changes when batch IDs reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        live.add(batch_df, f"stream {query_id}", batch_id)

    return (
        _create_stream_writer(live.prepare(raw), checkpoint, interval)
        .foreachBatch(merge_batch)
        .start()
    )


def _create_stream_writer(
    df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
