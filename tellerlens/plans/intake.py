"""Ingest tables: the rows ingested from a feed so far, in numbered batches.

Transactions have no primary key, so detecting late-arriving rows requires a record of what was
already ingested. Downstream jobs track the last batch id they processed and read only later batches.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tellerlens.operators.joins import semi_join
from tellerlens.runtime import materialize
from tellerlens.sources.warehouse import Warehouse

BATCH_COLUMN = "intake_batch"

_LAST_BATCH_PROPERTY = "tellerlens.intake_batch"


def last_batch(warehouse: Warehouse, table: str) -> int:
    """Return the latest batch id, or 0 if the table does not exist. Batch ids start at 1."""
    return int(warehouse.properties(table).get(_LAST_BATCH_PROPERTY, 0))


def append(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    batch_id = last_batch(warehouse, table) + 1
    warehouse.append(
        table,
        rows.withColumn(BATCH_COLUMN, lit(batch_id)),
        {_LAST_BATCH_PROPERTY: str(batch_id)},
    )


def rows_after(warehouse: Warehouse, table: str, batch_id: int) -> DataFrame:
    return warehouse.read(table).filter(col(BATCH_COLUMN) > batch_id)


def ingest_deliveries(warehouse: Warehouse, table: str, feed: DataFrame) -> None:
    """Append the rows of `feed` that have not been ingested yet as a single batch.

    For each `delivery_date`, the feed must contain either no rows or all rows received so far.
    Dates are compared by row count, and only those whose count has changed are diffed row by row.
    Duplicates are preserved: each additional occurrence of a row is ingested.
    """
    if not warehouse.exists(table):
        return append(warehouse, table, feed)
    ingested_df = warehouse.read(table).select(feed.columns)
    ingested_counts = _count_by_delivery_date(ingested_df)
    feed_counts = _count_by_delivery_date(feed)
    new_days = [day for day in feed_counts if day not in ingested_counts]
    changed_days = [
        day
        for day in feed_counts
        if ingested_counts.get(day, feed_counts[day]) != feed_counts[day]
    ]
    if new_days or changed_days:
        is_new, has_changed = (
            col("delivery_date").isin(days) for days in (new_days, changed_days)
        )
        late_df = feed.filter(has_changed).exceptAll(ingested_df.filter(has_changed))
        append(warehouse, table, feed.filter(is_new).union(late_df))


@contextmanager
def unseen(
    warehouse: Warehouse, ledger: str, feed: DataFrame, group: str
) -> Iterator[DataFrame]:
    """Yield all rows of each `group` (e.g. a date or file) that is new or whose row count changed.

    Rows may be yielded more than once, so the consumer must be idempotent. The `ledger` table stores
    only the row count per group and is updated after the `with` block succeeds.
    """
    group_counts = materialize(feed.groupBy(group).count())
    if warehouse.exists(ledger):
        feed = semi_join(
            feed, materialize(group_counts.subtract(warehouse.read(ledger))), group
        )
    yield feed
    warehouse.replace(ledger, group_counts)


def _count_by_delivery_date(rows: DataFrame) -> dict[date, int]:
    return dict(rows.groupBy("delivery_date").count().collect())
