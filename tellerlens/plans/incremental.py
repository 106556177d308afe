"""Aggregates maintained incrementally from transaction batches, without rescanning the history.

Each batch is aggregated and merged into the stored totals. Late-arriving transactions are always
included, and results do not depend on batch boundaries. Batches come from daily deliveries
(`catch_up`) or from a stream (`streaming.sinks`). Accounts are read from the silver table.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tellerlens.functions.dates import today, utc_midnight
from tellerlens.operators import activity, checks, kpis, quality
from tellerlens.operators.activity import TOTAL
from tellerlens.operators.cleaning import clean_transactions
from tellerlens.operators.deliveries import filter_by_delivery_date
from tellerlens.operators.joins import fits_broadcast, semi_join
from tellerlens.plans import intake, upserts
from tellerlens.runtime import materialize, create_local_df
from tellerlens.sources import tables
from tellerlens.sources.warehouse import Properties, Warehouse

_FEED_PROPERTY = "tellerlens.feed"
_LAST_BATCH_PROPERTY = "tellerlens.last_batch"


class IncrementalTable(ABC):
    """An aggregate table that applies each batch from a single feed exactly once.

    The last batch id is stored as a table property, so it is committed atomically with the data.
    The table has one row per `key`, and `source` names the raw table whose schema the feed uses.
    """

    table: str
    key: str
    source = tables.BRONZE_TRANSACTIONS

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def read(self) -> DataFrame:
        """Return the current result without the internal columns used for merging."""
        return self.warehouse.read(self.table).drop("amounts", *TOTAL)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Clean raw batch or streaming transactions and select the columns for `load` and `add`."""
        return clean_transactions(raw_df).select("accountId", "amount", "txn_time")

    def load(self, history: DataFrame) -> None:
        """Rebuild the table from the full history of cleaned transactions."""
        self.warehouse.replace(self.table, self._opening(history))
        self.publish()

    def reload(self) -> None:
        """Rebuild the table from the silver transactions."""
        self.load(self.warehouse.read(tables.SILVER_TRANSACTIONS))

    def add(self, transactions: DataFrame, feed: str, batch_id: int) -> None:
        """Merge cleaned transactions, unless this or a later batch of the feed was already applied."""
        last_batch_id = self._last_batch(feed)
        if last_batch_id is None or batch_id > last_batch_id:
            self._merge(
                self._summary(transactions),
                {_FEED_PROPERTY: feed, _LAST_BATCH_PROPERTY: str(batch_id)},
            )
        self.publish()

    def catch_up(self, deliveries: DataFrame, through: date) -> None:
        """Ingest unprocessed raw transactions with a `delivery_date` on or before `through`.

        This includes late-arriving rows for dates that were already ingested. To detect them,
        `<table>_intake` records the account, amount and time of every ingested row.
        """
        feed = "deliveries"
        ingest_table = f"{self.table}_intake"
        last_merged_batch_id = self._last_batch(feed) or 0
        eligible_df = _with_delivery_date(
            filter_by_delivery_date(deliveries, None, through)
        )
        intake.ingest_deliveries(self.warehouse, ingest_table, eligible_df)
        latest_batch_id = intake.last_batch(self.warehouse, ingest_table)
        self.add(
            intake.rows_after(self.warehouse, ingest_table, last_merged_batch_id),
            feed,
            latest_batch_id,
        )

    def publish(self) -> None:
        """Refresh any outputs derived from the table. Also runs when a batch is replayed."""

    @abstractmethod
    def _summary(self, transactions: DataFrame) -> DataFrame:
        """Aggregate only the given transactions into the table's schema."""

    @abstractmethod
    def _merged(self, df: DataFrame) -> DataFrame:
        """Combine partial aggregates into one row per key."""

    def _opening(self, history: DataFrame) -> DataFrame:
        return self._summary(history)

    def _merge(self, batch_totals: DataFrame, progress: Properties) -> None:
        """Merge batch totals. For a large table, only the affected rows are shuffled and written."""
        if not self.warehouse.exists(self.table):
            self.warehouse.replace(self.table, batch_totals, progress)
        elif fits_broadcast(existing := self.warehouse.read(self.table)):
            self.warehouse.replace(
                self.table, self._merged(existing.unionByName(batch_totals)), progress
            )
        else:
            batch_totals = materialize(batch_totals)
            merged = self._merged(
                semi_join(existing, batch_totals, self.key).unionByName(batch_totals)
            )
            self.warehouse.patch(self.table, self.key, batch_totals, merged, progress)

    def _accounts(self) -> DataFrame:
        return self.warehouse.read(tables.SILVER_ACCOUNTS)

    def _accounts_of(self, transactions: DataFrame) -> DataFrame:
        """Return the accounts, filtering a large table to the batch's ids to reduce the shuffle."""
        accounts = self._accounts()
        if fits_broadcast(accounts):
            return accounts
        referenced_ids = materialize(
            transactions.selectExpr("accountId AS id").distinct()
        )
        return semi_join(accounts, referenced_ids, "id")

    def _last_batch(self, feed: str) -> int | None:
        properties = self.warehouse.properties(self.table)
        if _FEED_PROPERTY not in properties:
            return None
        if properties[_FEED_PROPERTY] != feed:
            raise ValueError(
                f"{self.table} is fed by {properties[_FEED_PROPERTY]}, and {feed} could bring the same"
                " transactions again. Reload the table to change its feed."
            )
        return int(properties[_LAST_BATCH_PROPERTY])


class IncrementalCustomerRfm(IncrementalTable):
    """Customer RFM measures, with each customer's `last_txn_time`.

    Recency is relative to `run_date`, which defaults to the date of each update. A transaction
    stays attributed to the customer who owned the account when it was ingested.
    """

    table = "live_customer_rfm"
    key = "customerId"

    def __init__(self, warehouse: Warehouse, run_date: date | None = None):
        super().__init__(warehouse)
        self.run_date = run_date

    def publish(self) -> None:
        """Recompute recency for all customers if the date has changed."""
        existing = self.warehouse.read(self.table)
        recency = kpis.days_since_last_transaction(self.run_date or today())
        if not existing.filter(col("recency_days") != recency).isEmpty():
            updated = existing.withColumn("recency_days", recency)
            self.warehouse.replace(
                self.table, updated, self.warehouse.properties(self.table)
            )

    def _summary(self, transactions: DataFrame) -> DataFrame:
        by_account = activity.per_account(transactions, self._accounts_of(transactions))
        return self._measures(activity.roll_up(by_account, self.key))

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._measures(activity.roll_up(self._as_activity(df), self.key))

    def _measures(self, totals: DataFrame) -> DataFrame:
        measures = kpis.rfm_columns(self.run_date or today())
        return totals.select(self.key, *measures, "last_txn_time", "amounts", *TOTAL)

    @staticmethod
    def _as_activity(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {"frequency": "transactions", "monetary": "total_amount"}
        )


class IncrementalMonthlyTrend(IncrementalTable):
    """Monthly trend, with `added_transactions` counting transactions since the last full load."""

    table = "live_monthly_trend"
    key = "month"

    def _summary(self, transactions: DataFrame) -> DataFrame:
        derived_columns = {
            "month": utc_midnight("month"),
            "added_transactions": col("transactions"),
        }
        matched = activity.matched(transactions, self._accounts_of(transactions))
        return self._merged(matched.withColumns(derived_columns))

    def _opening(self, history: DataFrame) -> DataFrame:
        return self._summary(history).withColumn("added_transactions", expr("0L"))

    def _merged(self, df: DataFrame) -> DataFrame:
        totals = df.groupBy(self.key).agg(
            *_sum_aggs(*activity.SUMS, "added_transactions")
        )
        return totals.select(
            self.key,
            "transactions",
            expr(TOTAL.value()).alias("total_amount"),
            activity.mean_amount().alias("avg_amount"),
            "added_transactions",
            "amounts",
            *TOTAL,
        )


class IncrementalBranchSummary(IncrementalTable):
    """Branch summary, recomputed from stored totals per account id and the current accounts.

    Distinct counts are not additive, and per-branch totals cannot handle an account changing branch.
    Per-account totals solve both problems and retain transactions for late-arriving accounts.
    A batch or `change_accounts` recomputes only the affected branches. If the accounts were modified
    elsewhere, or a run was interrupted, the next `publish` recomputes all branches.
    """

    table = "live_account_totals"
    key = "accountId"
    summary = "live_branch_summary"
    _sources = (table, tables.SILVER_ACCOUNTS)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.summary)

    def change_accounts(self, raw_changes: DataFrame) -> None:
        """Merge a batch of raw account changes into silver and update the branch summary."""
        with self._restating(raw_changes.select("id")):
            upserts.merge_accounts(self.warehouse, raw_changes)
        self.publish()

    def publish(self) -> None:
        if not self.warehouse.is_current(self.summary, *self._sources):
            summary_df = _compute_branch_summary(
                self.warehouse.read(self.table), self._accounts()
            )
            self.warehouse.replace(
                self.summary, summary_df, self.warehouse.built_from(*self._sources)
            )

    def _summary(self, transactions: DataFrame) -> DataFrame:
        return activity.aggregate_by_account(transactions)

    def _merged(self, df: DataFrame) -> DataFrame:
        return activity.roll_up(df, self.key).drop("total_amount")

    def _merge(self, batch_totals: DataFrame, progress: Properties) -> None:
        batch_totals = materialize(batch_totals)
        with self._restating(batch_totals.selectExpr("accountId AS id")):
            super()._merge(batch_totals, progress)

    @contextmanager
    def _restating(self, account_ids: DataFrame) -> Iterator[None]:
        """Wrap a change to the given accounts, then recompute their old and new branches."""
        warehouse = self.warehouse
        previous_accounts = self._accounts()
        use_partial_refresh = warehouse.is_current(
            self.summary, *self._sources
        ) and not fits_broadcast(previous_accounts)
        yield
        if use_partial_refresh:
            account_versions = previous_accounts.unionByName(
                self._accounts(), allowMissingColumns=True
            )
            affected_branches = materialize(
                semi_join(account_versions, account_ids, "id")
                .select("branchNumber")
                .distinct()
            )
            accounts = semi_join(self._accounts(), affected_branches, "branchNumber")
            branch_account_ids = accounts.selectExpr("id AS accountId")
            summary_df = _compute_branch_summary(
                semi_join(warehouse.read(self.table), branch_account_ids, self.key),
                accounts,
            )
            lineage = warehouse.built_from(*self._sources)
            warehouse.patch(
                self.summary, "branchNumber", affected_branches, summary_df, lineage
            )


class IncrementalDeliveryChecks(IncrementalTable):
    """Transaction quality metrics (row counts, nulls, orphans and ranges) per `delivery_date`."""

    table = "live_delivery_checks"
    key = "delivery_date"
    source = tables.NEW_TRANSACTIONS

    def reload(self) -> None:
        """Reset to an empty table, since the stored history has no delivery dates."""
        empty_df = create_local_df(
            self.warehouse.spark, [], tables.get_raw_schema(self.source)
        )
        self.load(self.prepare(empty_df))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return _with_delivery_date(raw_df)

    def _summary(self, transactions: DataFrame) -> DataFrame:
        accounts = self._accounts_of(transactions)
        flagged = quality.with_orphan_flag(
            transactions, "accountId", accounts, "is_orphan"
        )
        return self._merged(
            flagged.groupBy(self.key).agg(
                count("*").alias("row_count"),
                count_if("is_orphan").alias("orphan_rows"),
                *checks.typed_null_counts("transactions"),
                *checks.typed_ranges("transactions"),
            )
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.key).agg(
            *_sum_aggs(
                "row_count",
                "null_accountId",
                "null_amount",
                "null_txn_time",
                "orphan_rows",
            ),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            F.min("min_txn_date").alias("min_txn_date"),
            F.max("max_txn_date").alias("max_txn_date"),
        )


def _with_delivery_date(raw_df: DataFrame) -> DataFrame:
    cleaned_df = clean_transactions(raw_df, keep=["delivery_date"])
    return cleaned_df.select("delivery_date", "accountId", "amount", "txn_time")


def _compute_branch_summary(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    return kpis.branch_summary(activity.join_accounts(totals, accounts))


def _sum_aggs(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
