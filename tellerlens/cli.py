"""Run jobs on a catalog namespace, or run a predefined query on a directory of raw tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerlens.functions.dates import today
from tellerlens.operators.csv_records import with_line_numbers
from tellerlens.operators.deliveries import filter_by_delivery_date
from tellerlens.plans import (
    account_history,
    analyst,
    audit,
    campaigns,
    charts,
    clustering,
    csv_load,
    erasure,
    forecasting,
    gold,
    incremental,
    incremental_refresh,
    masters,
    publication,
    quarantine,
    refresh,
    retention,
    segmentation,
    silver,
    trends,
    upserts,
    validation,
)
from tellerlens.queries.catalog import QUERIES
from tellerlens.queries.extract import RUN_DATE, RUN_DATE_SETTING
from tellerlens.sources import tables
from tellerlens.sources.files import read_text
from tellerlens.sources.warehouse import Warehouse
from tellerlens.streaming import landing, sinks

Options = argparse.Namespace

# Jobs that only require a namespace and a run date.
JOBS: dict[str, Callable[[Warehouse, date], DataFrame]] = {
    "refresh": refresh.run,
    "rebuild": lambda warehouse, run_date: refresh.run(
        warehouse, run_date, resume=False
    ),
    "update": incremental_refresh.run,
    "validate": validation.run,
    "silver": silver.run,
    "gold": gold.run,
    "segment": lambda warehouse, _: segmentation.run(warehouse),
    "publish": lambda warehouse, _: publication.run(warehouse),
    "withdraw": lambda warehouse, _: publication.withdraw(warehouse),
    "charts": lambda warehouse, _: charts.run(warehouse),
    "cluster": lambda warehouse, _: clustering.run(warehouse),
    "log-cluster": lambda warehouse, _: clustering.run_log_scaled(warehouse),
    "rescore": lambda warehouse, _: clustering.rescore(warehouse),
    "campaigns": lambda warehouse, _: campaigns.run(warehouse),
    "trends": trends.run,
    "lapse": retention.run,
    "forecast": forecasting.run,
    "masters": masters.run,
    "history": lambda warehouse, _: account_history.run(warehouse),
    "erase": erasure.run,
    "quarantine": lambda warehouse, _: quarantine.run(warehouse),
    "audit": lambda warehouse, _: audit.run(warehouse),
}

# Feeds that these jobs read in addition to the bronze tables.
JOB_FEEDS = {
    "update": tables.FEEDS,
    "history": [tables.ACCOUNT_UPDATES],
    "erase": [tables.CUSTOMER_UPDATES],
}

LIVE_TABLES: dict[
    str, Callable[[Warehouse, date | None], incremental.IncrementalTable]
] = {
    "customers": incremental.IncrementalCustomerRfm,
    "months": lambda warehouse, _: incremental.IncrementalMonthlyTrend(warehouse),
    "branches": lambda warehouse, _: incremental.IncrementalBranchSummary(warehouse),
    "checks": lambda warehouse, _: incremental.IncrementalDeliveryChecks(warehouse),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tellerlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tellerlens").getOrCreate()
    if options.command == "query":
        result = _run_query(spark, options)
    else:
        warehouse = Warehouse.create(spark, options.namespace, options.location)
        if options.raw_folder:
            warehouse.attach_raw(options.raw_folder, options.raw_tables)
        result = options.action(warehouse, options)
    result.show(options.rows, truncate=40)


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    if options.run_date:
        spark.conf.set(RUN_DATE_SETTING, str(options.run_date))
    result = QUERIES[options.name](spark, options.folder)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _run(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run batch jobs in the given order and show the last job's report."""
    run_date = options.run_date or today()
    if options.raw_folder:
        feeds = {feed for name in options.jobs for feed in JOB_FEEDS.get(name, ())}
        warehouse.attach_raw(options.raw_folder, sorted(feeds))
    reports = [JOBS[name](warehouse, run_date) for name in options.jobs]
    return reports[-1]


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Save the result of a SQL query as a table. The query can read the tx_enriched view."""
    analyst.register_enriched_view(*silver.read_transactions_and_accounts(warehouse))
    return analyst.create_table_from_query(warehouse, options.table, options.query)


def _load_csv(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load CSV exports of transactions, and count the stored lines by status."""
    lines = with_line_numbers(read_text(warehouse.spark, options.path))
    return csv_load.run(warehouse, lines).groupBy("status").count()


def _upsert(warehouse: Warehouse, options: Options) -> DataFrame:
    """Upsert the delivered account and customer changes into the silver tables."""
    run_date = options.run_date or today()
    account_updates, customer_updates = (
        filter_by_delivery_date(warehouse.read(feed), options.after, run_date)
        for feed in (tables.ACCOUNT_UPDATES, tables.CUSTOMER_UPDATES)
    )
    upserts.merge_accounts(warehouse, account_updates)
    upserts.merge_customers(warehouse, customer_updates, run_date)
    return audit.run(warehouse, [tables.SILVER_ACCOUNTS, tables.SILVER_CUSTOMERS])


def _update_live_table(warehouse: Warehouse, options: Options) -> DataFrame:
    """Add the transactions delivered before the run date to a live table."""
    run_date = options.run_date or today()
    target = LIVE_TABLES[options.table](warehouse, run_date)
    if options.reload or not warehouse.exists(target.table):
        target.reload()
    target.catch_up(
        warehouse.read(tables.NEW_TRANSACTIONS), through=run_date - timedelta(days=1)
    )
    return target.read()


def _run_stream(warehouse: Warehouse, options: Options) -> DataFrame:
    """Stream Parquet files from a landing directory into a live table."""
    spark = warehouse.spark
    landing_dir = options.landing
    batch_size = options.files_per_batch
    if options.table == "transactions":
        raw = landing.read_landing(
            spark, landing_dir, tables.BRONZE_TRANSACTIONS, batch_size
        )
        sinks.append_typed(
            raw, warehouse, options.checkpoint, options.interval
        ).awaitTermination()
        return warehouse.read(sinks.LIVE_TRANSACTIONS)
    target = LIVE_TABLES[options.table](warehouse, options.run_date)
    if options.reload:
        target.reload()
    raw = landing.read_landing(spark, landing_dir, target.source, batch_size)
    sinks.keep_current(
        raw, target, options.checkpoint, options.interval
    ).awaitTermination()
    return target.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tellerlens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    iso_date = date.fromisoformat

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )

    def add_job_command(
        name: str, action: Callable, *feeds: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, parents=[output_parser], help=action.__doc__
        )
        command.set_defaults(
            action=action, raw_tables=[*tables.BRONZE_TABLES.values(), *feeds]
        )
        command.add_argument(
            "--namespace", required=True, help="schema or catalog.schema"
        )
        command.add_argument(
            "--location", help="where a new namespace keeps its tables"
        )
        command.add_argument(
            "--raw-folder", help="offer the <table>.parquet there as raw tables"
        )
        command.add_argument(
            "--run-date", type=iso_date, help="YYYY-MM-DD; default: today in UTC"
        )
        return command

    commands.add_parser("list", help="List the ready-made queries.")
    query = commands.add_parser(
        "query", parents=[output_parser], help="Show a ready-made query."
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("folder", help="the folder that holds <table>.parquet")
    query.add_argument(
        "--run-date", type=iso_date, help=f"YYYY-MM-DD; default: {RUN_DATE}"
    )
    query.add_argument("--output", help="a new folder for the whole answer, as Parquet")

    add_job_command("run", _run).add_argument("jobs", nargs="+", choices=JOBS)

    sql = add_job_command("sql", _sql)
    sql.add_argument("table")
    sql.add_argument("query")

    add_job_command("load-csv", _load_csv).add_argument(
        "path", help="a file, folder or glob"
    )

    upsert = add_job_command(
        "upsert", _upsert, tables.ACCOUNT_UPDATES, tables.CUSTOMER_UPDATES
    )
    upsert.add_argument(
        "--after", type=iso_date, help="skip the deliveries up to this day"
    )

    catch_up = add_job_command("catch-up", _update_live_table, tables.NEW_TRANSACTIONS)
    catch_up.add_argument("table", choices=LIVE_TABLES)

    stream = add_job_command("stream", _run_stream)
    stream.add_argument("table", choices=["transactions", *LIVE_TABLES])
    stream.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="this stream's own shared folder"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    for command in (catch_up, stream):
        command.add_argument(
            "--reload",
            action="store_true",
            help="restart an aggregate from silver_transactions",
        )
    return parser
