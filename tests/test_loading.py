"""Test CSV loading and quarantine. All input lines, including corrupt ones, are synthetic."""

import csv
import io
import random

from tellerlens.operators import csv_records
from tellerlens.plans import csv_load, intake, quarantine
from tellerlens.queries import jobs_sql, records_sql
from tellerlens.queries.extract import Extract
from tellerlens.runtime import create_local_df
from tellerlens.sources.files import read_text
from tellerlens.sources.tables import (
    TRANSACTION_COLUMNS,
    TRANSACTION_LINES,
    get_raw_schema,
)
from tellerlens.sources.warehouse import Warehouse
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    assert_same_rows,
    configured,
    stopping,
)

CSV_HEADER = ",".join(TRANSACTION_COLUMNS)


def export(spark, lines, file_name="a.csv"):
    rows = ((file_name, line_no, line) for line_no, line in enumerate(lines, start=1))
    return create_local_df(spark, rows, get_raw_schema(TRANSACTION_LINES))


def to_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue()


def test_csv_records_round_trip(spark):
    rng = random.Random(11)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        ";",
        "'",
        "a",
        "null",
        "é",
        "𝄞",
        "﻿",
    ]
    records = [
        [rng.choice([None, 0, 2**63 - 1])]
        + ["".join(rng.choices(tokens, k=rng.randrange(5))) or None for _ in range(7)]
        for _ in range(3_000)
    ]
    records.append([1, 'long "and", quoted ' * 20_000, *[None] * 6])
    lines = [
        to_csv_line(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for fields in records
    ]
    parsed_df = csv_records.records(csv_records.validate_lines(export(spark, lines)))
    assert_same_rows(
        parsed_df, [("a.csv", n, *fields) for n, fields in enumerate(records, start=1)]
    )


def test_malformed_lines_are_stored_with_raw_text(spark, warehouse):
    malformed = [
        "1,cut,short",
        "1,,,,,,,,",
        '1,,,,,,,"open',
        '1,,,,,,,"open""',
        "1;;;;;;;",
        " ",
    ]
    bad_ids = ["2.50658E+11,,,,,,,", "9223372036854775808,,,,,,,", "١٢,,,,,,,"]
    status_df = csv_load.run(
        warehouse, export(spark, [*malformed, *bad_ids, CSV_HEADER, "", ",,,,,,,"])
    )
    reasons = ["malformed fields"] * len(malformed) + ["unreadable accountId"] * len(
        bad_ids
    )
    expected = enumerate(zip(malformed + bad_ids, reasons), start=1)
    assert_same_rows(
        warehouse.read(csv_load.REJECTED_TABLE), [("a.csv", n, *r) for n, r in expected]
    )
    assert_same_rows(
        status_df.filter("status = 'loaded'"), [("a.csv", 12, "loaded", *[None] * 8)]
    )


def test_reload_appends_only_new_lines(spark, warehouse):
    lines = [CSV_HEADER, "1,,,,,,,", "1,,,,,,,", "broken", "2,,,,,,,", "broken"]
    csv_load.run(warehouse, export(spark, lines[:4]))
    csv_load.run(warehouse, export(spark, lines))
    status_df = csv_load.run(
        warehouse, export(spark, lines).union(export(spark, lines, "b.csv"))
    )
    statuses = enumerate(
        ["loaded", "loaded", "rejected", "loaded", "rejected"], start=2
    )
    expected = [(name, *status) for status in statuses for name in ("a.csv", "b.csv")]
    assert_same_rows(status_df.select("file_name", "line_no", "status"), expected)


def test_uncommitted_files_do_not_cause_duplicates_on_retry(spark, warehouse):
    first = export(spark, ["1,,,,,,,"])
    second = export(spark, ["2,,,,,,,", "3,,,,,,,"], "b.csv")
    csv_load.run(warehouse, first)
    # Simulate a crash after the second load writes its records but before it commits.
    parsed_df = csv_records.records(csv_records.validate_lines(second))
    with stopping(Warehouse, "_point"):
        intake.append(warehouse, csv_load.LOADED_TABLE, parsed_df)
    assert_same_rows(
        csv_load.run(warehouse, second).select("accountId"), [(1,), (2,), (3,)]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}" if n % 7 else "" for n in range(500)]
        for name in ("a", "b")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with configured(
        spark, NO_COALESCE_CONF | {"spark.sql.files.maxPartitionBytes": "300"}
    ):
        numbered_lines = csv_records.with_line_numbers(
            read_text(spark, str(tmp_path))
        ).collect()
    assert_same_rows(
        [(path[-1], line_no, line) for path, line_no, line in numbered_lines],
        [
            (name, n, line)
            for name in files
            for n, line in enumerate(files[name], start=1)
        ],
    )


def test_quarantine_splits_all_rows_and_rerun_overwrites_both_tables(spark, messy_bank):
    warehouse = Extract(spark, messy_bank).bronze_warehouse()
    quarantine.run(warehouse)
    assert_matches_sql(
        quarantine.run(warehouse), jobs_sql.TRANSACTION_QUARANTINE, messy_bank
    )
    valid_rows_sql = f"""
        FROM ({records_sql.SILVER_TRANSACTIONS}) SEMI JOIN bronze_accounts ON accountId = id
        WHERE amount IS NOT NULL AND txn_time IS NOT NULL"""
    assert_matches_sql(
        warehouse.read(quarantine.ACCEPTED_TABLE), valid_rows_sql, messy_bank
    )
