"""Small raw test tables. All records, account numbers and malformed values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet

from tellerlens.sources import tables

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "boolean": pyarrow.bool_(),
}


def write(output_dir: Path, records: dict[str, list[dict]]) -> str:
    """Write all raw tables. Tables without records are empty, and missing fields are null."""
    for table_name, columns in tables.RAW_TABLES.items():
        schema = pyarrow.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
        )
        arrow_table = pyarrow.Table.from_pylist(records.get(table_name, []), schema)
        pyarrow.parquet.write_table(arrow_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def _make_records(fields: str, *rows: tuple) -> list[dict]:
    return [dict(zip(fields.split(), row, strict=True)) for row in rows]


# Small enough to calculate every expected result by hand.
SMALL_BANK = {
    tables.BRONZE_CUSTOMERS: _make_records(
        "id birthDate",
        (1, "3/4/1980"),
        (2, "4/5/2006"),
        (3, "6/1/2010"),
        (4, "1/1/1900"),
        (5, None),
        (6, "12/31/1990"),
        (7, "7/7/1975"),
        (7, "7/7/1975"),
    ),
    tables.BRONZE_ACCOUNTS: _make_records(
        "id cust_id branchNumber",
        (101, 1, "10"),
        (102, 1, "20"),
        (103, 2, "10"),
        (104, 3, "20"),
        (104, 3, "20"),
        (105, 4, None),
        (106, 5, "10"),
        (107, 6, "20"),
        (108, 9, "10"),
        (109, None, "20"),
    ),
    tables.BRONZE_TRANSACTIONS: _make_records(
        "accountId currencyAmount originationDateTime",
        (101, "100", "2024-01-10 09:00:00"),
        (101, "200", "2024-02-29 23:59:59"),
        (101, "50", None),
        (102, "300", "2024-03-30 12:00:00"),
        (103, "40", "2024-03-29 08:00:00"),
        (104, "25", "2024-03-28 10:00:00"),
        (105, "900", "2024-01-05 10:00:00"),
        (106, "80", "2024-02-10 10:00:00"),
        (106, "-20", "2024-02-15 10:00:00"),
        (106, None, "2024-02-20 10:00:00"),
        (107, None, "2024-03-01 00:00:00"),
        (108, "70", "2024-02-01 10:00:00"),
        (109, "30", "2024-01-20 10:00:00"),
        (100, "999", "2024-03-31 10:00:00"),
        (None, "5", "2024-03-15 10:00:00"),
    ),
}


def messy(seed: int = 7) -> dict[str, list[dict]]:
    """Generate bank data with many invalid values, duplicates and ties.

    The data is skewed: about a third of the transactions belong to one account.
    """
    rng = random.Random(seed)
    customer_ids = [-(2**63), 2**63 - 1, *range(1, 70)]
    account_ids = [2**63 - 1, *range(1000, 1120)]

    def maybe_corrupt(value, *dirty_values):
        return value if rng.random() < 0.85 else rng.choice([None, *dirty_values])

    def random_label():
        return rng.choice(
            [None, "", "Café", "Cafe\u0301", "café", "Café ", "a|b", 'say "hi", 東京']
        )

    def random_amount():
        cents = rng.choice([500, 1001, 1005, -250, 0, rng.randrange(-5_000, 900_000)])
        text = rng.choice(["{:.2f}", " {:.2f} ", "{:+.2f}"]).format(cents / 100)
        return maybe_corrupt(
            text, "", "N/A", "1,200.50", "$12", "(3.5)", "1250E-2", "1.005", "-0.000125"
        )

    def random_date():
        day = date(1915, 1, 1) + timedelta(days=rng.randrange(41_000))
        text = f"{day.month}/{day.day}/{day.year}"
        return maybe_corrupt(text, "", "2/30/2020", "3/4/20", " 3/4/2020")

    def random_timestamp():
        timestamp = datetime(2023, 1, 1) + timedelta(hours=12 * rng.randrange(930))
        text = timestamp.isoformat(rng.choice("T "))
        text += rng.choice(["", "Z", ".25Z", "-05:00", "+05:30"])
        return maybe_corrupt(
            text, "", "pending", "5/4/2023 10:11", "1970-01-01", " 1969-12-31 23:59:59 "
        )

    def make_customer():
        return dict.fromkeys(tables.CUSTOMER_COLUMNS) | {
            "id": maybe_corrupt(rng.choice(customer_ids)),
            "gender": random_label(),
            "birthDate": random_date(),
            "workActivity": random_label(),
            "totalIncome": random_amount(),
            tables.RAW_PROVINCE_COLUMN: random_label(),
        }

    def make_account():
        return {
            "id": maybe_corrupt(rng.choice(account_ids)),
            "cust_id": maybe_corrupt(rng.choice(customer_ids), 999),
            "branchNumber": maybe_corrupt(
                str(rng.randrange(30)), "", "007", " 7 ", "7.0", "2147483648"
            ),
            "type": random_label(),
            "openDate": random_date(),
            "iban": maybe_corrupt("XX00TEST0000"),
            "balance": random_amount(),
            "currency": rng.choice(["AAA", "AAA", "BBB", "aaa", None]),
        }

    def make_transaction():
        return {
            "accountId": (
                1000
                if rng.random() < 1 / 3
                else maybe_corrupt(rng.choice(account_ids), 5)
            ),
            "description": random_label(),
            "currencyAmount": random_amount(),
            "originationDateTime": random_timestamp(),
            "categoryTags": random_label(),
            "locationRegion": random_label(),
            "locationCity": random_label(),
            "merchantId": maybe_corrupt(
                f"m{rng.randrange(15)}", "", "M1", "\uff4d1", "\U0001d5c61"
            ),
        }

    def with_delivery_date(record):
        return {"delivery_date": date(2024, 4, rng.randint(1, 6))} | record

    def make_cdc_feed(make_record, count):
        feed = []
        for update_id in range(count):
            record = make_record()
            is_deleted = rng.random() < 0.25
            record = {"id": record["id"]} if is_deleted else record
            feed.append(
                with_delivery_date(
                    {"update_id": update_id, "is_deleted": is_deleted} | record
                )
            )
        corrections = [
            change
            | make_record()
            | {"id": change["id"], "delivery_date": date(2024, 4, 7)}
            for change in rng.sample(feed, 5)
        ]
        return with_duplicates(feed + corrections)

    def with_duplicates(records):
        return records + rng.choices(records, k=len(records) // 10)

    def make_csv_line():
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(make_transaction().values())
        valid_line = buffer.getvalue()
        malformed_lines = [
            valid_line + ",extra",
            valid_line.replace(",", ";"),
            '7,"unclosed,1,,,,,',
            "1E+3,,,,,,,",
        ]
        return (
            maybe_corrupt(
                valid_line, ",".join(tables.TRANSACTION_COLUMNS), *malformed_lines
            )
            or ""
        )

    accounts = [make_account() for _ in range(130)]
    accounts += [
        make_account() | {"id": 1000, "cust_id": customer_id}
        for customer_id in (1, 1, 2)
    ]
    transactions = [make_transaction() for _ in range(900)]
    # Dedicated customers whose only transaction has a null timestamp or a null/non-finite amount.
    edge_cases = [{"originationDateTime": None}, {"currencyAmount": None}]
    edge_cases += [
        {"currencyAmount": text} for text in ("NaN", "Infinity", "-Infinity")
    ]
    for key, overrides in enumerate(edge_cases, start=2000):
        accounts.append(
            make_account() | {"id": key, "cust_id": key, "branchNumber": str(key)}
        )
        base_fields = {
            "accountId": key,
            "originationDateTime": f"2023-06-0{key - 1999}",
        }
        transactions.append(make_transaction() | base_fields | overrides)

    return {
        tables.BRONZE_CUSTOMERS: with_duplicates([make_customer() for _ in range(90)]),
        tables.BRONZE_ACCOUNTS: with_duplicates(accounts),
        tables.BRONZE_TRANSACTIONS: with_duplicates(transactions),
        tables.NEW_TRANSACTIONS: with_duplicates(
            [with_delivery_date(make_transaction()) for _ in range(200)]
        ),
        tables.ACCOUNT_UPDATES: make_cdc_feed(make_account, 120),
        tables.CUSTOMER_UPDATES: make_cdc_feed(make_customer, 80),
        tables.TRANSACTION_LINES: [
            {"file_name": file_name, "line_no": line_no, "raw_line": make_csv_line()}
            for file_name in ("first.csv", "second.csv")
            for line_no in range(1, 81)
        ],
    }
