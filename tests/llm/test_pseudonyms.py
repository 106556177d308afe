"""All numbers and addresses here are synthetic or published test values."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, expr, lit

from tellerlens.llm.feistel import Feistel
from tellerlens.llm.pseudonyms import DAY_RADICES, FIRST_DAY, pseudonymize, restore
from tests.llm.corpus import (
    documents,
    generate_text,
    create_texts_df,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_query_plan

KEY = "a key for tests"

CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
IBANS = [
    "GB82WEST12345698765432",
    "GB82 WEST 1234 5698 7654 32",
    "DE89370400440532013000",
]
PHONES = [
    "+1 (202) 555-0143",
    "202-555-0143",
    "(202) 555 0143",
    "+12025550143",
    "+44 20 7946 0958",
]
IP_ADDRESSES = ["192.0.2.17", "203.0.113.255"]
SSNS = ["078-05-1120", "667-01-0001"]
DATES = {
    "1987-11-23": "%Y-%m-%d",
    "11/23/1987": "%m/%d/%Y",
    "23.11.1987": "%d.%m.%Y",
    "November 23, 1987": "%B %d, %Y",
    "23 November 1987": "%d %B %Y",
}
EMAILS = ["kim.lee42@example.org", "KIM.LEE42@EXAMPLE.ORG", "zoë+tag@mail.example.com"]
PII_SAMPLES = [*CARDS, *IBANS, *PHONES, *IP_ADDRESSES, *SSNS, *DATES, *EMAILS]
NON_PII_SAMPLES = [
    "4111111111111112",
    "0.4111111111111111",
    "x4111111111111111",
    "GB83WEST12345698765432",
    "GB82WESTWESTWESTWEST",
    "256.1.1.1",
    "1.2.3.4.5",
    "666-12-3456",
    "123-00-4567",
    "2023-02-30",
    "1850-01-01",
    "13/13/2020",
    "version 4.0 costs 1,200.50",
    "@handle",
    "__@example.org",
]


@pytest.fixture(scope="module")
def new(spark):
    """Map each sample value to its pseudonymized form when embedded in a sentence."""
    values = PII_SAMPLES + NON_PII_SAMPLES
    df = create_texts_df(
        spark, [(n, f"see ({value}), then!!") for n, value in enumerate(values)]
    )
    rows = pseudonymize(df, KEY).collect()
    return {
        values[n]: re.fullmatch(r"see \((.*)\), then!!", text)[1] for n, text in rows
    }


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("radices", [(7,), (17, 43), (10, 3, 26)])
def test_feistel_network_is_invertible_permutation(spark, radices):
    symbols, domain_size = [], 1
    for radix in radices:
        symbols.append(expr(f"id DIV {domain_size} % {radix}"))
        domain_size *= radix
    plaintext_df = spark.range(domain_size).select(array(*symbols).alias("plain"))
    radices_col = lit(list(radices))
    encrypted_df = plaintext_df.withColumn(
        "coded", Feistel(KEY).permute("x", col("plain"), radices_col)
    )
    decrypted_col = Feistel(KEY, inverse=True).permute("x", col("coded"), radices_col)
    rows = encrypted_df.withColumn("back", decrypted_col).collect()
    assert sorted(row.coded for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.coded == row.plain for row in rows) < 7


def test_replaces_only_valid_pii_and_preserves_format(new):
    assert [value for value in PII_SAMPLES if new[value] == value] == []
    assert [value for value in NON_PII_SAMPLES if new[value] != value] == []
    assert [
        v for v in PII_SAMPLES if shape(new[v]) != shape(v) and "November" not in v
    ] == []


def test_pseudonyms_pass_validation_for_each_pii_type(new):
    for card in CARDS:
        weighted_digits = (
            int(d) * (1 + i % 2) for i, d in enumerate(extract_digits(new[card])[::-1])
        )
        assert sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
        assert new[card][0] == card[0]
    for iban in IBANS:
        compact = new[iban].replace(" ", "")
        assert (
            int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
        )
    assert all(
        int(octet) <= 255
        for address in IP_ADDRESSES
        for octet in new[address].split(".")
    )
    assert all(
        re.match(r"(?!000|666|9)...-(?!00)..-(?!0000)", new[ssn]) for ssn in SSNS
    )
    assert new[PHONES[-1]].startswith("+44 ")
    assert new[EMAILS[0]].endswith("@example.org")


def test_pseudonyms_are_consistent_across_formats(new):
    assert len({extract_digits(new[card]) for card in CARDS[:3]}) == 1
    assert len({extract_digits(new[iban]) for iban in IBANS[:2]}) == 1
    assert len({extract_digits(new[phone])[-10:] for phone in PHONES[:4]}) == 1
    assert len({datetime.strptime(new[text], fmt) for text, fmt in DATES.items()}) == 1
    assert new[EMAILS[0]].upper() == new[EMAILS[1]]


def test_spaced_iban_match_ends_at_country_specific_length(spark):
    ibans = ["BE68 5390 0754 7034", "MU17 BOMM 0101 1010 3030 0200 000M UR"]
    suffixes = ["", " 2024", " 50 euros", " SEPA"]
    rows = [(n, iban + suffix) for n, iban in enumerate(ibans) for suffix in suffixes]
    pseudonymized_rows = pseudonymize(create_texts_df(spark, rows), KEY).collect()
    for n, iban in enumerate(ibans):
        texts = [text for doc_id, text in pseudonymized_rows if doc_id == n]
        assert texts[0] != iban
        assert texts == [texts[0] + suffix for suffix in suffixes]


def test_detects_card_anywhere_in_sequence_of_four_digit_groups(spark, new):
    years = " ".join(map(str, range(1900, 2100)))
    templates = [
        "2024 {card}",
        "{card} 1225",
        "7311 0042 {card} 1225 {card} {card}.",
        "2024 {card} {day}",
        "2024 {card} {short_card}",
        "2024 {card} 12345",
        years,
        f"{years} " * 50 + "{card}",
    ]
    values = {"card": CARDS[1], "short_card": CARDS[3], "day": "1987-11-23"}
    df = create_texts_df(
        spark, [(n, template.format(**values)) for n, template in enumerate(templates)]
    )
    pseudonymized_rows = pseudonymize(df, KEY).collect()
    pseudonyms = {name: new[value] for name, value in values.items()}
    assert dict(pseudonymized_rows) == {
        n: template.format(**pseudonyms) for n, template in enumerate(templates)
    }
    assert_same_rows(restore(create_texts_df(spark, pseudonymized_rows), KEY), df)


def test_date_permutation_domain_spans_two_centuries():
    assert (date(2100, 1, 1) - FIRST_DAY).days == DAY_RADICES[0] * DAY_RADICES[1]


def test_full_texts_and_edge_cases_round_trip_only_with_correct_key(spark, new):
    combined_text = " ".join(PII_SAMPLES + NON_PII_SAMPLES)
    rows = [
        (1, combined_text),
        (1, combined_text),
        (None, f"{generate_text(1, 200_000)} {CARDS[0]}"),
    ]
    rows += [(3, ""), (4, None)]
    df = with_extra_columns(
        create_texts_df(spark, [*rows, (5, "1987-11-23T10:00Z")]), "value", "x"
    )
    pseudonymized_df = pseudonymize(df, KEY).cache()
    texts = {row.doc_id: row.text for row in pseudonymized_df.collect()}
    assert texts[1] == " ".join(new[value] for value in PII_SAMPLES + NON_PII_SAMPLES)
    assert (
        texts[None].endswith(new[CARDS[0]])
        and texts[5] == new["1987-11-23"] + "T10:00Z"
    )
    assert_same_rows(restore(pseudonymized_df, KEY), df)
    wrong_key_text = (
        restore(pseudonymized_df, "another key").where("doc_id = 1").first().text
    )
    assert not set(PII_SAMPLES) & set(wrong_key_text.split())


def test_recomputes_n_chars_without_python_udf_or_shuffle(spark):
    pseudonymized_df = pseudonymize(
        documents(spark, [(1, "born 3/4/2020 or May 1, 2020", "a")]), KEY
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_query_plan(pseudonymized_df)
    )
    (row,) = pseudonymized_df.collect()
    assert row.n_chars == len(row.text) != len("born 3/4/2020 or May 1, 2020")
