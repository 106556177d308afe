"""Synthetic text and tables for the corpus tests."""

import random
from itertools import product

import duckdb

from tellerlens.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo zu".split()
VOCABULARY = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]


def generate_text(seed, num_words):
    """Generate text from the synthetic vocabulary, deterministically for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def create_texts_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string")


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text, source) tuples."""
    document_rows = [
        (doc_id, text, "xx", source, len(text or "")) for doc_id, text, source in rows
    ]
    return create_local_df(spark, document_rows, DOCUMENT_SCHEMA)


def with_extra_columns(df, *column_names):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def run_duckdb_query(query, **tables):
    """Run a DuckDB query against the given Arrow tables and return all rows."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).fetchall()
