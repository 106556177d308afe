"""Tests for the built-in corpus queries on sample and empty tables."""

import re
import zlib

import pyarrow.parquet as pq
import pytest

from tellerlens.llm import queries, queries_sql
from tellerlens.llm.__main__ import main
from tests.llm.corpus import run_duckdb_query
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    executed_plans,
    get_query_plan,
)


@pytest.mark.parametrize("query", queries.QUERIES)
def test_empty_input_returns_no_rows_and_plans_avoid_cross_joins(
    spark, empty_corpus, query
):
    with configured(spark, NO_BROADCAST_CONF), executed_plans() as plans:
        assert query(spark, empty_corpus).collect() == []
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.benchmark_leaks, queries.page_articles]
)
def test_plan_has_no_text_shuffle_and_at_most_one_python_eval(
    spark, sample_corpus, query
):
    plan = get_query_plan(query(spark, sample_corpus))
    assert not re.search(r"\) Exchange\nInput .*\b(text|html|document)#", plan)
    assert plan.count(") ArrowEvalPython") <= 1


def test_cli_writes_query_output(spark, sample_corpus, tmp_path):
    main(["url_verdicts", sample_corpus, "--output", str(tmp_path / "verdicts")])
    verdicts = pq.read_table(tmp_path / "verdicts")["verdict"].to_pylist()
    assert len(verdicts) == pq.read_table(f"{sample_corpus}/pages.parquet").num_rows
    assert set(verdicts) == {"allow", "block"}


def test_nearest_embeddings_match_reference_sql(spark, sample_corpus):
    embeddings = pq.read_table(f"{sample_corpus}/embeddings.parquet")
    expected = run_duckdb_query(queries_sql.NEAREST_EMBEDDINGS, embeddings=embeddings)
    assert_same_rows(queries.nearest_embeddings(spark, sample_corpus), expected)


def test_predicts_quality_of_held_out_documents(spark, sample_corpus):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_corpus).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = pq.read_table(f"{sample_corpus}/labels.parquet").to_pylist()
    held_out_labels = [label for label in labels if scores[label["doc_id"]].held_out]
    num_correct = sum(
        scores[label["doc_id"]].predicted == label["quality"]
        for label in held_out_labels
    )
    assert num_correct / len(held_out_labels) > 0.97
