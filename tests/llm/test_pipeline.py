"""Corpus pipeline tests. The corpus, leaked benchmark text and card number are synthetic."""

import pytest

import corpus_pipeline
from tellerlens.runtime import materialize, create_local_df
from tests.llm.corpus import documents, generate_text, with_extra_columns

CARD_NUMBER = "4111111111111111"
BENCHMARK_TEXT = generate_text(999, 30)
CLEAN, JUNK = range(60), range(100, 120)
EXACT_COPY, NEAR_COPY, LEAK, PRIVATE, LONG, NULL_TEXT, EMPTY_TEXT = range(200, 207)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(n, generate_text(n, 1_500 if n < 2 else 80), "ab"[n % 2]) for n in CLEAN]
    rows += [(n, generate_text(n, 80).upper().replace(" ", "!! "), "a") for n in JUNK]
    rows += [
        rows[5],
        (EXACT_COPY, rows[0][1], "b"),
        (NEAR_COPY, f"{rows[1][1]} more", "a"),
        (LEAK, f"{generate_text(LEAK, 80)} {BENCHMARK_TEXT}", "a"),
        (PRIVATE, f"{generate_text(PRIVATE, 80)} {CARD_NUMBER}", None),
        (LONG, generate_text(LONG, 100_000), "c"),
        (NULL_TEXT, None, None),
        (EMPTY_TEXT, "", "a"),
    ]
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN, *JUNK] if n % 3]
    tables = {
        "documents": with_extra_columns(
            documents(spark, rows), "score", "identity", "size"
        ),
        "labels": create_local_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table_name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{table_name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_or_modifies_expected_documents(spark, folder):
    docs_df = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == original_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage[name] = sorted(row.doc_id for row in dropped_df.collect())
    assert dropped_ids_by_stage == {
        "quality": list(JUNK),
        "near_duplicates": [5, EXACT_COPY, NEAR_COPY, EMPTY_TEXT],
        "decontamination": [LEAK],
        "pseudonyms": [],
    }
    assert [row.doc_id for row in docs_df.exceptAll(original_df).collect()] == [PRIVATE]


def test_mix_contains_only_retained_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == {*CLEAN, PRIVATE, LONG}
    assert not any(CARD_NUMBER in piece.text for piece in pieces)
    assert all(piece.n_chars == len(piece.text) for piece in pieces)
    retained_word_count = 2 * 1_500 + 58 * 80 + 81 + 100_000
    assert sum(piece.words for piece in pieces) == pytest.approx(
        1.5 * retained_word_count, abs=400
    )


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
