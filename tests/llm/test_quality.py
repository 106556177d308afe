"""All high- and low-quality text samples are synthetic."""

import random

import numpy as np
import pytest

from tellerlens.llm import quality
from tellerlens.runtime import create_local_df
from tests.llm.corpus import generate_text, create_texts_df, with_extra_columns

TRAINING_CONFIG = quality.TrainingConfig(steps=1_500, bucket_bits=16)
LABEL_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:4] for _ in range(20)),
)


def example(doc_id):
    text = generate_text(doc_id, random.Random(doc_id).randrange(20, 150))
    return (text, 1) if doc_id % 4 else (TEXT_CORRUPTIONS[doc_id % 3](text.split()), 0)


def tables(spark, doc_ids):
    docs_df = create_texts_df(spark, [(n, example(n)[0]) for n in doc_ids])
    return docs_df, create_local_df(
        spark, [(n, example(n)[1]) for n in doc_ids], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return quality.train(*tables(spark, range(300)), TRAINING_CONFIG)


def test_drops_low_quality_held_out_documents(spark, model):
    held_out_df, _ = tables(spark, range(1_000, 1_200))
    filtered_df = quality.drop_low_quality(
        with_extra_columns(held_out_df, "score"), model, 0.3
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(1_000, 1_200) if n % 4
    }
    assert filtered_df.first().score == "extra"


def test_scores_match_softmax_of_mean_embedding(spark, model):
    text_with_corrupt_tail = f"{generate_text(1, 20_000)} {TEXT_CORRUPTIONS[0](generate_text(2, 200_000).split())}"
    texts = [None, "", " \n", "é", example(1)[0], example(1)[0], text_with_corrupt_tail]
    docs_df = with_extra_columns(
        create_texts_df(spark, [(None, text) for text in texts]), "score"
    )
    scores = [row.score for row in quality.with_quality_score(docs_df, model).collect()]
    for text, score in zip(texts, scores, strict=True):
        vectors = model.embeddings[
            quality.hash_features(text or "", TRAINING_CONFIG.bucket_bits)
        ]
        mean_embedding = vectors.sum(axis=0, dtype=float) / max(len(vectors), 1)
        exp_logits = np.exp(model.output @ mean_embedding + model.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
    assert scores[-1] < 0.3


def test_training_ignores_row_order_and_invalid_labels(spark, model):
    docs_df, labels_df = tables(spark, [*range(299, -1, -1), 5])
    edge_case_docs_df = create_texts_df(
        spark, [(None, "x"), (700, "y"), (701, "z"), (702, None)]
    )
    invalid_labels_df = create_local_df(
        spark, [(None, 1), (700, None), (701, 7), (999, 0)], LABEL_SCHEMA
    )
    docs_df = with_extra_columns(
        docs_df.union(edge_case_docs_df), "label", "quality", "bytes"
    ).repartition(3)
    retrained_model = quality.train(
        docs_df,
        with_extra_columns(labels_df.union(invalid_labels_df), "text"),
        TRAINING_CONFIG,
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_max_examples_and_max_bytes(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda texts, *_: texts)
    training_dfs = tables(spark, range(100))
    assert (
        len(quality.train(*training_dfs, quality.TrainingConfig(max_examples=10))) == 10
    )
    texts = quality.train(*training_dfs, quality.TrainingConfig(max_bytes=5_000))
    assert 3_000 < len("".join(texts).encode()) <= 5_000


def test_training_decodes_invalid_utf8_consistently_with_scoring(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda texts, *_: texts)
    # The 0xFF byte between the two letters is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 0L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert quality.train(docs_df, tables(spark, [0])[1]) == ["a\ufffdb"]


def test_training_without_labels_gives_neutral_scores(spark):
    docs_df, labels_df = tables(spark, range(4))
    untrained_model = quality.train(docs_df, labels_df.limit(0), TRAINING_CONFIG)
    assert {
        row.score
        for row in quality.with_quality_score(docs_df, untrained_model).collect()
    } == {0.5}
