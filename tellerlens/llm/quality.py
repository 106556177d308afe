"""A fastText-style quality classifier using averaged subword embeddings (Joulin et al., 2017).

Word unigrams, word bigrams and within-word character n-grams are hashed into a shared embedding
table. Each document is represented by the mean of its embeddings, which a softmax layer maps to
low- and high-quality probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64
from xxhash import xxh32_intdigest

from tellerlens.llm.common import apply_text_udf, iter_strings
from tellerlens.runtime import materialize

MAX_CHARACTERS = 4

# Odd multipliers for the rolling hash and the final bit-mixing step.
_ROLL = np.uint32(0x01000193)
_SCRAMBLE = np.uint32(0x9E3779B1)
_REPEATED_WORD = np.uint32(1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model is fitted on the driver, using a seeded sample capped at
    `max_examples` labelled documents and `max_bytes` of total text. Training runs for `steps`
    single-example updates, so a smaller sample gets more epochs."""

    max_examples: int = 5_000
    max_bytes: int = 32 << 20
    steps: int = 6_000
    dimensions: int = 8
    bucket_bits: int = 19
    embedding_rate: float = 500.0
    output_rate: float = 0.005
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """Model weights: `embeddings` has one row per hash bucket; `output` and `bias`, per label."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def hash_features(text: str, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket of each word, word bigram and within-word character 3- and 4-gram.

    Spaces mark word boundaries, and case is preserved. All repeated-word bigrams share a bucket,
    so repetition is detected even for words that were never repeated in the training set.
    """
    words = text.split()
    word_hashes = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))
    left, right = word_hashes[:-1], word_hashes[1:]
    feature_hashes = [
        word_hashes,
        np.where(left == right, _REPEATED_WORD, left * _ROLL + right),
    ]
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    ngram_hashes = code_points[:-1] * _ROLL + code_points[1:]
    within_word = np.ones(len(ngram_hashes), bool)
    for length in range(3, MAX_CHARACTERS + 1):
        within_word = within_word[:-1] & (code_points[length - 2 : -1] != ord(" "))
        ngram_hashes = ngram_hashes[:-1] * _ROLL + code_points[length - 1 :]
        feature_hashes.append(ngram_hashes[within_word])
    return np.concatenate(feature_hashes) * _SCRAMBLE >> 32 - bucket_bits


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality`).

    Features come from the text only. Labels other than 0 and 1, null ids and unmatched ids are
    skipped. Duplicate ids are reduced to their minimum label and minimum text. With no training
    examples, every score is 0.5. The model is deterministic regardless of input row order.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    sample_key = xxhash64("doc_id", lit(config.seed))
    ordered_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(sample_key, "doc_id")
    examples = materialize(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(ordered_labels.limit(config.max_examples)), "doc_id")
        .filter(octet_length("text") <= config.max_bytes)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    sample = (
        _limit_by_bytes(examples, sample_key, config.max_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    return fit(list(iter_strings(sample["text"])), sample["label"].to_pylist(), config)


def _limit_by_bytes(
    examples: DataFrame, sample_key: Column, max_bytes: int
) -> DataFrame:
    """Cap a small sample at `max_bytes` in `sample_key` order, collecting only keys and sizes."""
    total_bytes = 0
    for key, size in sorted(
        examples.select(sample_key, octet_length("text")).collect()
    ):
        total_bytes += size
        if total_bytes > max_bytes:
            return examples.filter(sample_key < key)
    return examples


def fit(
    texts: Sequence[str], labels: Sequence[int], config: TrainingConfig
) -> QualityModel:
    """Minimize cross-entropy loss with SGD, decaying the learning rates linearly to zero.

    Embeddings use a higher learning rate because each gets only a small fraction of the gradient.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    output_weights = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions))
    bias = np.zeros(2)
    shuffled_indices = (index for _ in count() for index in rng.permutation(len(texts)))
    for step, index in zip(range(config.steps if texts else 0), shuffled_indices):
        features = hash_features(texts[index], config.bucket_bits)
        buckets, occurrences = np.unique(features, return_counts=True)
        frequencies = (occurrences / max(len(features), 1)).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(output_weights @ hidden + bias)
        error[labels[index]] -= 1
        error *= 1 - step / config.steps
        embedding_update = (config.embedding_rate * error @ output_weights).astype(
            np.float32
        )
        embeddings[buckets] = vectors - np.outer(frequencies, embedding_update)
        output_weights -= config.output_rate * np.outer(error, hidden)
        bias -= config.output_rate * error
    return QualityModel(embeddings, output_weights, bias)


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is high quality, based on its full `text`.

    Null or empty text is scored by the bias alone. Scoring is deterministic, duplicates are kept,
    and empty input gives empty output. An existing `score` is overwritten; other columns are kept.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Filter `docs` to rows scoring at least `threshold`, leaving their columns unchanged."""
    return docs.filter(_build_score_column(docs, model) >= threshold)


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    """Score `text`. The output layer is linear, so only precomputed bucket margins are broadcast."""
    bucket_bits = len(model.embeddings).bit_length() - 1
    bias = model.bias
    margins = model.embeddings @ (model.output[1] - model.output[0]).astype(np.float32)
    broadcast_margins = docs.sparkSession.sparkContext.broadcast(margins)

    def score_text(text: str) -> float:
        features = hash_features(text, bucket_bits)
        margin = broadcast_margins.value.take(features).sum(dtype=float) / max(
            len(features), 1
        )
        return float(_softmax(bias + (0, margin))[1])

    return apply_text_udf(score_text, "double", col("text"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
