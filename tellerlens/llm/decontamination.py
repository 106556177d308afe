"""Detect training documents that contain exact or near-duplicate copies of benchmark items.

The first pass over the corpus counts the benchmark's n-grams and words; n-grams with a low document
frequency become seeds. The second pass joins every corpus n-gram to the broadcast seeds and aligns
the passage around each hit with the benchmark item. Document text is never shuffled.

Filtering on document frequency alone would discard the seeds of a widely leaked item. A frequent
n-gram is therefore kept if its words are unlikely to co-occur by chance, taking each word's
frequency as the minimum of its frequencies in the corpus and in the rest of the benchmark.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, isnotnull, size

from tellerlens.llm.alignment import MATCH, find_alignment_start, find_best_alignment
from tellerlens.llm.common import apply_text_udf, iter_strings, limit_arrow_batch_size
from tellerlens.runtime import materialize

_MATCHES_SCHEMA = (
    "array<struct<item_id long, score long, similarity double, start long, end long>>"
)

# Kana and Han characters are written without spaces, so each is tokenized as one word.
_CJK_CHAR = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
_NON_ASCII_SYMBOL = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())
_ASCII_SYMBOLS_TO_SPACES = bytes.maketrans(_ASCII_SYMBOLS, b" " * len(_ASCII_SYMBOLS))

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OOV_WORD_ID = 0


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    A seed is an n-gram of `seed_words` words whose document frequency is at most `rare_documents`,
    or at most `max_chance` times the corpus word count. A more frequent n-gram also qualifies if
    the product of its word frequencies is at most `max_chance` or the median for its item, which
    ensures that every item has seeds.

    An alignment scores 2 per matching word and -1 per substitution, insertion or deletion. The
    required score, in matching words, is `min_similarity` times the item length, with a floor of
    `min_words` (or the full length of a shorter item) and a cap of `sufficient_words`.

    Items are broadcast in blocks of about `block_words` words. Each block costs two corpus passes.
    """

    seed_words: int = 3
    rare_documents: int = 10
    max_chance: float = 1e-8
    min_similarity: float = 0.5
    min_words: int = 8
    sufficient_words: int = 25
    block_words: int = 2_000_000

    def required_score(self, item_length: int) -> int:
        required_words = max(
            self.min_similarity * item_length, min(self.min_words, item_length)
        )
        return ceil(MATCH * min(required_words, self.sufficient_words))


class _SeedIndex(NamedTuple):
    """A block of items encoded as word IDs, with an index from seed hash to (item, offset)."""

    vocabulary: dict[bytes, int]
    item_ids: list[int | None]
    items: list[np.ndarray]
    seed_hashes: np.ndarray
    seed_origins: np.ndarray


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a row per matching pair of `docs` (`doc_id`, `text`) and items (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, the `score` of the best alignment, its `similarity` (1 for
    an exact copy of the whole item), and its `start` and `end` offsets in the document's `words`.

    Texts are never truncated. Null and empty texts match nothing, nor do items shorter than a seed.
    Null IDs are passed through, and duplicate rows on either side produce duplicate matches. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    match_dfs = [
        docs.select("doc_id", explode_outer(matches).alias("match")).filter(
            isnotnull("match")
        )
        for matches in _build_match_columns(docs, benchmark, config)
    ]
    return reduce(DataFrame.union, match_dfs).select("doc_id", "match.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that have no match in `find_contamination`.

    Results are materialized between benchmark blocks so that no task needs more than one block.
    """
    first_matches, *remaining_matches = _build_match_columns(docs, benchmark, config)
    clean_df = docs.filter(size(first_matches) == 0)
    for matches in remaining_matches:
        clean_df = materialize(clean_df).filter(size(matches) == 0)
    return clean_df


def words(text: str) -> list[bytes]:
    """Tokenize text into lowercase, UTF-8 encoded alphanumeric words."""
    text = text.lower()
    if not text.isascii():
        text = _CJK_CHAR.sub(r" \g<0> ", _NON_ASCII_SYMBOL.sub(" ", text))
    return text.encode().translate(_ASCII_SYMBOLS_TO_SPACES).split()


def _build_match_columns(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> list[Column]:
    def build_column(index: _SeedIndex) -> Column:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
        return apply_text_udf(
            lambda text: _find_matches(
                text, _SeedIndex(*broadcast_index.value), config
            ),
            _MATCHES_SCHEMA,
            col("text"),
        )

    return [
        build_column(_build_seed_index(docs, block, config))
        for block in _iter_benchmark_blocks(benchmark, config)
    ]


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[list[tuple]]:
    """Yield blocks of (item ID, words) pairs. At least one block is always yielded."""
    block, word_count = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        if len(item := words(text or "")) < config.seed_words:
            continue
        if word_count >= config.block_words:
            yield block
            block, word_count = [], 0
        block.append((item_id, item))
        word_count += len(item)
    yield block


def _build_seed_index(
    docs: DataFrame, block: list[tuple], config: MatchConfig
) -> _SeedIndex:
    unique_words = dict.fromkeys(word for _, item in block for word in item)
    vocabulary = {
        word: word_id
        for word_id, word in enumerate(unique_words, start=_OOV_WORD_ID + 1)
    }
    items = [_encode_words(item, vocabulary) for _, item in block]
    ngrams_by_item = [_hash_ngrams(item, config.seed_words) for item in items]
    ngrams = np.unique(np.concatenate([np.empty(0, np.uint64), *ngrams_by_item]))
    corpus_counts, doc_freqs = _count_corpus_frequencies(
        docs, vocabulary, ngrams, config.seed_words
    )
    corpus_size = max(corpus_counts.sum(), 1)
    max_doc_freq = max(config.rare_documents, config.max_chance * corpus_size)
    benchmark_counts = np.bincount(np.concatenate([[_OOV_WORD_ID], *items]))
    word_freqs = np.minimum(
        corpus_counts / corpus_size, (benchmark_counts - 1) / benchmark_counts.sum()
    )

    hashes = [np.empty(0, np.uint64)]
    origins = [np.empty((0, 2), np.int64)]
    for item_idx, (item, item_ngrams) in enumerate(
        zip(items, ngrams_by_item, strict=True)
    ):
        item_doc_freqs = doc_freqs[ngrams.searchsorted(item_ngrams)]
        ngram_probs = sliding_window_view(word_freqs[item], config.seed_words).prod(
            axis=1
        )
        is_unlikely = ngram_probs <= max(config.max_chance, np.median(ngram_probs))
        seed_offsets = np.flatnonzero(
            (item_doc_freqs > 0) & ((item_doc_freqs <= max_doc_freq) | is_unlikely)
        )
        hashes.append(item_ngrams[seed_offsets])
        origins.append(
            np.column_stack([np.full(len(seed_offsets), item_idx), seed_offsets])
        )
    hashes = np.concatenate(hashes)
    origins = np.concatenate(origins)
    order = np.argsort(hashes)
    item_ids = [item_id for item_id, _ in block]
    return _SeedIndex(vocabulary, item_ids, items, hashes[order], origins[order])


def _count_corpus_frequencies(
    docs: DataFrame,
    vocabulary: Mapping[bytes, int],
    ngrams: np.ndarray,
    ngram_size: int,
) -> list[np.ndarray]:
    """Return the count of each word ID and the document frequency of each of the sorted `ngrams`.

    Counts are pre-aggregated per task, so even a frequent word or n-gram yields one row per task.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast((vocabulary, ngrams))
    ngram_offset = len(vocabulary) + 1
    num_slots = ngram_offset + len(ngrams)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_to_id, benchmark_ngrams = broadcast_lookups.value
        counts = np.zeros(num_slots, np.int64)
        for batch in batches:
            for text in iter_strings(batch.column(0)):
                word_ids = _encode_words(words(text), word_to_id)
                np.add.at(counts, word_ids, 1)
                _, matched_indices = _lookup_ngrams(
                    np.sort(_hash_ngrams(word_ids, ngram_size)), benchmark_ngrams
                )
                # Unlike `add.at`, this counts a repeated index once.
                counts[ngram_offset + matched_indices] += 1
        nonzero_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_slots, "count": counts[nonzero_slots]})

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "slot long, count long"
    )
    totals = (
        partial_counts_df.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    )
    broadcast_lookups.unpersist()
    counts = np.zeros(num_slots, np.int64)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return np.split(counts, [ngram_offset])


def _find_matches(text: str, index: _SeedIndex, config: MatchConfig) -> list[tuple]:
    """Return the best alignment of `text` with each matching item, keeping the first on ties."""
    word_ids = _encode_words(words(text), index.vocabulary)
    matches = []
    for item_idx, starts in sorted(
        _find_seed_hits(word_ids, index, config.seed_words).items()
    ):
        item = index.items[item_idx]
        best_score = config.required_score(len(item)) - 1
        best_span = None
        for span_start, span_end in _get_candidate_spans(starts, len(item)):
            passage = word_ids[span_start:span_end]
            # The number of item words present in the passage gives an upper bound on the score.
            if (
                MATCH * sum(map(set(passage.tolist()).__contains__, item.tolist()))
                <= best_score
            ):
                continue
            score, end = find_best_alignment(item, passage)
            if score > best_score:
                best_score = score
                best_span = (
                    span_start + find_alignment_start(item, passage, end),
                    span_start + end,
                )
        if best_span:
            matches.append(
                (
                    index.item_ids[item_idx],
                    best_score,
                    best_score / (MATCH * len(item)),
                    *best_span,
                )
            )
    return matches


def _find_seed_hits(
    word_ids: np.ndarray, index: _SeedIndex, ngram_size: int
) -> dict[int, set[int]]:
    """Map each item with a seed in the document to the start offsets implied by its hits."""
    hits = defaultdict(set)
    ngrams = _hash_ngrams(word_ids, ngram_size)
    positions, left_bounds = _lookup_ngrams(ngrams, index.seed_hashes)
    right_bounds = index.seed_hashes.searchsorted(ngrams[positions], side="right")
    for position, left, right in zip(
        positions.tolist(), left_bounds, right_bounds, strict=True
    ):
        for item_idx, offset in index.seed_origins[left:right].tolist():
            hits[item_idx].add(position - offset)
    return hits


def _lookup_ngrams(
    ngrams: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the `ngrams` found in `sorted_hashes` and their first indices there."""
    left_bounds = sorted_hashes.searchsorted(ngrams)
    positions = np.flatnonzero(
        sorted_hashes.take(left_bounds, mode="clip") == ngrams
        if len(sorted_hashes)
        else []
    )
    return positions, left_bounds[positions]


def _get_candidate_spans(starts: set[int], item_length: int) -> list[list[int]]:
    """Return a span around each hit, padded by the item length on both sides, merging overlaps."""
    spans = []
    for start in sorted(starts):
        span_start = max(start - item_length, 0)
        span_end = start + 2 * item_length
        if spans and span_start <= spans[-1][1]:
            spans[-1][1] = span_end
        else:
            spans.append([span_start, span_end])
    return spans


def _encode_words(tokens: list[bytes], vocabulary: Mapping[bytes, int]) -> np.ndarray:
    word_ids = map(vocabulary.get, tokens, repeat(_OOV_WORD_ID))
    return np.fromiter(word_ids, np.int64, len(tokens))


def _hash_ngrams(word_ids: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = unsigned_ids = word_ids.view(np.uint64)
    for offset in range(1, ngram_size):
        hashes = hashes[:-1] * _ROLLING_HASH_MULTIPLIER + unsigned_ids[offset:]
    return hashes
