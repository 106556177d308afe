"""Exact inner-product search using the three-phase uniform threshold method (Cao and Wang, 2004).

The dimensions are split into slices. For a given query, each slice produces a list of partial
scores, and a vector's total score is the sum of its partial scores across all slices.

1. Each task selects the top entries of its local lists as candidates. The k-th highest candidate
   score is the cutoff, a lower bound on the true k-th highest score.
2. The cutoffs are broadcast. A vector can reach a cutoff only if at least one partial score reaches
   the uniform threshold `cutoff / num_slices`. Replacing each lower partial score with a value just
   below the threshold gives an upper bound on the vector's score.
3. Vectors whose upper bound reaches the cutoff are scored exactly, and the top results are merged.

All partial scores of a vector are computed in one task, so at most k rows per query and task are
shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    isnotnull,
    size,
    transform,
    when,
)

from tellerlens.operators.ranking import POSITION, get_top_n_per_group, with_position
from tellerlens.runtime import materialize, create_local_df

# Maps a tile's partial scores and query range to a mask of the pairs to score exactly.
CandidateSelector = Callable[[Iterator[np.ndarray], slice], np.ndarray]

_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**62
_TILE_QUERIES, _TILE_VECTORS = 256, 2048
_MAX_GATHERED_VALUES = 1 << 20


def quantize(embedding: Column, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if the vector is null or not all finite."""
    all_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    num_slices: int = 2,
    max_block_values: int = 4_000_000,
) -> DataFrame:
    """Return the top `k` inner products per query: `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need `vec_id` and an integer array `vector`. A query never matches its own id, ties
    go to the smaller id, and a query with fewer than `k` candidates returns all of them. Queries
    are broadcast in blocks of at most `max_block_values` components, and each block requires two
    passes over the vectors.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. An error is raised if components are large
    enough that a score could overflow a long. Other columns are ignored. The result is empty if
    either input is empty.
    """
    if min(k, num_slices) < 1:
        raise ValueError("k and slices must be positive.")
    # Only the first k of a set of identical vectors can rank. Keep one extra in case of self-match.
    candidates = get_top_n_per_group(
        _clean_vectors(vectors), ["vector"], ["vec_id"], k + 1
    )
    candidates = materialize(candidates.drop(POSITION))
    schema = "query_id long, rank int, vec_id long, score long"
    results = [
        _search_block(candidates, block, k, num_slices)
        for block in _iter_query_blocks(queries, max_block_values)
    ]
    return reduce(
        DataFrame.union, results, create_local_df(vectors.sparkSession, [], schema)
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_valid = isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    return (
        df.filter(is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(col("vector").cast("array<long>")).alias("vector"))
    )


def _iter_query_blocks(
    queries: DataFrame, max_block_values: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and matrix of each query block, ordered by id."""
    queries = materialize(_clean_vectors(queries))
    num_queries, num_dims = queries.agg(count("*"), F.max(size("vector"))).first()
    block_size = max(1, max_block_values // (num_dims or 1))
    blocks = [queries] if num_queries else []
    if num_queries > block_size:
        ranked = with_position(queries, ["vec_id"], data_type="long")
        starts = range(1, num_queries + 1, block_size)
        blocks = (
            ranked.filter(col(POSITION).between(i, i + block_size - 1)) for i in starts
        )
    for block in blocks:
        table = block.toArrow().sort_by("vec_id")
        yield table["vec_id"].to_numpy(), _to_matrix(
            table["vector"].combine_chunks(), num_dims
        )


def _search_block(
    vectors: DataFrame, block: tuple[np.ndarray, np.ndarray], k: int, num_slices: int
) -> DataFrame:
    sc = vectors.sparkSession.sparkContext
    queries_bc = sc.broadcast(block)

    def compute_top_k(selector: CandidateSelector) -> DataFrame:
        scored = vectors.mapInArrow(
            lambda batches: _scan_partition(
                batches, queries_bc, selector, k, num_slices
            ),
            "query_id long, vec_id long, score long",
        )
        return get_top_n_per_group(scored, ["query_id"], [desc("score"), "vec_id"], k)

    candidates = compute_top_k(lambda scores, _: select_top_entries(scores, k + 1))
    kth = candidates.filter(col(POSITION) == k).select("query_id", "score").toArrow()
    cutoffs = np.full(len(block[0]), -_MAX_SCORE)
    cutoffs[np.searchsorted(block[0], kth["query_id"].to_numpy())] = kth[
        "score"
    ].to_numpy()
    cutoffs_bc = sc.broadcast(cutoffs)

    top_k = compute_top_k(
        lambda scores, tile: prune_by_upper_bound(
            scores, cutoffs_bc.value[tile], num_slices
        )
    )
    result = materialize(top_k.select("query_id", POSITION, "vec_id", "score"))
    queries_bc.unpersist()
    cutoffs_bc.unpersist()
    return result


def select_top_entries(partial_scores: Iterable[np.ndarray], n: int) -> np.ndarray:
    """Phase 1: return a mask of the entries in the top `n` of any slice, for each query (row)."""

    def build_top_n_mask(scores: np.ndarray) -> np.ndarray:
        start = max(0, scores.shape[1] - n)
        mask = np.zeros(scores.shape, bool)
        np.put_along_axis(mask, np.argpartition(scores, start)[:, start:], True, axis=1)
        return mask

    return reduce(np.logical_or, map(build_top_n_mask, partial_scores))


def prune_by_upper_bound(
    partial_scores: Iterable[np.ndarray], cutoffs: np.ndarray, num_slices: int
) -> np.ndarray:
    """Phase 2: return a mask of the vectors whose upper bound reaches the query's cutoff."""
    thresholds = -(-cutoffs[:, None] // num_slices)
    return (
        sum(np.maximum(scores, thresholds - 1) for scores in partial_scores)
        >= cutoffs[:, None]
    )


def _scan_partition(
    batches: Iterable[pa.RecordBatch],
    queries_bc: Broadcast,
    selector: CandidateSelector,
    k: int,
    num_slices: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top `k` matches per query among the pairs chosen by `selector`."""
    query_ids, queries = queries_bc.value
    tiles = [slice(i, i + _TILE_QUERIES) for i in range(0, len(queries), _TILE_QUERIES)]
    top_k = [np.empty((3, 0), np.int64) for _ in tiles]
    for batch in batches:
        for start in range(0, len(batch), _TILE_VECTORS):
            rows = batch.slice(start, _TILE_VECTORS)
            ids = rows["vec_id"].to_numpy()
            vectors = _to_matrix(rows["vector"], queries.shape[1])
            for tile_idx, tile in enumerate(tiles):
                mask = selector(
                    _iter_partial_scores(queries[tile], vectors, num_slices), tile
                )
                query_idx, vector_idx = np.nonzero(
                    mask & (query_ids[tile, None] != ids)
                )
                scores = _compute_exact_scores(
                    queries[tile], vectors, query_idx, vector_idx
                )
                entries = np.stack(
                    [query_ids[tile][query_idx], ids[vector_idx], scores]
                )
                top_k[tile_idx] = _take_top_k(np.hstack([top_k[tile_idx], entries]), k)
    yield pa.record_batch(list(np.hstack(top_k)), names=["query_id", "vec_id", "score"])


def _iter_partial_scores(
    queries: np.ndarray, vectors: np.ndarray, num_slices: int
) -> Iterator[np.ndarray]:
    """Yield each slice's partial scores, multiplying as doubles for speed when that is exact."""
    max_abs = np.abs(vectors.astype(float)).max(axis=0)
    score_bound = (np.abs(queries.astype(float)) @ max_abs).max()
    if score_bound >= _MAX_SCORE:
        raise OverflowError(
            "The vectors are too large for their inner products to fit a long."
        )
    dtype = float if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64
    parts = (
        np.array_split(matrix.astype(dtype), num_slices, axis=1)
        for matrix in (queries, vectors)
    )
    for query_part, vector_part in zip(*parts, strict=True):
        yield (query_part @ vector_part.T).astype(np.int64)


def _compute_exact_scores(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Phase 3: compute the exact score for each pair of query and vector row indices."""
    scores = np.empty(len(query_idx), np.int64)
    chunk_size = max(1, _MAX_GATHERED_VALUES // max(1, queries.shape[1]))
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "ij,ij->i", queries[query_idx[chunk]], vectors[vector_idx[chunk]]
        )
    return scores


def _take_top_k(entries: np.ndarray, k: int) -> np.ndarray:
    query_ids, vector_ids, scores = entries
    sorted_entries = entries[:, np.lexsort([vector_ids, -scores, query_ids])]
    ranks = np.arange(len(query_ids)) - np.searchsorted(
        sorted_entries[0], sorted_entries[0]
    )
    return sorted_entries[:, ranks < k]


def _to_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    """Convert vectors to a dense matrix, zero-padding or truncating to `num_dims` columns.

    Truncation is safe because extra components would only be multiplied by query zero padding.
    """
    lengths = vectors.value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    col_idx = np.arange(len(row_idx)) - (np.cumsum(lengths) - lengths)[row_idx]
    matrix = np.zeros((len(lengths), num_dims), np.int64)
    in_bounds = col_idx < num_dims
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix
