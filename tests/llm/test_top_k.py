import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tellerlens.llm import queries, queries_sql
from tellerlens.llm.top_k import exact_top_k, prune_by_upper_bound
from tellerlens.runtime import create_local_df
from tests.llm.corpus import run_duckdb_query, with_extra_columns
from tests.support import NO_COALESCE_CONF, assert_same_rows, configured

EMBEDDING_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("spread", "slices", "block_values"),
    [(2, 2, 10**6), (100, 3, 1_000), (4 * 10**8, 9, 10**6)],
)
def test_top_k_matches_brute_force(spark, spread, slices, block_values):
    """A third of the vectors are identical; at the largest spread, scores exceed double precision."""
    rng = random.Random(spread)
    vectors = {
        n: [rng.randint(-spread, spread) for _ in range(7)] for n in range(-50, 850)
    }
    vectors |= dict.fromkeys(range(0, 850, 3), vectors[0])
    df = create_local_df(spark, vectors.items(), EMBEDDING_SCHEMA)
    with configured(spark, NO_COALESCE_CONF):
        result_df = exact_top_k(df, df.filter("vec_id < 250"), 4, slices, block_values)
        assert_same_rows(result_df, brute_force_top_k(vectors, range(-50, 250), 4))


def test_pruning_drops_most_candidates_without_false_negatives():
    partial_scores = (
        np.random.default_rng(1).normal(0, 1000, (2, 20, 5_000)).astype(np.int64)
    )
    total_scores = partial_scores.sum(axis=0)
    cutoffs = np.sort(total_scores)[:, -5]
    candidate_mask = prune_by_upper_bound(partial_scores, cutoffs, 2)
    assert (
        candidate_mask[total_scores >= cutoffs[:, None]].all()
        and candidate_mask.mean() < 0.05
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [-5]), (2, [-3]), (3, []), (4, [0, -1, 7])]
    rows += [(5, None), (6, [1, None]), (None, [9, 9])]
    df = with_extra_columns(
        create_local_df(spark, rows, EMBEDDING_SCHEMA), "score", "position", "query_id"
    )
    result_df = exact_top_k(df, df.filter("vec_id IN (1, 5, 6)"))
    assert sorted(result_df.collect()) == [(1, 1, 3, 0), (1, 2, 4, -2), (1, 3, 2, -3)]
    assert exact_top_k(df.limit(0), df).count() == 0


def test_raises_when_scores_overflow_long(spark):
    df = create_local_df(spark, [(1, [2**40]), (2, [2**40])], EMBEDDING_SCHEMA)
    with pytest.raises(PySparkException, match="too large"):
        exact_top_k(df, df)


def test_excludes_null_and_non_finite_embeddings(spark, tmp_path):
    rows = [
        (0, [0.5, -0.3]),
        (1, [-0.001, 0.9]),
        (2, [0.7, 0.1]),
        (50, [math.nan, 1.0]),
    ]
    rows += [(100, None), (3, [1.0, -math.inf]), (4, [None, 1.0])]
    df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = queries.nearest_embeddings(spark, str(tmp_path)).collect()
    assert sorted(actual) == [
        (0, 1, 2, 128 * 179 - 77 * 25),
        (0, 2, 1, -128 - 77 * 230),
    ]
    assert_same_rows(
        actual,
        run_duckdb_query(queries_sql.NEAREST_EMBEDDINGS, embeddings=df.toArrow()),
    )
