"""Decontamination tests. Benchmark items and contaminated documents are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlens.llm.alignment import find_alignment_start, find_best_alignment
from tellerlens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    words,
)
from tellerlens.runtime import create_local_df
from tests.llm.corpus import (
    VOCABULARY,
    generate_text,
    create_texts_df,
    with_extra_columns,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (0, generate_text(900, 40)),
    (1, generate_text(901, 16)),
    (2, generate_text(902, 200)),
]


def reference_alignment(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal = prev_row[column] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[column + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def make_edited_documents():
    item = BENCHMARK_ITEMS[0][1].split()
    long_item = BENCHMARK_ITEMS[2][1].split()
    contaminated_passages = [
        item,
        [f"“{word.upper()}”," for word in item],
        ["changed" if index % 4 == 3 else word for index, word in enumerate(item)],
        [word for index, word in enumerate(item) if index % 6],
        [
            f"{word} added" if index % 5 == 0 else word
            for index, word in enumerate(item)
        ],
        item[25:] + item[:25],
        [*item, generate_text(1, 200), BENCHMARK_ITEMS[1][1]],
        long_item[80:110],
    ]
    clean_passages = [item[:9], item[::-1], sorted(item), long_item[80:95], []]
    return [
        (
            doc_id,
            f"{generate_text(doc_id, 100)} {' '.join(passage)} {generate_text(doc_id + 50, 30)}",
        )
        for doc_id, passage in [
            *enumerate(contaminated_passages),
            *enumerate(clean_passages, start=20),
        ]
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 4), max_size=30)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, end = find_best_alignment(np.array(item), np.array(passage))
    start = find_alignment_start(np.array(item), np.array(passage), end)
    assert (
        score
        == reference_alignment(item, passage)
        == reference_alignment(item, passage[start:end])
    )


@pytest.mark.parametrize("block_words", [10**6, 30])
def test_seeded_search_matches_brute_force_alignment(spark, block_words):
    docs = make_edited_documents()
    config = MatchConfig(block_words=block_words)
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in docs
        for item_id, item in BENCHMARK_ITEMS
        if (score := reference_alignment(words(item), words(text)))
        >= config.required_score(len(words(item)))
    ]
    assert {doc_id for doc_id, _, _ in expected} == set(range(8))
    input_dfs = create_texts_df(spark, docs), create_local_df(
        spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA
    )
    matches = find_contamination(*input_dfs, config).collect()
    assert_same_rows([row[:3] for row in matches], expected)
    assert min(matches) == (0, 0, 80, 1.0, 100, 140)
    assert sorted(drop_contaminated(*input_dfs, config).collect()) == docs[8:]


def test_detects_edited_item_present_in_most_documents(spark):
    edited_words = make_edited_documents()[2][1].split()[100:140]
    docs_df = create_texts_df(
        spark,
        [(n, " ".join(edited_words)) for n in range(300)]
        + [(300, generate_text(1, 50))],
    )
    assert (
        find_contamination(
            docs_df, create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).count()
        == 300
    )


def test_rare_ngrams_of_common_words_are_used_as_seeds(spark):
    def generate_common_text(seed, num_words):
        return " ".join(random.Random(seed).choices(VOCABULARY[:40], k=num_words))

    items = [(n, generate_common_text(n, 40)) for n in range(20)] + [
        (20, f"{generate_common_text(20, 30)} {generate_text(20, 60)}")
    ]
    docs = [(n, generate_common_text(100 + n, 80)) for n in range(30)] + [
        (30, generate_common_text(20, 30))
    ]
    matches_df = find_contamination(
        create_texts_df(spark, docs), create_local_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(matches_df.select("doc_id", "item_id", "score"), [(30, 20, 60)])


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    chinese_text = "春眠不觉晓处处闻啼鸟"
    items = [
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[1],
        (None, chinese_text),
        (5, None),
        (6, ""),
        (7, "too short"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (None, f"诗曰：{chinese_text}。"),
    ]
    rows.append((4, f"{generate_text(4, 300_000)} {BENCHMARK_ITEMS[1][1]}"))
    docs_df = with_extra_columns(
        create_texts_df(spark, rows), "item_id", "match", "score"
    )
    benchmark_df = with_extra_columns(
        create_local_df(spark, items, BENCHMARK_SCHEMA), "doc_id"
    )
    matches_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "item_id", "start"
    )
    assert_same_rows(matches_df, [(4, 1, 300_000), (4, 1, 300_000), (None, None, 2)])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id < 4")
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
