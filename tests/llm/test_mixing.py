import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlens.llm.apportionment import compute_capped_shares, sainte_lague
from tellerlens.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    extract_mixed_texts,
)
from tests.llm.corpus import documents, generate_text, with_extra_columns
from tests.support import NO_BROADCAST_CONF, assert_same_rows, configured

RECIPE = MixConfig(block_words=16, shards=5)
SOURCE_WEIGHTS = {"big": 1, "middle": 1, "scarce": 3, None: 0.25}


def make_corpus_rows():
    rng = random.Random(1)
    sources = (
        ["big"] * 120
        + ["middle"] * 90
        + ["scarce"] * 5
        + [None] * 30
        + ["unwanted"] * 5
    )
    rows = [
        (n, generate_text(n, rng.randrange(1, 60)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        (None, "a\tb\x0bc\xa0d ", "big"),
        (900, None, "big"),
        (901, " ", None),
    ]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, make_corpus_rows()), SOURCE_WEIGHTS, RECIPE
    ).cache()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    seats=st.integers(0, 60),
    parties=st.lists(st.tuples(st.integers(0, 9), st.integers(0, 25)), max_size=8),
)
def test_sainte_lague_matches_sequential_allocation(seats, parties):
    weights = [Fraction(weight) for weight, _ in parties]
    caps = [cap for _, cap in parties]
    allocations = [0] * len(parties)
    for _ in range(seats):
        eligible = [
            i
            for i in range(len(allocations))
            if weights[i] and allocations[i] < caps[i]
        ]
        if eligible:
            allocations[
                max(eligible, key=lambda i: weights[i] / (2 * allocations[i] + 1))
            ] += 1
    assert sainte_lague(seats, weights, caps) == allocations


def test_sainte_lague_scales_to_large_totals():
    weights = [Fraction(3), Fraction(1), Fraction(2)]
    assert sainte_lague(6 * 10**12, weights, [10**13] * 3) == [
        3 * 10**12,
        10**12,
        2 * 10**12,
    ]


def test_capped_shares_redistribute_excess_within_caps():
    weights = [Fraction(3), Fraction(1), Fraction(2)]
    assert compute_capped_shares(Fraction(120), weights, [10, 500, 60]) == [10, 50, 60]
    assert compute_capped_shares(Fraction(999), weights, [10, 500, 60]) == [10, 500, 60]


def test_source_word_counts_match_targets_within_tolerance(mix):
    rows = mix.collect()
    expected_sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in make_corpus_rows()
    ]
    assert_same_rows([(row.doc_id, row.size) for row in rows], expected_sizes)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= 1.5 * RECIPE.block_words
        )
    assert targets["unwanted"] == 0 and targets["big"] == pytest.approx(
        4 * targets[None]
    )
    assert all(row.taken == 2 * row.size for row in rows if row.source == "scarce")
    assert all(
        row.size <= row.taken <= 2 * row.size for row in rows if row.source == "big"
    )


def test_blocks_are_full_and_shards_are_balanced(mix):
    blocks = defaultdict(list)
    for row in mix.collect():
        for piece in row.pieces:
            offsets = range(piece.block_offset, piece.block_offset + piece.words)
            blocks[piece.shard, row.source, piece.block] += offsets
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    partial_block_counts = Counter(
        key[1] for key, offsets in blocks.items() if len(offsets) != RECIPE.block_words
    )
    assert max(partial_block_counts.values(), default=0) <= 1
    shard_sizes = Counter(shard for shard, _, _ in blocks)
    assert (
        len(shard_sizes) == 5
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    block_counts = Counter(key[:2] for key in blocks)
    assert all(
        abs(block_counts[shard, "big"] / 4 - block_counts[shard, None]) <= 1.25
        for shard in range(5)
    )


def test_extracted_texts_match_piece_word_ranges(mix):
    words_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text, _ in make_corpus_rows()
    }
    pieces = extract_mixed_texts(mix).collect()
    for piece in pieces:
        expected = words_by_doc[piece.doc_id][
            piece.first_word : piece.first_word + piece.words
        ]
        assert piece.text.encode().split() == expected != []
    assert sum(piece.words for piece in pieces) == sum(
        row.taken for row in mix.collect()
    )


def test_sampling_depends_on_seed_not_input_layout(spark, mix):
    shuffled_df = documents(spark, make_corpus_rows()[::-1]).repartition(5)
    extra_columns_df = with_extra_columns(
        shuffled_df, "size", "lot", "stripe", "target", "shard", "a.b"
    )
    with configured(spark, NO_BROADCAST_CONF):
        rerun_df = mix_sources(extra_columns_df, SOURCE_WEIGHTS, RECIPE)
        assert_same_rows(rerun_df.drop("document"), mix.drop("document"))
    assert dict(extract_mixed_texts(rerun_df).dtypes).items() >= {
        ("shard", "int"),
        ("a.b", "string"),
    }
    reseeded_df = mix_sources(
        shuffled_df, SOURCE_WEIGHTS, MixConfig(block_words=16, shards=5, seed=7)
    )
    assert (
        reseeded_df.select("doc_id", "taken")
        .exceptAll(mix.select("doc_id", "taken"))
        .count()
        > 20
    )


def test_single_long_document_is_partially_repeated_to_meet_target(spark):
    (row,) = mix_sources(
        documents(spark, [(1, generate_text(1, 102_400), "a")]), {"a": 1}
    ).collect()
    assert (row.size, row.target, row.taken) == (102_400, 153_600, 153_600)


def test_assigns_cyclic_weights_in_code_point_order(spark):
    docs_df = documents(
        spark, [(1, None, source) for source in ["b", None, "Z", "é", "a"]]
    )
    weights = assign_cyclic_weights(docs_df, [3, 1, 2])
    assert weights == {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}
    assert {
        (row.target, row.taken) for row in mix_sources(docs_df, weights).collect()
    } == {(0, 0)}
