import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tellerlens.llm import golay, simhash
from tellerlens.llm.components import connected_components
from tellerlens.runtime import create_local_df
from tests.llm.corpus import generate_text, create_texts_df, with_extra_columns
from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_hamming_pairs(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def make_bit_flip_masks(num_bits, max_flips):
    subsets = (
        subset
        for size in range(max_flips + 1)
        for subset in combinations(range(num_bits), size)
    )
    return [sum(1 << bit for bit in subset) for subset in subsets]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "A b\x0bc",
        "É é a\xa0b c d",
        "a b c d e",
        "x y " * 40,
        generate_text(1, 70_000),
    ],
    ids=lambda text: text[:12],
)
def test_fingerprint_matches_reference_simhash(text):
    assert simhash.fingerprint(text) & UINT64_MASK == reference_simhash(text)


def test_words_within_two_bits_share_a_golay_codeword():
    """The Golay code is linear, so testing one word per syndrome covers all words."""
    words = np.arange(2**11)
    codeword_indices = golay.find_nearby_indices(words)
    assert set((codeword_indices != golay.NO_INDEX).sum(axis=1)) == {1, 6}
    for flip_mask in make_bit_flip_masks(23, 2):
        matches = (
            codeword_indices[:, :, None]
            == golay.find_nearby_indices(words ^ flip_mask)[:, None, :]
        )
        assert (
            (matches.any(axis=2) & (codeword_indices != golay.NO_INDEX))
            .any(axis=1)
            .all()
        )


def test_fingerprints_within_four_bits_share_an_lsh_key():
    base_fingerprint = np.array([-0x3C6EF372FE94F82B])
    neighbours = base_fingerprint ^ np.array(
        make_bit_flip_masks(64, 4), np.uint64
    ).view(np.int64)
    for batch in np.array_split(neighbours, 20):
        keys, row_indices = simhash.compute_lsh_keys(batch)
        assert len(
            np.unique(
                row_indices[
                    np.isin(keys, simhash.compute_lsh_keys(base_fingerprint)[0])
                ]
            )
        ) == len(batch)


@pytest.mark.parametrize(("distance", "cell_rows"), [(4, 32_768), (4, 16), (2, 256)])
def test_spanning_edges_are_sparse_and_preserve_connected_components(
    spark, distance, cell_rows
):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(1_000):
        parent = fingerprints[0] if rng.random() < 0.5 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    df = create_local_df(spark, [(value,) for value in signed], "fingerprint long")
    edges = simhash.find_spanning_edges(df, distance, cell_rows).collect()
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(
        signed, brute_force_hamming_pairs(signed, distance)
    )
    assert len(edges) < 8 * len(signed)


def test_connected_components_of_sorted_chain_star_and_isolated_pairs(spark):
    edges = [(n, n + 1) for n in range(150)] + [(999, n) for n in range(200, 400)]
    edges += [(500, 501), (501, 500), (600, 600)]
    labels = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        n: {m for m in labels if labels[m] == labels[n]} for n in labels
    } == expected


def make_near_duplicate_rows():
    rows = [(n, generate_text(n, 300)) for n in range(30)]
    rows += [
        (100 + n, f"{generate_text(n % 3, 300)} {generate_text(500 + n, 3)}")
        for n in range(60)
    ]
    rows += [
        (200 + n, generate_text(5, 300).replace("b", "B").replace(" ", "\n"))
        for n in range(300)
    ]
    return [
        *rows,
        rows[7],
        (900, None),
        (901, ""),
        (None, generate_text(8, 300)),
        (None, "alone"),
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (doc_id, reference_simhash(text)) for doc_id, text in make_near_duplicate_rows()
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = reference_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints)
    )
    assert max(map(len, components.values())) > 10
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (k for k, v in rows if v in components[fingerprint] and k is not None),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    ]
    docs_df = with_extra_columns(
        create_texts_df(spark, make_near_duplicate_rows()),
        "fingerprint",
        "component_id",
    )
    with configured(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        actual = simhash.find_near_duplicate_groups(docs_df).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint & UINT64_MASK, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = with_extra_columns(
        create_texts_df(spark, make_near_duplicate_rows()),
        "identity",
        "row",
        "stays",
        "a.b",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    component_ids_df = (
        simhash.find_near_duplicate_groups(docs_df).select("component_id").distinct()
    )
    assert_same_rows(deduplicated_df.select("doc_id"), component_ids_df)


def test_rejects_hamming_distance_above_supported_maximum(spark):
    with pytest.raises(ValueError, match="up to 4 bits"):
        simhash.find_spanning_edges(spark.range(1).toDF("fingerprint"), 5, 100)
