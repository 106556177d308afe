"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Each fingerprint is split into segments of 23, 23 and 18 bits. If two fingerprints differ in at most
four bits, either a segment matches exactly or no segment differs in more than two bits. Using each
segment as an LSH key covers the first case. For the second, the two long segments are decoded to
nearby Golay codewords, and each pair of codeword indices is a key. Candidates that share a key are
then verified by exact Hamming distance.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from tellerlens.llm import golay
from tellerlens.llm.common import apply_text_udf, broadcast_if_small
from tellerlens.llm.components import connected_components
from tellerlens.operators.joins import join_skewed
from tellerlens.runtime import materialize

HASH_SEED = 42
MAX_DISTANCE = 4

_SHINGLE_BATCH_SIZE = 65_535
_ROW_BATCH_SIZE = 250_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# For hot key detection: the expected number of sampled rows for a key that exactly fills a bucket.
_TARGET_SAMPLE_HITS = 128


def fingerprint(text: str, shingle_size: int = 4) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every shingle occurrence
    counts. Text shorter than `shingle_size` words is a single shingle; text with no words returns 0.
    """
    words = text.encode().lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while packed := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    bucket_size: int = 32_768,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Documents are connected if their fingerprints differ in at most `max_distance` bits (up to 4).
    `component_id` is the smallest id in the connected component, including the document's own.
    `bucket_size` does not affect recall; see `find_spanning_edges`.

    Text is never truncated. Null, empty and blank texts have fingerprint 0 and are matched normally.
    Duplicate rows are preserved. `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input gives empty output.
    """
    members = _assign_groups(docs, shingle_size, max_distance, bucket_size)
    return members.select(
        col("identity.doc_id"), "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    bucket_size: int = 32_768,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. If that id has multiple texts in the group, the text hash breaks the
    tie; duplicate rows are reduced to one.
    """
    duplicate_keys = broadcast_if_small(
        _assign_groups(docs, shingle_size, max_distance, bucket_size)
        .groupBy("identity", (col("identity") == col("first")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicate_keys, "identity", "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if not repeated_canonical_keys.isEmpty():
        canonical_copies = keyed_docs.join(
            repeated_canonical_keys, "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each near-duplicate group of distinct `fingerprint` values.

    Tasks emit spanning forests instead of every pair in a dense group. A hot key with more than
    `bucket_size` fingerprints is split into slices, with one bucket for each pair of slices.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints that differ in up to {MAX_DISTANCE} bits."
        )

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_ids, values in _rebatch_by_bucket(batches):
            yield pa.record_batch(
                _build_spanning_forest(bucket_ids, values, max_distance),
                names=["a", "b"],
            )

    bucketed = (
        _assign_buckets(fingerprints, bucket_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return bucketed.mapInArrow(generate_edges, "a long, b long")


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of LSH keys and their fingerprints (31 keys each on average)."""
    segments = [
        (fingerprints.view(np.uint64) >> start & (1 << golay.WORD_BITS) - 1).astype(
            np.int64
        )
        for start in range(0, 64, golay.WORD_BITS)
    ]
    low_indices = golay.find_nearby_indices(segments[0])[:, :, None]
    middle_indices = golay.find_nearby_indices(segments[1])[:, None, :]
    is_valid = (low_indices != golay.NO_INDEX) & (middle_indices != golay.NO_INDEX)
    golay_keys = (middle_indices << golay.INDEX_BITS | low_indices)[is_valid]
    exact_keys = [
        table << 2 * golay.INDEX_BITS | bits
        for table, bits in enumerate(segments, start=1)
    ]
    repeated_fingerprints = np.repeat(fingerprints, is_valid.sum(axis=(1, 2)))
    return np.concatenate([golay_keys, *exact_keys]), np.concatenate(
        [repeated_fingerprints, *[fingerprints] * len(exact_keys)]
    )


def _row_key() -> Column:
    """Build a composite key from the id and text hash that sorts by id, nulls last."""
    fields = [
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ]
    return struct(*fields).alias("identity")


def _assign_groups(
    docs: DataFrame, shingle_size: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's key (`identity`), its `fingerprint` and its group's minimum key (`first`).

    Fingerprints are deduplicated up front, so exact duplicates add no search cost.
    """
    fingerprint_col = apply_text_udf(
        lambda text: fingerprint(text, shingle_size), "long", col("text")
    )
    fingerprinted = materialize(
        docs.select(_row_key(), fingerprint_col.alias("fingerprint"))
    )
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    labels = connected_components(find_spanning_edges(nodes, max_distance, bucket_size))
    connected_nodes = materialize(
        nodes.join(labels.toDF("fingerprint", "label"), "fingerprint")
    )
    representatives = connected_nodes.groupBy("label").agg(
        F.min("first").alias("leader")
    )
    node_representatives = join_skewed(
        connected_nodes, representatives, "label"
    ).select("fingerprint", "leader")
    canonical_keys = nodes.join(node_representatives, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("first")
    )
    return join_skewed(fingerprinted, canonical_keys, "fingerprint")


def _explode_lsh_keys(fingerprints: DataFrame) -> DataFrame:
    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, repeated_fingerprints = compute_lsh_keys(
                batch["fingerprint"].to_numpy()
            )
            yield pa.record_batch({"key": keys, "fingerprint": repeated_fingerprints})

    return fingerprints.select("fingerprint").mapInArrow(
        explode_batches, "key long, fingerprint long"
    )


def _assign_buckets(fingerprints: DataFrame, bucket_size: int) -> DataFrame:
    """Return one row per fingerprint and assigned bucket (`cell`).

    Key frequencies are estimated from a sample; estimation errors affect runtime but not recall.
    """
    sample_modulus = max(1, bucket_size // _TARGET_SAMPLE_HITS)
    sampled_keys = _explode_lsh_keys(
        fingerprints.filter(pmod(F.hash("fingerprint"), lit(sample_modulus)) == 0)
    )
    slice_count = ceil(count("*") * sample_modulus / (bucket_size / 2)).alias("slices")
    hot_keys = broadcast_if_small(
        sampled_keys.groupBy("key").agg(slice_count).filter("slices > 2")
    )

    slice_id = pmod(xxhash64("fingerprint"), "slices")
    other_slice_ids = array_remove(sequence(lit(0), col("slices") - 1), slice_id)
    salted_key = xxhash64("key", least(slice_id, "other"), greatest(slice_id, "other"))
    bucket_id = when(isnull("slices"), col("key")).otherwise(salted_key)
    return (
        _explode_lsh_keys(fingerprints)
        .join(hot_keys, "key", "left")
        .withColumn("other", explode_outer(other_slice_ids))
        .select(bucket_id.alias("cell"), "fingerprint")
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by bucket into arrays of shape (2, n) without splitting any bucket."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        row_count += len(batch)
        if row_count >= _ROW_BATCH_SIZE:
            rows = np.hstack(buffer)
            last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
            yield rows[:, :last_bucket_start]
            buffer = [rows[:, last_bucket_start:]]
            row_count = 0
    if buffer:
        yield np.hstack(buffer)


def _build_spanning_forest(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Verify each bucket's candidates and link matched fingerprints to their component's minimum.

    Buckets grow with the corpus, so all-pairs comparison is avoided. Near-duplicates must agree on
    at least one of `max_distance + 1` interleaved bit bands, so only those pairs are compared.
    """
    candidate_indices, _ = _sort_by_group_size(bucket_ids)
    bucket_ids = bucket_ids[candidate_indices].view(np.uint64)
    bits = fingerprints[candidate_indices].view(np.uint64)
    unique_fingerprints, node_ids = np.unique(
        fingerprints[candidate_indices], return_inverse=True
    )
    roots = np.arange(len(unique_fingerprints))
    for first_bit in range(max_distance + 1):
        band_mask = np.uint64(
            sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        )
        for left, right in _iter_close_pairs(
            bucket_ids * _HASH_MULTIPLIER + (bits & band_mask), bits, max_distance
        ):
            roots = _union_trees(roots, node_ids[left], node_ids[right])
    has_parent = unique_fingerprints[roots] != unique_fingerprints
    return [unique_fingerprints[roots][has_parent], unique_fingerprints[has_parent]]


def _iter_close_pairs(
    group_ids: np.ndarray, bits: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    """Yield bounded batches of index pairs for same-group rows within `max_distance` bits.

    One vectorized comparison of shifted slices covers all rows `offset` apart within a group. Some
    rows in adjacent groups are compared too, which is harmless as any match is a true positive.
    """
    order, sizes = _sort_by_group_size(group_ids)
    bits, negated_sizes = bits[order], -sizes
    for offset in range(1, sizes.max(initial=0)):
        end = np.searchsorted(negated_sizes, -offset)
        matches = np.flatnonzero(
            np.bitwise_count(bits[: end - offset] ^ bits[offset:end]) <= max_distance
        )
        yield order[matches], order[matches + offset]


def _sort_by_group_size(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and their group sizes, largest group first, excluding singletons."""
    _, group_indices, sizes = np.unique(
        group_ids, return_inverse=True, return_counts=True
    )
    row_indices = np.flatnonzero(sizes[group_indices] > 1)
    row_indices = row_indices[
        np.lexsort([group_indices[row_indices], -sizes[group_indices[row_indices]]])
    ]
    return row_indices, sizes[group_indices[row_indices]]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair of nodes, compressing paths so every node points to its tree's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
