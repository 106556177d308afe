"""Build a training data mix in which each source contributes a target share of the words.

Each source's documents are concatenated in seeded order, repeated for several epochs and split into
fixed-size blocks. The mix consists of block slots, which are apportioned to sources by the
Sainte-Lague method. Each shard takes the next contiguous range of slots, so it has an integer quota
for every source and the mix is balanced after any number of shards. A seeded permutation then
assigns a source's blocks to its slots, exhausting one epoch before starting the next.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, pairwise
from math import ceil, gcd, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    element_at,
    explode_outer,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tellerlens.functions.quoting import identifier
from tellerlens.llm.apportionment import compute_capped_shares, sainte_lague
from tellerlens.llm.common import let
from tellerlens.runtime import materialize, create_local_df

Source = str | None

# Quotas are computed on the driver and broadcast, so their number is capped.
MAX_SOURCES = 50_000
MAX_QUOTAS = 4_000_000

_QUOTA_COLUMNS = """quota_source string, source_size long, target double, shard_ends array<long>,
    epochs array<struct<first: long, blocks: long, stride: long, shift: long>>"""


@dataclass(frozen=True)
class MixConfig:
    """Data mix settings. `budget` is the mix size as a multiple of the corpus word count. No word
    is sampled more than `max_epochs` times."""

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 256
    shards: int = 64
    seed: int = 42

    def __post_init__(self):
        if self.budget < 0 or min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError(f"{self} has a size that is not positive.")


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign the weights in `pattern` to sources round-robin, in code point order, nulls last."""
    return dict(zip(_aggregate_by_source(docs, F.count("*")), cycle(pattern)))


def mix_sources(
    docs: DataFrame, weights: Mapping[Source, float], config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the spans sampled into the mix for each row of `docs` (`doc_id`, `source`, `text`).

    The result has `doc_id`, `source`, the input row as `document`, and:
    - `size`: its word count, split on ASCII whitespace; `source_size`: its source's word count.
    - `target`: its source's weighted share of the budget. Targets are capped at `max_epochs` times
      the source size, and the excess is redistributed to the other sources by weight.
    - `pieces`: for each sampled block it overlaps, the `shard`, the `block` (numbered within the
      source), the `block_offset`, the `epoch`, the zero-based `first_word` and the `words` count.
    - `taken`: the total words in `pieces`. A source's sum is within about one block of its target.

    A null or empty text has size 0 and is never sampled; a long text spans multiple blocks. Null is
    treated as a regular source, and a source without a weight is not sampled. Duplicate rows count
    as separate documents. The result is independent of row order and partitioning, other columns
    appear only within `document`, and an empty input gives an empty result.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    bucketed_df = _assign_buckets(docs, config.seed)
    bucket_sizes_df = materialize(
        bucketed_df.groupBy("stripe").agg(F.sum("size").alias("size"))
    )
    source_sizes = _aggregate_by_source(
        bucket_sizes_df.select("stripe.source", "size"), F.sum("size")
    )
    quotas_df = create_local_df(
        docs.sparkSession,
        _compute_quotas(source_sizes, weights, config),
        _QUOTA_COLUMNS,
    )

    bucket_offsets_df = bucket_sizes_df.select(
        "stripe", _word_offset("stripe.source", "stripe").alias("start")
    )
    doc_offsets_df = bucketed_df.join(bucket_offsets_df, "stripe").withColumn(
        "offset", col("start") + _word_offset("stripe", "lot", "doc_id", "size")
    )
    sampled_words = aggregate(
        "pieces", lit(0).cast("long"), lambda acc, span: acc + span["words"]
    )
    return (
        doc_offsets_df.join(
            broadcast(quotas_df), col("source").eqNullSafe(col("quota_source"))
        )
        .withColumn("pieces", _sampled_spans(config))
        .withColumn("taken", sampled_words)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "pieces",
            "document",
        )
    )


def extract_mixed_texts(mix_df: DataFrame) -> DataFrame:
    """Explode a mix into one row per sampled span, with document columns followed by span columns.

    `text` is sliced to the span's words, including trailing whitespace. Sorting a shard's rows by
    `source`, `block` and `block_offset` reconstructs its blocks. Span columns override document
    columns of the same name.
    """

    def extract_span_texts(words: Column) -> Column:
        def with_text(span: Column) -> Column:
            span_words = F.slice(
                words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
            )
            return span.withField("text", array_join(span_words, ""))

        return transform("pieces", with_text)

    words = regexp_extract_all("document.text", lit(r"\S+\s*"), 0)
    # With a plain explode, Spark would infer a filter that computes the spans a second time.
    spans = explode_outer(when(F.size("pieces") > 0, let(words, extract_span_texts)))
    exploded_df = mix_df.select("document", spans.alias("piece")).filter(
        isnotnull("piece")
    )
    columns = {
        name.lower(): col(struct_name)[name].alias(name)
        for struct_name in ("document", "piece")
        for name in exploded_df.schema[struct_name].dataType.names
    }
    return exploded_df.select(*columns.values())


def _aggregate_by_source(df: DataFrame, agg_expr: Column) -> dict[Source, int]:
    rows = df.groupBy("source").agg(agg_expr).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; mix groups of them instead."
        )
    return dict(sorted(rows, key=lambda row: (row["source"] is None, row["source"])))


def _assign_buckets(docs: DataFrame, seed: int) -> DataFrame:
    """Split each source's n documents into about sqrt(n) buckets (`stripe`) by seeded hash (`lot`).

    A running total over a source can then be computed as one across its buckets plus one within a
    bucket, so no window partition holds more than about sqrt(n) rows.
    """
    bucket_counts = [
        (source, isqrt(count))
        for source, count in _aggregate_by_source(docs, F.count("*")).items()
    ]
    bucket_counts_df = create_local_df(
        docs.sparkSession, bucket_counts, "striped_source string, stripes long"
    )
    hashed_df = docs.select(
        "doc_id",
        "source",
        regexp_count(coalesce("text", lit("")), lit(r"\S+")).cast("long").alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
        struct(*map(identifier, docs.columns)).alias("document"),
    )
    bucket = struct("source", pmod("lot", "stripes").alias("number"))
    join_condition = col("source").eqNullSafe(col("striped_source"))
    return hashed_df.join(broadcast(bucket_counts_df), join_condition).select(
        *hashed_df.columns, bucket.alias("stripe")
    )


def _word_offset(partition_col: str, *order_cols: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _compute_quotas(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    config: MixConfig,
) -> list[tuple]:
    """Build `_QUOTA_COLUMNS` rows. `shard_ends` holds a source's cumulative slot count by shard."""
    if len(source_sizes) * config.shards > MAX_QUOTAS:
        raise ValueError(f"Sources times shards must not exceed {MAX_QUOTAS}.")
    source_weights = [Fraction(weights.get(source, 0)) for source in source_sizes]
    word_caps = [config.max_epochs * size for size in source_sizes.values()]
    targets = compute_capped_shares(
        Fraction(config.budget) * sum(source_sizes.values()), source_weights, word_caps
    )
    block_caps = [
        ceil(Fraction(word_cap, config.block_words)) for word_cap in word_caps
    ]
    # A source that reaches its cap needs a full slot for its final partial block.
    total_slots = round(
        sum(
            block_cap if target == word_cap else target / config.block_words
            for target, word_cap, block_cap in zip(
                targets, word_caps, block_caps, strict=True
            )
        )
    )
    cumulative_slots = [
        total_slots * (shard + 1) // config.shards for shard in range(config.shards)
    ]
    ends_by_source = zip(
        *(
            sainte_lague(num_slots, source_weights, block_caps)
            for num_slots in cumulative_slots
        ),
        strict=True,
    )
    return [
        (
            source,
            size,
            float(target),
            list(shard_ends),
            _build_epoch_permutations(source, size, config),
        )
        for (source, size), target, shard_ends in zip(
            source_sizes.items(), targets, ends_by_source, strict=True
        )
    ]


def _build_epoch_permutations(
    source: Source, size: int, config: MixConfig
) -> list[dict[str, int]]:
    """Return seeded affine permutation parameters for the blocks that start in each epoch."""
    rng = random.Random(f"{config.seed} {source!r}")
    epoch_starts = [
        ceil(Fraction(epoch * size, config.block_words))
        for epoch in range(config.max_epochs + 1)
    ]
    permutations = []
    for start, end in pairwise(epoch_starts):
        num_blocks = max(end - start, 1)
        # Cap the stride so that multiplying it by a block number cannot overflow a long.
        while (
            gcd(
                stride := rng.randint(1, min(num_blocks, 2**62 // num_blocks)),
                num_blocks,
            )
            > 1
        ):
            continue
        shift = rng.randrange(num_blocks)
        permutations.append(
            {"first": start, "blocks": num_blocks, "stride": stride, "shift": shift}
        )
    return permutations


def _sampled_spans(config: MixConfig) -> Column:
    """Return the spans where a document overlaps blocks that were allocated a slot."""
    block_size = config.block_words

    def build_epoch_spans(epoch: Column) -> Column:
        doc_start = epoch * col("source_size") + col("offset")
        doc_end = doc_start + col("size")

        def build_span(block: Column, slot: Column) -> Column:
            span_start = greatest(doc_start, block * block_size)
            span = struct(
                _shard_for_slot(slot, config.shards).alias("shard"),
                slot.alias("block"),
                (span_start - block * block_size).alias("block_offset"),
                epoch.alias("epoch"),
                (span_start - doc_start).alias("first_word"),
                (least(doc_end, (block + 1) * block_size) - span_start).alias("words"),
            )
            return when(slot < element_at("shard_ends", -1), span)

        def sample_block(block: Column) -> Column:
            return let(
                _block_slot(block, block_size), lambda slot: build_span(block, slot)
            )

        return transform(
            sequence(
                _int_div(doc_start, block_size), _int_div(doc_end - 1, block_size)
            ),
            sample_block,
        )

    epochs = when(col("size") > 0, lit(list(range(config.max_epochs)))).otherwise(
        array()
    )
    return F.filter(
        flatten(transform(epochs, build_epoch_spans)), lambda span: span.isNotNull()
    )


def _block_slot(block: Column, block_size: int) -> Column:
    epoch = col("epochs")[_int_div(block * block_size, col("source_size")).cast("int")]
    position = (block - epoch["first"]) * epoch["stride"] + epoch["shift"]
    return epoch["first"] + position % epoch["blocks"]


def _shard_for_slot(slot: Column, num_shards: int) -> Column:
    """Return the number of shards that end at or before `slot`, using binary search."""

    def advance(shard_idx: Column, step: Column) -> Column:
        ends_before_slot = get("shard_ends", shard_idx + step - 1) <= slot
        return when(ends_before_slot, shard_idx + step).otherwise(shard_idx)

    steps = [1 << power for power in reversed(range(num_shards.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
