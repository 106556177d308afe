"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `labels` | `doc_id`, `quality` (0 or 1) |
| `benchmark` | `item_id`, `text` |
| `pages` | `page_id`, `url`, `html` |
| `conversations` | `conv_id`, `turn`, `role`, `text` |
| `embeddings` | `vec_id`, `embedding` |
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tellerlens.llm import archives, mixing, quality
from tellerlens.llm.decontamination import find_contamination
from tellerlens.llm.main_text import with_main_text
from tellerlens.llm.perspectives import rotate_perspectives
from tellerlens.llm.pseudonyms import pseudonymize
from tellerlens.llm.simhash import find_near_duplicate_groups
from tellerlens.llm.top_k import exact_top_k, quantize
from tellerlens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tellerlens.runtime import new_scratch_path
from tellerlens.sources.files import get_raw_path

log = logging.getLogger(__name__)

MIN_QUALITY = 0.3
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
SOURCE_WEIGHTS = (3, 1, 2)
RECIPE = mixing.MixConfig(budget=1.5, max_epochs=2)
SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Spark redacts settings with `secret` in their name from its logs. The trial key is not secure.
KEY_SETTING = "spark.tellerlens.pseudonymSecret"
TRIAL_KEY = "trial"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(get_raw_path(folder, table))


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms.", KEY_SETTING
        )
    return key or TRIAL_KEY


def held_out() -> Column:
    """Return a predicate for the 20% holdout set used to evaluate the quality model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> quality.QualityModel:
    return quality.train(docs, read_table(spark, folder, "labels").filter(~held_out()))


def build_weighted_mix(docs: DataFrame) -> DataFrame:
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), RECIPE
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as a transcript with a loss mask, once per participating role."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages to shared scratch storage and read back each record's metadata."""
    archive_path = new_scratch_path(spark)
    archives.write_archives(
        read_table(spark, folder, "pages"), archive_path, datetime.now(UTC)
    )
    return archives.read_archives(
        spark, archive_path, strict=True, payloads=False
    ).select(
        archives.page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        archives.page_id(col("refers_to")).alias("refers_to"),
        "target_uri",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to a mix with a 1.5x corpus budget."""
    mix = build_weighted_mix(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize identifiers, dates and email addresses, and flag the documents that changed."""
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text", "text AS original"
    )
    pseudonymized = pseudonymize(docs, get_pseudonym_key(spark))
    return pseudonymized.selectExpr(
        "doc_id", "text", "NOT text <=> original AS changed"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page URL as allowed or blocked, along with the deciding rule or terms."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).drop("url")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by quantized inner product, excluding self."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return exact_top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents with benchmark contamination, along with the matched item and its position."""
    docs, items = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    return quality.with_quality_score(
        docs, train_quality_model(spark, docs, folder)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


QUERIES = (
    archived_pages,
    url_verdicts,
    page_articles,
    quality_scores,
    simhash_groups,
    benchmark_leaks,
    pseudonymized_documents,
    source_mix,
    chat_perspectives,
    nearest_embeddings,
)
