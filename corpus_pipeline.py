"""Five-stage pipeline that builds a training mix from raw documents.

    python corpus_pipeline.py TABLES OUTPUT

`TABLES` is a directory containing `documents`, `labels` and `benchmark` (see
`tellerlens.llm.queries`), and `OUTPUT` is a new directory for the mix. Every stage except the last
returns the columns of `documents`.

All stages process texts without truncation, accept nulls in any column, and return empty output for
empty input. Extra columns pass through unchanged regardless of name, except that the mixing stage
overwrites any that collide with its output columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tellerlens.llm import (
    decontamination,
    mixing,
    pseudonyms,
    quality,
    queries,
    simhash,
)
from tellerlens.runtime import new_scratch_path


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop every document it rejects.

    The model's bias term determines whether null and empty texts are all kept or all dropped.
    If there are no labels, all rows are kept.
    """
    model = queries.train_quality_model(spark, docs, sf_dir)
    return quality.drop_low_quality(docs, model, queries.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group.

    Covers exact duplicates, near-duplicates and repeated rows. Null, empty and blank texts are
    treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data and recompute `n_chars`. No rows are dropped."""
    return pseudonyms.pseudonymize(docs, queries.get_pseudonym_key(spark))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the weighted mix: one row per document segment in a block, with its shard and block.

    Null and empty texts contribute no words. A null source is treated like any other source.
    """
    segments = mixing.extract_mixed_texts(queries.build_weighted_mix(docs))
    return segments.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("quality", keep_high_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`.

    Each stage's output is written to the shared scratch directory as Parquet and read back, so
    losing an executor only reruns tasks of the current stage.
    """
    scratch_dir = new_scratch_path(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Build a training mix from raw documents."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the mix, which is partitioned by shard"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    mix = run(spark, args.tables)
    mix.hint("rebalance", "shard").write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
