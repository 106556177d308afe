import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

TABLES = ("documents", "labels", "benchmark", "pages", "conversations", "embeddings")


@pytest.fixture(scope="session")
def sample_corpus():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_corpus(sample_corpus, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in TABLES:
        schema = pq.read_schema(f"{sample_corpus}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)
