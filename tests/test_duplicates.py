"""Test that duplicate detection is exact while comparing only candidate rows in full."""

import re
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tellerlens.operators import quality
from tellerlens.runtime import create_local_df
from tests.support import assert_same_rows, executed_plans

UNIQUE_ROWS = [(i, f"text {i}", "") for i in range(2000)]
NEAR_DUPLICATE_ROWS = [(1, None, "a"), (1, "A", None), (1, "a ", None), (1, "a", "")]
DUPLICATE_ROWS = [(1, "a", None), (None, None, None)] * 3 + [
    (i, "b", "c") for i in range(20)
] * 2
ROWS = UNIQUE_ROWS + NEAR_DUPLICATE_ROWS + DUPLICATE_ROWS


def assert_finds_duplicates(spark, rows=ROWS):
    df = create_local_df(spark, rows, "id long, text string, note string")
    expected = [(*row, count) for row, count in Counter(rows).items() if count > 1]
    assert_same_rows(quality.find_duplicates(df, *df.columns), expected)


def test_unique_rows_are_filtered_before_grouping_by_full_key(spark, monkeypatch):
    observation = Observation()
    original_group_by = ClassicDataFrame.groupBy

    def spy_group_by(df, *keys):
        if any(isinstance(key, str) and key == "text" for key in keys):
            df = df.observe(observation, F.count("*").alias("rows"))
        return original_group_by(df, *keys)

    monkeypatch.setattr(ClassicDataFrame, "groupBy", spy_group_by)
    assert_finds_duplicates(spark)
    assert (
        len(DUPLICATE_ROWS)
        <= observation.get["rows"]
        <= len(DUPLICATE_ROWS) + len(NEAR_DUPLICATE_ROWS)
    )


@pytest.mark.parametrize("hashed", [0, -1, 63, -(2**63)])
def test_handles_hash_collisions(spark, monkeypatch, hashed):
    monkeypatch.setattr(F, "xxhash64", lambda *keys: lit(hashed).cast("long"))
    assert_finds_duplicates(spark)


def test_finds_all_duplicates_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_BROADCAST_KEYS", 1)
    assert_finds_duplicates(spark)


def test_partition_count_scales_with_row_count_despite_skew(spark, monkeypatch):
    monkeypatch.setattr(quality, "HASHES_PER_TASK", 100)
    with executed_plans() as plans:
        assert_finds_duplicates(spark, ROWS + [(7, "fee", None)] * 950)
    assert re.search(r"hashpartitioning\(_hash#\w+, 30\)", "".join(plans))
