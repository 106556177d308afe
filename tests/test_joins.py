from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tellerlens.operators import activity
from tellerlens.operators.joins import (
    heavy_keys,
    hot_keys,
    join_skewed,
    semi_join,
    with_match_count,
)
from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    get_query_plan,
)

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    with configured(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        yield


@pytest.fixture
def rows(spark):
    """Build skewed rows: a third are identical, and a quarter of the rest have a null key."""
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS payload",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 4 > 0 THEN id % 1000 END AS key",
    )


@pytest.fixture
def lookup(spark):
    """Build a lookup table with keys 0-899, duplicates of keys below 20, and one null key."""
    return spark.range(921).selectExpr(
        "IF(id < 920, id % 900, NULL) AS key", "id AS detail"
    )


def get_max_partition_rows(df):
    tagged_rows = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in tagged_rows).values())


def test_hot_keys_include_null(rows):
    assert hot_keys(rows, "key") == {7, None}
    assert hot_keys(rows.limit(0), "key") == set()
    assert heavy_keys(rows.groupBy("key", "payload").count(), "key", "count") == {
        7,
        None,
    }


def test_salting_spreads_duplicate_file_rows_and_allows_pushdown(
    spark, rows, lookup, tmp_path
):
    rows.write.parquet(str(tmp_path / "rows"))
    parquet_df = spark.read.parquet(str(tmp_path / "rows"))
    joined_df = join_skewed(parquet_df, lookup.dropDuplicates(["key"]), "key", "left")
    assert get_max_partition_rows(joined_df) < NUM_ROWS / 4
    joined_union_df = join_skewed(parquet_df.union(parquet_df), lookup, "key")
    for salted_df in (joined_df, joined_union_df):
        assert "GreaterThan(payload,5)" in get_query_plan(
            salted_df.filter("payload > 5")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    joined_df = join_skewed(rows, lookup, "key", how)
    assert joined_df.columns[:2] == rows.columns
    assert_same_rows(
        joined_df, rows.join(lookup, "key", how).select(*joined_df.columns)
    )


def test_salting_spreads_hot_key_across_partitions(rows, lookup):
    deduped_df = lookup.dropDuplicates(["key"])
    assert get_max_partition_rows(rows.join(deduped_df, "key", "left")) > NUM_ROWS / 3
    assert (
        get_max_partition_rows(join_skewed(rows, deduped_df, "key", "left"))
        < NUM_ROWS / 4
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_spreads_right_side_hot_key(spark, rows, how):
    small_df = spark.range(1_200).selectExpr(
        "IF(id < 1100, id, NULL) AS key", "id AS detail"
    )
    joined_df = join_skewed(small_df, rows, "key", how, both_sides=True)
    assert_same_rows(joined_df, small_df.join(rows, "key", how))
    assert get_max_partition_rows(joined_df) < NUM_ROWS / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_handles_different_hot_keys_on_each_side(spark, rows, how):
    lookup = spark.range(1_200).selectExpr("IF(id < 800, id, 5) AS key", "id AS detail")
    assert hot_keys(lookup, "key") == {5}
    joined_df = join_skewed(rows, lookup, "key", how, both_sides=True)
    assert_same_rows(
        joined_df, rows.join(lookup, "key", how).select(*joined_df.columns)
    )


def test_rejects_join_types_incompatible_with_salting(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        join_skewed(rows, lookup, "key", "full")
    with pytest.raises(ValueError, match="left_semi"):
        join_skewed(rows, lookup, "key", "left_semi", both_sides=True)


@pytest.mark.parametrize(("max_keys", "broadcast"), [(1_000, True), (10, False)])
def test_match_count_broadcasts_only_within_key_limit(
    rows, lookup, max_keys, broadcast
):
    actual_df = with_match_count(rows, lookup, "key", "matches", max_keys)
    expected_df = rows.join(lookup.groupBy("key").count(), "key", "left").fillna(
        0, "count"
    )
    assert ("BroadcastExchange" in get_query_plan(actual_df)) == broadcast
    assert_same_rows(actual_df, expected_df.select(*rows.columns, "count"))


@pytest.mark.parametrize(("max_keys", "shuffled"), [(1_000, False), (10, True)])
def test_semi_join_avoids_shuffle_within_key_limit(rows, lookup, max_keys, shuffled):
    matched_df = semi_join(rows, lookup, "key", max_keys)
    assert ("hashpartitioning" in get_query_plan(matched_df)) == shuffled
    assert_same_rows(matched_df, rows.filter("key IS NULL OR key < 900"))


@pytest.mark.parametrize(
    "build", [activity.per_account, activity.matched, activity.per_transaction]
)
def test_duplicated_high_volume_account_avoids_join_explosion(spark, build):
    num_rows = 200_000
    transactions_df = spark.range(num_rows).selectExpr(
        "1L AS accountId", "0.01D AS amount", "timestamp_seconds(id) AS txn_time"
    )
    accounts_df = spark.range(num_rows).selectExpr(
        "1L AS id", "5L AS cust_id", "3 AS branchNumber"
    )
    total = activity.roll_up(build(transactions_df, accounts_df)).first()
    assert (total.transactions, total.total_amount) == (num_rows**2, num_rows**2 / 100)
