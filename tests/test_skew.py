"""Joins, ranks and quantiles stay exact and avoid partition skew when one key or one duplicated row dominates."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from clickloom.functions.draws import random_hash
from clickloom.operators import ranking
from clickloom.operators.joins import find_hot_keys, lookup
from clickloom.operators.quantiles import exact_quantiles
from tests.compare import (
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    rows_of,
)

HOT_KEY = -1


@pytest.fixture
def skewed(spark):
    """Half of the rows share one key, and most of those are duplicates of a single row."""
    key = when(col("id") % 2 == 0, HOT_KEY).otherwise(col("id") % 997)
    value = (
        when(col("id") % 10 == 1, None)
        .when(col("id") % 10 < 7, 5)
        .otherwise(col("id") % 53)
    )
    return spark.range(0, 40_000, 1, 16).select(key.alias("key"), value.alias("value"))


@pytest.fixture
def table(spark):
    return spark.range(HOT_KEY, 600).selectExpr("id AS key", "id * 2 AS payload")


def test_only_the_dominant_key_is_hot(skewed):
    ((key, n_salts),) = find_hot_keys(skewed, ["key"]).collect()
    assert key == HOT_KEY and n_salts >= 8


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, table, no_broadcast, how):
    assert_same_rows(
        rows_of(lookup(skewed, table, ["key"], how)),
        rows_of(skewed.join(table, "key", how)),
    )


def test_salted_lookup_splits_hot_key(skewed, table, no_broadcast, no_coalescing):
    assert largest_partition_share(skewed.join(table, "key", "left")) > 0.5
    assert largest_partition_share(lookup(skewed, table, ["key"], "left")) < 0.25


def test_salted_lookup_splits_hot_key_from_single_partition(
    spark, table, no_broadcast, no_coalescing
):
    df = spark.range(0, 20_000, 1, 1).withColumn(
        "key", when(col("id") % 2 == 0, HOT_KEY).otherwise(col("id"))
    )
    assert largest_partition_share(lookup(df, table, ["key"], "left")) < 0.25


def test_lookup_broadcasts_small_table_without_shuffle(skewed, table):
    plan = get_physical_plan(lookup(skewed, table, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_skew_aware_row_numbers_match_window_and_split_hot_key(skewed, no_coalescing):
    numbered_df = ranking.number_rows_skew_aware(skewed, ["key"], ["value"])
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(rows_of(numbered_df), rows_of(expected_df))
    assert largest_partition_share(numbered_df) < 0.25


def test_descending_row_numbers_match_window_for_few_groups(skewed, no_coalescing):
    df = skewed.withColumn("side", col("key") > 500)
    order_by = [desc("value"), "key"]
    expected_df = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("side").orderBy(*order_by))
    )
    assert_same_rows(
        rows_of(ranking.number_rows(df, ["side"], order_by)), rows_of(expected_df)
    )


def test_random_row_numbers_follow_hash_order(spark):
    df = spark.range(5_000).withColumn("side", col("id") % 3)
    sort_key = random_hash("test", 1, "id")
    expected_df = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("side").orderBy(sort_key))
    )
    assert_same_rows(
        rows_of(ranking.number_rows_randomly(df, ["side"], sort_key)),
        rows_of(expected_df),
    )


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_n_per_group_below_and_above_optimizer_threshold(skewed, limit):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    expected_df = skewed.withColumn("position", row_number).filter(
        col("position") <= limit
    )
    assert_same_rows(
        rows_of(ranking.top_n_per_group(skewed, ["key"], ["value"], limit)),
        rows_of(expected_df),
    )


def test_duplicates_are_numbered_consecutively_across_partitions(
    skewed, no_coalescing, monkeypatch
):
    monkeypatch.setattr(ranking, "COPIES_PER_CHUNK", 300)
    numbered_df = ranking.number_duplicates(skewed)
    expected_df = skewed.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key", "value").orderBy("key"))
    )
    assert_same_rows(rows_of(numbered_df), rows_of(expected_df))
    assert largest_partition_share(numbered_df) < 0.25


def test_quantiles_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [("a", v) for v in (1, 2, 4, 9, 200, None)] + [("b", 3)], "g string, value long"
    )
    expected = [("a", 0, 1.0), ("a", 300, 2.4), ("a", 990, 192.36), ("a", 1000, 200.0)]
    expected += [("b", permille, 3.0) for _, permille, _ in expected]
    assert_same_rows(rows_of(exact_quantiles(df, ["g"], [0, 300, 990, 1000])), expected)


def test_quantiles_across_buckets_match_numpy(skewed, no_coalescing):
    df = skewed.selectExpr("key * 1000 + coalesce(value, 0) AS value")
    permilles = [1, 499, 500, 501, 777, 999]
    expected = np.quantile(
        [value for (value,) in rows_of(df)], np.array(permilles) / 1000
    )
    assert_same_rows(
        rows_of(exact_quantiles(df, [], permilles)), zip(permilles, expected.tolist())
    )
