import random
import re

import pytest
from pyspark.sql.functions import collect_list, lit, sequence, transform, xxhash64

from clickloom.operators.blocks import BLOCK, lookup_per_block
from clickloom.operators.vectors import (
    embed_indexes,
    embed_steps,
    embed_users,
    build_sequence_inputs,
)
from clickloom.plans.model_inputs import InputLayout, SideFeatureSources
from clickloom.session import setting, get_shuffle_partitions
from clickloom.sources.tables import read_ads, read_clicks, read_table
from tests.compare import (
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    rows_of,
    collect_stage_metrics,
)


def test_lookup_per_block_matches_left_joins(spark, no_broadcast):
    rng = random.Random(1)
    facts = [
        tuple(rng.choice([None, *range(size)]) for size in (40, 12, 4))
        for _ in range(300)
    ] * 2
    items = {item: [item, 0.5] if item else None for item in range(9)}
    shops = {0: "north", 2: "south", 7: "unused"}
    lookup_tables = {
        "item": spark.range(9).selectExpr(
            "id AS item", "if(id > 0, array(double(id), 0.5D), null) AS vector"
        ),
        "shop": spark.createDataFrame(list(shops.items()), "shop bigint, name string"),
    }
    facts_df = spark.createDataFrame(facts, "user bigint, item bigint, shop bigint")
    joined_df = lookup_per_block(facts_df, lookup_tables, ["user"])
    assert joined_df.drop(BLOCK).columns == ["user", "item", "shop", "vector", "name"]
    assert_same_rows(
        rows_of(joined_df.drop(BLOCK)),
        [(*fact, items.get(fact[1]), shops.get(fact[2])) for fact in facts],
    )
    assert lookup_per_block(facts_df.limit(0), lookup_tables, ["user"]).collect() == []


def test_hot_key_is_shuffled_once_per_block_without_skew(spark, no_broadcast):
    facts_df = spark.range(30_000).selectExpr(
        "id div 30 AS user", "if(id % 3 = 0, 0, id % 50) AS item"
    )
    noise = transform(sequence(lit(1), lit(256)), lambda i: xxhash64("item", i))
    joined_df = lookup_per_block(
        facts_df,
        {"item": spark.range(50).toDF("item").withColumn("wide", noise)},
        ["user"],
    )
    users = joined_df.groupBy("user", BLOCK).agg(xxhash64(collect_list("wide")))
    shuffle_bytes = sum(
        stage.shuffleWriteBytes()
        for stage in collect_stage_metrics(spark, users.collect)
    )
    assert shuffle_bytes < 1.5 * (get_shuffle_partitions(spark) + 1) * 50 * 256 * 8
    assert largest_partition_share(joined_df) < 0.2


def test_block_lookup_of_vectors_matches_broadcast_join(spark, odd_tables):
    tables = (
        read_clicks(spark, odd_tables),
        read_ads(spark, odd_tables),
        read_table(spark, odd_tables, "token_vectors"),
    )
    domains = ["creative_id", "advertiser_id", "product_id"]
    for embed in (embed_steps, embed_users):
        expected_df = embed(*tables, domains)
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            actual_df = embed(*tables, domains)
            actual_rows = rows_of(actual_df)
        assert actual_rows and actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_rows, rows_of(expected_df))


def test_side_features_join_without_shuffling_inputs(spark, odd_tables):
    clicks = read_clicks(spark, odd_tables)
    ads = read_ads(spark, odd_tables)
    sources = SideFeatureSources(odd_tables, None)
    vectors = read_table(spark, odd_tables, "token_vectors")
    layout = InputLayout(
        "rnn2cate", ("creative_id", "advertiser_id"), 46, 64
    ).with_categories(clicks, ads)
    expected = rows_of(
        layout.with_side_values(
            embed_users(clicks, ads, vectors, layout.domains), clicks, ads, sources
        )
    )
    assert_same_rows(rows_of(layout.embed(clicks, ads, vectors, sources)), expected)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        users = layout.embed(clicks, ads, vectors, sources)
        assert (
            expected
            and BLOCK
            in re.search(r"^ +\+- Exchange .*", get_physical_plan(users), re.MULTILINE)[
                0
            ]
        )
        assert_same_rows(rows_of(users), expected)


def test_embed_indexes_looks_up_vectors_and_detects_missing_index(spark, no_broadcast):
    entries = [
        (domain, idx, [float(sign * idx)], None)
        for domain, sign in (("a", 1), ("b", -1))
        for idx in range(6)
    ]
    embeddings = spark.createDataFrame(
        entries, "domain string, idx int, pretrained array<float>, drawn array<float>"
    )
    rows = [(1, [1, 3, 4], [1, 5, 3], 3), (2, [9, 0, 0], [4, 0, 0], 1)]
    samples = spark.createDataFrame(
        rows, "sample bigint, idx_1 array<int>, idx_2 array<int>, seq_len int"
    )
    lenient_df = build_sequence_inputs(
        embed_indexes(samples, embeddings, ["a", "b"], strict=False), by=["sample"]
    )
    assert_same_rows(
        rows_of(lenient_df), [(1, 2, [3.0, -5.0, 4.0, -3.0]), (2, 1, [2.0, -4.0])]
    )
    with pytest.raises(Exception, match="embedding table lacks"):
        embed_indexes(samples, embeddings, ["a", "b"]).collect()
