"""Test that shuffle volume, disk usage and per-task data size stay bounded. Clicks and vectors are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from clickloom import session
from clickloom.operators import blocks, sampling, vectors, vocabulary
from clickloom.operators.audiences import build_audience_features
from clickloom.queries import preparation
from clickloom.session import setting
from clickloom.sources import lines, workspace
from tests import compare

N_CLICKS = 40_000
DOMAINS = ["creative_id", "advertiser_id"]


@pytest.fixture
def wide_shuffles(spark, no_broadcast, no_coalescing):
    """Use more shuffle partitions than cores, as is typical for large tables."""
    with compare.cluster_of(spark, 8), setting(
        spark, "spark.sql.shuffle.partitions", "40"
    ):
        yield


@pytest.fixture
def log(spark):
    """Return clicks and ads DataFrames with 40 clicks per user, 200 creatives and 100 advertisers."""
    click_exprs = [
        "int(id % 40) AS time",
        "id div 40 AS user_id",
        "pmod(xxhash64(id), 200) AS creative_id",
    ]
    ad_exprs = [
        "id AS creative_id",
        "id div 2 AS advertiser_id",
        "0L AS product_id",
        "0L AS industry",
    ]
    cohort_expr = "'train' AS cohort"
    return spark.range(0, N_CLICKS, 1, 2).selectExpr(
        cohort_expr, *click_exprs
    ), spark.range(200).selectExpr(cohort_expr, *ad_exprs)


@pytest.fixture
def token_vectors(spark):
    token_ids = spark.range(200).select("id", explode(lit(DOMAINS)).alias("domain"))
    vector_expr = "transform(sequence(1, 64), place -> float(hash(domain, id, place) / 4e9)) AS vector"
    return token_ids.selectExpr(
        "domain", "concat(domain, '_', id) AS token", vector_expr
    )


def make_corpus(spark, n_tokens):
    """Generate enough random sentences that every shard contains nearly every token."""
    tokens = expr(
        f"transform(sequence(1, 50), place -> string(pmod(xxhash64(id, place), {n_tokens})))"
    )
    return spark.range(n_tokens // 4).select(tokens.alias("tokens"))


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    before = spark.conf.get(workspace.SHUFFLE_CLEANUP_KEY)
    first = workspace.releasing_shuffles(spark)
    second = workspace.releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(workspace.SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_KEY) == before


def test_block_count_grows_until_each_lookup_fits_in_a_task(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500 * (8 + blocks.ENTRY_BYTES))
    facts_df = spark.range(10_000).selectExpr("id div 2 AS user", "id AS item")
    lookup_df = spark.range(9_000).selectExpr("id AS item", "-id AS value")
    partitioned = blocks.partition_into_blocks(
        facts_df, ["user"], {("item",): lookup_df}, 8
    )
    joined_df = partitioned.lookup(
        partitioned.rows(), lookup_df, partitioned.requests(["item"])
    )
    per_task = joined_df.groupBy(spark_partition_id()).agg(
        count("value"), count_distinct(blocks.BLOCK)
    )
    assert all(
        n_values < 650 and n_blocks == 1 for _, n_values, n_blocks in per_task.collect()
    )
    compare.assert_same_rows(
        joined_df.drop(blocks.BLOCK).collect(),
        facts_df.join(lookup_df, "item", "left").collect(),
    )


def test_audience_features_do_not_shuffle_a_row_per_clicked_value(
    spark, log, wide_shuffles
):
    labels = spark.range(1_000).selectExpr(
        "id AS user_id", "int(id % 7 + 1) AS age", "int(id % 2 + 1) AS gender"
    )
    assert (
        compare.shuffle_records_written(
            spark, lambda: build_audience_features(*log, labels, DOMAINS).collect()
        )
        < 5 * N_CLICKS
    )


def test_embed_steps_does_not_replicate_vectors_per_shuffle_partition(
    spark, log, token_vectors, wide_shuffles
):
    shuffle_bytes = compare.shuffle_bytes_written(
        spark, vectors.embed_steps(*log, token_vectors, DOMAINS).toArrow
    )
    assert shuffle_bytes < 25 * 300 * 64 * 4


def test_embed_users_does_not_replicate_vectors_per_shuffle_partition(
    spark, log, token_vectors, wide_shuffles
):
    users = vectors.embed_users(*log, token_vectors, DOMAINS)
    assert compare.shuffle_bytes_written(spark, users.toArrow) < 25 * 300 * 64 * 4


def test_batched_inputs_match_inputs_aggregated_from_steps(
    spark, log, token_vectors, no_broadcast
):
    clicks, ads = log
    # Cover blocks that span several batches, variable-length click histories, and tokens without a vector.
    clicks = clicks.withColumn("user_id", pmod(xxhash64("user_id", "time"), lit(6_000)))
    tables = clicks, ads, token_vectors.filter("token NOT LIKE '%7'")
    digest_exprs = ["cohort", "user_id", "seq_len", "n_unknown", "xxhash64(inputs)"]
    expected_df = vectors.build_sequence_inputs(
        vectors.embed_steps(*tables, DOMAINS), ["n_unknown"]
    ).selectExpr(digest_exprs)
    compare.assert_same_rows(
        vectors.embed_users(*tables, DOMAINS).selectExpr(digest_exprs).collect(),
        expected_df.collect(),
    )


def test_pooling_does_not_shuffle_a_vector_for_most_clicks(
    spark, log, token_vectors, wide_shuffles
):
    def collect_pooled():
        return compare.rows_of(
            vectors.mean_pool_per_user(vectors.embed_clicks(*log, token_vectors))
        )

    actual = []
    assert (
        compare.shuffle_bytes_written(spark, lambda: actual.extend(collect_pooled()))
        < 0.4 * N_CLICKS * 64 * 4
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m"):
        compare.assert_same_rows(actual, collect_pooled())


def test_resampling_scales_task_count_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", 5_000)
    monkeypatch.setattr(
        session, "SMALL_TASK_BYTES", dict.fromkeys(session.SMALL_TASK_BYTES, 50_000)
    )
    df = workspace.materialize(
        spark.range(0, 60_000, 1, 12).select(xxhash64("id").alias("value")), "rows"
    )
    with compare.cluster_of(spark, 2), setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    ):
        before = spark.conf.getAll
        stages = compare.collect_stage_metrics(
            spark, lambda: sampling.resample(df, [], 1.2)
        )
        assert spark.conf.getAll == before
    records_per_task = [
        max(stage.shuffleWriteRecords(), stage.shuffleReadRecords()) / stage.numTasks()
        for stage in stages
    ]
    assert 0 < max(records_per_task) <= 10_000


def test_single_domain_embed_users_does_not_replicate_vectors_per_shuffle_partition(
    spark, log, token_vectors, wide_shuffles
):
    users = vectors.embed_users(*log, token_vectors, DOMAINS[:1])
    assert compare.shuffle_bytes_written(spark, users.toArrow) < 25 * 200 * 64 * 4


def test_sequence_job_writes_fewer_bytes_than_its_sequence_lines(spark, larger_tables):
    results = []
    stages = compare.collect_stage_metrics(
        spark,
        lambda: results.append(preparation.build_sequence_files(spark, larger_tables)),
    )
    total_line_length = (
        results[0].select(F.sum(length(coalesce("line", "drawn_line")))).first()[0]
    )
    assert 0 < sum(stage.outputBytes() for stage in stages) < total_line_length


def test_encoding_sequences_does_not_shuffle_a_row_per_token(spark, wide_shuffles):
    domain = explode(lit(DOMAINS)).alias("domain")
    tokens = expr(
        "transform(sequence(1, 30 + id % 20), place -> string(pmod(hash(id, place), 120))) AS tokens"
    )
    sequences = spark.range(1_000).select(col("id").alias("user_id"), tokens, domain)
    word_map = (
        spark.range(100)
        .selectExpr("string(id) AS token", "int(id + 3) AS idx")
        .select("*", domain)
    )

    def collect_encoded():
        return compare.rows_of(
            vocabulary.encode_token_sequences(sequences, word_map, [], DOMAINS)
        )

    actual = []
    assert (
        compare.shuffle_records_written(spark, lambda: actual.extend(collect_encoded()))
        < 40_000
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m"):
        compare.assert_same_rows(actual, collect_encoded())


def test_get_last_line_per_key_does_not_shuffle_line_text(spark):
    text_expr = "array_join(transform(sequence(1, 20), place -> sha2(string(id * 20 + place), 256)), ' ') AS text"
    lines_df = spark.range(1_000).selectExpr(
        "id % 990 AS key", "string(id % 7) AS file_name", "id AS line_no", text_expr
    )
    actual = []
    assert (
        compare.shuffle_bytes_written(
            spark,
            lambda: actual.extend(
                lines.get_last_line_per_key(lines_df, ["key"]).collect()
            ),
        )
        < 200_000
    )
    expected = compare.rows_of(lines.get_last_value_per_key(lines_df, ["key"], "text"))
    compare.assert_same_rows([(row.key, row.text) for row in actual], expected)
