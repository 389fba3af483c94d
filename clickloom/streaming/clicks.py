"""Streaming jobs over the click log.

Running totals are streaming aggregations, so Spark keeps them in its state store and partially aggregates a hot
user's clicks before the shuffle. Each micro-batch writes only the rows that changed.

A stream cannot be probed for skewed join keys, so jobs that join it to the ads detect hot creatives in ``known``,
any available static clicks. This only matters when the ads exceed the broadcast threshold and never affects results.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sort_array, struct, zeroifnull
from pyspark.sql.internal import InternalFunction

from clickloom.defaults import AD_KEY, CLICK_CAP, SEQUENCE_LENGTH, USER_KEY
from clickloom.functions.numbers import clip_upper
from clickloom.models.layers import Weights
from clickloom.models.networks import Network
from clickloom.models.scoring import score_users
from clickloom.operators.cleaning import enrich_clicks
from clickloom.operators.joins import lookup
from clickloom.operators.sequences import CLICK_ORDER
from clickloom.operators.vectors import embed_ads, mean_vector, sum_vectors_per_user
from clickloom.sources.clean_log import CLEAN_FIELDS
from clickloom.sources.increments import BatchedTables, UpsertTable
from clickloom.sources.tables import SCHEMAS, empty_table
from clickloom.sources.workspace import materialize
from clickloom.streaming.job import StreamJob

DAY_KEY = ("cohort", "time")
DAY_SCHEMA = "cohort string, time int, n_rows bigint, n_users bigint, n_clicks bigint"
SEQUENCE_SCHEMA = (
    "cohort string, user_id bigint, n_clicks bigint, last_time int, "
    "creative_ids array<bigint>, advertiser_ids array<bigint>"
)
SCORE_SCHEMA = "cohort string, user_id bigint, n_clicks bigint, n_known bigint, prob array<double>, predicted int"


def clean_log(
    clicks: DataFrame, ads: DataFrame, output_dir: str, click_cap: int = CLICK_CAP
) -> StreamJob:
    """Join clicks to ads, fill missing values, clip click counts and append to a log partitioned by cohort.

    Downsampling requires complete user histories, so it is left to the batch job.
    """
    store = BatchedTables(clicks.sparkSession, output_dir)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.add(batch_id, {"clean": enrich_clicks(batch_df, ads, click_cap)})

    return StreamJob(
        clicks,
        store,
        append_batch,
        lambda: store.read("clean", f"cohort string, {CLEAN_FIELDS}").drop("batch"),
    )


def daily_activity(
    clicks: DataFrame, output_dir: str, click_cap: int = CLICK_CAP
) -> StreamJob:
    """Maintain the row count, exact distinct user count and clipped click total per cohort and day."""
    user_days = clicks.select(*DAY_KEY, "user_id")
    distinct_users = (
        user_days.mapInArrow(_deduplicate_batches, user_days.schema)
        .distinct()
        .withColumn("n_users", lit(1))
    )
    clipped_clicks = zeroifnull(clip_upper(col("click_times"), click_cap))
    click_counts = clicks.select(
        *DAY_KEY, lit(1).alias("n_rows"), clipped_clicks.alias("n_clicks")
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_users", "n_clicks")]
    daily_totals = (
        click_counts.unionByName(distinct_users, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(*agg_exprs)
    )
    return StreamJob.upserting(
        daily_totals,
        _open_upsert_table(clicks, output_dir, "days", DAY_KEY, DAY_SCHEMA),
    )


def user_sequences(
    clicks: DataFrame,
    ads: DataFrame,
    output_dir: str,
    known: DataFrame | None = None,
    length: int = SEQUENCE_LENGTH,
) -> StreamJob:
    """Maintain each user's click count, last time and earliest creatives and advertisers. State is bounded per user."""
    joined = _join_ads(clicks, ads.select(*AD_KEY, "advertiser_id"), known)
    earliest = InternalFunction.collect_top_k(
        struct(*CLICK_ORDER, "advertiser_id"), length, reverse=True
    )
    users = joined.groupBy(*USER_KEY).agg(
        count("*").alias("n_clicks"),
        F.max("time").alias("last_time"),
        sort_array(earliest).alias("head"),
    )
    sequences = users.selectExpr(
        "*", "head.creative_id AS creative_ids", "head.advertiser_id AS advertiser_ids"
    )
    return StreamJob.upserting(
        sequences,
        _open_upsert_table(clicks, output_dir, "users", USER_KEY, SEQUENCE_SCHEMA),
    )


def user_scores(
    clicks: DataFrame,
    ads: DataFrame,
    token_vectors: DataFrame,
    network: Network,
    weights: Weights,
    output_dir: str,
    known: DataFrame | None = None,
) -> StreamJob:
    """Maintain each user's sum of creative vectors, and rescore users with new clicks from their mean vector."""
    vector_sums = sum_vectors_per_user(
        _join_ads(
            clicks, materialize(embed_ads(ads, token_vectors), "ad-vectors"), known
        )
    )
    scored = score_users(
        vector_sums.withColumn("inputs", mean_vector()).drop("total"), network, weights
    )
    return StreamJob.upserting(
        scored, _open_upsert_table(clicks, output_dir, "users", USER_KEY, SCORE_SCHEMA)
    )


def _open_upsert_table(
    clicks: DataFrame, output_dir: str, name: str, key: tuple[str, ...], schema: str
) -> UpsertTable:
    return UpsertTable(
        BatchedTables(clicks.sparkSession, output_dir), name, key, schema
    )


def _join_ads(clicks: DataFrame, ads: DataFrame, known: DataFrame | None) -> DataFrame:
    probe = (
        empty_table(clicks.sparkSession, SCHEMAS["click_log"])
        if known is None
        else known
    )
    return lookup(clicks, ads, AD_KEY, probe=probe)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to avoid skew.

    Spark deduplicates a stream only after the shuffle, which would send all of a bot's clicks for a day to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
