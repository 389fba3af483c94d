"""Time-ordered click sequences per user.

Arrays are only collected from groups of bounded size: a user's earliest clicks, one chunk
of a history, or a history that was downsampled during cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from clickloom.defaults import (
    AUGMENT_LENGTH_THRESHOLD,
    SEED,
    SEQUENCE_LENGTH,
    TRAIN,
    USER_KEY,
)
from clickloom.functions.arrays import drop_position
from clickloom.functions.draws import random_hash
from clickloom.functions.numbers import floor_divide
from clickloom.operators.cleaning import join_clicks_to_ads
from clickloom.operators.joins import order_keys_for_sort
from clickloom.operators.ranking import top_n_per_group, number_rows_skew_aware

# The creative determines all ad attributes, so this sort order keeps every domain aligned.
CLICK_ORDER = ("time", "creative_id")
EVENT_ORDER = (*CLICK_ORDER, "click_times")
CHUNK_LENGTH = 1_000


def add_click_positions(
    clicks: DataFrame, ads: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Return each matched click with its ``domains`` and its ``position`` in the user's full history, of any length."""
    return number_rows_skew_aware(
        join_clicks_to_ads(clicks, ads, domains), USER_KEY, EVENT_ORDER, probe=clicks
    )


def get_earliest_clicks(clicks: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Return each user's first ``length`` clicks with their ``position``."""
    return top_n_per_group(clicks, USER_KEY, CLICK_ORDER, length)


def collect_in_order(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect ``columns`` into aligned, ordered arrays per group and add ``seq_len``. Group sizes must be bounded."""
    fields = dict.fromkeys([*order, *columns])
    events = df.groupBy(*by).agg(
        sort_array(collect_list(struct(*fields))).alias("_events")
    )
    return events.select(
        *by, size("_events").alias("seq_len"), *[f"_events.{name}" for name in columns]
    )


def collect_steps(steps: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect the output of ``get_earliest_clicks`` into one row per user, reusing its partitioning and sort order."""
    sequences = collect_in_order(
        steps, order_keys_for_sort(USER_KEY), ["position"], columns
    )
    return sequences.select(*USER_KEY, "seq_len", *columns)


def build_sequences(clean_clicks: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Build per-user arrays of time, click_times and each domain's values from a downsampled click log."""
    # Repartition first: a user's clicks are scattered across the log, so map-side aggregation would sort it for no gain.
    return collect_in_order(
        clean_clicks.repartition("user_id"),
        USER_KEY,
        EVENT_ORDER,
        ["time", "click_times", *domains],
    )


def build_history_chunks(
    clicks: DataFrame,
    ads: DataFrame,
    domains: Sequence[str],
    length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Split full, unsampled histories into numbered chunks of at most ``length`` clicks, with an array per domain."""
    chunked = add_click_positions(clicks, ads, domains).withColumn(
        "piece", floor_divide(col("position") - 1, length)
    )
    return collect_in_order(chunked, [*USER_KEY, "piece"], ["position"], domains)


def summarise_users(
    clicks: DataFrame, attributes: Sequence[str] = (), length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate each user's ``n_clicks``, ``last_time`` and ``head`` (the earliest clicks as sorted structs).

    Use ``merge_summaries`` to combine summaries from separate batches.
    """
    # Match the key order of ``get_earliest_clicks`` so the join does not reshuffle the collected arrays.
    user_key = order_keys_for_sort(USER_KEY)
    totals = clicks.groupBy(*user_key).agg(
        count("*").alias("n_clicks"), F.max("time").alias("last_time")
    )
    head = sort_array(collect_list(struct(*CLICK_ORDER, *attributes)))
    heads = (
        get_earliest_clicks(clicks, length).groupBy(*user_key).agg(head.alias("head"))
    )
    return totals.join(heads, user_key).select(
        *USER_KEY, "n_clicks", "last_time", "head"
    )


def merge_summaries(
    existing: DataFrame,
    updates: DataFrame,
    length: int = SEQUENCE_LENGTH,
    counts: Sequence[str] = ("n_clicks",),
) -> DataFrame:
    """Merge two tables of user summaries. Late-arriving clicks may evict existing ones from ``head``."""
    return (
        existing.select(*updates.columns)
        .unionByName(updates)
        .groupBy(*USER_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.max("last_time").alias("last_time"),
            F.slice(sort_array(flatten(collect_list("head"))), 1, length).alias("head"),
        )
    )


def add_drop_one_copies(
    users: DataFrame,
    eligible: Column,
    n_copies: int,
    length: int,
    threshold: int = AUGMENT_LENGTH_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Add ``n_copies`` augmented rows for each eligible user with more than ``threshold`` clicks.

    The original ``summarise_users`` row has ``copy_no`` 0. Each copy omits the click at ``dropped_position``, sampled
    from the full history. Every ``head`` is then truncated to ``length``, so build the input with ``length + 1``.
    """
    max_copy_no = when(eligible & (col("n_clicks") > threshold), n_copies).otherwise(0)
    dropped_position = when(
        col("copy_no") > 0,
        pmod(random_hash("drop one", seed, *USER_KEY, "copy_no"), "n_clicks") + 1,
    )
    return (
        users.withColumn("copy_no", explode(sequence(lit(0), max_copy_no)))
        .withColumn("dropped_position", dropped_position)
        .withColumn(
            "head",
            F.slice(drop_position(col("head"), col("dropped_position")), 1, length),
        )
    )


def augment_drop_one(
    clicks: DataFrame,
    n_copies: int = 2,
    threshold: int = AUGMENT_LENGTH_THRESHOLD,
    length: int = SEQUENCE_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Return each user's creative sequence, plus flagged copies from ``add_drop_one_copies`` for training users."""
    users = summarise_users(clicks, length=length + 1)
    augmented = add_drop_one_copies(
        users, col("cohort") == TRAIN, n_copies, length, threshold, seed
    )
    sequence_exprs = ["head.creative_id AS creative_ids", "size(head) AS seq_len"]
    return augmented.selectExpr(
        *USER_KEY,
        "copy_no",
        "copy_no > 0 AS is_resample",
        "dropped_position",
        *sequence_exprs,
    )
