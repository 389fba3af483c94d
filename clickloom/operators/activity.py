"""Click activity statistics for users and creatives. Activity is a row count, never a sum of ``click_times``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, when

from clickloom.defaults import TEST, TRAIN
from clickloom.operators.quantiles import exact_quantiles
from clickloom.operators.ranking import top_n_per_group

ACTIVITY_KEYS = ("user_id", "creative_id")
ACTIVITY_MEASURES = ("user_record", "creative_record", "click_times")
PERMILLES = (10, 100, 300, 500, 800, 900, 950, 990, 999)
CANDIDATE_LENGTHS = (46, 90, 100, 156)

# The row count at which the long tail begins, by cohort and key.
HISTOGRAM_BOUNDS = {
    (TRAIN, "user_id"): 156,
    (TEST, "user_id"): 291,
    (TRAIN, "creative_id"): 140,
    (TEST, "creative_id"): 140,
}


def count_rows_per_key(
    clicks: DataFrame, key: str, count_col: str = "n_rows"
) -> DataFrame:
    """Count the rows per cohort and value of ``key``."""
    return clicks.groupBy("cohort", key).agg(count("*").alias(count_col))


def activity_counts(
    clicks: DataFrame, keys: Sequence[str] = ACTIVITY_KEYS
) -> DataFrame:
    """Union ``count_rows_per_key`` over several keys, with columns cohort, key_name, key_value and n_rows."""
    count_dfs = [
        count_rows_per_key(clicks, key)
        .withColumnRenamed(key, "key_value")
        .withColumn("key_name", lit(key))
        for key in keys
    ]
    return reduce(DataFrame.unionByName, count_dfs).select(
        "cohort", "key_name", "key_value", "n_rows"
    )


def activity_measures(
    clicks: DataFrame, measures: Sequence[str] = ACTIVITY_MEASURES
) -> DataFrame:
    """Return one ``value`` per user, creative or click row, labelled with its cohort and ``measure``."""
    dfs_by_measure = {
        "user_record": count_rows_per_key(clicks, "user_id", "value"),
        "creative_record": count_rows_per_key(clicks, "creative_id", "value"),
        "click_times": clicks.filter("click_times IS NOT NULL").withColumn(
            "value", col("click_times").cast("bigint")
        ),
    }
    selected_dfs = [
        dfs_by_measure[name].select("cohort", lit(name).alias("measure"), "value")
        for name in measures
    ]
    return reduce(DataFrame.unionByName, selected_dfs)


def activity_thresholds(
    clicks: DataFrame,
    permilles: Sequence[int] = PERMILLES,
    measures: Sequence[str] = ACTIVITY_MEASURES,
) -> DataFrame:
    """Compute exact percentiles of the activity measures, used to choose caps and the sequence length."""
    return exact_quantiles(
        activity_measures(clicks, measures), ["cohort", "measure"], permilles
    )


def histogram_upper_bound(
    key_name: Column, bounds: Mapping[tuple[str, str], int] = HISTOGRAM_BOUNDS
) -> Column:
    """Return the upper bound for a row's cohort and key name, or null if none is configured."""
    bound_expr = lit(None)
    for (cohort, key), upper_bound in bounds.items():
        bound_expr = when(
            (col("cohort") == cohort) & (key_name == key), upper_bound
        ).otherwise(bound_expr)
    return bound_expr


def activity_histogram(
    clicks: DataFrame, bounds: Mapping[tuple[str, str], int] = HISTOGRAM_BOUNDS
) -> DataFrame:
    """Count the keys with each row count, up to the bound for their cohort and key name."""
    within_bound_df = activity_counts(clicks).filter(
        col("n_rows") <= histogram_upper_bound(col("key_name"), bounds)
    )
    return within_bound_df.groupBy("cohort", "key_name", "n_rows").agg(
        count("*").alias("n_keys")
    )


def truncation_coverage(
    clicks: DataFrame, lengths: Sequence[int] = CANDIDATE_LENGTHS
) -> DataFrame:
    """Compute the share of untruncated users and the share of retained clicks for each maximum sequence length."""
    histogram_df = (
        count_rows_per_key(clicks, "user_id")
        .groupBy("cohort", "n_rows")
        .agg(count("*").alias("users"))
    )
    return truncation_coverage_from_histogram(histogram_df, ["cohort"], lengths)


def truncation_coverage_from_histogram(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    lengths: Sequence[int] = CANDIDATE_LENGTHS,
) -> DataFrame:
    """Compute ``truncation_coverage`` per group from a histogram of ``users`` by ``n_rows``."""
    n_rows = col("n_rows")
    n_users = col("users")
    max_len = col("max_len")
    return (
        histogram_df.withColumn("max_len", explode(lit(list(lengths))))
        .groupBy(*group_cols, "max_len")
        .agg(
            F.sum(n_users).alias("n_users"),
            (
                F.sum(when(n_rows <= max_len, n_users).otherwise(0)) / F.sum(n_users)
            ).alias("user_share"),
            (F.sum(least(n_rows, max_len) * n_users) / F.sum(n_rows * n_users)).alias(
                "click_share"
            ),
        )
    )


def top_keys(clicks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most active users and creatives of each cohort, breaking ties by the smaller id."""
    top_df = top_n_per_group(
        activity_counts(clicks),
        ["cohort", "key_name"],
        [desc("n_rows"), "key_value"],
        top_n,
        "place",
    )
    return top_df.select("cohort", "key_name", "place", "key_value", "n_rows")
