"""Approximate profiling. Each task aggregates its rows into a fixed-size sketch, and only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from clickloom.defaults import COHORTS, DOMAINS, OPTIONAL_DOMAINS, TEST, TRAIN
from clickloom.operators.activity import ACTIVITY_KEYS, PERMILLES, activity_measures

# 2**15 slots give a standard error of about 0.6%, so a 5% error is more than eight standard deviations away.
SKETCH_BITS = 15
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
COUNTERS_PER_REPORTED_KEY = 16


def fill_missing_with_sentinel(ads: DataFrame) -> DataFrame:
    """Replace nulls with -1, because sketches skip nulls. Real product and industry IDs are never negative."""
    return ads.fillna(-1, list(OPTIONAL_DOMAINS))


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact row count and a HyperLogLog ``estimate`` of the distinct count per cohort and column."""
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(name, SKETCH_BITS)).alias(name)
        for name in columns
    ]
    wide_df = df.groupBy("cohort").agg(count("*").alias("n_rows"), *estimates)
    long_df = wide_df.unpivot(
        ["cohort", "n_rows"], list(columns), "column_name", "estimate"
    )
    return long_df.select("cohort", "column_name", "n_rows", "estimate")


def approx_activity_thresholds(
    clicks: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate percentiles of the activity measures with bounded rank error. Each ``estimate`` is an observed value."""
    fractions = [permille / 1000 for permille in permilles]
    summary = (
        activity_measures(clicks)
        .groupBy("cohort", "measure")
        .agg(
            count("*").alias("n_values"),
            lit(list(permilles)).alias("permille"),
            percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("estimate"),
        )
    )
    exploded = summary.select(
        "cohort", "measure", "n_values", inline(arrays_zip("permille", "estimate"))
    )
    return exploded.select("cohort", "measure", "permille", "n_values", "estimate")


def approx_cohort_overlap(
    ads: DataFrame, columns: Sequence[str] = DOMAINS
) -> DataFrame:
    """Estimate each column's distinct count in each cohort and in their intersection, using theta sketches."""

    def build_cohort_sketches(name: str) -> Column:
        values_by_cohort = {
            cohort: when(col("cohort") == cohort, col(name)) for cohort in COHORTS
        }
        return struct(
            *[
                theta_sketch_agg(value, SKETCH_BITS).alias(cohort)
                for cohort, value in values_by_cohort.items()
            ]
        )

    wide_df = ads.agg(*[build_cohort_sketches(name).alias(name) for name in columns])
    long_df = wide_df.unpivot([], list(columns), "column_name", "sketch")
    train = col("sketch")[TRAIN]
    test = col("sketch")[TEST]
    estimates = [
        theta_sketch_estimate(sketch)
        for sketch in (train, test, theta_intersection(train, test))
    ]
    return long_df.select(
        "column_name",
        estimates[0].alias("train_values"),
        estimates[1].alias("test_values"),
        least(*estimates).alias("shared_values"),
    )


def approx_heavy_keys(
    clicks: DataFrame, keys: Sequence[str] = ACTIVITY_KEYS, min_share: float = 0.002
) -> DataFrame:
    """Return heavy hitters with estimated counts: all keys above ``min_share`` of cohort rows, none below half that."""
    k = math.ceil(2 / min_share)
    top_k_aggs = [
        call_function("approx_top_k", key, lit(k), lit(k * COUNTERS_PER_REPORTED_KEY))
        for key in keys
    ]
    return (
        clicks.groupBy("cohort")
        .agg(
            count("*").alias("total"),
            *[top_k.alias(key) for key, top_k in zip(keys, top_k_aggs)],
        )
        .unpivot(["cohort", "total"], list(keys), "key_name", "top")
        .select(
            "cohort", "key_name", "total", inline("top").alias("key_value", "estimate")
        )
        .filter(col("estimate") > 0.75 * min_share * col("total"))
        .drop("total")
    )
