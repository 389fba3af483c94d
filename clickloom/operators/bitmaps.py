"""Exact distinct counts from daily bitmaps, which can be merged across days, cohorts and deliveries.

Raw ids are too sparse for bitmaps, so every value of a column, including null, is first mapped to a dense ``code``.
Each day's codes are then bucketed into ``block``s of 32,768, one Spark bitmap each. Bitmap size is fixed and merging
is a group-by on block, so the work is distributed across the cluster regardless of cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from clickloom.defaults import COHORTS, TEST, TRAIN
from clickloom.operators.ranking import number_rows
from clickloom.session import compute_task_count

CODE_SCHEMA = "column_name string, value bigint, code bigint"
BITMAP_SCHEMA = (
    "cohort string, column_name string, time int, block bigint, bitmap binary"
)
COUNT_COLUMNS = ("train_values", "test_values", "shared_values")
ANY_COHORT = "either"
COHORT_SCOPES = (*COHORTS, ANY_COHORT)

# Length of each rolling window in days, including its last day; None means unbounded.
WINDOW_DAYS = {"day": 1, "week": 7, "four_weeks": 28, "to_date": None}

# Before codes are assigned, the days on which a value occurs are stored as one bitmask per period.
PERIOD_BITS = 6
DAYS_PER_PERIOD = 2**PERIOD_BITS
# Minimum and maximum number of (value, day) pairs that one task aggregates into bitmaps.
CELLS_PER_TASK = (50_000, 500_000)


def aggregate_daily_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate a ``days`` bitmask and the earliest ``time`` per cohort, ``column_name``, ``value`` and ``period``."""
    unpivoted_df = df.unpivot(["cohort", "time"], list(columns), "column_name", "value")
    unpivoted_df = unpivoted_df.withColumns(
        {
            "value": col("value").cast("bigint"),
            "period": shiftright("time", PERIOD_BITS),
        }
    )
    day_offset = zeroifnull(pmod("time", lit(DAYS_PER_PERIOD))).cast("int")
    day_mask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), day_offset)
    ).alias("days")
    return unpivoted_df.groupBy("value", "column_name", "cohort", "period").agg(
        day_mask, F.min("time").alias("time")
    )


def assign_new_codes(values: DataFrame, codes: DataFrame) -> DataFrame:
    """Assign the next unused codes to the values from ``aggregate_daily_values`` that are missing from ``codes``.

    Codes are assigned in order of first appearance, so that each day's new values fall into few blocks.
    """
    first_seen_df = values.groupBy("column_name", "value").agg(
        F.min("time").alias("time")
    )
    numbered_df = number_rows(
        _join_codes(first_seen_df, codes, "anti"), ["column_name"], ["time", "value"]
    )
    max_code_per_column = broadcast(
        codes.groupBy("column_name").agg(F.max("code").alias("taken"))
    )
    code = zeroifnull("taken") + col("position")
    return numbered_df.join(max_code_per_column, "column_name", "left").select(
        "column_name", "value", code.alias("code")
    )


def build_daily_bitmaps(values: DataFrame, codes: DataFrame) -> DataFrame:
    """Build one ``bitmap`` per cohort, column, day and block from materialized ``aggregate_daily_values`` output.

    Each bitmap is built by a single task.
    """
    n_value_days = values.select(F.sum(bit_count("days"))).first()[0] or 0
    encoded_df = _join_codes(values, codes, "inner").withColumn(
        "block", bitmap_bucket_number("code")
    )
    partition_cols = ["block", "column_name", "cohort", "period"]
    partitioned_df = encoded_df.repartition(
        compute_task_count(values.sparkSession, n_value_days, *CELLS_PER_TASK),
        *partition_cols,
    )
    value_days_df = partitioned_df.withColumn(
        "day", explode(lit([*range(DAYS_PER_PERIOD)]))
    ).filter("getbit(days, day) = 1")
    time = (col("period") * DAYS_PER_PERIOD + col("day")).alias("time")
    bitmap = bitmap_construct_agg(bitmap_bit_position("code")).alias("bitmap")
    return (
        value_days_df.groupBy(time, *partition_cols)
        .agg(bitmap)
        .select("cohort", "column_name", "time", "block", "bitmap")
    )


def reach(bitmaps: DataFrame) -> DataFrame:
    """Count each column's distinct values per cohort, and those shared by both cohorts."""
    merged_df = bitmaps.groupBy("block", "column_name").agg(*_bitmap_union_exprs())
    return merged_df.groupBy("column_name").agg(
        *_distinct_count_exprs({scope: bitmap_count(scope) for scope in COHORT_SCOPES})
    )


def compute_rolling_reach(
    bitmaps: DataFrame, spans: Mapping[str, int | None] = WINDOW_DAYS
) -> DataFrame:
    """Compute ``reach`` over each rolling ``span`` ending on each ``last_day`` with a bitmap. Shuffles bitmaps once."""
    all_days = bitmaps.select(collect_set("time")).scalar()
    blocks_df = (
        bitmaps.select("block", "column_name").distinct().withColumn("days", all_days)
    )
    date_spine_df = blocks_df.select(
        "block", "column_name", explode("days").alias("time")
    )
    filled_df = bitmaps.unionByName(
        date_spine_df, allowMissingColumns=True
    ).repartition("block", "column_name")
    daily_df = filled_df.groupBy("block", "column_name", "time").agg(
        *_bitmap_union_exprs()
    )
    time_window = Window.partitionBy("block", "column_name").orderBy(
        col("time").cast("bigint")
    )

    def build_span_counts(span: str, n_days: int | None) -> Column:
        span_window = time_window.rangeBetween(
            Window.unboundedPreceding if n_days is None else 1 - n_days, 0
        )
        counts = [
            bitmap_count(bitmap_or_agg(scope).over(span_window)).alias(scope)
            for scope in COHORT_SCOPES
        ]
        return struct(lit(span).alias("span"), *counts)

    span_counts_df = daily_df.withColumn(
        "spans", array(*[build_span_counts(*span) for span in spans.items()])
    )
    block_counts_df = span_counts_df.select(
        "column_name", col("time").alias("last_day"), inline("spans")
    )
    return block_counts_df.groupBy("column_name", "last_day", "span").agg(
        *_distinct_count_exprs({scope: col(scope) for scope in COHORT_SCOPES})
    )


def _join_codes(values: DataFrame, codes: DataFrame, how: str) -> DataFrame:
    aliased_codes_df = codes.selectExpr(
        "column_name AS _name", "value AS _value", "code"
    )
    join_condition = col("value").eqNullSafe(col("_value")) & (
        col("column_name") == col("_name")
    )
    return values.join(aliased_codes_df, join_condition, how).drop("_name", "_value")


def _bitmap_union_exprs() -> list[Column]:
    """Return aggregate expressions that union a group's bitmaps per cohort and across both cohorts."""
    cohort_unions = [
        bitmap_or_agg(when(col("cohort") == cohort, col("bitmap"))).alias(cohort)
        for cohort in COHORTS
    ]
    return [*cohort_unions, bitmap_or_agg("bitmap").alias(ANY_COHORT)]


def _distinct_count_exprs(counts: Mapping[str, Column]) -> list[Column]:
    block_counts = [
        counts[TRAIN],
        counts[TEST],
        counts[TRAIN] + counts[TEST] - counts[ANY_COHORT],
    ]
    return [
        F.sum(count).alias(name) for name, count in zip(COUNT_COLUMNS, block_counts)
    ]
