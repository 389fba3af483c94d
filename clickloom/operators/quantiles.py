"""Exact quantiles for columns of any cardinality.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, which does not scale to
ID columns. This module counts the values, sorts them across partitions and looks them up by rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, shiftright

from clickloom.functions.numbers import floor_divide
from clickloom.operators.ranking import select_rows_at_ranks, assign_range_buckets


def sorted_value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each ``value`` per group as ``n`` and sort into range buckets. ``by`` must be low-cardinality."""
    return assign_range_buckets(
        df.groupBy(*by, "value").agg(count("*").alias("n")), by, ["value"]
    )


def quantiles_from_counts(
    counts: DataFrame, by: Sequence[str], permilles: Sequence[int]
) -> DataFrame:
    """Compute quantiles from ``sorted_value_counts``, ignoring nulls. Returns ``by``, ``permille`` and ``value``.

    A quantile lies at 0-based position ``(n - 1) * permille / 1000`` of the n sorted values, and is
    interpolated linearly between the two adjacent values. Positions are computed with integer arithmetic.
    """

    def bounding_ranks(total: Column) -> Column:
        return array(
            *[
                floor_divide((total - 1) * p + offset, 1000) + 1
                for p in permilles
                for offset in (0, 999)
            ]
        )

    bounds = select_rows_at_ranks(
        counts.filter("value IS NOT NULL"), by, ["value"], bounding_ranks, col("n")
    )
    permille = get(lit(list(permilles)), shiftright("_pick", 1))
    grouped = bounds.groupBy(*by, "_total", permille.alias("permille"))
    weight_permille = ((col("_total") - 1) * col("permille") % 1000).cast(
        "decimal(3,0)"
    )
    low = F.min("value").cast("decimal(20,0)")
    high = F.max("value").cast("decimal(20,0)")
    return grouped.agg(
        (low + (high - low) * weight_permille / 1000).cast("double").alias("value")
    ).drop("_total")


def exact_quantiles(
    df: DataFrame, by: Sequence[str], permilles: Sequence[int]
) -> DataFrame:
    """Compute exact quantiles of the integer column ``value`` per group. ``by`` must be low-cardinality."""
    return quantiles_from_counts(sorted_value_counts(df, by), by, permilles)
