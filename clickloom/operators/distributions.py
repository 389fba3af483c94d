"""Compute class distributions and their drift from the known priors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, posexplode, when

from clickloom.defaults import TARGETS
from clickloom.functions.labels import map_target
from clickloom.functions.numbers import rounded_rate


def unpivot_targets(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot the age and gender columns into rows of ``target`` and ``label``."""
    return df.unpivot(list(id_columns), list(TARGETS), "target", "label")


def count_labels(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``n_users`` per group and non-null ``label``."""
    return (
        df.filter("label IS NOT NULL")
        .groupBy(*by, "label")
        .agg(count("*").alias("n_users"))
    )


def class_distribution(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the count and ``rate`` (to four decimals) of each non-null ``label`` within its group."""
    total = F.sum("n_users").over(Window.partitionBy(*by))
    return count_labels(df, by).withColumn("rate", rounded_rate(col("n_users"), total))


def drift_from_prior(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each class's ``rate`` and ``delta`` from its prior, given counts per ``by``, ``target`` and ``label``.

    A class that never occurs has rate 0. An out-of-range label counts towards the total only.
    """
    groups = counts.groupBy(*by, "target").agg(
        F.sum("n_users").alias("total"),
        array(
            *[
                F.sum(when(col("label") == label, col("n_users")).otherwise(0))
                for label in range(
                    1, max(target.n_classes for target in TARGETS.values()) + 1
                )
            ]
        ).alias("per_class"),
    )
    priors = map_target(col("target"), lambda target: lit(list(target.prior)))
    n_users = get("per_class", col("index"))
    rate = rounded_rate(n_users, col("total"))
    return groups.select("*", posexplode(priors).alias("index", "prior")).select(
        *by,
        (col("index") + 1).alias("label"),
        n_users.alias("n_users"),
        rate.alias("rate"),
        F.round(rate - col("prior"), 4).alias("delta"),
    )
