"""Per-cohort data profiling: table sizes, missing values, summary statistics and audience distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, sqrt, try_divide, when

from clickloom.defaults import (
    AD_KEY,
    COHORTS,
    DOMAINS,
    OPTIONAL_DOMAINS,
    TARGETS,
    USER_KEY,
)
from clickloom.functions.labels import class_count
from clickloom.operators.activity import count_rows_per_key
from clickloom.operators.cleaning import join_clicks_to_ads
from clickloom.operators.distributions import count_labels, unpivot_targets
from clickloom.operators.joins import lookup
from clickloom.operators.quantiles import quantiles_from_counts, sorted_value_counts
from clickloom.operators.ranking import top_n_per_group
from clickloom.sources.workspace import materialize

QUARTILES = {"p25": 250, "p50": 500, "p75": 750}
COLUMN_KEY = ("cohort", "table_name", "column_name")


def _data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "cohort"]


def preview(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of each cohort, ordered by all columns and numbered in ``place``."""
    columns = _data_columns(df)
    # orderBy with limit keeps a small heap per task, whereas a window would sort every partition.
    top_rows = [
        df.filter(col("cohort") == cohort).orderBy(*columns).limit(count)
        for cohort in COHORTS
    ]
    numbered = top_n_per_group(
        reduce(DataFrame.unionByName, top_rows), ["cohort"], columns, count, "place"
    )
    return numbered.select("cohort", "place", *columns)


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and column counts per cohort and table."""
    shapes = [
        df.groupBy("cohort").agg(
            lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            lit(len(_data_columns(df))).alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, shapes)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per cohort, column and non-null value."""
    unpivoted = df.unpivot("cohort", list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return unpivoted.groupBy("cohort", "column_name", "value").agg(
        F.count("*").alias("n_rows")
    )


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics per cohort, table and integer column. Null counts as one distinct value.

    The tables are scanned once to build value counts, from which every statistic is derived.
    """
    unpivoted = [
        df.unpivot("cohort", _data_columns(df), "column_name", "value").withColumns(
            {"table_name": lit(name), "value": col("value").cast("bigint")}
        )
        for name, df in tables.items()
    ]
    return describe_from_counts(
        sorted_value_counts(reduce(DataFrame.unionByName, unpivoted), COLUMN_KEY)
    )


def describe_from_counts(counts: DataFrame) -> DataFrame:
    """Compute the ``describe_columns`` statistics from ``sorted_value_counts`` grouped by ``COLUMN_KEY``."""
    by = list(COLUMN_KEY)
    quartiles = (
        quantiles_from_counts(counts, by, list(QUARTILES.values()))
        .groupBy(*by)
        .agg(
            *[
                F.max(when(col("permille") == p, col("value"))).alias(name)
                for name, p in QUARTILES.items()
            ]
        )
    )
    columns = [
        *by,
        "n_rows",
        "n_missing",
        "n_distinct",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return _compute_moments(counts, by).join(quartiles, by, "left").select(*columns)


def _compute_moments(counts: DataFrame, by: list[str]) -> DataFrame:
    """Compute counts, min, max, mean and standard deviation.

    Values are first centred in decimal arithmetic, because IDs can exceed double precision.
    """
    value = col("value").cast("decimal(19,0)")
    n_values = F.sum(when(value.isNotNull(), col("n")))
    centres = counts.groupBy(*by).agg(
        (F.sum(value * col("n")) / n_values).cast("decimal(19,0)").alias("centre")
    )
    deviation = (value - col("centre")).cast("double")
    sum_dev = F.sum(deviation * col("n"))
    sum_sq_dev = F.sum(deviation * deviation * col("n"))
    return (
        counts.join(broadcast(centres), by)
        .groupBy(*by, "centre")
        .agg(
            F.sum("n").alias("n_rows"),
            (F.sum("n") - coalesce(n_values, lit(0))).alias("n_missing"),
            F.count("*").alias("n_distinct"),
            (F.sum(value * col("n")).cast("double") / n_values).alias("mean"),
            sqrt(
                try_divide(sum_sq_dev - sum_dev * sum_dev / n_values, n_values - 1)
            ).alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def ads_with_traffic(clicks: DataFrame, ads: DataFrame) -> DataFrame:
    """Return one row per cohort and creative found in either table, with ``listed`` and ``n_clicks``.

    Clicks are aggregated first, so skew in the click log does not affect the join.
    """
    return join_traffic(ads, count_rows_per_key(clicks, "creative_id", "n_clicks"))


def join_traffic(ads: DataFrame, traffic: DataFrame) -> DataFrame:
    """Build the ``ads_with_traffic`` result from precomputed ``n_clicks`` per cohort and creative."""
    joined = ads.withColumn("listed", lit(True)).join(traffic, list(AD_KEY), "full")
    return joined.fillna({"listed": False, "n_clicks": 0})


def missing_rates(
    clicks: DataFrame, ads: DataFrame, columns: Sequence[str] = OPTIONAL_DOMAINS
) -> DataFrame:
    """Compute each column's null rate per ad and per click. Clicks with no matching ad do not count as missing."""
    return missing_rates_from_traffic(ads_with_traffic(clicks, ads), columns)


def missing_rates_from_traffic(
    ad_traffic: DataFrame, columns: Sequence[str] = OPTIONAL_DOMAINS
) -> DataFrame:
    """Compute ``missing_rates`` from the output of ``ads_with_traffic``."""
    unpivoted = ad_traffic.unpivot(
        ["cohort", "listed", "n_clicks"], list(columns), "column_name", "value"
    )
    weighted = unpivoted.select(
        "cohort",
        "column_name",
        (col("listed") & col("value").isNull()).alias("missing"),
        col("listed").cast("bigint").alias("ad"),
        col("n_clicks").alias("click"),
    ).unpivot(["cohort", "column_name", "missing"], ["ad", "click"], "level", "n")
    return (
        weighted.filter("n > 0")
        .groupBy("cohort", "level", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(col("missing"), col("n")).otherwise(0)).alias("n_missing"),
        )
        .withColumn("rate", col("n_missing") / col("n_rows"))
    )


def join_clicks_with_labels_and_ads(
    clicks: DataFrame, labels: DataFrame, ads: DataFrame
) -> DataFrame:
    """Enrich each click with its user's row count and labels and its ad's attributes, null where unmatched."""
    users = materialize(
        count_rows_per_key(clicks, "user_id", "user_record").join(
            labels, "user_id", "left"
        ),
        "users",
    )
    enriched = lookup(clicks, users, USER_KEY)
    enriched = lookup(
        enriched, ads.withColumn("ad_matched", lit(True)), AD_KEY, "left", probe=clicks
    )
    columns = [*clicks.columns, "user_record", *TARGETS, "ad_matched", *DOMAINS[1:]]
    return enriched.fillna({"ad_matched": False}).select(*columns)


def audience_class_distribution(
    clicks: DataFrame, ads: DataFrame, labels: DataFrame, domain: str = "advertiser_id"
) -> DataFrame:
    """Compute the class distribution of the distinct users who clicked each ``domain`` value, with the class priors."""

    def compute_class_rates(
        users: DataFrame, by: list[str], rate_col: str
    ) -> DataFrame:
        valid_labels = unpivot_targets(users, by).filter(
            col("label").between(1, class_count(col("target")))
        )
        total = F.sum("n_users").over(Window.partitionBy(*by, "target"))
        return count_labels(valid_labels, [*by, "target"]).withColumn(
            rate_col, col("n_users") / total
        )

    audience = (
        join_clicks_to_ads(clicks, ads, [domain]).select(domain, "user_id").distinct()
    )
    labelled = lookup(audience, labels, ["user_id"], probe=clicks)
    priors = broadcast(compute_class_rates(labels, [], "prior_rate").drop("n_users"))
    distribution = compute_class_rates(labelled, [domain], "rate").join(
        priors, ["target", "label"]
    )
    return distribution.select(
        domain, "target", "label", "n_users", "rate", "prior_rate"
    )
