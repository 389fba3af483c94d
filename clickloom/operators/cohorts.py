"""Measure the overlap between the train and test cohorts. Null is a distinct value that matches across cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, try_divide, when

from clickloom.defaults import AD_KEY, COHORTS, DOMAINS, TEST, TRAIN
from clickloom.operators.membership import (
    rows_with_keys,
    selective_lookup,
    split_by_keys,
)
from clickloom.operators.profiling import ads_with_traffic
from clickloom.sources.workspace import materialize


def _is_listed_in_cohort(cohort: str, is_listed: Column) -> Column:
    return bool_or(is_listed & (col("cohort") == cohort))


def find_shared_values(ads: DataFrame, columns: Sequence[str] = DOMAINS) -> DataFrame:
    """Return the distinct values of each column that appear in the ads of both cohorts."""
    unpivoted = ads.unpivot("cohort", list(columns), "column_name", "value")
    in_both = _is_listed_in_cohort(TRAIN, lit(True)) & _is_listed_in_cohort(
        TEST, lit(True)
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .agg(in_both.alias("shared"))
        .filter("shared")
        .drop("shared")
    )


def filter_clicks_on_shared_creatives(clicks: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the clicks on creatives that appear in the ads of both cohorts."""
    return rows_with_keys(
        clicks, _shared_column_values(ads, "creative_id"), ["creative_id"]
    )


def filter_clicks_by_overlap(
    clicks: DataFrame, ads: DataFrame, column: str, shared: bool = True
) -> DataFrame:
    """Return matched clicks whose ad's ``column`` value is in both cohorts, or in only one if ``shared`` is false.

    The result includes ``column``. The ads are filtered first, so the log is joined once, and only to qualifying ads.
    """
    ad_values = ads.select(*dict.fromkeys([*AD_KEY, column]))
    shared_ads, exclusive_ads = split_by_keys(
        ad_values, _shared_column_values(ads, column), [column]
    )
    return selective_lookup(
        clicks,
        materialize(shared_ads if shared else exclusive_ads, "chosen-ads"),
        AD_KEY,
    )


def _shared_column_values(ads: DataFrame, column: str) -> DataFrame:
    return find_shared_values(ads, [column]).select(col("value").alias(column))


def compare_cohorts(
    clicks: DataFrame, ads: DataFrame, columns: Sequence[str] = DOMAINS
) -> DataFrame:
    """Count each column's distinct values per cohort and in both, and compute the shared values' click coverage.

    A click with no matching ad in its cohort counts towards the total but is never covered.
    """
    is_listed = col("listed")

    def sum_clicks_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_clicks")).otherwise(0))

    value_aggs, column_aggs = [], []
    is_shared = col(f"in_{TRAIN}") & col(f"in_{TEST}")
    for cohort in COHORTS:
        in_cohort = col("cohort") == cohort
        value_aggs += [
            _is_listed_in_cohort(cohort, is_listed).alias(f"in_{cohort}"),
            sum_clicks_if(in_cohort).alias(f"{cohort}_clicks"),
            sum_clicks_if(in_cohort & is_listed).alias(f"{cohort}_matched"),
        ]
        covered_clicks = F.sum(when(is_shared, col(f"{cohort}_matched")).otherwise(0))
        column_aggs += [
            count_if(f"in_{cohort}").alias(f"{cohort}_values"),
            try_divide(count_if(is_shared), count_if(f"in_{cohort}")).alias(
                f"{cohort}_ratio"
            ),
            try_divide(covered_clicks, F.sum(f"{cohort}_clicks")).alias(
                f"{cohort}_coverage"
            ),
        ]
    summary = (
        ads_with_traffic(clicks, ads)
        .unpivot(
            ["cohort", "listed", "n_clicks"], list(columns), "column_name", "value"
        )
        .groupBy("column_name", "value")
        .agg(*value_aggs)
        .groupBy("column_name")
        .agg(count_if(is_shared).alias("shared_values"), *column_aggs)
    )
    count_columns = ["train_values", "test_values", "shared_values"]
    all_columns = ads.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    result = all_columns.join(summary, "column_name", "left").fillna(0, count_columns)
    return result.select(
        "column_name",
        *count_columns,
        "train_ratio",
        "test_ratio",
        "train_coverage",
        "test_coverage",
    )
