"""Compute a cohort's exploratory metrics as one long-format table, in a single scan of the click log.

Grouping sets compute the value counts of all columns at once, and the metrics are derived from those counts.
For example, a user's row count is the value count of that user's ID.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    grouping,
    lit,
    replace,
    when,
)

from clickloom.defaults import TARGETS, TRAIN
from clickloom.functions.numbers import rounded_rate
from clickloom.operators.activity import (
    ACTIVITY_KEYS,
    PERMILLES,
    truncation_coverage_from_histogram,
    histogram_upper_bound,
)
from clickloom.operators.profiling import (
    COLUMN_KEY,
    describe_from_counts,
    join_traffic,
    missing_rates_from_traffic,
)
from clickloom.operators.quantiles import quantiles_from_counts
from clickloom.operators.ranking import assign_range_buckets

CLICKS = "click_log"
ADS = "ad_catalog"
LABELS = "user_labels"
REPORT_SCHEMA = (
    "cohort string, table_name string, column_name string, metric string, value double"
)


def compute_exploration_metrics(
    clicks: DataFrame, ads: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return one exact ``value`` per cohort, table_name, column_name and ``metric``. Null metrics are omitted.

    - Every column: the ten statistics of ``describe_columns``, from ``n_rows`` to ``max_value``.
    - Product and industry: ``missing_rate``, at both the ad and the click level.
    - Age and gender: ``users_<label>`` and ``rate_<label>``. The ``labels`` are assigned to the train cohort.
    - Time and click_times: ``rows_at_<value>``.
    - Rows per user and per creative, as the columns user_record and creative_record: ``keys_with_<rows>``, excluding
      the long tail; ``permille_<rank>``, also reported for click_times; and for users the share ``users_within_<length>``.
    """
    tables = {CLICKS: clicks, ADS: ads}
    if labels is not None:
        tables[LABELS] = labels.withColumn("cohort", lit(TRAIN))
    table_counts = [
        count_values(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    ]
    counts = assign_range_buckets(
        reduce(DataFrame.unionByName, table_counts), COLUMN_KEY, ["value"]
    )
    metric_dfs = [
        describe_from_counts(counts).unpivot(list(COLUMN_KEY), None, "metric", "value"),
        _to_metric_rows(
            _filter_value_counts(counts, CLICKS, "time", "click_times"),
            "rows_at",
            "value",
            col("n"),
        ),
        _missing_rate_metrics(counts, ads),
        *_label_metrics(counts),
        *_activity_metrics(counts),
    ]
    return reduce(DataFrame.unionByName, metric_dfs).filter("value IS NOT NULL")


def count_values(df: DataFrame) -> DataFrame:
    """Count rows as ``n`` per cohort, ``column_name`` and integer ``value`` (including null) in a single pass."""
    columns = df.drop("cohort").columns
    column_name = coalesce(*[when(grouping(column) == 0, column) for column in columns])
    grouped = df.groupingSets(
        [["cohort", column] for column in columns], "cohort", *columns
    )
    counts = grouped.agg(column_name.alias("column_name"), count("*").alias("n"))
    return counts.select(
        "cohort", "column_name", coalesce(*columns).cast("bigint").alias("value"), "n"
    )


def _filter_value_counts(counts: DataFrame, table: str, *columns: str) -> DataFrame:
    filtered = counts.filter(
        (col("table_name") == table) & col("column_name").isin(*columns)
    )
    return filtered.filter("value IS NOT NULL").select(*COLUMN_KEY, "value", "n")


def _to_metric_rows(
    df: DataFrame, prefix: str, suffix_column: str, value: Column
) -> DataFrame:
    """Convert each row's ``value`` to a metric whose name is ``prefix`` followed by the value of ``suffix_column``."""
    metric = concat_ws("_", lit(prefix), col(suffix_column).cast("string"))
    return df.select(
        *COLUMN_KEY, metric.alias("metric"), value.cast("double").alias("value")
    )


def _missing_rate_metrics(counts: DataFrame, ads: DataFrame) -> DataFrame:
    traffic = _filter_value_counts(counts, CLICKS, "creative_id").selectExpr(
        "cohort", "value AS creative_id", "n AS n_clicks"
    )
    table_name = when(col("level") == "ad", ADS).otherwise(CLICKS).alias("table_name")
    metric_columns = [lit("missing_rate").alias("metric"), col("rate").alias("value")]
    return missing_rates_from_traffic(join_traffic(ads, traffic)).select(
        "cohort", table_name, "column_name", *metric_columns
    )


def _label_metrics(counts: DataFrame) -> list[DataFrame]:
    class_counts = _filter_value_counts(counts, LABELS, *TARGETS).withColumn(
        "total", F.sum("n").over(Window.partitionBy(*COLUMN_KEY))
    )
    metrics = {"users": col("n"), "rate": rounded_rate(col("n"), col("total"))}
    return [
        _to_metric_rows(class_counts, prefix, "value", value)
        for prefix, value in metrics.items()
    ]


def _activity_metrics(counts: DataFrame) -> list[DataFrame]:
    """Compute metrics from the histogram of rows per user and per creative, which has about sqrt(N) rows for N clicks."""
    by_activity = _filter_value_counts(counts, CLICKS, *ACTIVITY_KEYS).groupBy(
        *COLUMN_KEY, col("n").alias("value")
    )
    key_counts = by_activity.agg(count("*").alias("n"))
    histogram = assign_range_buckets(
        key_counts.unionByName(_filter_value_counts(counts, CLICKS, "click_times")),
        COLUMN_KEY,
        ["value"],
    )
    without_tail = histogram.filter(
        col("value") <= histogram_upper_bound(col("column_name"))
    )
    user_histogram = histogram.filter("column_name = 'user_id'").selectExpr(
        *COLUMN_KEY, "value AS n_rows", "n AS users"
    )
    metric_dfs = [
        _to_metric_rows(
            quantiles_from_counts(histogram, COLUMN_KEY, PERMILLES),
            "permille",
            "permille",
            col("value"),
        ),
        _to_metric_rows(without_tail, "keys_with", "value", col("n")),
        _to_metric_rows(
            truncation_coverage_from_histogram(user_histogram, COLUMN_KEY),
            "users_within",
            "max_len",
            col("user_share"),
        ),
    ]
    return [
        df.withColumn("column_name", replace("column_name", lit("_id"), lit("_record")))
        for df in metric_dfs
    ]
