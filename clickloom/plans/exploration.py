"""Profile a cohort's raw tables in a single job and write the metrics as one long-format table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.defaults import TRAIN
from clickloom.operators.exploration import REPORT_SCHEMA, compute_exploration_metrics
from clickloom.sources.delimited import read_delimited
from clickloom.sources.tables import (
    AD_FIELDS,
    CLICK_FIELDS,
    LABEL_FIELDS,
    has_labels,
    parse_ads,
    read_ads,
    read_clicks,
    read_labels,
)
from clickloom.sources.workspace import store, tidy_workspace


def explore_cohort(
    spark: SparkSession, input_dir: str, output_dir: str, cohort: str
) -> None:
    """Write the report for one cohort of a data directory. The train report also covers labels, if present."""
    labels = (
        read_labels(spark, input_dir)
        if cohort == TRAIN and has_labels(spark, input_dir)
        else None
    )
    _write_cohort_report(
        read_clicks(spark, input_dir, [cohort]),
        read_ads(spark, input_dir, [cohort]),
        labels,
        output_dir,
        cohort,
    )


def explore_files(
    spark: SparkSession,
    click_file: str,
    ad_file: str,
    user_file: str | None,
    output_dir: str,
    cohort: str,
) -> None:
    """Like ``explore_cohort``, but for CSV files at arbitrary paths."""
    if user_file and cohort != TRAIN:
        raise ValueError("only the train cohort has labels")
    clicks, ads = (
        read_delimited(spark, path, fields).withColumn("cohort", lit(cohort))
        for path, fields in [(click_file, CLICK_FIELDS), (ad_file, AD_FIELDS)]
    )
    labels = read_delimited(spark, user_file, LABEL_FIELDS) if user_file else None
    _write_cohort_report(clicks, parse_ads(ads), labels, output_dir, cohort)


def read_exploration_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics of all profiled cohorts. See ``compute_exploration_metrics`` for their definitions."""
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{output_dir}/exploration")
    return report.select("cohort", *report.drop("cohort").columns)


def _write_cohort_report(
    clicks: DataFrame,
    ads: DataFrame,
    labels: DataFrame | None,
    output_dir: str,
    cohort: str,
) -> None:
    """Overwrite this cohort's partition of the report, leaving the other cohort's unchanged."""
    with tidy_workspace(clicks.sparkSession):
        metrics = (
            compute_exploration_metrics(clicks, ads, labels)
            .drop("cohort")
            .hint("rebalance")
        )
        store(
            metrics.sortWithinPartitions(*metrics.columns),
            f"{output_dir}/exploration/cohort={cohort}",
        )
