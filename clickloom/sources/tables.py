"""Schemas and readers for the input tables in a data folder.

Each table is stored as ``<name>.parquet``. Clicks, ads and labels may instead be raw CSV
files with a header, in one subfolder per cohort::

    train/click_log.csv   train/ad.csv   train/user.csv
    test/click_log.csv    test/ad.csv

To run a job on downsampled click histories, pass the clean log folder, ``<output>/clean``. The clean log
is never used as a fallback for missing raw files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickloom.defaults import COHORTS, OPTIONAL_DOMAINS, TRAIN
from clickloom.functions.text import parse_id
from clickloom.sources import files
from clickloom.sources.delimited import read_delimited

CLEAN_LOG = "clean"

CLICK_FIELDS = "time int, user_id bigint, creative_id bigint, click_times int"
AD_FIELDS = (
    "creative_id bigint, ad_id bigint, product_id string, product_category bigint, "
    "advertiser_id bigint, industry string"
)
LABEL_FIELDS = "user_id bigint, age int, gender int"

SCHEMAS = {
    "click_log": f"cohort string, {CLICK_FIELDS}",
    "ad_catalog": f"cohort string, {AD_FIELDS}",
    "user_labels": LABEL_FIELDS,
    "user_features": "user_id bigint, cohort string, features array<float>",
    "token_vectors": "token string, domain string, vector array<float>",
    "net_weights": "net string, layer string, n_in int, n_out int, kernel array<float>, bias array<float>",
    "model_runs": (
        "model_name string, model_type string, target string, model_version string, vote_order int, params string"
    ),
    "model_exports": "user_id bigint, model_name string, predicted int",
    "model_scores": (
        "user_id bigint, model_name string, epoch int, split string, logits array<float>, group_logits array<float>"
    ),
    "click_lines": "file_name string, line_no bigint, cohort string, line string",
    "stage_lines": "file_name string, line_no bigint, data_version string, kind string, subject string, line string",
    "dataset_lines": "file_name string, line_no bigint, kind string, subject string, split string, line string",
}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)


def clean_log_folder(folder: str, cohort: str) -> str:
    return f"{folder}/{CLEAN_LOG}/cohort={cohort}"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return files.exists(spark, f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_clicks(
    spark: SparkSession, folder: str, cohorts: Sequence[str] = COHORTS
) -> DataFrame:
    """The click log: cohort, time, user_id, creative_id, click_times."""
    return _read_cohorts(
        spark, folder, cohorts, "click_log", "click_log.csv", CLICK_FIELDS
    )


def read_ads(
    spark: SparkSession, folder: str, cohorts: Sequence[str] = COHORTS
) -> DataFrame:
    """Read the ad catalog: one row per cohort and creative, with numeric domain columns and nulls where missing."""
    return parse_ads(
        _read_cohorts(spark, folder, cohorts, "ad_catalog", "ad.csv", AD_FIELDS)
    )


def parse_ads(ads: DataFrame) -> DataFrame:
    """Parse product and industry as numeric ids. Values that are not 1 to 18 digits become null."""
    return ads.withColumns({name: parse_id(col(name)) for name in OPTIONAL_DOMAINS})


def has_labels(spark: SparkSession, folder: str) -> bool:
    return has_table(spark, folder, "user_labels") or files.exists(
        spark, f"{folder}/{TRAIN}/user.csv"
    )


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw age and gender labels of the training users."""
    if has_table(spark, folder, "user_labels"):
        return read_table(spark, folder, "user_labels")
    return read_delimited(spark, f"{folder}/{TRAIN}/user.csv", LABEL_FIELDS)


def _read_cohorts(
    spark: SparkSession,
    folder: str,
    cohorts: Sequence[str],
    table_name: str,
    file_name: str,
    schema: str,
) -> DataFrame:
    if not cohorts or not set(cohorts) <= set(COHORTS):
        raise ValueError(f"cohorts must be among {COHORTS}, got {cohorts}")
    if has_table(spark, folder, table_name):
        df = read_table(spark, folder, table_name)
        return (
            df
            if set(cohorts) == set(COHORTS)
            else df.filter(col("cohort").isin(*cohorts))
        )

    def read_cohort(cohort: str) -> DataFrame:
        if not folder.rstrip("/").endswith(f"/{CLEAN_LOG}") or files.exists(
            spark, f"{folder}/{cohort}"
        ):
            return read_delimited(spark, f"{folder}/{cohort}/{file_name}", schema)
        df = read_delimited(spark, f"{folder}/cohort={cohort}", schema)
        return df.distinct() if table_name == "ad_catalog" else df

    return union_cohorts(read_cohort, cohorts)


def union_cohorts(
    reader: Callable[[str], DataFrame], cohorts: Sequence[str] = COHORTS
) -> DataFrame:
    """Union the DataFrames that ``reader`` returns for each cohort, adding ``cohort`` as the first column."""
    return reduce(
        DataFrame.unionByName,
        [reader(name).select(lit(name).alias("cohort"), "*") for name in cohorts],
    )
