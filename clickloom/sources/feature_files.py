"""Dense user features as CSV: ``<cohort>/<version>/dataset.csv`` with ``user_id, fea_0, fea_1, ...``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, size

from clickloom.defaults import COHORTS, TRAIN, EMBEDDING_DIM
from clickloom.session import ensure_min_parallelism, map_concurrently
from clickloom.sources.delimited import (
    read_delimited,
    expand_array_as_decimals,
    write_delimited,
)
from clickloom.sources.tables import has_table, read_table, union_cohorts

FIRST_VERSION = "001"
FEATURE_PREFIX = "fea_"


def feature_path(folder: str, cohort: str, version: str = FIRST_VERSION) -> str:
    return f"{folder}/{cohort}/{version}/dataset.csv"


def write_features(
    features: DataFrame,
    folder: str,
    version: str = FIRST_VERSION,
    separator: str = ",",
    header: bool = True,
    width: int = EMBEDDING_DIM,
) -> None:
    """Write one dataset per cohort for users with exactly ``width`` features. Non-finite values are left empty."""
    valid_features = features.filter(size("features") == width)

    def write_cohort(cohort: str) -> None:
        users = ensure_min_parallelism(
            valid_features.filter(col("cohort") == cohort).select("user_id", "features")
        )
        flattened = expand_array_as_decimals(users, "features", FEATURE_PREFIX, width)
        write_delimited(
            flattened, feature_path(folder, cohort, version), separator, header
        )

    map_concurrently(features.sparkSession, write_cohort, COHORTS)


def feature_width(
    spark: SparkSession, folder: str, version: str = FIRST_VERSION, cohort: str = TRAIN
) -> int:
    """Return the feature count from the ``user_features`` table's ``width`` column metadata, or else the CSV header."""
    if has_table(spark, folder, "user_features"):
        field = spark.read.parquet(f"{folder}/user_features.parquet").schema["features"]
        return field.metadata.get("width", EMBEDDING_DIM)
    header = spark.read.csv(feature_path(folder, cohort, version), header=True).columns
    return sum(name.startswith(FEATURE_PREFIX) for name in header)


def read_features(
    spark: SparkSession,
    folder: str,
    version: str = FIRST_VERSION,
    cohorts: Sequence[str] = COHORTS,
) -> DataFrame:
    """Read ``user_id``, ``cohort`` and ``features`` from the ``user_features`` table, or else the CSV datasets."""
    if has_table(spark, folder, "user_features"):
        return read_table(spark, folder, "user_features").filter(
            col("cohort").isin(*cohorts)
        )
    feature_cols = [
        f"{FEATURE_PREFIX}{i}"
        for i in range(feature_width(spark, folder, version, cohorts[0]))
    ]
    schema = ", ".join(["user_id bigint", *[f"{name} float" for name in feature_cols]])

    def read_cohort(cohort: str) -> DataFrame:
        return read_delimited(
            spark, feature_path(folder, cohort, version), schema, missing=""
        )

    return union_cohorts(read_cohort, cohorts).select(
        "user_id", "cohort", array(*feature_cols).alias("features")
    )
