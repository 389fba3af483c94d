"""Export audience features as a dense dataset that any of the dense models can be trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.defaults import MODEL_DOMAINS
from clickloom.operators.audiences import (
    N_CLASS_SHARES,
    build_audience_features,
    concat_domain_features,
)
from clickloom.sources.feature_files import FIRST_VERSION, write_features
from clickloom.sources.tables import read_ads, read_clicks, read_labels
from clickloom.sources.workspace import materialize


def write_audience_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    domains: Sequence[str] = MODEL_DOMAINS,
    n_folds: int = 5,
    data_version: str = FIRST_VERSION,
    labels_dir: str | None = None,
) -> DataFrame:
    """Write each cohort's features concatenated across domains, and return them unrounded per user and domain."""
    clicks = read_clicks(spark, input_dir)
    ads = read_ads(spark, input_dir)
    features = build_audience_features(
        clicks, ads, read_labels(spark, labels_dir or input_dir), domains, n_folds
    )
    features = materialize(features, "audience-features")
    write_features(
        concat_domain_features(features, domains),
        output_dir,
        data_version,
        width=N_CLASS_SHARES * len(domains),
    )
    return features
