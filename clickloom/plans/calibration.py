"""Calibrate models on their held-out users and persist the calibration maps for later scoring."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error

from clickloom.defaults import SEED, TEST, Target
from clickloom.functions.arrays import argmax
from clickloom.operators.calibration import (
    CALIBRATION_MAP_SCHEMA,
    apply_calibration_maps,
    fit_calibration_maps,
    reliability,
)
from clickloom.operators.sampling import assign_folds
from clickloom.plans.model_folder import ModelFolder
from clickloom.sources import files
from clickloom.sources.workspace import materialize, store

BY_MODEL = ["model_name"]


@dataclass(frozen=True)
class CalibrationStore:
    """A directory with the fitted ``maps``, user ``probabilities`` and ``reliability`` of one or more models."""

    spark: SparkSession
    folder: str

    def fit(self, scores: DataFrame) -> DataFrame:
        """Fit out-of-fold calibration on model_name, user_id, fold, label and prob; extra columns are preserved.

        The maps are saved, then reloaded to add ``calibrated`` probabilities to every row. The result is written
        partitioned by model and returned. Reliability metrics per model and fold are written alongside it.
        """
        store(fit_calibration_maps(scores, BY_MODEL), f"{self.folder}/maps")
        calibrated = store(self.apply(scores), f"{self.folder}/probabilities", BY_MODEL)
        store(
            reliability(calibrated.filter("fold IS NOT NULL"), [*BY_MODEL, "fold"]),
            f"{self.folder}/reliability",
        )
        return calibrated

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add the ``calibrated`` column using the saved maps."""
        if not files.exists(self.spark, f"{self.folder}/maps/_SUCCESS"):
            raise FileNotFoundError(f"no calibration in {self.folder}")
        maps = self.spark.read.schema(
            f"model_name string, {CALIBRATION_MAP_SCHEMA}"
        ).parquet(f"{self.folder}/maps")
        return apply_calibration_maps(scores, maps, BY_MODEL)

    def reliability(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/reliability")


def calibrate_model(
    spark: SparkSession,
    model_dir: str,
    target: Target,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Calibrate a trained model of any type on its held-out users, and return its reliability per fold.

    Writes ``calibration`` and the test users' detail output, with calibrated probabilities, to the model directory.
    """
    model_folder = ModelFolder(spark, model_dir, target)
    # Deduplicate: users with augmented samples are scored more than once.
    users = (
        model_folder.scores()
        .groupBy("user_id", "cohort", "split", "label")
        .agg(F.max("prob").alias("prob"))
    )
    is_held_out = col("split").startswith("va")
    held_out_users = assign_folds(users.filter(is_held_out), n_folds, seed)
    all_users = held_out_users.unionByName(
        users.filter(~is_held_out), allowMissingColumns=True
    )
    calibration = CalibrationStore(spark, f"{model_dir}/calibration")
    calibrated = calibration.fit(
        materialize(
            all_users.withColumn("model_name", _training_run_id(model_folder)), "folds"
        )
    )
    model_folder.write_detail(
        _replace_with_calibrated_prob(calibrated.filter(col("cohort") == TEST)),
        "calibrated_detail",
    )
    return calibration.reliability()


def with_calibrated_scores(scores: DataFrame, model_folder: ModelFolder) -> DataFrame:
    """Replace ``prob`` and ``predicted`` for newly scored users, using the maps fitted by ``calibrate_model``."""
    tagged_scores = scores.withColumns(
        {"model_name": _training_run_id(model_folder), "fold": lit(None).cast("int")}
    )
    calibrated = CalibrationStore(
        model_folder.spark, f"{model_folder.path}/calibration"
    ).apply(tagged_scores)
    return _replace_with_calibrated_prob(calibrated).select(*scores.columns)


def _training_run_id(model_folder: ModelFolder) -> Column:
    """Derive a training run ID from the score file names, so that stale maps from an earlier run do not match."""
    part_files = files.list_names(model_folder.spark, f"{model_folder.path}/scores")
    return lit(f"run-{hashlib.sha256(' '.join(part_files).encode()).hexdigest()[:12]}")


def _replace_with_calibrated_prob(calibrated: DataFrame) -> DataFrame:
    prob = coalesce(
        "calibrated",
        raise_error("the model has not been calibrated since it was trained"),
    )
    return calibrated.withColumn("prob", prob).withColumn(
        "predicted", argmax(col("prob"))
    )
