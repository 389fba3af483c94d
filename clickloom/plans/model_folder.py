"""Output directory layout shared by all model types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from clickloom.defaults import TEST, Target
from clickloom.operators.evaluation import accuracy, prediction_drift
from clickloom.session import run_concurrently
from clickloom.sources.exports import write_detail, write_export
from clickloom.sources.run_log import RunLog
from clickloom.sources.workspace import store


@dataclass(frozen=True)
class ModelFolder:
    """A directory named after its model, containing the run log, scores, prediction details and test export."""

    spark: SparkSession
    path: str
    target: Target

    @property
    def model_name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def log(self) -> RunLog:
        return RunLog(self.spark, f"{self.path}/log")

    def record(self, kind: str, content: dict[str, Any]) -> None:
        self.log.record(self.model_name, kind, content)

    def record_rows(self, kind: str, df: DataFrame) -> None:
        self.log.record_rows(df.withColumn("model_name", lit(self.model_name)), kind)

    def keep_scores(self, scores_df: DataFrame) -> DataFrame:
        """Persist the scores so that downstream outputs do not each rerun inference."""
        return store(scores_df, f"{self.path}/scores")

    def scores(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/scores")

    def write_detail(self, scores_df: DataFrame, name: str) -> None:
        write_detail(
            scores_df, f"{self.path}/{self.target.name}_{name}.csv", self.target
        )

    def evaluate(self, scores_df: DataFrame, split: str, detail_name: str) -> None:
        """Write prediction details for labelled users and log their accuracy as ``<split>_accuracy``."""
        self.write_detail(scores_df, detail_name)
        metrics = scores_df.agg(
            count("*").alias("n_users"), accuracy().alias("accuracy")
        ).first()
        self.record(f"{split}_accuracy", metrics.asDict())

    def export(self, scores_df: DataFrame, cohorts: Sequence[str] = (TEST,)) -> None:
        """Export the cohorts' predictions and log their class distribution and its drift from the prior."""
        export_df = scores_df.filter(col("cohort").isin(*cohorts)).withColumn(
            "target", lit(self.target.name)
        )
        run_concurrently(
            self.spark,
            lambda: write_export(export_df, self.path, self.target),
            lambda: self.record_rows(
                "_".join([*cohorts, "drift"]), prediction_drift(export_df, [])
            ),
        )
