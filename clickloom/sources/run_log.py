"""An append-only store of JSON records about model versions.

Every append writes new files, so concurrent runs never overwrite each other.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, max_by, struct, to_json

from clickloom.sources import files

RECORD_SCHEMA = "model_name string, kind string, recorded_at timestamp, content string"


def _now() -> str:
    return datetime.now(UTC).isoformat(timespec="microseconds")


@dataclass(frozen=True)
class RunLog:
    """A log of records, each with a model name, a ``kind`` and JSON content whose schema depends on the kind."""

    spark: SparkSession
    folder: str

    def record(self, model_name: str, kind: str, content: dict[str, Any]) -> None:
        """Append one record. It becomes visible to readers only once fully written."""
        record = {
            "model_name": model_name,
            "kind": kind,
            "recorded_at": _now(),
            "content": json.dumps(content),
        }
        files.publish_json(self.spark, self.folder, f"{uuid.uuid4().hex}.json", record)

    def record_rows(self, df: DataFrame, kind: str) -> None:
        """Append one record per row, serializing all columns except ``model_name`` as its content."""
        content = to_json(
            struct(*[name for name in df.columns if name != "model_name"])
        )
        records = df.select(
            "model_name",
            lit(kind).alias("kind"),
            lit(_now()).alias("recorded_at"),
            content.alias("content"),
        )
        records.write.json(f"{self.folder}/{uuid.uuid4().hex}")

    def read(self, kind: str, schema: str) -> DataFrame:
        """Read all records of ``kind`` as ``model_name``, ``recorded_at`` and the content fields in ``schema``."""
        records = self.spark.read.json(
            self.folder, RECORD_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
        )
        parsed = records.filter(col("kind") == kind).withColumn(
            "content", from_json("content", schema)
        )
        return parsed.select("model_name", "recorded_at", "content.*")

    def latest(self, kind: str, schema: str) -> DataFrame:
        """Return the latest record of ``kind`` for each model."""
        records = self.read(kind, schema)
        latest_content = max_by(
            struct(*records.drop("model_name", "recorded_at").columns), "recorded_at"
        )
        return (
            records.groupBy("model_name")
            .agg(latest_content.alias("content"))
            .select("model_name", "content.*")
        )
