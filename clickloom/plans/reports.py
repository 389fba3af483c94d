"""Read and write job run reports."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import SparkSession

from clickloom.sources import files

Report = dict[str, Any]

log = logging.getLogger("clickloom")


def publish_report(
    spark: SparkSession, folder: str, name: str, report: Report
) -> Report:
    """Log the report and write it to ``reports/<name>.json``."""
    log.info("%s: %s", name, report)
    files.write_json(spark, f"{folder}/reports/{name}.json", report)
    return report


def read_report(spark: SparkSession, folder: str, name: str) -> Report:
    return files.read_json(spark, f"{folder}/reports/{name}.json")
