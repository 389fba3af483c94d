"""Model registry that tracks the parameters, counts and ensemble membership of each model version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from clickloom.functions.json_fields import (
    integer_list_field,
    number_field,
    parse_document,
    string_field,
)
from clickloom.session import map_concurrently
from clickloom.sources.run_log import RunLog

RECORD_SCHEMAS = {
    "parameters": (
        "target string, model_type string, model_version string, "
        "learning_rate double, hidden_layers array<int>, note string, params string"
    ),
    "membership": "vote_order int",
    "counts": "n_exported bigint, last_epoch int",
}


def record_runs(
    run_log: RunLog, runs: DataFrame, exports: DataFrame, scores: DataFrame
) -> None:
    """Append one record of each kind per model. The raw ``params`` JSON is stored alongside its parsed fields."""
    parsed_params = parse_document(col("params"))
    param_columns = {
        "learning_rate": number_field(parsed_params, "learning_rate"),
        "hidden_layers": integer_list_field(parsed_params, "hidden_layers"),
        "note": string_field(parsed_params, "note"),
    }
    export_counts = exports.groupBy("model_name").agg(
        count_distinct("user_id").alias("n_exported")
    )
    last_epochs = scores.groupBy("model_name").agg(F.max("epoch").alias("last_epoch"))
    counts = (
        runs.select("model_name")
        .join(export_counts, "model_name", "left")
        .join(last_epochs, "model_name", "left")
    )
    records_by_kind = {
        "parameters": runs.drop("vote_order").withColumns(param_columns),
        "membership": runs.select("model_name", "vote_order"),
        "counts": counts.fillna(0, ["n_exported"]),
    }
    map_concurrently(
        run_log.spark,
        lambda kind: run_log.record_rows(records_by_kind[kind], kind),
        records_by_kind,
    )


def read_runs(run_log: RunLog) -> DataFrame:
    """Return one row per model, joining its latest record of each kind."""
    runs, *other_records = (
        run_log.latest(kind, schema) for kind, schema in RECORD_SCHEMAS.items()
    )
    for records in other_records:
        runs = runs.join(records, "model_name", "left")
    return runs
