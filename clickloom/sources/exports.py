"""Model prediction exports: ``<model name>/<target>_export.csv`` with ``user_id`` and a 1-based label."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from clickloom.defaults import Target
from clickloom.functions.labels import class_index_or_unlabelled
from clickloom.sources import files
from clickloom.sources.delimited import (
    read_delimited,
    expand_array_as_decimals,
    write_delimited,
)
from clickloom.sources.tables import SCHEMAS, has_table, empty_table, read_table


def export_path(model_dir: str, target: Target) -> str:
    return f"{model_dir}/{target.name}_export.csv"


def write_export(predictions: DataFrame, model_dir: str, target: Target) -> None:
    """Write ``user_id`` and ``predicted`` as ``user_id, predicted_<target>``."""
    export = predictions.select("user_id", col("predicted").alias(target.export_column))
    write_delimited(export, export_path(model_dir, target))


def write_detail(scored: DataFrame, path: str, target: Target) -> None:
    """Write each user's 0-based true and predicted class and a four-decimal probability per class."""
    class_cols = [
        class_index_or_unlabelled(col("label")).alias("y_true"),
        (col("predicted") - 1).alias("y_pred"),
    ]
    detail = scored.select("user_id", *class_cols, "prob")
    write_delimited(
        expand_array_as_decimals(detail, "prob", "pred_prob_", target.n_classes), path
    )


def read_exports(
    spark: SparkSession,
    folders: Sequence[str],
    target: Target,
    model_names: Sequence[str],
) -> DataFrame:
    """Read the given models' exports as ``user_id``, ``model_name`` and ``predicted``.

    Each model's CSV export is read from the first of ``folders`` that contains it. Models without
    one fall back to the first ``model_exports`` table found in those folders.
    """
    dfs = [empty_table(spark, SCHEMAS["model_exports"])]
    models_without_csv = []
    for name in model_names:
        paths = (export_path(f"{folder}/{name}", target) for folder in folders)
        path = next((path for path in paths if files.exists(spark, path)), None)
        if path is None:
            models_without_csv.append(name)
            continue
        export = read_delimited(
            spark, path, f"user_id bigint, {target.export_column} int", missing=""
        )
        dfs.append(
            export.withColumnRenamed(target.export_column, "predicted").withColumn(
                "model_name", lit(name)
            )
        )
    if models_without_csv:
        folder = next(
            (folder for folder in folders if has_table(spark, folder, "model_exports")),
            None,
        )
        if folder is None:
            raise FileNotFoundError(
                f"no {target.name} export of {models_without_csv} in {list(folders)}"
            )
        dfs.append(
            read_table(spark, folder, "model_exports").filter(
                col("model_name").isin(models_without_csv)
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def require_models(
    spark: SparkSession,
    folders: Sequence[str],
    target: Target,
    model_names: Sequence[str],
) -> None:
    """Raise ``ValueError`` unless every name is a model for ``target``, so a typo is not treated as an empty export.

    Names are resolved against CSV exports first, then the ``model_runs`` table, then the ``model_exports`` table.
    """
    unknown, wrong_target = set(model_names), set()
    for folder in folders:
        unknown -= {
            name
            for name in unknown
            if files.exists(spark, export_path(f"{folder}/{name}", target))
        }
    for table, folder in product(("model_runs", "model_exports"), folders):
        if unknown and has_table(spark, folder, table):
            rows = read_table(spark, folder, table).filter(
                col("model_name").isin(*unknown)
            )
            matches_target = (
                col("target") == target.name if "target" in rows.columns else lit(True)
            )
            match_by_model = dict(
                rows.groupBy("model_name").agg(bool_or(matches_target)).collect()
            )
            unknown -= match_by_model.keys()
            wrong_target |= {
                name for name, is_match in match_by_model.items() if not is_match
            }
    if unknown | wrong_target:
        raise ValueError(
            f"no {target.name} model named {sorted(unknown | wrong_target)} in {list(folders)}"
        )
