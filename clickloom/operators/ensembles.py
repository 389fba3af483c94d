"""Build ensembles from model scores and evaluate their accuracy.

The input has one row per model and user, as returned by ``evaluation.filter_final_epoch``. The size
of each user's group is therefore bounded by the number of registered models.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clickloom.functions.arrays import argmax, mean_of_vectors
from clickloom.functions.scores import majority, softmax
from clickloom.operators.evaluation import accuracy
from clickloom.operators.voting import MAX_MODELS
from clickloom.session import collect_at_most
from clickloom.sources.workspace import materialize

SELECTION_SCHEMA = pa.schema(
    {
        "target": pa.string(),
        "round_no": pa.int32(),
        "model_name": pa.string(),
        "n_users": pa.int64(),
        "n_correct": pa.int64(),
    }
)


def _collect_model_predictions(
    scored: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Collect each model's prediction and probabilities per target and user, sorted so that sums are deterministic."""
    logits = col("logits")
    prediction = struct(
        *order_by, argmax(logits).alias("predicted"), softmax(logits).alias("prob")
    )
    return scored.groupBy("target", "user_id", *by).agg(
        sort_array(collect_list(prediction)).alias("opinions")
    )


def _soft_vote_label(predictions: Column) -> Column:
    return argmax(mean_of_vectors(predictions["prob"]))


def soft_vote(scored: DataFrame) -> DataFrame:
    """Average ``prob`` across models per target and user, and predict its argmax. Ties go to the first class."""
    users = _collect_model_predictions(scored, ["model_name"]).select(
        "target",
        "user_id",
        size("opinions").alias("n_models"),
        mean_of_vectors(col("opinions.prob")).alias("prob"),
    )
    return users.withColumn("predicted", argmax(col("prob")))


def ensemble_accuracy(labelled: DataFrame) -> DataFrame:
    """Compute the accuracy of each member, the ``hard_vote`` and the ``soft_vote`` on users scored by all members."""
    members = materialize(labelled.filter("vote_order IS NOT NULL"), "member-scores")
    member_counts = members.groupBy("target").agg(
        count_distinct("model_name").alias("n_members")
    )
    users = _collect_model_predictions(
        members, ["vote_order", "model_name"], ["label"]
    ).join(broadcast(member_counts), "target")

    def build_prediction(method: Column, predicted: Column) -> Column:
        return struct(method.alias("method"), predicted.alias("predicted"))

    predictions = col("opinions")
    method_predictions = concat(
        transform(
            predictions,
            lambda member: build_prediction(member["model_name"], member["predicted"]),
        ),
        array(
            build_prediction(
                lit("hard_vote"), majority(predictions["predicted"])["predicted"]
            ),
            build_prediction(lit("soft_vote"), _soft_vote_label(predictions)),
        ),
    )
    return (
        users.filter(size(predictions) == col("n_members"))
        .select("target", "label", inline(method_predictions))
        .groupBy("target", "method")
        .agg(count("*").alias("n_users"), accuracy().alias("accuracy"))
    )


def select_ensemble_greedily(labelled: DataFrame) -> DataFrame:
    """Build each target's soft-voting ensemble by greedy forward selection, maximizing correct predictions.

    Each round evaluates all remaining models of all targets in one aggregation, collecting only per-model counts
    to the driver. A user scored by no member counts as incorrect. Ties are broken by ascending model name.
    """
    users = materialize(
        _collect_model_predictions(labelled, ["model_name"], ["label"]), "opinions"
    )
    target_models = users.select("target", explode("opinions.model_name")).distinct()
    remaining = {
        name: target
        for target, name in collect_at_most(
            target_models, MAX_MODELS, "candidate models"
        )
    }
    selected: list[dict] = []
    while remaining:
        results = _evaluate_candidates(
            users, [step["model_name"] for step in selected], remaining
        ).collect()
        for target in sorted(set(remaining.values())):
            target_results = [row for row in results if row.target == target]
            best = min(target_results, key=lambda row: (-row.n_correct, row.model_name))
            selected.append(
                {
                    **best.asDict(),
                    "round_no": 1 + sum(step["target"] == target for step in selected),
                }
            )
            del remaining[best.model_name]
    return labelled.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, SELECTION_SCHEMA)
    )


def _evaluate_candidates(
    users: DataFrame, members: list[str], candidates: dict[str, str]
) -> DataFrame:
    """Count correct predictions with each candidate added to ``members``. ``candidates`` maps model name to target."""
    names = array_compact(
        array(
            *[
                when(col("target") == target, name)
                for name, target in candidates.items()
            ]
        )
    )
    ensemble = F.filter(
        "opinions",
        lambda prediction: prediction["model_name"].isin(*members, col("model_name")),
    )
    is_correct = _soft_vote_label(col("team")) == col("label")
    return (
        users.withColumn("model_name", explode(names))
        .withColumn("team", ensemble)
        .groupBy("target", "model_name")
        .agg(count("*").alias("n_users"), count_if(is_correct).alias("n_correct"))
    )
