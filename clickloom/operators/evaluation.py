"""Evaluate models from their raw scores on held-out users.

``runs`` is the model registry: one row per ``model_name`` with its ``target`` and ``vote_order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, max_by, struct, when

from clickloom.defaults import AGE, N_AGE_GROUPS
from clickloom.functions.arrays import argmax, is_finite_vector
from clickloom.functions.labels import (
    age_group,
    class_count,
    map_target,
    class_index_or_unlabelled,
    valid_label,
)
from clickloom.functions.scores import cross_entropy, focal_loss, softmax
from clickloom.operators.distributions import count_labels, drift_from_prior
from clickloom.operators.joins import lookup
from clickloom.sources.workspace import materialize

EVALUATION_KEY = ("model_name", "epoch", "split")
# Upper bounds of the activity bands: the 10th, 50th, 80th and 99th percentiles of rows per user.
ACTIVITY_BANDS = (11, 24, 46, 156)


def filter_valid_scores(
    scores: DataFrame, runs: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate scores, keep rows of registered models with one finite logit per class, and add ``predicted``."""
    deduplicated = scores.select(
        "user_id", *EVALUATION_KEY, "logits", *extra_columns
    ).distinct()
    registered = lookup(
        deduplicated,
        runs.select("model_name", "target", "vote_order"),
        ["model_name"],
        probe=scores,
    )
    valid = registered.filter(
        is_finite_vector(col("logits"), class_count(col("target")))
    )
    return valid.withColumn("predicted", argmax(col("logits")))


def with_true_labels(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label``: the user's label for the row's target, or null if it is missing or invalid."""
    label = map_target(
        col("target"), lambda target: valid_label(col(target.name), target)
    )
    return scored.join(labels, "user_id", "left").select(
        *scored.columns, label.alias("label")
    )


def filter_labelled_scores(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the scores of users with a valid ``label``."""
    return with_true_labels(scored, labels).filter("label IS NOT NULL")


def filter_final_epoch(scored: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Keep the rows of each model's latest epoch, determined from ``among`` if given and otherwise from ``scored``."""
    by_model = (scored if among is None else among).groupBy("model_name")
    final_epochs = materialize(
        by_model.agg(F.max("epoch").alias("epoch")), "last-epochs"
    )
    return lookup(scored, final_epochs, ["model_name", "epoch"], "semi")


def accuracy(among: Column | None = None) -> Column:
    """Aggregate the fraction of rows where ``predicted`` equals ``label``, optionally filtered by ``among``."""
    is_correct = (col("predicted") == col("label")).cast("int")
    return avg(is_correct if among is None else when(among, is_correct))


def prediction_detail(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return probabilities with the 0-based true and predicted class. ``y_true`` is -1 without a valid label."""
    return with_true_labels(scored, labels).select(
        "model_name",
        "epoch",
        "user_id",
        "split",
        class_index_or_unlabelled(col("label")).alias("y_true"),
        (col("predicted") - 1).alias("y_pred"),
        "predicted",
        softmax(col("logits")).alias("prob"),
    )


def epoch_metrics(labelled: DataFrame) -> DataFrame:
    """Compute accuracy, cross-entropy and focal loss per model, epoch and split, weighting all users equally."""
    logits = col("logits")
    label_index = col("label") - 1
    return labelled.groupBy(*EVALUATION_KEY).agg(
        count("*").alias("n_users"),
        accuracy().alias("accuracy"),
        avg(cross_entropy(logits, label_index)).alias("cross_entropy"),
        avg(focal_loss(logits, label_index)).alias("focal_loss"),
    )


def age_group_loss(labelled: DataFrame, group_weight: float = 0.5) -> DataFrame:
    """Compute focal class loss plus the group head's weighted cross-entropy for age models with ``group_logits``."""
    with_group_logits = labelled.filter(
        (col("target") == AGE.name)
        & is_finite_vector(col("group_logits"), N_AGE_GROUPS)
    )
    losses = with_group_logits.groupBy(*EVALUATION_KEY).agg(
        count("*").alias("n_users"),
        avg(focal_loss(col("logits"), col("label") - 1)).alias("class_loss"),
        avg(cross_entropy(col("group_logits"), age_group(col("label")))).alias(
            "group_loss"
        ),
    )
    return losses.withColumn(
        "total_loss", col("class_loss") + group_weight * col("group_loss")
    )


def select_best_epoch(labelled: DataFrame) -> DataFrame:
    """Select each model's most accurate epoch on ``va_1`` (the earliest on a tie) and report its ``va_2`` accuracy."""
    epochs = labelled.groupBy("model_name", "epoch").agg(
        *[
            accuracy(col("split") == split).alias(f"{split}_accuracy")
            for split in ("va_1", "va_2")
        ]
    )
    best = max_by(
        struct("epoch", "va_1_accuracy", "va_2_accuracy"),
        struct("va_1_accuracy", -col("epoch")),
    )
    best_epochs = (
        epochs.filter("va_1_accuracy IS NOT NULL")
        .groupBy("model_name")
        .agg(best.alias("best"))
    )
    return best_epochs.select("model_name", "best.*")


def confusion_counts(labelled: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix as user counts and as shares of each true label's total."""
    counts = labelled.groupBy("model_name", "label", "predicted").agg(
        count("*").alias("n_users")
    )
    label_total = F.sum("n_users").over(Window.partitionBy("model_name", "label"))
    return counts.withColumn("label_share", col("n_users") / label_total)


def accuracy_by_activity(
    labelled: DataFrame, clicks: DataFrame, bands: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Compute accuracy per model and activity band, where activity is the user's row count in ``clicks``."""
    activity = clicks.groupBy("user_id").agg(count("*").alias("activity"))
    lower_bounds = [0, *[high + 1 for high in bands]]
    bounded_bands = [
        when(col("activity") <= high, f"{low}-{high}")
        for low, high in zip(lower_bounds, bands)
    ]
    return (
        labelled.join(activity, "user_id", "left")
        .fillna(0, ["activity"])
        .groupBy(
            "model_name",
            coalesce(*bounded_bands, lit(f"{lower_bounds[-1]}+")).alias("band"),
        )
        .agg(count("*").alias("n_users"), accuracy().alias("accuracy"))
    )


def prediction_drift(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the rate of each ``predicted`` class per group and its drift from the target's prior."""
    predicted_labels = predictions.select(
        *by, "target", col("predicted").alias("label")
    )
    return drift_from_prior(count_labels(predicted_labels, [*by, "target"]), by)
