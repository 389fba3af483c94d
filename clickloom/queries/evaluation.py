"""Queries for evaluating models from their stored scores and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from clickloom.defaults import AGE, GENDER, TRAIN
from clickloom.functions.scores import softmax
from clickloom.operators import evaluation, voting
from clickloom.plans.calibration import CalibrationStore
from clickloom.queries.sql_parts import VALID_SCORES_CTE, rounded_rate_sql
from clickloom.sources.tables import read_clicks, read_labels, read_table
from clickloom.sources.workspace import materialize, new_folder

VALIDATION_SPLITS = ["va_1", "va_2"]


def read_valid_scores(
    spark: SparkSession, data_dir: str, extra: Sequence[str] = ()
) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores")
    runs = read_table(spark, data_dir, "model_runs")
    return evaluation.filter_valid_scores(scores, runs, extra)


def read_labelled_scores(
    spark: SparkSession, data_dir: str, extra: Sequence[str] = ()
) -> DataFrame:
    return evaluation.filter_labelled_scores(
        read_valid_scores(spark, data_dir, extra), read_labels(spark, data_dir)
    )


def scores_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logits to the prediction detail table: probabilities, predicted class and true class."""
    return evaluation.prediction_detail(
        read_valid_scores(spark, data_dir), read_labels(spark, data_dir)
    )


SCORES_TO_PREDICTIONS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, epoch, user_id, split, coalesce(label - 1, -1) AS y_true, predicted - 1 AS y_pred, predicted, prob
FROM usable
"""


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, cross-entropy and focal loss per model, epoch and validation split."""
    return evaluation.epoch_metrics(read_labelled_scores(spark, data_dir))


EPOCH_METRICS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, epoch, split, count(*) AS n_users, avg((predicted = label)::INT) AS accuracy,
       avg(loss) AS cross_entropy, avg((1 - prob[label]) ** 2 * loss / len(prob)) AS focal_loss
FROM labelled GROUP BY ALL
"""


def age_group_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class loss plus half the age-group loss for age models with an auxiliary head."""
    return evaluation.age_group_loss(
        read_labelled_scores(spark, data_dir, ["group_logits"])
    )


AGE_GROUP_LOSS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, epoch, split, count(*) AS n_users, avg((1 - prob[label]) ** 2 * loss) / 10 AS class_loss,
       avg(ln(list_sum([exp(x) FOR x IN below])) - below[[1, 1, 2, 3, 4, 4, 5, 5, 5, 5][label]]) AS group_loss,
       class_loss + 0.5 * group_loss AS total_loss
FROM (SELECT *, [x::DOUBLE - list_max(group_logits)::DOUBLE FOR x IN group_logits] AS below FROM labelled)
WHERE target = 'age' AND len(group_logits) = 5 AND len([x FOR x IN group_logits IF isfinite(x)]) = 5
GROUP BY model_name, epoch, split
"""


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's final epoch on one validation split and evaluate it on the other, and vice versa.

    Returns a ten-bin reliability table per class, with each split's cross-entropy before and after calibration.
    """
    scores = evaluation.with_true_labels(
        read_valid_scores(spark, data_dir), read_labels(spark, data_dir)
    )
    fold = array_position(lit(VALIDATION_SPLITS), col("split")).cast("int")
    columns = [
        "model_name",
        "epoch",
        "user_id",
        fold.alias("fold"),
        "label",
        softmax(col("logits")).alias("prob"),
    ]
    probabilities = materialize(scores.select(*columns), "probabilities")
    calibration = CalibrationStore(spark, new_folder(spark, "calibration"))
    calibration.fit(
        evaluation.filter_final_epoch(
            probabilities, among=probabilities.filter("label IS NOT NULL")
        )
    )
    split = get(lit(VALIDATION_SPLITS), col("fold") - 1)
    return (
        calibration.reliability()
        .withColumn("fold", split)
        .withColumnRenamed("fold", "split")
    )


# Max-min formula for isotonic regression: the fit at point i is max over a <= i of min over b >= i of mean(a..b).
CALIBRATE_PROBABILITIES_SQL = f"""
WITH {VALID_SCORES_CTE},
cells AS (
    SELECT *, (class = label)::INT AS hit, round_even(prob[class] * 10000, 0) AS p
    FROM (SELECT model_name, split, user_id, label, prob, generate_subscripts(prob, 1)::INT AS class FROM finished)
),
points AS (SELECT model_name, split, class, p, count(*) AS n, sum(hit) AS hits FROM cells GROUP BY ALL),
stretches AS (
    SELECT model_name, split, class, a.p AS start, b.p, sum(b.hits) OVER so_far / sum(b.n) OVER so_far AS mean
    FROM points a JOIN points b USING (model_name, split, class) WHERE a.p <= b.p
    WINDOW so_far AS (PARTITION BY model_name, split, class, a.p ORDER BY b.p)
),
fitted AS (
    SELECT model_name, split AS fitted_on, class, p AS knot, max(lowest) AS value
    FROM (SELECT *, min(mean) OVER (PARTITION BY model_name, split, class, start ORDER BY p DESC) AS lowest
          FROM stretches)
    GROUP BY ALL
),
mapped AS (
    SELECT model_name, split, user_id, class, hit, p, max(knot) FILTER (knot <= p) AS x0,
           max(value) FILTER (knot <= p) AS y0, min(knot) FILTER (knot > p) AS x1, min(value) FILTER (knot > p) AS y1,
           greatest(coalesce(y0 + (y1 - y0) * (p - x0) / (x1 - x0), y0, y1), 0.0001) AS raised
    FROM cells JOIN fitted USING (model_name, class) WHERE fitted_on <> split
    GROUP BY model_name, split, user_id, class, hit, p
),
scaled AS (SELECT *, raised / sum(raised) OVER (PARTITION BY model_name, user_id) AS q FROM mapped),
losses AS (
    SELECT model_name, split, avg(-ln(greatest(p, 1) / 10000)) AS loss_before, avg(-ln(q)) AS loss_after
    FROM scaled WHERE hit = 1 GROUP BY ALL
)
SELECT model_name, split, class AS label, least(p::INT // 1000, 9) AS bin, count(*) AS n_users, avg(hit) AS rate,
       avg(p / 10000) AS mean_before, avg(q) AS mean_after, loss_before, loss_after
FROM scaled JOIN losses USING (model_name, split) GROUP BY ALL
"""


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best epoch on the first validation split and report its unbiased accuracy on the second."""
    return evaluation.select_best_epoch(read_labelled_scores(spark, data_dir))


BEST_EPOCH_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, epoch, avg((predicted = label)::INT) FILTER (split = 'va_1') AS va_1_accuracy,
       avg((predicted = label)::INT) FILTER (split = 'va_2') AS va_2_accuracy
FROM labelled GROUP BY model_name, epoch HAVING va_1_accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY va_1_accuracy DESC, epoch) = 1
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's final-epoch confusion matrix, to help choose class weights and age groups."""
    return evaluation.confusion_counts(
        evaluation.filter_final_epoch(read_labelled_scores(spark, data_dir))
    )


CONFUSION_COUNTS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, label, predicted, count(*) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, label) AS label_share
FROM finished GROUP BY model_name, label, predicted
"""


def accuracy_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's final-epoch accuracy per click-count bucket, to assess truncation and downsampling."""
    final_epoch_scores = evaluation.filter_final_epoch(
        read_labelled_scores(spark, data_dir)
    )
    return evaluation.accuracy_by_activity(
        final_epoch_scores, read_clicks(spark, data_dir, [TRAIN])
    )


ACCURACY_BY_ACTIVITY_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name,
       CASE WHEN n > 156 THEN '157+' WHEN n > 46 THEN '47-156' WHEN n > 24 THEN '25-46' WHEN n > 11 THEN '12-24'
            ELSE '0-11' END AS band,
       count(*) AS n_users, avg((predicted = label)::INT) AS accuracy
FROM finished LEFT JOIN (SELECT user_id, count(*) AS n FROM click_log WHERE cohort = 'train' GROUP BY ALL)
USING (user_id) GROUP BY ALL
"""


def _drift_sql(predictions_cte: str, by: str) -> str:
    return f"""
WITH {predictions_cte},
classes AS (
    SELECT {by}, labels, generate_subscripts(priors, 1)::INT AS label, unnest(priors)::DOUBLE AS prior
    FROM (SELECT {by}, list(predicted) AS labels, if(target = 'age', {list(AGE.prior)}, {list(GENDER.prior)}) AS priors
          FROM predictions GROUP BY {by}, target)
)
SELECT {by}, label, len([x FOR x IN labels IF x = label]) AS n_users,
       {rounded_rate_sql("n_users", "len(labels)")} AS rate, round(rate - prior, 4) AS delta
FROM classes
"""


def validation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted class distribution on the second validation split with the prior, per model and epoch."""
    predictions = read_valid_scores(spark, data_dir).filter("split = 'va_2'")
    return evaluation.prediction_drift(predictions, ["model_name", "epoch"])


VALIDATION_DRIFT_SQL = _drift_sql(
    f"{VALID_SCORES_CTE}, predictions AS (SELECT * FROM usable WHERE split = 'va_2')",
    "model_name, epoch",
)


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class distribution of each model's test export with the prior, since test users have no labels."""
    exports = read_table(spark, data_dir, "model_exports")
    runs = read_table(spark, data_dir, "model_runs")
    return evaluation.prediction_drift(
        voting.registered_predictions(exports, runs), ["model_name"]
    )


EXPORT_DRIFT_SQL = _drift_sql(
    "predictions AS (SELECT DISTINCT * FROM model_exports JOIN model_runs USING (model_name) WHERE predicted NOTNULL)",
    "model_name",
)


def export_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and out-of-range labels per model, to validate its export before use."""
    return voting.check_ranges(
        read_table(spark, data_dir, "model_exports"),
        read_table(spark, data_dir, "model_runs"),
    )


EXPORT_RANGE_CHECK_SQL = """
SELECT model_name, count(user_id) AS n_users, count(user_id) - count(predicted) AS n_null,
       count(*) FILTER (predicted < 1) AS n_below, count(*) FILTER (predicted > if(target = 'age', 10, 2)) AS n_above,
       min(predicted) AS min_label, max(predicted) AS max_label,
       n_users > 0 AND n_null = 0 AND n_below = 0 AND n_above = 0 AS passed
FROM model_runs LEFT JOIN (SELECT DISTINCT * FROM model_exports) USING (model_name) GROUP BY model_name
"""
