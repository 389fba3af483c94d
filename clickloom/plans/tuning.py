"""Cross-validated model selection on dense user features, and scoring with the best classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, posexplode

from clickloom.defaults import SEED, TEST, ModelId
from clickloom.models.classifiers import (
    BoostedTrees,
    Classifier,
    Perceptron,
    describe_learner,
)
from clickloom.models.tuning import Candidates, cross_validate, build_param_grid
from clickloom.operators.sampling import assign_folds
from clickloom.plans.classic import split_users
from clickloom.plans.model_folder import ModelFolder
from clickloom.session import ensure_min_parallelism, run_concurrently
from clickloom.sources import files
from clickloom.sources.feature_files import FIRST_VERSION
from clickloom.sources.workspace import materialize

DEFAULT_CANDIDATES = {
    **build_param_grid("trees", BoostedTrees(), depth=[3, 6]),
    "mlp_1": Perceptron(hidden=(64,)),
    "mlp_4": Perceptron(hidden=(128, 128, 128, 32)),
}


def tune_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model: ModelId,
    candidates: Candidates = DEFAULT_CANDIDATES,
    n_folds: int = 3,
    data_version: str = FIRST_VERSION,
    labels_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Hold out 10% of the labelled users, then cross-validate the candidates and refit the best one on the rest.

    ``candidates`` maps names to this library's learners or any MLlib classifiers. The holdout set is excluded from
    model selection, so its accuracy is an unbiased estimate. Each candidate's hyperparameters and per-fold accuracy
    are written to the model folder, along with the best model, its hyperparameters, holdout prediction details and
    test export, in the same layout as ``train_classifier``.

    Returns all users, scored with the reloaded best model: user_id, cohort, split, label, fold, ``cv_predicted`` and
    ``cv_accuracy`` (one entry per candidate), winner, predicted and prob. Only the ``tr`` split is assigned folds.
    """
    folder = ModelFolder(spark, f"{output_dir}/{model.name}", model.target)
    users = split_users(spark, input_dir, model.target, data_version, labels_dir, seed)
    train_df = materialize(
        assign_folds(users.filter("split = 'tr'"), n_folds, seed), "folds"
    )
    cv_result = cross_validate(train_df, model.target, candidates, n_folds)
    out_of_fold_df = materialize(cv_result.out_of_fold(train_df), "out-of-fold")
    accuracies = _record_candidates(folder, out_of_fold_df, candidates)

    best_params = {
        "winner": cv_result.winner,
        "n_folds": n_folds,
        **describe_learner(candidates[cv_result.winner]),
    }
    files.write_json(spark, f"{folder.path}/parameters.json", best_params)
    cv_result.classifier.save(spark, f"{folder.path}/model")
    all_users = out_of_fold_df.unionByName(
        users.filter("split <> 'tr'"), allowMissingColumns=True
    )
    scores_df = Classifier.load(spark, f"{folder.path}/model").score(
        ensure_min_parallelism(all_users)
    )
    cv_columns = [
        "fold",
        "cv_predicted",
        lit(accuracies).alias("cv_accuracy"),
        lit(cv_result.winner).alias("winner"),
    ]
    scores_df = folder.keep_scores(
        scores_df.select(
            "user_id", "cohort", "split", "label", *cv_columns, "predicted", "prob"
        )
    )
    run_concurrently(
        spark,
        lambda: folder.evaluate(scores_df.filter("split = 'va'"), "va", "eval_detail"),
        lambda: folder.write_detail(
            scores_df.filter(col("cohort") == TEST), "pred_detail"
        ),
        lambda: folder.export(scores_df),
    )
    return scores_df


def _record_candidates(
    folder: ModelFolder, out_of_fold_df: DataFrame, candidates: Candidates
) -> list[float]:
    """Log each candidate's hyperparameters and per-fold accuracy, and return its accuracy over all folds."""
    predictions = out_of_fold_df.select(
        "fold", "label", posexplode("cv_predicted").alias("place", "predicted")
    )
    agg_exprs = [
        count("*").alias("n_users"),
        count_if(col("predicted") == col("label")).alias("n_right"),
    ]
    results = sorted(predictions.groupBy("place", "fold").agg(*agg_exprs).collect())
    accuracies = []
    for candidate_idx, (name, learner) in enumerate(candidates.items()):
        fold_results = [row for row in results if row.place == candidate_idx]
        accuracies.append(
            sum(row.n_right for row in fold_results)
            / sum(row.n_users for row in fold_results)
        )
        record = {
            "candidate": name,
            "settings": describe_learner(learner),
            "accuracy": accuracies[-1],
            "fold_users": [row.n_users for row in fold_results],
            "fold_accuracy": [row.n_right / row.n_users for row in fold_results],
        }
        folder.record("candidate", record)
    return accuracies
