"""Model selection and hyperparameter tuning by cross-validation, using folds assigned by the caller."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import Any

from pyspark.ml import Estimator, Pipeline, classification
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, col

from clickloom.defaults import Target
from clickloom.models.classifiers import (
    BoostedTrees,
    Classifier,
    Learner,
    LinearSoftmax,
    Perceptron,
    fit_classifier,
    stages_of,
)
from clickloom.session import collect_at_most, map_concurrently

Candidates = Mapping[str, Learner | Estimator]

BUILTIN_LEARNERS = {
    learner_cls.__name__: learner_cls
    for learner_cls in (BoostedTrees, LinearSoftmax, Perceptron)
}


def build_param_grid(
    name: str, learner: Learner | Estimator, **choices: Sequence[Any]
) -> dict[str, Learner | Estimator]:
    """Build one candidate per parameter combination: ``build_param_grid("trees", BoostedTrees(), depth=[3, 6])``.

    Candidates are named after their values, as in ``trees_3``. For a pipeline, the parameters apply to the last stage.
    """

    def with_params(params: dict[str, Any]) -> Learner | Estimator:
        if not isinstance(learner, Estimator):
            return replace(learner, **params)
        *leading_stages, last_stage = stages_of(learner)
        last_stage = last_stage.copy(
            {last_stage.getParam(param): value for param, value in params.items()}
        )
        return (
            Pipeline(stages=[*leading_stages, last_stage])
            if leading_stages
            else last_stage
        )

    def format_value(value: Any) -> str:
        return (
            "x".join(map(str, value))
            if isinstance(value, (list, tuple))
            else str(value)
        )

    combinations = product(*choices.values())
    return {
        "_".join([name, *map(format_value, values)]): with_params(
            dict(zip(choices, values))
        )
        for values in combinations
    }


def parse_candidates(
    config: Mapping[str, Mapping[str, Any]],
) -> dict[str, Learner | Estimator]:
    """Build candidates from a JSON config mapping names to a ``learner``, optional fixed ``settings`` and ``grid``.

    A learner is either built in, such as ``BoostedTrees``, or a classifier from ``pyspark.ml.classification``.
    """
    candidates = {}
    for name, entry in config.items():
        learner_cls = BUILTIN_LEARNERS.get(entry["learner"]) or getattr(
            classification, entry["learner"], None
        )
        if not hasattr(learner_cls, "fit"):
            raise ValueError(
                f"candidate {name} names the unknown learner {entry['learner']}"
            )
        variants = build_param_grid(
            name, learner_cls(**entry.get("settings", {})), **entry.get("grid", {})
        )
        if duplicate_names := variants.keys() & candidates.keys():
            raise ValueError(f"several candidates are named {min(duplicate_names)}")
        candidates |= variants
    return candidates


@dataclass(frozen=True)
class Tuning:
    """The best candidate's name, its model refitted on all users, and every candidate's model per held-out fold."""

    winner: str
    classifier: Classifier
    fold_models: Sequence[Sequence[Classifier]]

    def out_of_fold(self, users: DataFrame) -> DataFrame:
        """Add ``cv_predicted``, an array of each candidate's out-of-fold prediction, to users with a ``fold``."""

        def predict_fold(fold: int, classifiers: Sequence[Classifier]) -> DataFrame:
            fold_df = users.filter(col("fold") == fold).withColumn(
                "cv_predicted", array().cast("array<int>")
            )
            for classifier in classifiers:
                predictions = array_append("cv_predicted", col("predicted"))
                fold_df = classifier.score(fold_df).select(
                    *users.columns, predictions.alias("cv_predicted")
                )
            return fold_df

        return reduce(
            DataFrame.unionByName,
            (
                predict_fold(*fold_entry)
                for fold_entry in enumerate(self.fold_models, 1)
            ),
        )


def cross_validate(
    users: DataFrame, target: Target, candidates: Candidates, n_folds: int
) -> Tuning:
    """Cross-validate every candidate over the 1-based ``fold`` column of ``users``, then refit the best on all users.

    The best candidate has the most correct held-out predictions; ties go to the first. All folds and candidates
    are fitted concurrently. Raises ``ValueError`` if a fold is empty.
    """
    if not candidates:
        raise ValueError("there are no candidates to choose from")
    folds = range(1, n_folds + 1)
    samples_df = users.select("user_id", "features", "label", "fold")
    present_folds = {
        row.fold
        for row in collect_at_most(
            samples_df.select("fold").distinct(), n_folds, "folds"
        )
    }
    if empty_folds := set(folds) - present_folds:
        raise ValueError(f"fold {min(empty_folds)} is empty")

    def run_trial(trial_key: tuple[int, str]) -> tuple[Classifier, int]:
        fold, name = trial_key
        classifier = fit_classifier(
            candidates[name], samples_df.filter(col("fold") != fold), target
        )
        return (
            classifier,
            classifier.score(samples_df.filter(col("fold") == fold))
            .filter("predicted = label")
            .count(),
        )

    trial_keys = list(product(folds, candidates))
    trials = dict(
        zip(trial_keys, map_concurrently(users.sparkSession, run_trial, trial_keys))
    )
    best_name = max(
        candidates, key=lambda name: sum(trials[fold, name][1] for fold in folds)
    )
    fold_models = [[trials[fold, name][0] for name in candidates] for fold in folds]
    return Tuning(
        best_name,
        fit_classifier(candidates[best_name], samples_df, target),
        fold_models,
    )
