"""Training of arbitrary MLlib classifiers and model selection by cross-validation, tested on synthetic users."""

import json
import threading
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
)
from pyspark.sql.functions import expr

from clickloom import cli
from clickloom.defaults import GENDER
from clickloom.models.tuning import cross_validate, build_param_grid
from clickloom.operators.sampling import assign_folds
from clickloom.plans.tuning import DEFAULT_CANDIDATES, tune_classifier
from tests.compare import (
    assert_same_rows,
    cluster_of,
    read_json_output,
    rows_of,
    collect_stage_metrics,
)


def make_separable_users(spark, n_users, label_expr):
    """Return users whose first feature equals their label."""
    return spark.range(n_users).selectExpr(
        "id AS user_id",
        f"int({label_expr}) AS label",
        "array(label, sin(id)) AS features",
    )


@dataclass(frozen=True)
class StubModel:
    """Stub model that predicts the true label where the SQL predicate ``right`` holds, and 0 elsewhere.

    Users in its training set always get 9, which exposes leakage.
    """

    right: str
    seen: tuple = ()

    def fit(self, users_df, target):
        return StubModel(
            self.right,
            tuple(user_id for (user_id,) in rows_of(users_df.select("user_id"))),
        )

    def score(self, users_df):
        return users_df.withColumn(
            "predicted",
            expr(f"if(user_id IN {self.seen}, 9, if({self.right}, label, 0))"),
        )


def test_cross_validation_weights_users_equally_and_breaks_ties_by_order(spark):
    users_df = make_separable_users(spark, 10, "1").withColumn(
        "fold", expr("if(user_id < 2, 1, 2)")
    )
    # Averaging per-fold accuracy would select the first candidate instead (0.5 vs. 0.25).
    predicates = {
        "small fold": "user_id < 2",
        "large fold": "user_id > 5",
        "as good": "user_id BETWEEN 2 AND 5",
    }
    cv_result = cross_validate(
        users_df,
        GENDER,
        {name: StubModel(predicate) for name, predicate in predicates.items()},
        2,
    )
    assert cv_result.winner == "large fold" and sorted(
        cv_result.classifier.seen
    ) == list(range(10))
    expected = [
        (user_id, [int(user_id < 2), int(user_id > 5), int(2 <= user_id <= 5)])
        for user_id in range(10)
    ]
    assert_same_rows(
        rows_of(cv_result.out_of_fold(users_df).select("user_id", "cv_predicted")),
        expected,
    )
    with pytest.raises(ValueError, match="is empty"):
        cross_validate(users_df, GENDER, {"any": StubModel("true")}, 3)
    with pytest.raises(ValueError, match="no candidates"):
        cross_validate(users_df, GENDER, {}, 2)


def test_all_folds_are_fitted_concurrently(spark):
    barrier = threading.Barrier(3, timeout=60)

    class BlockingModel(StubModel):
        def fit(self, users_df, target):
            if users_df.count() < 9:
                barrier.wait()
            return super().fit(users_df, target)

    users_df = make_separable_users(spark, 9, "1").withColumn(
        "fold", expr("int(user_id % 3 + 1)")
    )
    assert (
        len(
            cross_validate(
                users_df, GENDER, {"any": BlockingModel("true")}, 3
            ).fold_models
        )
        == 3
    )


def test_folds_are_balanced_and_deterministic(spark):
    users_df = make_separable_users(spark, 100, "1")
    assignments = rows_of(assign_folds(users_df, 3).select("user_id", "fold"))
    assert Counter(fold for _, fold in assignments) == {1: 34, 2: 33, 3: 33}
    with cluster_of(spark, 3):
        assert_same_rows(
            rows_of(assign_folds(users_df.repartition(7), 3).select("user_id", "fold")),
            assignments,
        )


def test_tune_command_selects_best_candidate(spark, learnable_tables, tmp_path):
    candidates = {
        "tree": {"learner": "DecisionTreeClassifier", "grid": {"maxDepth": [0, 3]}}
    }
    (tmp_path / "candidates.json").write_text(json.dumps(candidates))
    options = f"--target gender --model-version 1 --folds 2 --candidates {tmp_path}/candidates.json"
    cli.main(f"tune --input {learnable_tables} --output {tmp_path} {options}".split())
    assert (
        read_json_output(tmp_path / "tuned_gender_1/parameters.json")["winner"]
        == "tree_3"
    )
