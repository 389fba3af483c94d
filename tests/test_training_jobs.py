"""Training jobs beat the majority-class baseline on held-out users and write the expected output files.

The users are synthetic and easily separable, so a few trees and epochs are enough here.
"""

from collections import Counter
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import array, expr, lit

from clickloom.defaults import AGE_GROUPS
from clickloom.plans.embeddings import read_item_vectors
from clickloom.queries import prediction
from clickloom.sources.feature_files import read_features
from clickloom.sources.tables import SCHEMAS, read_table
from tests.compare import (
    assert_same_rows,
    cluster_of,
    read_csv_output,
    rows_of,
    collect_stage_metrics,
)


@pytest.fixture
def data(learnable_tables):
    return learnable_tables


def assert_beats_majority_baseline(pairs):
    assert len(pairs) >= 100
    assert sum(label == predicted for label, predicted in pairs) > max(
        Counter(label for label, _ in pairs).values()
    )


def assert_model_quality(model_dir):
    rows = rows_of(
        model_dir.scores().select("user_id", "split", "label", "predicted", "prob")
    )
    split_sizes = Counter(row[1] for row in rows)
    assert split_sizes["tr"] == round(Fraction(9, 10) * (len(rows) - split_sizes["te"]))
    for _, split, label, predicted, prob in rows:
        assert (label is None) == (split == "te")
        assert len(prob) == model_dir.target.n_classes and sum(prob) == pytest.approx(1)
        assert predicted == np.argmax(prob) + 1
    assert_beats_majority_baseline(
        [row[2:4] for row in rows if row[1].startswith("va")]
    )

    expected_lines = sorted(
        f"{user_id},{predicted}"
        for user_id, split, _, predicted, _ in rows
        if split == "te"
    )
    header = f"user_id,{model_dir.target.export_column}"
    assert read_csv_output(f"{model_dir.path}/{model_dir.target.name}_export.csv") == (
        header,
        expected_lines,
    )
    drift = rows_of(
        model_dir.log.read("test_drift", "n_users bigint").select("n_users")
    )
    assert (
        len(drift) == model_dir.target.n_classes
        and sum(n for (n,) in drift) == split_sizes["te"]
    )


def minimize_softmax_objective(x, labels, l2):
    """Return the minimum L2-regularized loss over the observed classes, using Newton's method with step halving."""
    x, one_hot = np.c_[x, np.ones(len(x))], labels[:, None] == np.unique(labels)
    penalty = np.repeat(np.r_[np.full(x.shape[1] - 1, l2), 0], one_hot.shape[1])

    def objective(weights):
        logits = x @ weights.reshape(x.shape[1], -1)
        log_prob = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        return -log_prob[one_hot].mean() + penalty @ weights**2 / 2, np.exp(log_prob)

    weights = np.zeros(len(penalty))
    for _ in range(20):
        loss, prob = objective(weights)
        outer_products = (x[:, :, None] * prob[:, None, :]).reshape(len(x), -1)
        class_blocks = np.einsum("na,nb,nk->abk", x, x, prob, optimize=True)
        block_diag = np.einsum("abk,kl->akbl", class_blocks, np.eye(one_hot.shape[1]))
        hessian = (
            block_diag.reshape(len(weights), -1) - outer_products.T @ outer_products
        ) / len(x) + np.diag(penalty + 1e-10)
        step = np.linalg.solve(
            hessian, (x.T @ (prob - one_hot)).ravel() / len(x) + penalty * weights
        )
        while objective(weights - step)[0] > loss + 1e-12:
            step /= 2
        weights -= step
    return objective(weights)[0]


def test_softmax_converges_even_on_separable_classes(spark, tables):
    scored_df = prediction.softmax_classifier(spark, tables).filter("label IS NOT NULL")
    train_df = scored_df.join(read_features(spark, tables), "user_id")
    x, labels, losses = zip(*rows_of(train_df.select("features", "label", "objective")))
    min_loss = minimize_softmax_objective(np.array(x), np.array(labels), 1e-5)
    assert len(set(losses)) == 1 and min_loss - 1e-9 <= losses[0] <= 1.01 * min_loss


def assert_predicts_age_groups(model_dir):
    validation_rows = rows_of(
        model_dir.scores().filter("split LIKE 'va%'").select("label", "predicted_group")
    )
    assert_beats_majority_baseline(
        [(AGE_GROUPS[label - 1], group) for label, group in validation_rows]
    )


@dataclass(frozen=True)
class LeakageDetectingModel:
    """Stub model that reports whether each user was in its training set, and the size of that set."""

    seen: tuple = ()

    def fit(self, users_df, target):
        return LeakageDetectingModel(
            tuple(user_id for (user_id,) in rows_of(users_df.select("user_id")))
        )

    def score(self, users_df):
        in_training_set = expr(f"double(user_id IN {self.seen})")
        return users_df.withColumn(
            "prob", array(in_training_set, lit(float(len(self.seen))))
        )
