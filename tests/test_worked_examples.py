"""Report queries match hand-computed results on small input tables."""

import math

import pytest

from clickloom.queries import ensembles, evaluation, exploration, preparation
from tests import small_tables
from tests.compare import assert_same_rows, rows_of

# Predicted probability of gender 1, keyed by (model, epoch), for users 1 to 4 (true genders 1, 1, 2 and 2).
PROBABILITIES = {
    ("a", 1): [0.9, 0.1, 0.1, 0.9],
    ("a", 2): [0.6, 0.6, 0.4, 0.4],
    ("b", 1): [0.6, 0.4, 0.6, 0.6],
    ("c", 1): [0.1, 0.9, 0.1, 0.9],
}

ROWS = {
    "user_labels": [(1, 3, 1), (2, 3, 1), (3, 4, 2), (4, 11, 2)],
    "ad_catalog": [
        ("train", 1, 10, "\\N", 2, 100, "6"),
        ("train", 2, 10, "7", 2, 101, "6"),
        ("test", 1, 10, None, 2, 100, "06"),
        ("test", 3, 11, "8", 2, 100, "x"),
    ],
    "click_log": [
        *[("train", 1, 1, 1, 1)] * 11,
        ("train", 1, 1, 99, 1),
        *[
            ("train", 2, user_id, creative_id, 5)
            for user_id, creative_id in [(2, 1), (2, 2), (3, 1)]
        ],
        *[("test", 1, 3, creative_id, 1) for creative_id in (1, 2, 3, 3)],
    ],
    "model_runs": [
        (name, "rnn", "gender", "1", order, None) for order, name in enumerate("abc")
    ],
    "model_scores": [
        (
            user_id,
            name,
            epoch,
            "va_1" if user_id % 2 else "va_2",
            [math.log(prob), math.log(1 - prob)],
            None,
        )
        for (name, epoch), probs in PROBABILITIES.items()
        for user_id, prob in enumerate(probs, 1)
    ],
}

EXPECTED = {
    evaluation.best_epoch: [("a", 1, 1.0, 0.0), ("b", 1, 0.5, 0.0), ("c", 1, 0.5, 0.5)],
    evaluation.confusion_counts: [
        *[("a", 1, 1, 2, 1.0), ("a", 2, 2, 2, 1.0)],
        *[("b", 1, 1, 1, 0.5), ("b", 1, 2, 1, 0.5), ("b", 2, 1, 2, 1.0)],
        *[("c", label, predicted, 1, 0.5) for label in (1, 2) for predicted in (1, 2)],
    ],
    evaluation.accuracy_by_activity: [
        *[("a", "12-24", 1, 1.0), ("b", "12-24", 1, 1.0), ("c", "12-24", 1, 0.0)],
        *[("a", "0-11", 3, 1.0), ("b", "0-11", 3, 0.0), ("c", "0-11", 3, 2 / 3)],
    ],
    ensembles.ensemble_accuracy: [
        ("gender", method, 4, accuracy)
        for method, accuracy in {
            "a": 1.0,
            "b": 0.25,
            "c": 0.5,
            "hard_vote": 0.75,
            "soft_vote": 0.5,
        }.items()
    ],
    exploration.audience_mix: [
        *[
            (100, "age", 3, 2, 2 / 3, 2 / 3),
            (100, "age", 4, 1, 1 / 3, 1 / 3),
            (101, "age", 3, 1, 1.0, 2 / 3),
        ],
        *[
            (100, "gender", 1, 2, 2 / 3, 0.5),
            (100, "gender", 2, 1, 1 / 3, 0.5),
            (101, "gender", 1, 1, 1.0, 0.5),
        ],
    ],
    exploration.missing_rates: [
        *[
            ("train", "ad", "product_id", 2, 1, 0.5),
            ("train", "ad", "industry", 2, 0, 0.0),
        ],
        *[
            ("train", "click", "product_id", 15, 13, 13 / 15),
            ("train", "click", "industry", 15, 0, 0.0),
        ],
        *[
            ("test", "ad", "product_id", 2, 1, 0.5),
            ("test", "ad", "industry", 2, 1, 0.5),
        ],
        *[
            ("test", "click", "product_id", 4, 1, 0.25),
            ("test", "click", "industry", 4, 2, 0.5),
        ],
    ],
    exploration.compare_cohorts: [
        ("creative_id", 2, 2, 1, 0.5, 0.5, 13 / 15, 0.25),
        ("ad_id", 1, 2, 1, 1.0, 0.5, 14 / 15, 0.25),
        ("product_id", 2, 2, 1, 0.5, 0.5, 13 / 15, 0.25),
        ("product_category", 1, 1, 1, 1.0, 1.0, 14 / 15, 0.75),
        ("advertiser_id", 2, 1, 1, 0.5, 1.0, 13 / 15, 0.75),
        ("industry", 1, 2, 1, 1.0, 0.5, 14 / 15, 0.25),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_worked_example(spark, tmp_path, query):
    assert_same_rows(
        rows_of(query(spark, small_tables.write(tmp_path, ROWS))), EXPECTED[query]
    )


HALF, FIFTH = math.log(2), math.log(5)

EXTENDED_ROWS = ROWS | {
    "model_runs": [*ROWS["model_runs"], ("d", "rnn", "age", "1", None, None)],
    "model_exports": [
        (1, "a", 1),
        (1, "a", 1),
        (1, "b", 2),
        (1, "c", 2),
        (2, "a", 2),
        (2, "b", 1),
        (2, "c", None),
    ],
    # User 1 has age 3 (age group 2). The model assigns that age probability 0.5 and is uniform over age groups.
    "model_scores": [(1, "d", 1, "va_1", [-999.0, 0.0, 0.0, *[-999.0] * 7], [0.0] * 5)],
}

EXTENDED_EXPECTED = {
    exploration.preview_clicks: [
        *[("train", position, 1, 1, 1, 1) for position in range(1, 6)],
        *[
            ("test", position, 1, 3, creative_id, 1)
            for position, creative_id in enumerate([1, 2, 3, 3], 1)
        ],
    ],
    exploration.click_value_counts: [
        *[("train", "time", 1, 12), ("train", "time", 2, 3), ("test", "time", 1, 4)],
        *[
            ("train", "click_times", 1, 12),
            ("train", "click_times", 5, 3),
            ("test", "click_times", 1, 4),
        ],
    ],
    exploration.label_distribution: [
        *[("age", 3, 2, 0.5), ("age", 4, 1, 0.25), ("age", 11, 1, 0.25)],
        *[("gender", 1, 2, 0.5), ("gender", 2, 2, 0.5)],
    ],
    exploration.activity_histogram: [
        *[("train", "user_id", n_rows, 1) for n_rows in (1, 2, 12)],
        *[
            ("train", "creative_id", 1, 2),
            ("train", "creative_id", 13, 1),
            ("test", "user_id", 4, 1),
        ],
        *[("test", "creative_id", 1, 2), ("test", "creative_id", 2, 1)],
    ],
    exploration.truncation_coverage: [
        (cohort, length, n, 1.0, 1.0)
        for cohort, n in [("train", 3), ("test", 1)]
        for length in (46, 90, 100, 156)
    ],
    exploration.top_active_keys: [
        *[
            ("train", "user_id", 1, 1, 12),
            ("train", "user_id", 2, 2, 2),
            ("train", "user_id", 3, 3, 1),
        ],
        *[
            ("train", "creative_id", 1, 1, 13),
            ("train", "creative_id", 2, 2, 1),
            ("train", "creative_id", 3, 99, 1),
        ],
        *[
            ("test", "creative_id", 1, 3, 2),
            ("test", "creative_id", 2, 1, 1),
            ("test", "creative_id", 3, 2, 1),
        ],
        ("test", "user_id", 1, 3, 4),
    ],
    exploration.labelled_click_view: [
        *[("train", 1, 1, 1, 1, 12, 3, 1, True, 10, None, 2, 100, 6)] * 11,
        ("train", 1, 1, 99, 1, 12, 3, 1, False, *[None] * 5),
        ("train", 2, 2, 1, 5, 2, 3, 1, True, 10, None, 2, 100, 6),
        ("train", 2, 2, 2, 5, 2, 3, 1, True, 10, 7, 2, 101, 6),
        ("train", 2, 3, 1, 5, 1, 4, 2, True, 10, None, 2, 100, 6),
        ("test", 1, 3, 1, 1, 4, 4, 2, True, 10, None, 2, 100, 6),
        ("test", 1, 3, 2, 1, 4, 4, 2, False, *[None] * 5),
        *[("test", 1, 3, 3, 1, 4, 4, 2, True, 11, 8, 2, 100, None)] * 2,
    ],
    exploration.shared_ad_values: [
        *[("creative_id", "1"), ("ad_id", "10"), ("product_id", "\\N")],
        *[("product_category", "2"), ("advertiser_id", "100"), ("industry", "6")],
    ],
    exploration.clicks_on_shared_creatives: [
        click for click in ROWS["click_log"] if click[3] == 1
    ],
    exploration.clicks_on_shared_products: [
        (*click, None) for click in ROWS["click_log"] if click[3] == 1
    ],
    exploration.clicks_on_unshared_ads: [("test", 1, 3, 3, 1, 11)] * 2,
    # Only creative 1 reaches five clicks, along with its ad 10, advertiser 100, industry 6 and missing product ID.
    preparation.unknown_token_rates: [
        *[
            ("train", domain, 14, 1, 1 / 14, 0)
            for domain in ("creative_id", "product_id", "advertiser_id")
        ],
        *[
            ("train", domain, 14, 0, 0.0, 0)
            for domain in ("ad_id", "product_category", "industry")
        ],
        *[
            ("test", domain, 3, 2, 2 / 3, 0)
            for domain in ("creative_id", "ad_id", "product_id", "industry")
        ],
        *[
            ("test", domain, 3, 0, 0.0, 0)
            for domain in ("product_category", "advertiser_id")
        ],
    ],
    preparation.users_outside_holdout: ROWS["user_labels"][1:],
    evaluation.age_group_loss: [
        ("d", 1, "va_1", 1, HALF / 40, FIFTH, HALF / 40 + FIFTH / 2)
    ],
    evaluation.export_drift: [
        *[
            (name, *rest)
            for name in "ab"
            for rest in [(1, 1, 0.5, -0.1696), (2, 1, 0.5, 0.1696)]
        ],
        *[("c", 1, 0, 0.0, -0.6696), ("c", 2, 1, 1.0, 0.6696)],
    ],
    ensembles.most_frequent_label: [("gender", 1, 3, 2, 2), ("gender", 2, 2, 1, 1)],
    ensembles.model_pair_agreement: [
        ("a", "b", "gender", 2, 0, 0.0),
        ("a", "c", "gender", 1, 0, 0.0),
        ("b", "c", "gender", 1, 1, 1.0),
    ],
}


@pytest.mark.parametrize("query", EXTENDED_EXPECTED, ids=lambda query: query.__name__)
def test_worked_example_with_exports(spark, tmp_path, query):
    assert_same_rows(
        rows_of(query(spark, small_tables.write(tmp_path, EXTENDED_ROWS))),
        EXTENDED_EXPECTED[query],
    )
