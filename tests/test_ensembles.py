import math
from collections import defaultdict

import numpy as np
import pytest

from clickloom.operators.ensembles import soft_vote
from clickloom.queries import ensembles
from clickloom.queries.sql_parts import VALID_SCORES_CTE
from tests.compare import assert_same_rows, rows_of, sql_rows


def test_one_confident_model_can_outweigh_two_uncertain_models(spark):
    rows = [
        ("gender", 1, name, [math.log(p), math.log(1 - p)])
        for name, p in {"a": 0.6, "b": 0.6, "c": 0.1}.items()
    ]
    scored = spark.createDataFrame(
        rows, "target string, user_id bigint, model_name string, logits array<double>"
    )
    assert_same_rows(
        rows_of(soft_vote(scored)), [("gender", 1, 3, [1.3 / 3, 1.7 / 3], 2)]
    )


def brute_force_greedy_selection(probs_by_user):
    def count_correct(members):
        votes = [
            (
                label,
                [model_probs[name] for name in sorted(members) if name in model_probs],
            )
            for (_, label), model_probs in probs_by_user.items()
        ]
        return sum(
            int(np.argmax(np.mean(probs, axis=0))) + 1 == label
            for label, probs in votes
            if probs
        )

    selected = []
    candidates = sorted({name for probs in probs_by_user.values() for name in probs})
    while candidates:
        selected.append(
            max(candidates, key=lambda name: count_correct([*selected, name]))
        )
        candidates.remove(selected[-1])
        yield len(selected), selected[-1], len(probs_by_user), count_correct(selected)


@pytest.mark.parametrize("folder", ["odd_tables", "larger_tables", "empty_tables"])
def test_greedy_selection_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    probs_by_target = defaultdict(lambda: defaultdict(dict))
    sql = f"WITH {VALID_SCORES_CTE} SELECT target, user_id, label, model_name, prob FROM finished WHERE split = 'va_1'"
    for target, user, label, name, prob in sql_rows(sql, folder):
        probs_by_target[target][user, label][name] = prob
    expected = [
        (target, *step)
        for target, probs_by_user in probs_by_target.items()
        for step in brute_force_greedy_selection(probs_by_user)
    ]
    assert_same_rows(
        rows_of(ensembles.greedy_ensemble_selection(spark, folder)), expected
    )
