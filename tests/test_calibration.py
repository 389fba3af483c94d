"""Test isotonic calibration against hand-computed values, against MLlib, and on a known miscalibrated model."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql.functions import col
from clickloom.operators.calibration import (
    apply_calibration_maps,
    fit_calibration_maps,
    compute_isotonic_knots,
)
from clickloom.plans.calibration import CalibrationStore
from tests.compare import assert_same_rows, rows_of

FIELDS = "model_name string, user_id bigint, fold int, label int, prob array<double>"


@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(sum),
        min_size=1,
        max_size=12,
    )
)
def test_isotonic_knots_match_minimax_formula(bin_counts):
    positives = [n_positive for n_positive, _ in bin_counts]
    totals = [*map(sum, bin_counts)]
    n_bins = len(bin_counts)
    expected = [
        max(
            min(
                sum(positives[a : b + 1]) / sum(totals[a : b + 1])
                for b in range(i, n_bins)
            )
            for a in range(i + 1)
        )
        for i in range(n_bins)
    ]
    assert (
        np.interp(
            range(n_bins),
            *zip(*compute_isotonic_knots(zip(range(n_bins), totals, positives))),
        ).tolist()
        == expected
    )


def test_matches_hand_computed_example(spark, tmp_path):
    # In fold 1, class 1 is the true label at probabilities 0.4 and 0.8 but not at 0.2 and 0.6,
    # so its calibration map has the values 0, 1/2, 1/2 and 1.
    predictions = [
        (1, 2, 0.2),
        (1, 1, 0.4),
        (1, 2, 0.6),
        (1, 1, 0.8),
        (2, 1, 0.30004),
        (2, 2, 0.35),
        (2, 1, 0.9),
    ]
    rows = [
        ("m", user, fold, label, [p, 1 - p])
        for user, (fold, label, p) in enumerate([*predictions, (2, None, 0.7)])
    ]
    calibration = CalibrationStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        calibration.apply(spark.createDataFrame(rows, FIELDS))
    calibrated = calibration.fit(
        spark.createDataFrame([*rows, ("one fold", 1, 2, 1, [0.5, 0.5])], FIELDS)
    )
    max_prob = 1 / 1.0001
    expected = {
        4: [0.25, 0.75],
        5: [0.375, 0.625],
        6: [max_prob, 1 - max_prob],
        7: [0.75, 0.25],
        1: None,
    }
    assert_same_rows(
        rows_of(calibrated.filter("fold = 2").select("user_id", "calibrated")),
        expected.items(),
    )
    losses = (-math.log(0.3 * 0.65 * 0.9) / 3, -math.log(0.25 * 0.625 * max_prob) / 3)
    bins = [
        (1, 3, 2, 0.5, 0.325, 0.3125),
        (1, 9, 1, 1.0, 0.9, max_prob),
        (2, 1, 1, 0.0, 0.1, 1 - max_prob),
    ]
    bins += [(2, 6, 1, 1.0, 0.65, 0.625), (2, 7, 1, 0.0, 0.7, 0.75)]
    assert_same_rows(
        rows_of(calibration.reliability().filter("fold = 2")),
        [("m", 2, *row, *losses) for row in bins],
    )


def test_out_of_fold_maps_match_mllib(spark, no_broadcast):
    rng = np.random.default_rng(1)
    raw_probs = rng.integers(0, 10_001, 3_000) / 10_000
    folds = rng.integers(0, 4, 3_000)
    labels = np.where(rng.random(3_000) < raw_probs**3, 1, 2)
    predictions = zip(folds.tolist(), labels.tolist(), raw_probs.tolist())
    rows = [
        ("m", user, fold or None, label, [p, 1 - p])
        for user, (fold, label, p) in enumerate(predictions)
    ]
    scored = spark.createDataFrame(rows, FIELDS)
    calibrated = apply_calibration_maps(
        scored, fit_calibration_maps(scored, ["model_name"]), ["model_name"]
    ).orderBy("user_id")
    actual = np.array([row.calibrated for row in calibrated.collect()])

    def calibrate_with_mllib(fold, label):
        columns = [
            f"round(prob[{label - 1}], 4) AS features",
            f"double(label = {label}) AS label",
        ]
        model = IsotonicRegression().fit(
            scored.filter(col("fold") != fold).selectExpr(*columns).coalesce(1)
        )
        fold_probs = (raw_probs if label == 1 else 1 - raw_probs)[folds == fold]
        return np.interp(
            fold_probs.round(4), model.boundaries.toArray(), model.predictions.toArray()
        ).clip(min=1e-4)

    for fold in (0, 2):
        expected = np.stack(
            [calibrate_with_mllib(fold, 1), calibrate_with_mllib(fold, 2)], axis=1
        )
        np.testing.assert_allclose(
            actual[folds == fold],
            expected / expected.sum(axis=1, keepdims=True),
            atol=1e-9,
        )
