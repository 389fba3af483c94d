"""Test that audience features never leak a user's own label and carry enough signal to train on. Users are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import expr
from clickloom.operators.audiences import build_audience_features
from clickloom.sources.tables import read_ads, read_clicks, read_labels
from tests import small_tables
from tests.compare import assert_same_rows, rows_of
from tests.test_worked_examples import ROWS


def test_matches_hand_computed_example(spark, tmp_path):
    data_dir = small_tables.write(tmp_path, ROWS)
    tables = [read(spark, data_dir) for read in (read_clicks, read_ads, read_labels)]
    # Users 1 and 3 are in fold 1, so their features use only user 2's labels. User 2's features use both of
    # their labels for creative 1; creative 2 has no out-of-fold users.
    from_user_2 = [0, 0, 1, *[0] * 7, 1, 0]
    from_users_1_and_3 = [0, 0, 0.5, 0.5, *[0] * 6, 0.5, 0.5]
    expected = [
        ("train", 1, 1, 1, 1, from_user_2),
        ("train", 2, 0, 2, 1, from_users_1_and_3),
        ("train", 3, 1, 1, 1, from_user_2),
    ]
    actual = build_audience_features(*tables, ["creative_id"], n_folds=2).drop("domain")
    assert sorted(rows_of(actual)) == [("test", 3, 1, 2, 1, from_user_2), *expected]
    with pytest.raises(ValueError):
        build_audience_features(*tables, ["creative_id"], n_folds=1)


def test_labels_do_not_leak_into_their_own_fold(spark, learnable_tables):
    clicks, ads, labels = (
        read(spark, learnable_tables) for read in (read_clicks, read_ads, read_labels)
    )
    modified_labels = labels.withColumn("age", expr("if(user_id % 5 = 2, 1, age)"))
    before, after = (
        rows_of(build_audience_features(clicks, ads, labels_df, ["advertiser_id"]))
        for labels_df in (labels, modified_labels)
    )
    assert_same_rows(
        *([row for row in rows if row[3] == 2] for rows in (before, after))
    )
    assert (
        np.mean([row[6][0] for row in after])
        > np.mean([row[6][0] for row in before]) + 0.1
    )
