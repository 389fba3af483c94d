from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from clickloom.operators import sampling
from clickloom.queries import preparation
from clickloom.queries.sql_parts import MATCHED_CLICKS_CTE
from clickloom.sources.tables import read_clicks, read_labels
from tests.compare import assert_same_rows, rows_of, sql_rows

SAMPLERS = {
    "cap": lambda df, seed: sampling.cap_per_key(df, ["cohort", "user_id"], 20, seed),
    "sample": lambda df, seed: sampling.sample_rows(df, ["cohort"], 5, seed),
    "resample": lambda df, seed: sampling.resample(df, ["cohort"], 0.3, seed),
}


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sample_depends_on_seed_not_row_order(spark, odd_tables, draw):
    clicks = read_clicks(spark, odd_tables)
    baseline = Counter(rows_of(draw(clicks, 1)))
    assert (
        Counter(
            rows_of(
                draw(clicks.repartition(5).sortWithinPartitions(desc("creative_id")), 1)
            )
        )
        == baseline
    )
    assert Counter(rows_of(draw(clicks, 2))) != baseline


def test_cap_per_key_samples_duplicate_rows_individually(spark):
    df = spark.range(200 * 100).selectExpr(
        "id div 100 AS user", "if(id % 100 < 50, 0, id) AS item"
    )
    counts_df = (
        sampling.cap_per_key(df, ["user"], 20)
        .groupBy("user")
        .agg(F.count("*"), count_if(col("item") == 0))
    )
    _, sizes, n_duplicates = np.array(rows_of(counts_df)).T
    # Sampling 20 of 100 rows, half of them duplicates, gives 10 duplicates on average with a standard deviation of 2.
    assert (
        set(sizes) == {20}
        and abs(n_duplicates.mean() - 10) < 0.5
        and 1.6 < n_duplicates.std() < 2.4
    )


def test_sample_rows_is_uniform(spark):
    df = spark.range(500 * 10).selectExpr(
        "id div 10 AS part", "greatest(id % 10, 4) AS item"
    )
    counts = Counter(
        item for _, _, item in rows_of(sampling.sample_rows(df, ["part"], 4))
    )
    assert (
        counts.total() == 2_000
        and 920 < counts[4] < 1_080
        and all(160 < counts[item] < 240 for item in range(5, 10))
    )


def test_sample_rows_keeps_all_rows_of_small_group(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("a", 1)], "part string, item int"
    )
    sampled = rows_of(sampling.sample_rows(df, ["part"], 5))
    assert sorted(draw_no for _, draw_no, _ in sampled) == [1, 2, 3]
    assert Counter(item for _, _, item in sampled) == {None: 2, 1: 1}


@pytest.mark.parametrize(
    ("n_users", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (1, 0, 0)),
        (15, (14, 0, 1)),
        (25, (22, 2, 1)),
        (1500, (1350, 75, 75)),
    ],
)
def test_split_sizes_are_exact_and_round_half_to_even(spark, n_users, sizes):
    users = spark.range(n_users).toDF("user_id")
    rule = sampling.fit_split_rule(users, sampling.THREE_WAY_SPLIT)
    split_counts = Counter(split for (split,) in rows_of(users.select(rule.column())))
    assert tuple(split_counts[split] for split in sampling.THREE_WAY_SPLIT) == sizes


@pytest.mark.parametrize(
    ("factor", "size"), [(0, 0), (0.1, 2), (0.14, 4), (1, 25), (2.5, 62)]
)
def test_resample_without_grouping_keys(spark, factor, size):
    assert (
        sampling.resample(
            spark.range(25).selectExpr("id % 3 AS item"), [], factor
        ).count()
        == size
    )


def test_rebalancing_drops_classes_without_a_factor(spark):
    users = spark.range(40).selectExpr("id AS user_id", "nullif(id % 4, 0) AS label")
    rebalanced = rows_of(
        sampling.rebalance_classes(users, "label", {1: 1.2, 2: 2.5}, ["user_id"])
    )
    counts_by_class_and_copy = Counter(
        (label, copy_no) for _, label, copy_no in rebalanced
    )
    assert counts_by_class_and_copy == {
        (1, 1): 10,
        (1, 2): 2,
        (2, 1): 10,
        (2, 2): 10,
        (2, 3): 5,
    }
    assert len(set(rebalanced)) == len(rebalanced)


def test_sample_clicks(spark, odd_tables):
    sampled_df = preparation.sample_clicks(spark, odd_tables)
    expected = [
        (cohort, draw_no) for cohort in ("test", "train") for draw_no in range(1, 6)
    ]
    assert sorted(rows_of(sampled_df.select("cohort", "draw_no"))) == expected
    assert Counter(rows_of(sampled_df.drop("draw_no"))) <= Counter(
        rows_of(read_clicks(spark, odd_tables))
    )


def test_resample_clicks(spark, odd_tables):
    clicks = rows_of(read_clicks(spark, odd_tables))
    copies = {1: Counter(), 2: Counter()}
    for cohort, copy_no, *click in rows_of(
        preparation.resample_clicks(spark, odd_tables)
    ):
        copies[copy_no][cohort, *click] += 1
    assert copies[2] <= copies[1] == Counter(clicks)
    sizes = Counter(click[0] for click in clicks)
    assert Counter(click[0] for click in copies[2].elements()) == {
        cohort: round(n / 5) for cohort, n in sizes.items()
    }


def test_rebalance_classes(spark, tables):
    rows = sorted(rows_of(preparation.rebalance_classes(spark, tables)))
    users = [
        (user, gender)
        for user, _, gender in rows_of(read_labels(spark, tables))
        if gender in (1, 2)
    ]
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert sorted(row[1:3] for row in rows if row[3] == 1) == sorted(users)
    assert [row[2] for row in rows if row[3] == 2] == [2] * round(
        sum(gender == 2 for _, gender in users) / 5
    )
    assert {row[2] for row in rows[:20]} == {1, 2}


def test_shuffle_feature_rows(spark, larger_tables):
    shuffled_df = preparation.shuffle_feature_rows(spark, larger_tables)
    assert_same_rows(
        rows_of(shuffled_df.drop("position")),
        sql_rows("FROM user_features", larger_tables),
    )
    for cohort in ("train", "test"):
        cohort_df = shuffled_df.filter(col("cohort") == cohort).select(
            "user_id", "position"
        )
        users, positions = zip(*sorted(rows_of(cohort_df)))
        assert sorted(positions) == list(range(1, len(users) + 1))
        assert abs(np.corrcoef(range(len(users)), positions)[0, 1]) < 0.15


def test_augment_drop_one(spark, odd_tables):
    sql = f"WITH {MATCHED_CLICKS_CTE} SELECT cohort, user_id, list(creative_id ORDER BY position) FROM matched GROUP BY ALL"
    histories = {
        (cohort, user): history for cohort, user, history in sql_rows(sql, odd_tables)
    }
    rows = rows_of(preparation.augment_drop_one(spark, odd_tables))
    n_rows = {
        key: 3 if key[0] == "train" and len(history) > 11 else 1
        for key, history in histories.items()
    }
    expected = [
        (*key, sample_no) for key, count in n_rows.items() for sample_no in range(count)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for (
        cohort,
        user,
        sample_no,
        is_resample,
        dropped_position,
        creatives,
        length,
    ) in rows:
        history = list(histories[cohort, user])
        assert is_resample == (sample_no > 0) == (dropped_position is not None)
        if is_resample:
            assert 1 <= dropped_position <= len(history)
            del history[dropped_position - 1]
        assert creatives == history[:46] and length == len(creatives)
