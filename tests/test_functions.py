import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clickloom.defaults import AGE
from clickloom.functions import arrays, draws, labels, numbers, scores, text

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, **columns):
    df = spark.createDataFrame(pa.table(columns))
    return [
        row[0]
        for row in df.select(expression(*[col(name) for name in columns])).collect()
    ]


def test_division_rounds_half_to_even(spark):
    pairs = [(num, denom) for num in range(60) for denom in range(1, 9)] + [
        (2**62 + 1, 2),
        (2**62 + 3, 2),
    ]
    nums, denoms = zip(*pairs)
    assert evaluate(spark, numbers.divide_half_even, a=nums, b=denoms) == [
        round(Fraction(*pair)) for pair in pairs
    ]


def test_rounded_rate_rounds_exact_fraction(spark):
    rates = evaluate(
        spark, numbers.rounded_rate, n=[1, 3, 2, 1], total=[32, 32, 3, 20_000]
    )
    assert rates == [0.0312, 0.0938, 0.6667, 0]


def test_four_decimals_matches_printf_across_float_range(spark):
    random_floats = (
        np.random.default_rng(0).integers(0, 2**32, 20_000, np.uint32).view(np.float32)
    )
    near_ties = np.arange(-2_000, 2_000, dtype=np.float32) / 20_000
    values = np.concatenate(
        [
            random_floats,
            near_ties,
            np.float32(2) ** np.arange(-10, 128, dtype=np.float32),
        ]
    )
    expected = [
        f"{value:.4f}" if math.isfinite(value) else None for value in values.tolist()
    ]
    assert evaluate(spark, numbers.four_decimals, value=values) == expected


def test_clip_upper_preserves_nulls(spark):
    assert evaluate(
        spark, lambda value: numbers.clip_upper(value, 2), value=[1, 2, 500, None]
    ) == [1, 2, 2, None]


def test_token_value_parses_only_canonical_tokens(spark):
    tokens = [
        "ad_id_42",
        "ad_id_-1",
        "ad_id_042",
        "ad_id_ 4",
        "creative_id_42",
        "UNK",
        "ad_id_",
    ]
    assert evaluate(
        spark, lambda token: text.token_value("ad_id", token), token=tokens
    ) == [42, -1, *[None] * 5]


def test_pad_truncates_right_and_counts_cls_token(spark):
    indexes = pa.array([[3, 4, 2, 3], [4]], pa.list_(pa.int32()))
    assert evaluate(spark, lambda a: arrays.pad(a, 3), a=indexes) == [
        [3, 4, 2],
        [4, 0, 0],
    ]
    assert evaluate(
        spark, lambda a: arrays.pad(arrays.prepend_cls(a), 3), a=indexes
    ) == [[1, 3, 4], [1, 4, 0]]


def test_out_of_range_labels_map_to_null(spark):
    ages = pa.array([0, 1, 10, 11, None], pa.int32())
    assert evaluate(spark, lambda age: labels.class_index(age, AGE), age=ages) == [
        None,
        0,
        9,
        None,
        None,
    ]
    assert evaluate(spark, labels.age_group, age=ages) == [None, 0, 4, None, None]


def test_softmax_and_losses_match_known_values_including_extreme_logits(spark):
    logits = [[0.0, 0.0], [-4000.0, 5000.0]]
    assert evaluate(spark, scores.softmax, x=logits) == [[0.5, 0.5], [0.0, 1.0]]
    assert evaluate(
        spark, lambda x: scores.cross_entropy(x, lit(0)), x=logits
    ) == pytest.approx([math.log(2), 9000])
    assert evaluate(
        spark, lambda x: scores.focal_loss(x, lit(0)), x=logits
    ) == pytest.approx([math.log(2) / 8, 4500])


@few_examples
@given(st.lists(st.lists(st.none() | st.integers(0, 3), max_size=7), min_size=40))
def test_majority_breaks_ties_by_first_occurrence(spark, vote_lists):
    vote_lists = [*vote_lists, [7, 3, 3, 7]]
    modes = [
        Counter(vote for vote in votes if vote is not None).most_common(1)
        for votes in vote_lists
    ]
    actual = evaluate(
        spark, scores.majority, votes=pa.array(vote_lists, pa.list_(pa.int32()))
    )
    assert [tuple(row) for row in actual] == [
        mode[0] if mode else (None, 0) for mode in modes
    ]


def test_random_hash_depends_on_null_position(spark):
    first, second = evaluate(
        spark, lambda a, b: draws.random_hash("test", 1, a, b), a=[1, None], b=[None, 1]
    )
    assert first != second


def test_sample_distinct_ranks_is_uniform_over_subsets(spark):
    def sample_two_of_five(seed):
        return draws.sample_distinct_ranks(seed, 2, lit(5).cast("bigint"))

    subset_counts = Counter(
        map(frozenset, evaluate(spark, sample_two_of_five, seed=range(10_000)))
    )
    assert len(subset_counts) == 10 and all(
        len(subset) == 2 and 880 < n < 1120 for subset, n in subset_counts.items()
    )
