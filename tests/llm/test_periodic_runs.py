"""All texts in this module are synthetic test data."""

import random
import re
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import periodic_runs, queries
from clickloom.llm.periodic_runs import collapse_periodic_runs, find_runs
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    with_clashing_columns,
    random_words,
)


def reference_runs(items, min_length=6, min_repeats=4):
    """Find runs by brute force, trying every period at every position and keeping the smallest period."""
    hashes = np.array([*map(hash, items)])
    period_by_span = {}
    for period in range(1, len(items) // min_repeats + 1):
        match_mask = (hashes[:-period] == hashes[period:]).tobytes()
        for match in (
            re.finditer(b"\x01+", match_mask) if b"\x01" * period in match_mask else ()
        ):
            length = len(match[0]) + period
            if length >= max(min_length, min_repeats * period):
                period_by_span.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(text):
    """Return the word count, the runs, the run with the most repeats and the collapsed text."""
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    strongest = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(words),
        runs,
        strongest,
        " ".join(word for i, word in enumerate(words) if i not in dropped_positions),
    )


def assert_matches_brute_force(docs):
    expected = [
        (doc_id, *reference_collapse(text))
        for doc_id, text in rows_of(docs.select("doc_id", "text"))
    ]
    assert_same_rows(collapse_periodic_runs(docs).collect(), expected)


def random_periodic_text(rng, depth=3):
    """Generate a list of words with nested repetitions, each truncated at a random position."""
    if not depth:
        return rng.choices("abc", k=rng.randint(0, 3))
    pattern = random_periodic_text(rng, depth - 1) + random_periodic_text(
        rng, depth - 1
    )
    return (
        random_words(rng, rng.randint(0, 1))
        + (pattern * 6)[: rng.randint(0, 6 * len(pattern))]
    )


def test_all_short_binary_sequences_match_reference():
    for items in (
        items for length in range(13) for items in product("ab", repeat=length)
    ):
        assert find_runs(items, 2, 2) == reference_runs(items, 2, 2)


@given(st.randoms(use_true_random=False), st.integers(1, 9), st.integers(2, 5))
def test_nested_and_overlapping_runs(rng, min_length, min_repeats):
    items = random_periodic_text(rng)
    assert find_runs(items, min_length, min_repeats) == reference_runs(
        items, min_length, min_repeats
    )


def fibonacci_word(size):
    previous, current = "a", "ab"
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


def test_run_dense_fibonacci_word_matches_reference():
    assert find_runs(fibonacci_word(1500), 2, 2) == reference_runs(
        fibonacci_word(1500), 2, 2
    )


@pytest.mark.parametrize(
    "items",
    [
        "a" * 30_000,
        "b" + "a" * 30_000,
        fibonacci_word(30_000),
        "b".join("a" * size for size in range(245)),
    ],
    ids=["one word", "one word after another", "fibonacci", "ever longer runs"],
)
def test_deep_suffix_trees_take_logarithmic_work_per_word(items, monkeypatch):
    rotations, rotate = [], periodic_runs._rotate
    monkeypatch.setattr(
        periodic_runs, "_rotate", lambda *args: rotations.append(rotate(*args))
    )
    assert find_runs(items, 6, 2) and len(rotations) < 30 * len(items)


def test_matches_hand_computed_example(spark):
    texts = [
        "x ha ha\tha ha\nha ha y",
        "a b a b a b a",
        "A a a a a a",
        "u v u v u v u v w w w w w w . z z z z z z",
    ]
    rows = sorted(
        collapse_periodic_runs(make_documents(spark, enumerate(texts))).collect()
    )
    assert [row.runs for row in rows] == [
        [(1, 6, 1)],
        [],
        [],
        [(0, 8, 2), (8, 6, 1), (15, 6, 1)],
    ]
    assert [row.strongest for row in rows] == [(1, 6, 1), None, None, (8, 6, 1)]
    assert [row.text for row in rows] == ["x ha y", *texts[1:3], "u v w . z"]


def test_periodic_texts_edge_case_rows_and_clashing_columns(spark):
    rng = random.Random(1)
    periodic_rows = [(100 + i, " ".join(random_periodic_text(rng))) for i in range(200)]
    rows = [*edge_case_rows(), *periodic_rows, (9, "to and fro " * 10_000)]
    assert_matches_brute_force(with_clashing_columns(make_documents(spark, rows)))


def test_empty_table_and_invalid_parameters(spark):
    assert collapse_periodic_runs(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        collapse_periodic_runs(make_documents(spark, []), min_repeats=1)


def test_query_on_generated_documents(spark, tables):
    rows = rows_of(
        queries.read_table(spark, tables, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, *reference_collapse(text)) for doc_id, text in rows]
    assert any(runs for _, _, runs, *_ in expected)
    assert_same_rows(queries.periodic_runs(spark, tables).collect(), expected)
