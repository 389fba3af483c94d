"""All documents and queries in this module are synthetic test data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import norm_buckets, queries
from clickloom.llm.lexical_search import rank_documents
from clickloom.llm.norm_buckets import BUCKET_RATIO, QueryVectors, search_buckets
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    make_overlapping_documents,
    random_text,
    with_clashing_columns,
)

QUERY_FIELDS = queries.SCHEMAS["benchmark"]


def reference_term_counts(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def reference_ranking(docs, items, top_k=10, k1=8, b=90):
    """Yield the top BM25 hits for each query by scoring every query-document pair."""
    doc_stats = [
        (doc_id, term_counts, term_counts.total())
        for doc_id, text in docs
        if (term_counts := reference_term_counts(text))
    ]
    doc_freqs = Counter(term for _, term_counts, _ in doc_stats for term in term_counts)
    total_length = sum(doc_length for *_, doc_length in doc_stats)
    idf_weights = {
        term: math.floor(1000 * math.log((2 * len(doc_stats) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in set(items):
        query_terms, doc_scores = reference_term_counts(text), []
        for doc_id, term_counts, doc_length in doc_stats:
            length_norm = 100 - b + b * doc_length * len(doc_stats) // total_length
            matched_terms = [
                (idf_weights[term], term_counts[term])
                for term in query_terms
                if term in term_counts
            ]
            doc_scores.append(
                (
                    doc_id,
                    sum(
                        idf * (10**9 * tf // (1000 * tf + k1 * length_norm))
                        for idf, tf in matched_terms
                    ),
                )
            )
        top_hits = sorted(
            doc_scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0])
        )[:top_k]
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1) if hit[1] > 0
        )


def search_matrices(doc_vectors, query_vectors, top_k):
    """Run ``search_buckets`` on dense document and query matrices and return the hits."""
    norms = np.linalg.norm(doc_vectors, axis=1)
    order = [i for i in np.argsort(-norms) if norms[i]]
    columns = {
        "doc_id": pa.array(order, pa.int64()),
        "coordinates": [np.flatnonzero(doc_vectors[i]) for i in order],
        "values": [doc_vectors[i][doc_vectors[i] > 0] for i in order],
        "norm": norms[order],
        "bucket": np.log(norms[order]) // np.log(BUCKET_RATIO),
    }
    sparse_queries = QueryVectors(
        *query_vectors.nonzero(), query_vectors[query_vectors > 0], query_vectors.shape
    )
    hits = search_buckets(
        pa.table(columns).to_batches(500),
        sparse_queries,
        np.ones(len(query_vectors), np.int64),
        top_k,
    )
    return list(zip(*hits.to_pydict().values()))


def reference_hits(doc_vectors, query_vectors, top_k):
    scores = query_vectors @ doc_vectors.T
    top_docs = np.argsort(-scores, kind="stable")[:, :top_k]
    return [
        (query, doc, scores[query, doc])
        for query, docs in enumerate(top_docs)
        for doc in docs
        if scores[query, doc]
    ]


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([2, 4, 10**6]),
    st.floats(0.05, 1),
    st.integers(1, 12),
)
def test_pruning_preserves_all_hits_and_ties(seed, upper_bound, density, top_k):
    rng = np.random.default_rng(seed)
    doc_vectors, query_vectors = (
        rng.integers(0, upper_bound, (n, 9)) * (rng.random((n, 9)) < density)
        for n in (300, 40)
    )
    assert search_matrices(doc_vectors, query_vectors, top_k) == reference_hits(
        doc_vectors, query_vectors, top_k
    )


def test_scores_are_exact_beyond_float_precision():
    doc_vectors = np.array([[2**30, i % 7] for i in range(50)])
    query_vectors = np.array([[2**30, 1]])
    assert search_matrices(doc_vectors, query_vectors, 3) == [
        (0, doc, 2**60 + 6) for doc in (6, 13, 20)
    ]


def test_pruning_skips_low_norm_buckets_and_scores_few_pairs(monkeypatch):
    rng = np.random.default_rng(1)
    visited_bucket_sizes = {}
    scored_pair_counts = []
    doc_vectors, query_vectors = (
        rng.integers(1, 100, (n, 60)) * (rng.random((n, 60)) < 0.2) for n in (6_000, 50)
    )
    doc_vectors *= np.ceil(rng.lognormal(2, 1, (6_000, 1))).astype(int)
    exact_scores = norm_buckets._exact_scores

    def spy_exact_scores(bucket, sparse_queries, query_indices, member_indices):
        visited_bucket_sizes[bucket] = len(bucket.norms)
        scored_pair_counts.append(len(member_indices))
        return exact_scores(bucket, sparse_queries, query_indices, member_indices)

    monkeypatch.setattr(norm_buckets, "_exact_scores", spy_exact_scores)
    assert search_matrices(doc_vectors, query_vectors, 5) == reference_hits(
        doc_vectors, query_vectors, 5
    )
    assert sum(visited_bucket_sizes.values()) < 0.2 * len(doc_vectors) and sum(
        scored_pair_counts
    ) < 0.2 * sum(visited_bucket_sizes.values()) * len(query_vectors)


def test_matches_hand_computed_example(spark):
    docs = make_documents(
        spark, [(1, "Red fish, red!"), (2, "blue_fish"), (3, "..."), (4, "fish É")]
    )
    queries_df = make_documents(spark, [(7, "RED red é"), (8, "blue É")], QUERY_FIELDS)
    # With 3 non-empty documents and 7 terms in total, the length norm is 125 for three terms and 87 for two.
    # A term that occurs in only one document has an IDF weight of 980.
    red_score = 980 * (2 * 10**9 // (2000 + 8 * 125))
    other_score = 980 * (10**9 // (1000 + 8 * 87))
    assert sorted(rows_of(rank_documents(docs, queries_df))) == [
        (7, 1, 1, red_score),
        (8, 1, 2, other_score),
        (8, 2, 4, other_score),
    ]


def test_edge_case_rows_ties_and_clashing_columns_across_blocks(spark, no_broadcast):
    rng = random.Random(1)
    hot_text = random_text(7, 30)
    docs = [
        *edge_case_rows(),
        *make_overlapping_documents(1),
        *[(5_000 - i, hot_text) for i in range(90)],
        (None, hot_text),
        (2**63 - 1, "one"),
    ]
    items = [
        (doc_id, " ".join(rng.sample(text.split(), 5)))
        for doc_id, text in make_overlapping_documents(1)
        if len(text) > 99
    ]
    items += [
        (1, None),
        (2, ""),
        (3, "?"),
        (None, "ONE"),
        (None, random_text(1, 9)),
        (4, hot_text),
        (4, hot_text),
    ]
    items.append((5, random_text(5, 1_500)))
    queries_df = with_clashing_columns(
        make_documents(spark, [*items, (6, "absent")], QUERY_FIELDS)
    )
    result_df = rank_documents(
        with_clashing_columns(make_documents(spark, docs)),
        queries_df,
        4,
        12,
        75,
        block_bytes=10_000,
    )
    assert_same_rows(rows_of(result_df), reference_ranking(docs, items, 4, 12, 75))


@pytest.mark.parametrize(
    "docs, items",
    [
        ([], ["a"]),
        (["a"], []),
        ([None, "!"], ["a"]),
        (["b"], ["a"]),
        (["a"] * 999, ["a"]),
    ],
)
def test_no_hits_returns_empty_result(spark, docs, items):
    result_df = rank_documents(
        make_documents(spark, enumerate(docs)),
        make_documents(spark, enumerate(items), QUERY_FIELDS),
    )
    assert result_df.collect() == [] and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_invalid_parameters_raise(spark):
    with pytest.raises(ValueError):
        rank_documents(
            make_documents(spark, []), make_documents(spark, [], QUERY_FIELDS), top=0
        )


def test_query_on_generated_documents(spark, larger_tables):
    docs, items = (
        rows_of(queries.read_table(spark, larger_tables, name))
        for name in ("documents", "benchmark")
    )
    result_df = queries.ranked_documents(spark, larger_tables)
    assert (
        result_df.schema.simpleString()
        == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert_same_rows(
        rows_of(result_df), reference_ranking([row[:2] for row in docs], items)
    )
