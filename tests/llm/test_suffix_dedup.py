import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import passages, queries, suffix_dedup
from clickloom.llm.suffix_dedup import (
    _SubstringSearch,
    bucket_pointers,
    remove_repeated_bytes,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    make_overlapping_documents,
    random_text,
    with_clashing_columns,
)


def brute_force_dedup(rows, length):
    texts = [
        (math.inf if doc is None else doc, (text or "").encode()) for doc, text in rows
    ]
    first_rank = {}
    for rank, data in sorted(texts):
        for offset in range(len(data) - length + 1):
            first_rank.setdefault(data[offset : offset + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if first_rank[data[offset : offset + length]] < rank:
                removal_mask[offset : offset + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        ), len(data), removal_mask.count(b"x"), spans


@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"aaaaaaa", b"\x00", b"abababab"]), max_size=40
    ),
    st.integers(8, 50),
)
def test_bucket_pointers_order_suffixes_by_prefix(chunks, length):
    data = b"".join(chunks)
    pointers = bucket_pointers(
        np.frombuffer(data, np.uint8), np.arange(len(data), 0, -1), length
    )
    pairs = sorted(
        {
            (data[offset : offset + length], pointers[offset])
            for offset in range(len(data) - length + 1)
        }
    )
    assert all(
        low[0] < high[0] and low[1] < high[1] for low, high in zip(pairs, pairs[1:])
    )


@pytest.mark.parametrize(
    "length, crowd", [(50, 10_000), (50, 8), (8, 50), (100, 10_000)]
)
def test_matches_brute_force(spark, length, crowd):
    rows = make_overlapping_documents(length + crowd)
    assert_same_rows(
        rows_of(remove_repeated_bytes(make_documents(spark, rows), length, crowd)),
        brute_force_dedup(rows, length),
    )


def test_result_is_independent_of_fan_out_and_partition_size(spark, monkeypatch):
    monkeypatch.setattr(passages, "FAN_OUT", 4)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_PART", 4000)
    rows = make_overlapping_documents(1)
    assert_same_rows(
        rows_of(remove_repeated_bytes(make_documents(spark, rows))),
        brute_force_dedup(rows, 50),
    )


def test_texts_with_small_alphabet(spark):
    rng = random.Random(3)
    rows = [
        (doc, "".join(rng.choices("\x00\x01a", [20, 1, 1], k=rng.randrange(300))))
        for doc in range(60)
    ]
    assert_same_rows(
        rows_of(remove_repeated_bytes(make_documents(spark, rows), 50, 40)),
        brute_force_dedup(rows, 50),
    )


def test_edge_case_rows_and_column_name_collisions(spark, no_broadcast):
    result = remove_repeated_bytes(
        with_clashing_columns(make_documents(spark, edge_case_rows()))
    )
    assert_same_rows(rows_of(result), brute_force_dedup(edge_case_rows(), 50))


def test_removes_only_full_length_matches_from_earlier_documents(spark):
    passage = random_text(1, 40)[:100]
    rows = [
        (1, passage * 2),
        (2, f"<{passage[:49]}>"),
        (3, f"[{passage[:50]}]"),
        (4, "-" * 30),
        (5, "-" * 30),
    ]
    result = remove_repeated_bytes(make_documents(spark, [*rows, (6, "-" * 60)]))
    assert {row.doc_id: row.kept for row in result.collect() if row.n_removed} == {
        3: b"[]"
    }


def test_substrings_of_hot_anchor_are_spread_across_partitions():
    texts = [
        f"{doc:013d}the same in every single{doc:013d}".encode() for doc in range(2000)
    ]

    def max_segments_per_route(is_hot):
        block = pa.table(
            {"doc": range(2000), "text": texts, "crowded": [is_hot] * 2000}
        )
        return np.unique(
            _SubstringSearch(50, 10).state_segments(block).routes, return_counts=True
        )[1].max()

    assert max_segments_per_route(False) > 100 and max_segments_per_route(True) == 1


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, random_text(1, 30))]])
def test_empty_or_single_document_input(spark, rows):
    assert_same_rows(
        rows_of(remove_repeated_bytes(make_documents(spark, rows))),
        brute_force_dedup(rows, 50),
    )


def test_query_on_generated_documents(spark, tables):
    rows = rows_of(
        queries.read_table(spark, tables, "documents").select("doc_id", "text")
    )
    expected = [
        (doc, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc, kept_bytes, n_bytes, n_removed, spans in brute_force_dedup(rows, 50)
    ]
    assert_same_rows(rows_of(queries.repeated_bytes(spark, tables)), expected)
