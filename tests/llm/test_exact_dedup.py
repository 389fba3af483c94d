import hashlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import length, lit, xxhash64

from clickloom.llm import exact_dedup, queries
from clickloom.llm.exact_dedup import (
    ENTRY,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.compare import assert_same_rows, largest_partition_share, rows_of
from tests.llm.corpora import make_documents, edge_case_rows, with_clashing_columns


def brute_force_dedup(rows, pick):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = pick((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("fan_in", [2, 3, 8])
def test_multi_level_merge_tree_matches_brute_force(spark, monkeypatch, fan_in):
    monkeypatch.setattr(exact_dedup, "ENTRIES_PER_NODE", 130)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 1100}")
        for doc_id in range(3000)
    ]
    result_df = find_exact_duplicates(
        make_documents(spark, rows).repartition(17), fan_in=fan_in
    )
    assert_same_rows(rows_of(result_df), brute_force_dedup(rows, min))


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_edge_case_rows_and_clashing_columns(spark, no_broadcast, keep, pick):
    docs = with_clashing_columns(make_documents(spark, edge_case_rows()))
    expected = list(brute_force_dedup(edge_case_rows(), pick))
    assert_same_rows(rows_of(find_exact_duplicates(docs, keep)), expected)
    deduplicated_df = drop_exact_duplicates(docs, keep)
    assert deduplicated_df.columns == docs.columns
    digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(
        digests, {(keep_id, digest) for _, keep_id, _, _, digest in expected}
    )


def test_different_texts_with_colliding_digests_are_not_merged():
    def make_run(*entries):
        return np.array([(bytes(32), *entry) for entry in entries], ENTRY).tobytes()

    merged = merge_runs(
        [make_run((5, 1, 30, 1), (5, 2, 20, 1)), make_run((5, 1, 10, 4), (6, 1, 40, 1))]
    )
    assert [entry[1:] for entry in merged.tolist()] == [
        (5, 1, 10, 5),
        (5, 2, 20, 1),
        (6, 1, 40, 1),
    ]


def test_byte_comparison_detects_collision_on_all_hashes(spark, monkeypatch):
    colliding_hashes = {"digest": lit(bytes(32)), "checksum": xxhash64(length("text"))}
    text_key = exact_dedup._text_key() | colliding_hashes
    monkeypatch.setattr(exact_dedup, "_text_key", lambda: text_key)
    docs = make_documents(spark, [(1, "same"), (2, "same"), (3, "longer"), (4, "sane")])
    assert sorted(
        row.keep_id
        for row in find_exact_duplicates(docs.filter("doc_id < 4")).collect()
    ) == [1, 1, 3]
    assert sorted(
        row.keep_id
        for row in find_exact_duplicates(docs, compare_texts=False).collect()
    ) == [1, 1, 1, 3]
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(docs)


def test_hot_key_is_spread_across_partitions(spark, no_broadcast, no_coalescing):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    assert (
        largest_partition_share(find_exact_duplicates(docs).filter("group_size > 0"))
        < 0.3
    )


def test_empty_table(spark):
    docs = make_documents(spark, [])
    assert (
        find_exact_duplicates(docs).collect()
        == drop_exact_duplicates(docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark, larger_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert_same_rows(rows_of(queries.exact_copies(spark, larger_tables)), expected)
