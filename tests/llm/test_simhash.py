import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from clickloom.llm import queries
from clickloom.llm.components import spanning_edges, with_component_min
from clickloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    hamming_edges,
    simhash_groups,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    random_text,
    min_id_per_component,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def brute_force_components(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return zip(
        ids,
        fingerprints,
        min_id_per_component(
            ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )


def to_unsigned_fingerprints(groups_df):
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows_of(groups_df)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_difference_within_radius(radius):
    fixed_bits = 0
    for _ in range(3):
        masks, free_bits = covering_masks(radius, fixed_bits), [
            1 << bit for bit in range(64) if not fixed_bits >> bit & 1
        ]
        assert len(masks) < 2 ** (radius + 1) and all(
            mask & fixed_bits == fixed_bits for mask in masks
        )
        assert all(
            any(not sum(bits) & mask for mask in masks)
            for bits in combinations(free_bits, radius)
            if bits
        )
        fixed_bits = min(masks, key=lambda mask: (mask % 2**64).bit_count())
    assert 64 - (fixed_bits % 2**64).bit_count() <= 8


@pytest.mark.parametrize("bucket_size", [256, 8])
def test_oversized_buckets_preserve_connectivity(spark, bucket_size):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(1, 6)))
        for _ in range(900)
    )
    fingerprints = sorted({rng.choice(centres) ^ flip_mask for flip_mask in flip_masks})
    ids = list(range(len(fingerprints)))
    nodes_df = spark.createDataFrame(
        zip(ids, np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "id long, node long",
    )
    result_df = with_component_min(
        nodes_df, hamming_edges(nodes_df.select("node"), 3, bucket_size), col("id")
    )
    expected = min_id_per_component(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    assert 3 < len(set(expected)) < len(ids) / 2
    assert_same_rows(rows_of(result_df.select("id", "smallest")), zip(ids, expected))


def test_long_chain_and_large_star_each_form_one_component(spark, no_broadcast):
    edges_df = spark.range(1, 3000).selectExpr(
        "id AS node", "if(id < 500, id - 1, 500) AS other"
    )
    result_df = with_component_min(
        spark.range(3001).toDF("node"), edges_df, col("node")
    )
    assert dict(result_df.groupBy("smallest").count().collect()) == {
        0: 500,
        500: 2500,
        3000: 1,
    }


def test_spanning_edges_returns_one_edge_per_non_root_node():
    edges = spanning_edges(np.array([9, 8, 7, 9, 3, 5]), np.array([8, 7, 6, 6, 2, 5]))
    assert edges.to_pydict() == {"node": [3, 7, 8, 9], "other": [2, 6, 6, 6]}


def test_edge_case_rows_and_clashing_columns(spark, no_broadcast):
    base_text = random_text(9, 2000)
    rows = [
        *edge_case_rows(),
        (20, base_text),
        (21, base_text.upper()),
        (19, f"{base_text} more"),
        (22, "É two"),
        (23, "é TWO"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    expected = list(brute_force_components(rows))
    assert_same_rows(to_unsigned_fingerprints(simhash_groups(docs)), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [1, 4, 5, 5, None, -(2**63), 2**62, 6, 7, 8, 19, 22, 23]
    assert_same_rows(
        rows_of(deduplicated_df.select("doc_id")),
        [(doc_id,) for doc_id in expected_ids],
    )


def test_empty_table(spark):
    assert (
        simhash_groups(make_documents(spark, [])).collect()
        == drop_near_duplicates(make_documents(spark, [])).collect()
        == []
    )


def test_query_on_generated_documents(spark, larger_tables):
    rows = rows_of(
        queries.read_table(spark, larger_tables, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force_components(rows)
    ]
    assert_same_rows(
        rows_of(queries.simhash_components(spark, larger_tables)), expected
    )
