"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016). Fingerprints are bucketed by the
bits each mask selects, and any two within Hamming distance ``radius`` are guaranteed to share a bucket. An oversized
bucket is split recursively on its unmasked bits, so every comparison happens in a bucket of bounded size and no edge
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, lit, struct
from xxhash import xxh64_intdigest

from clickloom.llm.components import EDGE_FIELDS, spanning_edges, with_component_min
from clickloom.llm.documents import (
    DOC_KEY,
    doc_key_columns,
    select_rows_by_key,
    text_bytes,
)
from clickloom.operators.joins import lookup, memoize_hot_keys
from clickloom.session import ensure_min_parallelism
from clickloom.sources.workspace import materialize

HASH_BITS = 64
HASH_SEED = 42
MAX_RADIUS = 6
SHINGLES_PER_STEP = 2**16 - 1
BUCKETS_PER_STEP = 128


def simhash_groups(
    docs: DataFrame, shingle_length: int = 3, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    See ``simhash`` for the fingerprint. Null, empty and blank texts have fingerprint zero and are linked like any
    other. Duplicate rows get the same result, and a null id is used as component_id only if the group has no other id.
    Buckets larger than ``bucket_size`` are split, which affects only performance.

    Returns one row per input row: doc_id, fingerprint (the 64 bits as a bigint) and component_id, the smallest
    doc_id in the group.
    """
    groups = _group_near_duplicates(docs, shingle_length, radius, bucket_size)
    return groups.select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("smallest.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``simhash_groups`` group, keeping the smallest id and all columns."""
    return select_rows_by_key(
        docs,
        _group_near_duplicates(docs, shingle_length, radius, bucket_size).select(
            "smallest.*"
        ),
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_length: int, radius: int, bucket_size: int
) -> DataFrame:
    if shingle_length < 1:
        raise ValueError("a shingle has at least one word")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                (simhash(text.as_py(), shingle_length) for text in batch["text"]),
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("node", fingerprints)

    texts_df = ensure_min_parallelism(docs.select("doc_id", "text"))
    texts_df = texts_df.select(
        col("doc_id").cast("bigint"), *doc_key_columns(), text_bytes().alias("text")
    )
    nodes_df = materialize(
        texts_df.mapInArrow(
            add_fingerprints, "doc_id long, doc long, checksum long, node long"
        ),
        "simhashes",
    )
    edges_df = hamming_edges(nodes_df.select("node"), radius, bucket_size)
    return with_component_min(nodes_df, edges_df, struct(*DOC_KEY, "doc_id"))


def simhash(text: bytes, shingle_length: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in the XXH64 of more than half of its word shingles.

    Only A to Z are lowercased, and words are split on ASCII whitespace. The words of a shingle are joined by a single
    space, and shingles are weighted by frequency. A text shorter than ``shingle_length`` words is a single shingle.
    """
    words = text.lower().split()
    length = min(shingle_length, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(length)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(HASH_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, HASH_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending ``base_mask``, such that some mask excludes any ``radius`` other bits.

    Each free bit and each mask is assigned a non-zero binary vector of length ``radius + 1``. A mask includes the bits
    whose vectors have an odd dot product with its own. For any ``radius`` vectors, some vector is orthogonal to all.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_values = [
        *(1 << position for position in range(HASH_BITS - 1)),
        -(1 << HASH_BITS - 1),
    ]
    free_bits = list(
        zip((bit for bit in bit_values if not bit & base_mask), cycle(vectors))
    )
    return sorted(
        {
            base_mask + sum(bit for bit, u in free_bits if (u & v).bit_count() % 2)
            for v in vectors
        }
    )


def hamming_edges(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return edges between ``node`` values that give the same components as all pairs within ``radius`` bits."""
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and bucket_size at least 2 to the power of radius"
        )
    spark = fingerprints.sparkSession
    bucket_cols = ["mask", "key"]
    edge_dfs = []
    pending_df, masks = fingerprints.select(
        "node", lit(0).cast("bigint").alias("mask")
    ), [0]
    while masks:
        covers = pa.table(
            {"mask": masks, "cover": [covering_masks(radius, mask) for mask in masks]}
        )
        joined_df = lookup(
            materialize(pending_df.distinct(), "uncovered"),
            spark.createDataFrame(covers),
            ["mask"],
        )
        keyed_df = joined_df.select("node", explode("cover").alias("mask")).withColumn(
            "key", expr("node & mask")
        )
        sizes_df = keyed_df.groupBy(*bucket_cols).count()
        oversized_df = materialize(
            sizes_df.filter(col("count") > bucket_size).drop("count"), "crowded-buckets"
        )
        # Safe to collect: the number of masks depends only on the radius, as each cover halves the free bits.
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            hot_keys = memoize_hot_keys(keyed_df, bucket_cols)
            pending_df, keyed_df = (
                lookup(keyed_df, oversized_df, bucket_cols, how, hot_keys)
                for how in ("semi", "anti")
            )
        buckets_df = (
            keyed_df.groupBy("key", "mask")
            .agg(collect_list("node").alias("nodes"))
            .filter("size(nodes) > 1")
        )
        edge_dfs.append(
            buckets_df.select("nodes").mapInArrow(
                partial(_edges_within_buckets, radius), EDGE_FIELDS
            )
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _edges_within_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BUCKETS_PER_STEP):
            buckets = batch["nodes"].slice(start, BUCKETS_PER_STEP)
            nodes = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            indices = np.arange(len(nodes))
            matches = []
            for offset in count(1):
                indices = indices[indices + offset < bucket_ends[indices]]
                if not len(indices):
                    break
                pairs = np.stack([nodes[indices], nodes[indices + offset]])
                matches.append(
                    pairs[
                        :,
                        np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                        <= radius,
                    ]
                )
            yield spanning_edges(*np.concatenate(matches, axis=1))
