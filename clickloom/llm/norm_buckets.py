"""Top-k inner product search over sparse vectors, using norm buckets as in LEMP (Teflioudi et al., 2015).

Vectors are processed in descending norm order, in buckets of similar norm. Each query has a *threshold*, a lower
bound on its k-th best score, and each bucket is checked against it in three steps:

1. By Cauchy-Schwarz, an inner product is at most the product of the norms. Buckets with too small a norm are pruned.
2. Within a bucket, only the posting lists of the query's highest-weight coordinates are scanned. The contribution of
   the skipped coordinates is bounded by their maximum values in the bucket and by the residual norms of both vectors.
3. Vectors whose upper bound reaches the threshold are scored exactly, in integer arithmetic.

All values are non-negative integers. Bounds are computed in floating point with some slack, so no result is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    desc,
    floor,
    lit,
    log,
    sqrt,
)

from clickloom.llm.arrays import runs, expand_counts
from clickloom.operators.ranking import top_n_per_group
from clickloom.sources.workspace import materialize

# Norms within a bucket differ by at most this factor, so there are at most a few hundred buckets.
BUCKET_RATIO = 1.15
# The settings below affect only performance, never the results.
LEADING_SHARE = 1 / 8
BUCKET_ENTRIES = 1 << 16
QUERIES_PER_STEP = 32
# Skipped coordinates may together contribute at most this fraction of a query's threshold.
UNREAD_SHARE = 0.4
SLACK = 1 + 1e-6

HIT_FIELDS = "query bigint, doc_id bigint, score bigint"
HIT_SCHEMA = pa.schema([(name, pa.int64()) for name in ("query", "doc_id", "score")])
HIT_ORDER = [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]


class QueryVectors:
    """Sparse query vectors with 0-based ids, given as COO entries sorted by ``query_ids`` and then ``coordinates``."""

    def __init__(
        self,
        query_ids: np.ndarray,
        coordinates: np.ndarray,
        weights: np.ndarray,
        shape: tuple[int, int],
    ):
        self.count, self.width = shape
        self.coordinates = coordinates
        self.weights = weights
        self.norms = np.sqrt(
            np.bincount(query_ids, weights.astype(float) ** 2, self.count)
        )
        self._keys = query_ids * self.width + coordinates
        self._offsets = np.searchsorted(query_ids, np.arange(self.count + 1))
        self._lightest_first = np.lexsort((weights, query_ids))

    def entries(self, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into ``query_ids``, entry index) arrays for the queries, each in ascending weight order."""
        query_idx, entry_offsets = expand_counts(
            self._offsets[query_ids + 1] - self._offsets[query_ids]
        )
        return (
            query_idx,
            self._lightest_first[self._offsets[query_ids][query_idx] + entry_offsets],
        )

    def weights_at(self, query_ids: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        keys = query_ids * self.width + coordinates
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return self.weights[positions] * (self._keys[positions] == keys)


class _Bucket:
    """Vectors of similar norm, with a forward index by member vector and an inverted index by coordinate."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        self.norms = rows["norm"].to_numpy()
        self.sizes = pc.list_value_length(rows["values"]).to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.members = np.repeat(np.arange(len(rows)), self.sizes)
        self.coordinates, self.values = (
            rows[name].flatten().to_numpy() for name in ("coordinates", "values")
        )
        self.listed = np.argsort(self.coordinates)
        self.list_sizes = np.bincount(self.coordinates, minlength=width)
        self.list_starts = np.cumsum(self.list_sizes) - self.list_sizes
        self.peaks = np.zeros(width, np.int64)
        np.maximum.at(self.peaks, self.coordinates, self.values)


def top_k_inner_products(
    vectors: DataFrame, queries: QueryVectors, top: int
) -> DataFrame:
    """Return rank, doc_id and score for the ``top`` rows with the largest positive inner product per ``query``.

    Ties are broken by the smaller id. ``vectors`` has doc_id and the arrays ``coordinates`` and ``values``. Vectors are
    sorted within partitions and never shuffled. The highest-norm buckets are searched first so that all tasks start
    the remaining buckets with the same thresholds.
    """
    squared_norm = aggregate(
        "values", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    bucketed = vectors.withColumn("norm", sqrt(squared_norm)).withColumn(
        "bucket", floor(log(BUCKET_RATIO, "norm"))
    )
    nonzero_vectors = materialize(bucketed, "impact-vectors").filter("norm > 0")
    cutoff = _leading_bucket_cutoff(nonzero_vectors)

    def search(rows: DataFrame, thresholds: np.ndarray) -> DataFrame:
        query_broadcast = rows.sparkSession.sparkContext.broadcast(
            (queries, thresholds.copy())
        )
        return rows.sortWithinPartitions(desc("norm")).mapInArrow(
            partial(_search_partition, query_broadcast, top), HIT_FIELDS
        )

    def rank_hits(hits: DataFrame) -> DataFrame:
        return top_n_per_group(
            hits, ["query"], [desc("score"), asc_nulls_last("doc_id")], top, "rank"
        )

    thresholds = np.ones(queries.count, np.int64)
    leading_hits = materialize(
        rank_hits(search(nonzero_vectors.filter(col("bucket") >= cutoff), thresholds)),
        "leading-hits",
    )
    kth_hits = leading_hits.filter(col("rank") == top).toArrow()
    thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
    can_reach_threshold = (
        col("norm") * float((queries.norms * SLACK / thresholds).max()) >= 1
    )
    remaining_hits = search(
        nonzero_vectors.filter((col("bucket") < cutoff) & can_reach_threshold),
        thresholds,
    )
    return rank_hits(leading_hits.drop("rank").unionByName(remaining_hits))


def _leading_bucket_cutoff(vectors: DataFrame) -> int:
    """Return the highest bucket such that it and the buckets above hold at least ``LEADING_SHARE`` of the vectors."""
    bucket_sizes = dict(
        sorted(vectors.groupBy("bucket").count().collect(), reverse=True)
    )
    target_count = LEADING_SHARE * sum(bucket_sizes.values())
    return next(
        (
            bucket
            for bucket, cumulative in zip(
                bucket_sizes, accumulate(bucket_sizes.values())
            )
            if cumulative >= target_count
        ),
        0,
    )


def _search_partition(
    shared: Broadcast, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from search_buckets(batches, *shared.value, top).to_batches()


def search_buckets(
    batches: Iterable[pa.RecordBatch],
    queries: QueryVectors,
    thresholds: np.ndarray,
    top: int,
) -> pa.Table:
    """Return each query's ``top`` hits that reach its threshold. Vectors must be sorted by descending norm."""
    top_hits = HIT_SCHEMA.empty_table()
    thresholds = thresholds.copy()
    for rows in _split_into_buckets(batches):
        active_queries = np.flatnonzero(
            queries.norms * rows["norm"][0].as_py() * SLACK >= thresholds
        )
        if not len(active_queries):
            continue
        bucket = _Bucket(rows, queries.width)
        hits = [top_hits]
        for query_ids in np.split(
            active_queries,
            range(QUERIES_PER_STEP, len(active_queries), QUERIES_PER_STEP),
        ):
            query, member = _candidate_pairs(
                bucket, queries, query_ids, thresholds[query_ids], top
            )
            scores = _exact_scores(bucket, queries, query, member)
            scored = pa.table(
                [query, rows["doc_id"].take(member), scores], schema=HIT_SCHEMA
            )
            hits.append(scored.filter(scores >= thresholds[query]))
        sorted_hits = pa.concat_tables(hits).sort_by(HIT_ORDER)
        query, rank = expand_counts(np.bincount(sorted_hits["query"].to_numpy()))
        thresholds[query[rank == top - 1]] = sorted_hits["score"].to_numpy()[
            rank == top - 1
        ]
        top_hits = sorted_hits.filter(rank < top)
    return top_hits


def _split_into_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at bucket boundaries, and split large buckets into chunks of about ``BUCKET_ENTRIES`` entries."""
    for batch in batches:
        cumulative_entries = np.cumsum(
            pc.list_value_length(batch["values"]).to_numpy(), dtype=np.int64
        )
        run_starts, _ = runs(
            batch["bucket"].to_numpy(), cumulative_entries // BUCKET_ENTRIES
        )
        for start, stop in pairwise([*run_starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def _candidate_pairs(
    bucket: _Bucket,
    queries: QueryVectors,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    top: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, bucket member) pairs whose inner product may reach the query's threshold."""
    query_idx, entries = queries.entries(query_ids)
    coordinates = queries.coordinates[entries]
    weights = queries.weights[entries].astype(float)
    max_scores = weights * bucket.peaks[coordinates]
    totals = np.bincount(query_idx, max_scores, len(query_ids))
    is_skipped = (
        np.cumsum(max_scores) - (np.cumsum(totals) - totals)[query_idx]
        <= UNREAD_SHARE * thresholds[query_idx]
    )
    skipped_bound = np.bincount(query_idx, max_scores * is_skipped, len(query_ids))
    skipped_norm = np.sqrt(
        np.bincount(
            query_idx, weights**2 * (is_skipped & (max_scores > 0)), len(query_ids)
        )
    )

    scanned_idx, posting_offsets = expand_counts(
        bucket.list_sizes[coordinates] * ~is_skipped
    )
    postings = bucket.listed[
        bucket.list_starts[coordinates][scanned_idx] + posting_offsets
    ]
    n_members = len(bucket.norms)
    values = bucket.values[postings].astype(float)
    pair_idx = query_idx[scanned_idx] * n_members + bucket.members[postings]
    partial_scores = np.bincount(
        pair_idx, weights[scanned_idx] * values, len(query_ids) * n_members
    ).reshape(-1, n_members)
    scanned_sq_norms = np.bincount(
        pair_idx, values**2, len(query_ids) * n_members
    ).reshape(-1, n_members)
    residual_norms = np.sqrt(bucket.norms**2 * SLACK - scanned_sq_norms)
    upper_bounds = partial_scores + np.minimum(
        skipped_bound[:, None], skipped_norm[:, None] * residual_norms
    )
    if n_members >= top:
        thresholds = np.maximum(thresholds, np.partition(partial_scores, -top)[:, -top])
    candidate_query_idx, member = np.nonzero(
        upper_bounds * SLACK >= thresholds[:, None]
    )
    return query_ids[candidate_query_idx], member


def _exact_scores(
    bucket: _Bucket, queries: QueryVectors, query: np.ndarray, member: np.ndarray
) -> np.ndarray:
    pair_idx, entry_offsets = expand_counts(bucket.sizes[member])
    entries = bucket.starts[member][pair_idx] + entry_offsets
    scores = np.zeros(len(query), np.int64)
    np.add.at(
        scores,
        pair_idx,
        queries.weights_at(query[pair_idx], bucket.coordinates[entries])
        * bucket.values[entries],
    )
    return scores
