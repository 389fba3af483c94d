"""Pack documents into token-budget batches, using length buckets chosen to minimize padding."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    get,
    lit,
    make_valid_utf8,
    when,
)

from clickloom.defaults import SEED
from clickloom.functions.draws import random_hash
from clickloom.llm.arrays import (
    byte_slices,
    sizes_to_offsets,
    split_batches,
    expand_counts,
)
from clickloom.llm.documents import (
    DOC_KEY,
    doc_key_columns,
    replicate_rows,
    text_or_empty,
)
from clickloom.llm.tokens import Ranks, build_encoding, encode_batch, token_id_dtype
from clickloom.operators.ranking import number_rows_randomly
from clickloom.sources.workspace import materialize_and_release_shuffles

BYTES_PER_STEP = 8 << 20
PIECE_FIELDS = "doc bigint, checksum bigint, doc_id bigint, copies bigint, piece bigint, n_tokens bigint, tokens binary"


def pack_documents(
    docs: DataFrame,
    ranks: Ranks,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = SEED,
) -> DataFrame:
    """Tokenize documents with the vocabulary ``ranks`` and assign them to batches, each with a single padded length.

    Documents longer than ``max_length`` are split into multiple pieces rather than truncated. Within a bucket, pieces
    are assigned to batches in a deterministic random order: every batch but the last has as many slots as fit in the
    ``token_budget``, including padding. Duplicate rows are tokenized once and packed once per occurrence. A null or
    empty text has nothing to pack and yields a row with no bucket, batch or slot.

    Returns one row per piece: batch_id and slot (both 0-based and contiguous), padded_length (the bucket's upper
    bound), doc_id, copy (1-based), piece (0-based), n_tokens, and tokens, the token ids as a binary-encoded array of
    ``tokens.token_id_dtype``.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and the token budget must hold a piece of max_length"
        )
    pieces = materialize_and_release_shuffles(
        _tokenize_into_pieces(docs, ranks, max_length), "pieces"
    )
    # Safe to collect: one row per distinct length, so at most max_length + 1 rows.
    length_stats = (
        pieces.groupBy("n_tokens")
        .agg(F.sum("copies").alias("n"), F.max("copies").alias("most"))
        .collect()
    )
    histogram = {row.n_tokens: row.n for row in length_stats if row.n_tokens}
    bounds = optimal_bucket_bounds(histogram, n_buckets)
    bucket_ranges = pairwise([0, *bounds])
    bucket_sizes = [
        sum(n for length, n in histogram.items() if low < length <= high)
        for low, high in bucket_ranges
    ]
    capacities = [token_budget // bound for bound in bounds]
    batch_offsets = sizes_to_offsets(
        -(-size // capacity) for size, capacity in zip(bucket_sizes, capacities)
    ).tolist()

    def array_literal(values: list[int]) -> Column:
        return lit(values).cast("array<bigint>")

    def lookup_by_bucket(values: list[int]) -> Column:
        return get(array_literal(values), "bucket")

    length = col("n_tokens")
    bucket = when(
        length > 0,
        F.size(F.filter(array_literal(bounds), lambda bound: bound < length)),
    ).otherwise(-1)
    bucketed = replicate_rows(
        pieces, max((row.most for row in length_stats), default=0)
    ).withColumn("bucket", bucket)
    numbered = number_rows_randomly(
        bucketed, ["bucket"], random_hash("batch", seed, *DOC_KEY, "copy", "piece")
    )
    return numbered.withColumn("capacity", lookup_by_bucket(capacities)).select(
        (lookup_by_bucket(batch_offsets) + expr("(position - 1) DIV capacity")).alias(
            "batch_id"
        ),
        expr("(position - 1) % capacity").alias("slot"),
        lookup_by_bucket(bounds).alias("padded_length"),
        *("doc_id", "copy", "piece", "n_tokens", "tokens"),
    )


def optimal_bucket_bounds(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``n_buckets`` buckets that minimize padding for the histogram.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded size of the ``j`` shortest lengths in ``k`` buckets.
    Ties are broken in favor of the widest last bucket, then the widest second-to-last bucket, and so on.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = sizes_to_offsets(histogram[length] for length in lengths)
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0], starts = 0, np.zeros(cost.shape, int)
    for end, bound in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + bound * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], starts[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    bounds, end = [], len(lengths)
    for k in range(n_buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = starts[k, end]
    return bounds[::-1]


def _tokenize_into_pieces(docs: DataFrame, ranks: Ranks, max_length: int) -> DataFrame:
    """Deduplicate rows, tokenize them and split them into pieces. ``copies`` holds each row's occurrence count."""
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(ranks)
    token_dtype = token_id_dtype(ranks)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoding = build_encoding(ranks_broadcast.value)
        for batch in split_batches(batches, "text", BYTES_PER_STEP):
            encoded = encode_batch(encoding, batch["text"].to_pylist(), token_dtype)
            offsets = encoded.offsets.to_numpy()
            row_idx, piece_idx = expand_counts(
                np.maximum(-(-np.diff(offsets) // max_length), 1)
            )
            starts = offsets[row_idx] + piece_idx * max_length
            ends = np.minimum(starts + max_length, offsets[row_idx + 1])
            tokens = byte_slices(encoded.values.to_numpy(), starts, ends)
            metadata = batch.drop_columns("text").take(row_idx)
            names = [*metadata.column_names, "piece", "n_tokens", "tokens"]
            yield pa.record_batch(
                [*metadata.columns, piece_idx, ends - starts, tokens], names=names
            )

    valid_text = make_valid_utf8(text_or_empty()).cast("binary")
    texts = docs.select(
        *doc_key_columns(), col("doc_id").cast("bigint"), valid_text.alias("text")
    )
    deduplicated = texts.groupBy(*DOC_KEY, "doc_id").agg(
        count("*").alias("copies"), first("text").alias("text")
    )
    return deduplicated.mapInArrow(tokenize_partition, PIECE_FIELDS)
