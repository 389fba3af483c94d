"""Rank documents for a set of queries by BM25, using integer scores.

A score is the inner product of the query's term weights and the document's *impacts*, its length-normalized,
saturated term frequencies. ``norm_buckets`` finds the top-k products. Given N non-empty documents, L terms in total,
a document of n terms, and a term with document frequency df and term frequency tf:

- weight = floor(1000 ln((2N + 2) / (2df + 1)))
- m = 100 - b + (b n N) div L, for b in percent
- impact = (10^9 tf) div (1000 tf + k1 m), for k1 in tenths
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, floor, log, transform

from clickloom.functions.arrays import let
from clickloom.functions.numbers import floor_divide
from clickloom.llm.arrays import split_batches
from clickloom.llm.documents import text_bytes
from clickloom.llm.norm_buckets import QueryVectors, top_k_inner_products
from clickloom.llm.terms import fold
from clickloom.session import ensure_min_parallelism
from clickloom.sources.tables import empty_table
from clickloom.sources.workspace import materialize, tidy_workspace

BATCH_BYTES = 1 << 21
BLOCK_BYTES = 1 << 21
# Bytes added to each query's text size, which caps the number of queries per block even when they are very short.
QUERY_OVERHEAD = 64

COUNT_FIELDS = (
    "doc_id bigint, n_terms bigint, coordinates array<int>, counts array<int>"
)
RESULT_FIELDS = "item_id bigint, rank int, doc_id bigint, score bigint"


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 90,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return rank, doc_id and score of the ``top`` documents scoring above 0 for each (item_id, text) in ``queries``.

    The result is identical to scoring every pair. Repeated query terms count once, and ties are broken by ascending
    doc_id, nulls last. A null text has no terms: such a document is excluded from N, and such a query returns no rows.
    Duplicate documents are counted and ranked separately. Duplicate queries are deduplicated, and different texts
    with the same item_id, null or not, are ranked independently.

    Queries are broadcast in blocks that exceed ``block_bytes`` by at most one query. Each block requires one scan of
    the documents, which are never shuffled.
    """
    if top < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError("top must be positive, k1 not negative, and b from 0 to 100")
    spark = docs.sparkSession
    result_dfs = [empty_table(spark, RESULT_FIELDS)]
    for item_ids, texts in _iter_query_blocks(queries, block_bytes):
        with tidy_workspace(spark) as retain:
            vocabulary = pc.unique(_split_terms(texts)[1])
            term_counts_df = _count_terms(docs, vocabulary)
            n_docs, n_terms = term_counts_df.agg(count("*"), F.sum("n_terms")).first()
            if not n_docs:
                break
            _, query_indices, coordinates, _ = _term_counts(texts, vocabulary)
            weights = _term_weights(term_counts_df, n_docs, len(vocabulary))[
                coordinates
            ]
            query_vectors = QueryVectors(
                query_indices, coordinates, weights, (len(texts), len(vocabulary))
            )
            hits_df = top_k_inner_products(
                _bm25_impacts(term_counts_df, n_docs, n_terms, k1_tenths, b_percent),
                query_vectors,
                top,
            )
            item_ids_df = spark.createDataFrame(
                pa.table({"query": np.arange(len(texts)), "item_id": item_ids})
            )
            rankings_df = hits_df.join(broadcast(item_ids_df), "query").select(
                "item_id", "rank", "doc_id", "score"
            )
            result_dfs.append(retain(materialize(rankings_df, "rankings")))
    return reduce(DataFrame.unionByName, result_dfs)


def _iter_query_blocks(
    queries: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield blocks of ids and texts for the distinct queries that contain at least one term."""
    item_ids, texts, size = [], [], 0
    for item_id, text in (
        queries.select(col("item_id").cast("bigint"), text_bytes())
        .distinct()
        .toLocalIterator()
    ):
        if fold(text).strip():
            item_ids.append(item_id)
            texts.append(bytes(text))
            size += len(text) + QUERY_OVERHEAD
        if texts and size >= block_bytes:
            yield pa.array(item_ids, pa.int64()), texts
            item_ids, texts, size = [], [], 0
    if texts:
        yield pa.array(item_ids, pa.int64()), texts


def _split_terms(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Tokenize the texts and return parallel arrays of text indices and terms."""
    tokens = pc.split_pattern(pa.array(map(fold, texts), pa.large_binary()), " ")
    is_term = pc.greater(pc.binary_length(tokens.values), 0)
    return pc.list_parent_indices(tokens).filter(
        is_term
    ).to_numpy(), tokens.values.filter(is_term)


def _term_counts(texts: list[bytes], vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's term count, then the text index, coordinate and count of vocabulary terms, sorted in that order."""
    text_indices, terms = _split_terms(texts)
    coordinates = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys, counts = np.unique(
        (text_indices * len(vocabulary) + coordinates)[coordinates >= 0],
        return_counts=True,
    )
    return (
        np.bincount(text_indices, minlength=len(texts)),
        *np.divmod(keys, len(vocabulary)),
        counts,
    )


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Materialize the vocabulary term frequencies of every document that contains at least one term."""
    texts_df = ensure_min_parallelism(
        docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    )
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return materialize(
        texts_df.mapInArrow(
            partial(_count_terms_in_batches, vocabulary_broadcast), COUNT_FIELDS
        ).filter("n_terms > 0"),
        "terms",
    )


def _count_terms_in_batches(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        n_terms, doc_indices, *entries = _term_counts(
            batch["text"].to_pylist(), vocabulary.value
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        arrays = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in entries
        ]
        yield pa.record_batch(
            [batch["doc_id"], n_terms, *arrays],
            ["doc_id", "n_terms", "coordinates", "counts"],
        )


def _term_weights(
    term_counts_df: DataFrame, n_docs: int, vocabulary_size: int
) -> np.ndarray:
    """Return the IDF weight of each vocabulary term, or 0 for a term that appears in no document."""
    doc_frequencies_df = (
        term_counts_df.select(explode("coordinates").alias("coordinate"))
        .groupBy("coordinate")
        .count()
    )
    idf = floor(1000 * log(float(2 * n_docs + 2) / (2 * col("count") + 1)))
    idf_table = doc_frequencies_df.select("coordinate", idf.alias("weight")).toArrow()
    weights = np.zeros(vocabulary_size, np.int64)
    weights[idf_table["coordinate"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _bm25_impacts(
    term_counts_df: DataFrame, n_docs: int, n_terms: int, k1_tenths: int, b_percent: int
) -> DataFrame:
    # Use decimal because document length times corpus size may overflow 64 bits.
    relative_length = floor_divide(
        col("n_terms").cast("decimal(18,0)") * (b_percent * n_docs), n_terms
    )
    counts = col("counts").cast("array<bigint>")
    impacts = let(
        k1_tenths * (100 - b_percent + relative_length),
        lambda length_norm: transform(
            counts, lambda tf: floor_divide(10**9 * tf, 1000 * tf + length_norm)
        ),
    )
    return term_counts_df.select("doc_id", "coordinates", impacts.alias("values"))
