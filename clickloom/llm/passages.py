"""Corpus-wide lookups over sliding windows of passages, and removal of the resulting spans from documents.

A *passage* is a slice of a document: ``DOC_KEY``, its ``start`` offset, and its ``text`` as bytes.

A corpus has one window per word or byte, too many to shuffle as individual rows with their positions. Instead,
passages are grouped into blocks, and a lookup runs in three grouped stages:

1. Each block sends its distinct keys in one message per *owner*, the reducer for a hash range of the keys.
2. Each owner aggregates all entries for its keys and responds to every message with one reply per key.
3. Each block recomputes its keys and reads the replies in the same order, so positions are never shuffled.

When there are too many owners, requests and replies are routed through relays, each of which acts as a single block
for the messages it receives. This keeps message size independent of corpus size. Duplicate keys are combined at every
stage to avoid skew: even a hot key that makes up a third of the corpus costs a group at most one entry per message.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from clickloom.llm.arrays import (
    byte_slices,
    factorize_rows,
    sizes_to_offsets,
    runs,
    split_batches,
)
from clickloom.llm.documents import DOC_KEY, doc_key_columns, text_bytes
from clickloom.operators.ranking import top_n_per_group
from clickloom.session import get_shuffle_partitions
from clickloom.sources.workspace import materialize_and_release_shuffles

BLOCK_BYTES = 2 << 20
# One owner's share of keys is split into at most this many messages, which leaves roughly ten keys per message.
FAN_OUT = 1 << 15

SPAN_FIELDS = "doc bigint, checksum bigint, start bigint, end bigint"
PARCEL_FIELDS = "group int, sender int, keys binary, values binary, routes binary"
REPLY_FIELDS = "group int, sender int, replies binary"

ReplyHandler = Callable[[np.ndarray], pa.Table]


class LookupRequest(NamedTuple):
    """A group's keys (one row of bytes each), their values, and a ``conclude`` callback given one reply per key.

    Keys with the same 32-bit hash in ``routes`` are sent to the same owner.
    """

    keys: np.ndarray
    values: np.ndarray
    routes: np.ndarray
    conclude: ReplyHandler


class KeyAggregator(NamedTuple):
    """Defines how values are aggregated by key and how replies are computed.

    ``fold`` takes each entry's distinct-key index and value, and returns one aggregate per index. ``reply`` takes an
    owner's distinct keys and their aggregates, and returns the replies.
    """

    key_bytes: int
    value_type: np.dtype
    fold: Callable[[np.ndarray, np.ndarray], np.ndarray]
    reply_type: np.dtype
    reply: Callable[[np.ndarray, np.ndarray], np.ndarray]


def docs_to_passages(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents as passages, along with their total size in bytes.

    Duplicate rows land in the same block, so at most two copies are kept to represent them all.
    """
    passages = docs.select(
        *doc_key_columns(),
        lit(0).cast("bigint").alias("start"),
        text_bytes().alias("text"),
    )
    doc_counts = passages.groupBy(*DOC_KEY, octet_length("text").alias("size")).count()
    total_bytes, max_copies = doc_counts.selectExpr(
        "sum(size * least(count, 2))", "max(count)"
    ).first()
    if (max_copies or 0) > 2:
        passages = top_n_per_group(passages, DOC_KEY, ["text"], 2).drop("position")
    return passages, total_bytes or 0


def total(passages: DataFrame, size: Column) -> int:
    return passages.select(F.sum(size)).first()[0] or 0


def to_document_spans(
    block: pa.Table,
    passage_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_columns: pa.Array,
) -> pa.Table:
    """Convert passage-relative ranges in a block to document-relative spans."""
    doc, checksum, passage_start = (
        block[name].to_numpy()[passage_idx] for name in [*DOC_KEY, "start"]
    )
    return pa.table(
        {
            "doc": doc,
            "checksum": checksum,
            "start": passage_start + starts,
            "end": passage_start + ends,
            **extra_columns,
        }
    )


def distributed_lookup(
    passages: DataFrame,
    build_request: Callable[[pa.Table], LookupRequest],
    aggregator: KeyAggregator,
    schema: str,
    *,
    n_blocks: int,
    n_owners: int,
) -> DataFrame:
    """Send each block's request to the key owners and return the rows, with ``schema``, built from the replies."""
    # Row order is nondeterministic, so sort each block to make both passes over it build the same request.
    sort_keys = [(name, "ascending") for name in [*DOC_KEY, "start", "text"]]
    blocks = passages.withColumn(
        "group", pmod(xxhash64(*DOC_KEY, "start"), lit(n_blocks)).cast("int")
    )
    n_ranges = FAN_OUT * max(1, n_owners // n_blocks)
    return _exchange_requests(
        blocks,
        lambda block: build_request(block.sort_by(sort_keys)),
        aggregator,
        schema,
        n_ranges,
        n_owners,
    )


def _exchange_requests(
    rows: DataFrame,
    build_request: Callable[[pa.Table], LookupRequest],
    aggregator: KeyAggregator,
    schema: str,
    n_ranges: int,
    n_owners: int,
) -> DataFrame:
    """Route each group's keys to ``n_ranges`` hash ranges, then pass the replies to the group's reply handler."""
    n_ranges = min(n_ranges, n_owners)
    receivers_per_range = math.ceil(n_owners / n_ranges)
    needs_relay = receivers_per_range > 1

    def partition_request(
        group: pa.Table,
    ) -> tuple[LookupRequest, np.ndarray, np.ndarray]:
        request = _combine_keys(build_request(group), aggregator)
        range_ids = (request.routes.astype(np.int64) * n_ranges >> 32).astype(
            np.min_scalar_type(n_ranges)
        )
        order = np.argsort(range_ids, kind="stable")
        return request, order, range_ids[order]

    def send_requests(group: pa.Table) -> pa.Table:
        (keys, values, routes, _), order, range_ids = partition_request(group)
        sender, (first, last) = group["group"][0].as_py(), runs(range_ids)
        arrays = {
            "keys": keys,
            "values": values,
            "routes": routes if needs_relay else np.empty((len(keys), 0)),
        }
        payloads = {
            name: byte_slices(array.take(order, axis=0), first, last + 1)
            for name, array in arrays.items()
        }
        receivers = (
            range_ids[first].astype(np.int32) * receivers_per_range
            + sender % receivers_per_range
        )
        return pa.table(
            {"group": receivers, "sender": np.full_like(receivers, sender), **payloads}
        )

    def handle_requests(messages: pa.Table) -> pa.Table:
        keys, values, _, reply_handler = _merge_requests(messages, aggregator)
        distinct_keys, key_idx = factorize_rows(keys)
        return reply_handler(
            aggregator.reply(distinct_keys, aggregator.fold(key_idx, values)).take(
                key_idx
            )
        )

    def handle_replies(group: pa.Table, reply_messages: pa.Table) -> pa.Table:
        request, order, _ = partition_request(group)
        replies = np.empty(len(order), aggregator.reply_type)
        replies[order] = _concat_payloads(
            reply_messages.sort_by("sender")["replies"], aggregator.reply_type
        )
        return request.conclude(replies)

    def repartition_and_group(df: DataFrame) -> GroupedData:
        """Assign groups to partitions round-robin rather than by hash, since they are few, large and similar in size."""
        n_partitions = min(n_owners, get_shuffle_partitions(df.sparkSession))
        return df.repartitionById(n_partitions, "group").groupBy("group")

    groups = repartition_and_group(rows)
    requests_df = groups.applyInArrow(send_requests, PARCEL_FIELDS)
    if needs_relay:
        replies_df = _exchange_requests(
            requests_df,
            lambda messages: _merge_requests(messages, aggregator),
            aggregator,
            REPLY_FIELDS,
            n_ranges * FAN_OUT,
            n_owners,
        )
    else:
        replies_df = repartition_and_group(requests_df).applyInArrow(
            handle_requests, REPLY_FIELDS
        )
    return groups.cogroup(repartition_and_group(replies_df)).applyInArrow(
        handle_replies, schema
    )


def _combine_keys(request: LookupRequest, aggregator: KeyAggregator) -> LookupRequest:
    """Return an equivalent request with its keys deduplicated and their values pre-aggregated."""
    distinct_rows, key_idx = factorize_rows(
        np.hstack([request.keys, request.routes[:, None].view(np.uint8)])
    )
    keys = distinct_rows[:, : aggregator.key_bytes]
    routes = distinct_rows[:, aggregator.key_bytes :].view(np.uint32)[:, 0]
    values = aggregator.fold(key_idx, request.values)
    return LookupRequest(
        keys, values, routes, lambda replies: request.conclude(replies.take(key_idx))
    )


def _merge_requests(messages: pa.Table, aggregator: KeyAggregator) -> LookupRequest:
    """Merge a group's incoming messages into one request whose handler returns a reply message to each sender."""
    messages = messages.sort_by("sender")
    offsets = (
        sizes_to_offsets(pc.binary_length(messages["keys"]).to_pylist())
        // aggregator.key_bytes
    )

    def send_replies(replies: np.ndarray) -> pa.Table:
        payloads = byte_slices(replies, offsets[:-1], offsets[1:])
        return pa.table(
            {
                "group": messages["sender"],
                "sender": messages["group"],
                "replies": payloads,
            }
        )

    keys = _concat_payloads(messages["keys"], np.uint8).reshape(
        -1, aggregator.key_bytes
    )
    values = _concat_payloads(messages["values"], aggregator.value_type)
    routes = _concat_payloads(messages["routes"], np.uint32)
    return LookupRequest(keys, values, routes, send_replies)


def _concat_payloads(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype)


def count_hashes(
    passages: DataFrame,
    extract_hashes: Callable[[pa.Table], tuple[np.ndarray, ReplyHandler]],
    schema: str,
    *,
    n_blocks: int,
    key_bytes: int,
    up_to: int,
) -> DataFrame:
    """Count the corpus-wide occurrences of each block's hashes, capped at ``up_to``, and pass them to its handler.

    ``extract_hashes`` returns a block's hashes, one row of 64-bit lanes each, and the handler for their counts.
    Owners compare only the first ``key_bytes`` bytes, so short keys can overcount on collisions but never undercount.
    """
    count_dtype = np.min_scalar_type(up_to)

    def build_request(block: pa.Table) -> LookupRequest:
        hashes, reply_handler = extract_hashes(block)
        routes = (hashes[:, 0] >> 32).astype(np.uint32)
        return LookupRequest(
            hashes.view(np.uint8)[:, :key_bytes],
            np.ones(len(hashes), count_dtype),
            routes,
            reply_handler,
        )

    def sum_counts(key_idx: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount(key_idx, counts).clip(max=up_to).astype(count_dtype)

    aggregator = KeyAggregator(
        key_bytes, count_dtype, sum_counts, count_dtype, lambda _, counts: counts
    )
    return distributed_lookup(
        passages,
        build_request,
        aggregator,
        schema,
        n_blocks=n_blocks,
        n_owners=n_blocks,
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    split: Callable[[bytes], Sequence],
    join: Callable[[list[Sequence]], bytes],
) -> DataFrame:
    """Remove spans of units, such as words or bytes, from each document. Spans may overlap.

    ``split`` splits a text into units, and ``join`` reassembles the remaining segments into a text.
    Returns doc_id, kept (binary), n_units, n_removed, and spans: the merged removed ranges, with exclusive ends.
    """
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    arrow_schema = pa.schema(
        {
            "kept": pa.binary(),
            "n_units": pa.int64(),
            "n_removed": pa.int64(),
            "spans": span_list_type,
        }
    )

    def remove_from_text(text: bytes, doc_spans: list[dict] | None) -> dict:
        units, merged = split(text), []
        for span in doc_spans or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        gaps = zip(
            [0, *(span["end"] for span in merged)],
            [*(span["start"] for span in merged), len(units)],
        )
        kept_segments = [units[start:end] for start, end in gaps]
        n_removed = len(units) - sum(map(len, kept_segments))
        return {
            "kept": join(kept_segments),
            "n_units": len(units),
            "n_removed": n_removed,
            "spans": merged,
        }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BLOCK_BYTES):
            rows = list(
                map(
                    remove_from_text,
                    batch["text"].to_pylist(),
                    batch["spans"].to_pylist(),
                )
            )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema).add_column(
                0, "doc_id", batch["doc_id"]
            )

    # Materialize the spans so that Spark can split a join partition skewed by a heavily duplicated row.
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    spans_by_doc = materialize_and_release_shuffles(spans_by_doc, "spans")
    texts = docs.select(
        col("doc_id").cast("bigint"), *doc_key_columns(), text_bytes().alias("text")
    )
    schema = "doc_id long, kept binary, n_units long, n_removed long, spans array<struct<start: long, end: long>>"
    return (
        texts.join(spans_by_doc, DOC_KEY, "left")
        .drop(*DOC_KEY)
        .mapInArrow(process_partition, schema)
    )
