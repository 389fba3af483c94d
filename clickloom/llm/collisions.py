"""Find the LSH band entries that collide in a bucket, given that most buckets hold a single entry.

Entries are packed into 16 bytes each for the shuffle and matched by sorting. For each bucket and batch, a task sends
at most two entries to that bucket's partition. Any others are already known to collide, so they are spread across all
partitions to avoid skew from hot buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.arrays import byte_slices, mix64, runs
from clickloom.llm.documents import choose_group_count

BAND_FIELDS = "bucket bigint, node bigint"
ENTRIES_PER_PART = 1 << 20
ENTRIES_PER_PIECE = 1 << 12

# Maps input batches to batches with the ``BAND_FIELDS`` schema. Buckets are hashes that use all 64 bits.
Banding = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_bucket_collisions(
    df: DataFrame, bandings: Sequence[Banding], n_entries: int
) -> DataFrame:
    """Apply ``bandings`` to a materialized table and return exactly the entries that share a ``bucket`` with another.

    ``n_entries`` estimates the total entry count. It only sets the number of partitions and never affects the result.
    """
    n_parts = choose_group_count(df.sparkSession, n_entries, ENTRIES_PER_PART)
    packed = df.mapInArrow(
        partial(_pack_band_entries, bandings, n_parts),
        "part bigint, shared boolean, entries binary",
    )
    return packed.groupBy("part", "shared").applyInArrow(
        _filter_collisions, BAND_FIELDS
    )


def _pack_band_entries(
    bandings: Sequence[Banding], n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def assign_partitions(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * n_parts >> 32).view(np.int64)

    for batch in batches:
        band_entries = [
            np.column_stack([band["bucket"], band["node"]])
            for banding in bandings
            for band in banding([batch])
        ]
        entries = np.concatenate(band_entries).view(np.uint64)
        # Use a stable sort so that a retried task picks the same two entries on any machine.
        entries = entries.take(np.argsort(entries[:, 0], kind="stable"), axis=0)
        is_overflow = np.zeros(len(entries), bool)
        is_overflow[2:] = entries[2:, 0] == entries[:-2, 0]
        leading = entries.compress(~is_overflow, axis=0)
        overflow = entries.compress(is_overflow, axis=0)
        starts, _ = runs(partition_ids := assign_partitions(leading[:, 0]))
        yield _pieces(leading, starts, partition_ids[starts], shared=False)
        starts = np.arange(0, len(overflow), ENTRIES_PER_PIECE)
        yield _pieces(
            overflow,
            starts,
            assign_partitions(mix64(overflow[starts].sum(axis=1))),
            shared=True,
        )


def _pieces(
    entries: np.ndarray, starts: np.ndarray, partition_ids: np.ndarray, shared: bool
) -> pa.RecordBatch:
    chunks = byte_slices(entries, starts, np.append(starts[1:], len(entries)))
    return pa.record_batch(
        {
            "part": partition_ids,
            "shared": np.full(len(partition_ids), shared),
            "entries": chunks,
        }
    )


def _filter_collisions(part: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(part["entries"].to_pylist()), np.int64).reshape(
        -1, 2
    )
    if not part["shared"][0].as_py():
        order = np.argsort(entries[:, 0])
        matches_next = np.diff(entries[:, 0].take(order)) == 0
        entries = entries[
            order[np.append(matches_next, False) | np.append(False, matches_next)]
        ]
    return pa.table({"bucket": entries[:, 0], "node": entries[:, 1]})
