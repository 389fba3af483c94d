"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the total size."""
    return np.cumsum([0, *sizes])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each group ``i`` into ``counts[i]`` items and return each item's group and 0-based position in it."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows of a matrix in order of first appearance, and each input row's index into them."""
    if not len(matrix):
        return matrix, np.empty(0, np.int32)
    width = matrix.shape[1]
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    encoded = pa.Array.from_buffers(
        pa.binary(width * matrix.itemsize), len(matrix), buffers
    ).dictionary_encode()
    unique_rows = np.frombuffer(
        encoded.dictionary.buffers()[1], matrix.dtype, width * len(encoded.dictionary)
    )
    return unique_rows.reshape(-1, width), encoded.indices.to_numpy()


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the bytes of ``data[start:end]`` for each start and end pair, as a binary array."""
    raw_bytes = data.tobytes()
    item_size = data[:1].nbytes
    slices = [
        raw_bytes[start:end]
        for start, end in zip(
            (starts * item_size).tolist(), (ends * item_size).tolist()
        )
    ]
    return pa.array(slices, pa.binary())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``column``, or one oversized value."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts, _ = runs(end_offsets // target_bytes)
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)
