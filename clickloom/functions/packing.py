"""Pack long numeric arrays into binary columns of float32 values.

Spark converts arrays element by element when they are written, read or passed to Python. Binary is copied in bulk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

FLOAT32 = np.dtype("<f4")


def pack_array_column(df: DataFrame, column: str) -> DataFrame:
    """Convert an array column to packed float32 bytes, unless it is already binary."""
    if dict(df.dtypes)[column] == "binary":
        return df
    return df.withColumn(column, arrow_udf(_to_float32_bytes, "binary")(column))


def _to_float32_bytes(arrays: pa.Array) -> pa.Array:
    values, lengths = flatten_values(arrays)
    return to_bytes(values.astype(FLOAT32, copy=False), lengths)


def to_bytes(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split the flat ``values`` into a binary array in which row ``i`` holds ``lengths[i]`` values."""
    end_offsets = np.cumsum(lengths, dtype=np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(np.append(0, end_offsets)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def flatten_values(
    column: pa.Array, dtype: np.dtype = FLOAT32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row lengths of an array column, or of a binary column packed as ``dtype``."""
    if column.type not in (pa.binary(), pa.large_binary()):
        return (
            column.flatten().to_numpy(zero_copy_only=False),
            column.value_lengths().fill_null(0).to_numpy(),
        )
    packed = column.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    starts = (
        np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
        // dtype.itemsize
    )
    return np.frombuffer(data, dtype, starts[-1])[starts[0] :], np.diff(starts)
