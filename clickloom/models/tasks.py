"""Helpers for running NumPy code inside Spark tasks: mapping over users, and summing results by tree reduction."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from clickloom.models.layers import LayerChain, Weights
from clickloom.models.networks import to_arrays

# Small enough that a layer's activations fit in the CPU cache.
USERS_PER_STEP = 256
# Maximum number of partial results summed by one task, or by the driver at the final level.
REDUCE_FAN_IN = 16

Sums = dict[str, np.ndarray]


def map_users(
    users: DataFrame,
    weights: Weights | Broadcast[Weights],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    batch_fn: Callable[[LayerChain, pa.RecordBatch], Sequence[np.ndarray]],
) -> DataFrame:
    """Replace ``input_cols`` with array columns computed by ``batch_fn``, which returns one matrix per output column.

    To reuse the same weights across many DataFrames, pass them already broadcast.
    """
    kept_schema = users.drop(*input_cols).schema
    kept_cols = kept_schema.names
    weights_bc = (
        weights
        if isinstance(weights, Broadcast)
        else users.sparkSession.sparkContext.broadcast(weights)
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = LayerChain(weights_bc.value)
        for batch in batches:
            for start in range(0, len(batch), USERS_PER_STEP):
                chunk = batch.slice(start, USERS_PER_STEP)
                results = [
                    to_arrays(matrix.astype(np.float64))
                    for matrix in batch_fn(chain, chunk)
                ]
                yield pa.record_batch(
                    [*chunk.select(kept_cols).columns, *results],
                    names=[*kept_cols, *output_cols],
                )

    output_fields = [StructField(name, ArrayType(DoubleType())) for name in output_cols]
    return users.mapInArrow(map_partition, StructType([*kept_schema, *output_fields]))


def accumulate_sums(total: Sums, partial_sums: Sums) -> None:
    """Add to ``total`` in place, in float64 so that the arrival order of float32 results does not affect the sum."""
    for name, values in partial_sums.items():
        if name in total:
            total[name] += values
        else:
            total[name] = values.astype(np.float64)


def sum_over_tasks(
    df: DataFrame,
    n_partitions: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Sums],
) -> Sums:
    """Run ``partition_fn`` on each partition and sum its named arrays, at most ``REDUCE_FAN_IN`` results at a time."""

    def serialize_sums(sums: Sums) -> Iterator[pa.RecordBatch]:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.record_batch({"task": partition_id, "sums": [pickle.dumps(sums)]})

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> Sums:
        total: Sums = {}
        for batch in batches:
            for result in batch["sums"]:
                accumulate_sums(total, pickle.loads(result.as_buffer()))
        return total

    schema = "task int, sums binary"
    results = df.mapInArrow(
        lambda batches: serialize_sums(partition_fn(batches)), schema
    )
    while n_partitions > REDUCE_FAN_IN:
        n_partitions = math.ceil(n_partitions / REDUCE_FAN_IN)
        repartitioned = results.repartitionById(
            n_partitions, col("task")
        ).sortWithinPartitions("task")
        results = repartitioned.mapInArrow(
            lambda batches: serialize_sums(merge_sums(batches)), schema
        )
    return merge_sums(results.toArrow().to_batches())
