"""Block-partitioned lookups of wide values, such as item vectors, for rows that must stay co-located by group key.

A regular join shuffles each row by its join key, and then shuffles it again by its group key with the value attached.
A popular value therefore crosses the network once for every row that uses it. Here the groups are hash-partitioned
into blocks, each block requests the distinct keys it needs, and each value is sent to a block only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, pmod, struct

from clickloom.defaults import EMBEDDING_DIM
from clickloom.functions.packing import FLOAT32, to_bytes
from clickloom.operators.joins import order_keys_for_sort
from clickloom.session import fits_broadcast, get_shuffle_partitions
from clickloom.sources.workspace import materialize

BLOCK = "_block"
# An array-of-structs column with one element per logical row. It is exploded only after the shuffle.
PACKED = "_rows"

# A task holds its block's lookup entries in memory: the approximate budget, and the overhead per entry beyond its value.
BLOCK_BYTES, ENTRY_BYTES = 384 << 20, 96
ROWS_PER_BLOCK = 8_000_000
FEWEST_BLOCKS = 8
OWNERS_PER_BATCH = 256


@dataclass(frozen=True)
class BlockPartitioning:
    """A DataFrame, ``dealt``, whose ``BLOCK`` column assigns each row to one of ``n_blocks`` partitions."""

    dealt: DataFrame
    n_blocks: int

    def placed(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per block."""
        return df.repartitionById(self.n_blocks, BLOCK)

    def rows(self) -> DataFrame:
        """Return the rows partitioned by block, with any ``PACKED`` column exploded."""
        return _explode_packed(self.placed(self.dealt))

    def requests(self, keys: Sequence[str]) -> DataFrame:
        """Return the distinct ``keys`` of each block."""
        return _explode_packed(self.dealt).select(BLOCK, *keys).distinct()

    def lookup(
        self, rows: DataFrame, table: DataFrame, requests: DataFrame
    ) -> DataFrame:
        """Left-join block-partitioned ``rows`` to the requested subset of a table with one row per key.

        The rows are neither shuffled nor sorted, so a per-group sum is fully aggregated before its shuffle.
        """
        return rows.join(
            self.placed(_replicate_to_blocks(table, requests)).hint("shuffle_hash"),
            requests.columns,
            "left",
        )


def partition_into_blocks(
    rows: DataFrame,
    group_keys: Sequence[str],
    tables: Mapping[tuple[str, ...], DataFrame],
    value_bytes: int,
    part: Column | int = 0,
    n_parts: int = 1,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> BlockPartitioning:
    """Hash materialized ``rows`` by ``group_keys`` into the fewest blocks that use all cores and fit in task memory.

    ``tables`` maps join key columns to lookup tables with ``value_bytes`` per row. If the tables exceed
    ``BLOCK_BYTES``, memory use is estimated by counting the entries the first block would fetch. Groups may be split
    into ``n_parts`` subsets with disjoint join keys. Each 0-based ``part`` then gets its own blocks.
    """
    spark = rows.sparkSession
    tasks_per_wave = min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, FEWEST_BLOCKS),
    )
    tasks_per_wave = max(tasks_per_wave // n_parts, 1) * n_parts
    n_blocks = tasks_per_wave * max(
        math.ceil(_explode_packed(rows).count() / rows_per_block / tasks_per_wave), 1
    )

    def assign_blocks() -> DataFrame:
        block_in_part = pmod(
            F.hash(*order_keys_for_sort(group_keys)), lit(n_blocks // n_parts)
        )
        return rows.withColumn(BLOCK, block_in_part * n_parts + part)

    def estimate_entries_per_block() -> int:
        sample_blocks = BlockPartitioning(
            assign_blocks().filter(col(BLOCK) < n_parts), n_parts
        )
        count_dfs = (
            _replicate_to_blocks(table, sample_blocks.requests(keys))
            .groupBy(BLOCK)
            .count()
            for keys, table in tables.items()
        )
        return sum(
            count_df.select(F.max("count")).first()[0] or 0 for count_df in count_dfs
        )

    max_entries = BLOCK_BYTES / (value_bytes + ENTRY_BYTES)
    if sum(table.count() for table in tables.values()) > max_entries:
        while (load_factor := estimate_entries_per_block() / max_entries) > 1:
            n_blocks = tasks_per_wave * math.ceil(
                n_blocks * load_factor / tasks_per_wave
            )
    return BlockPartitioning(assign_blocks(), n_blocks)


def _explode_packed(rows: DataFrame) -> DataFrame:
    return (
        rows.select("*", inline(PACKED)).drop(PACKED)
        if PACKED in rows.columns
        else rows
    )


def _replicate_to_blocks(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Replicate each table row to every block that requests it.

    Forces a sort-merge join: requests compress so well that their size is not a reliable basis for broadcasting.
    """
    return requests.hint("merge").join(
        table, order_keys_for_sort(requests.drop(BLOCK).columns)
    )


def lookup_per_block(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    group_keys: Sequence[str],
    value_bytes: int = 4 * EMBEDDING_DIM,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Left-join ``rows`` to each of ``tables``, which maps a join key column to a table with one row per key.

    Each ``group_keys`` group must have a bounded number of rows. The result includes ``BLOCK`` and is partitioned by
    it, so grouping by ``group_keys`` and block needs no further shuffle.

    Nothing is broadcast, and hot keys cause no skew because a block requests each key only once. Duplicate rows are
    preserved, and null or unmatched keys get nulls.
    """
    packed_df = rows.groupBy(*order_keys_for_sort(group_keys)).agg(
        collect_list(struct(*rows.drop(*group_keys).columns)).alias(PACKED)
    )
    tables_by_keys = {(key,): table for key, table in tables.items()}
    blocks = partition_into_blocks(
        materialize(packed_df, "owners"),
        group_keys,
        tables_by_keys,
        value_bytes,
        rows_per_block=rows_per_block,
    )
    joined_df = blocks.rows()
    for keys, table in tables_by_keys.items():
        joined_df = blocks.lookup(joined_df, table, blocks.requests(keys))
    return joined_df.select(
        *rows.columns,
        *[name for key in tables for name in tables[key].drop(key).columns],
        BLOCK,
    )


def concat_per_block(
    packed_df: DataFrame,
    group_keys: Sequence[str],
    tables: Mapping[str, DataFrame],
    fallbacks: Mapping[str, np.ndarray],
    as_bytes: bool = False,
) -> DataFrame:
    """Replace the ``PACKED`` steps of the materialized ``packed_df`` with ``seq_len``, ``n_unknown`` and ``inputs``.

    ``tables`` maps a key field of the steps to a table of that key and a vector. ``inputs`` concatenates the vectors
    of all steps. An unmatched key uses its vector from ``fallbacks`` and counts as unknown. Vectors are copied
    directly into the output, so steps are never exploded or sorted. Small tables are broadcast instead of shuffled.
    With ``as_bytes``, the inputs are encoded as by ``pack_array_column``.
    """
    large_tables = {
        key: table for key, table in tables.items() if not fits_broadcast(table)
    }
    small_tables = {
        key: table.toArrow().to_batches()
        for key, table in tables.items()
        if key not in large_tables
    }
    broadcast_tables = packed_df.sparkSession.sparkContext.broadcast(small_tables)
    passthrough_cols = packed_df.drop(PACKED).columns
    value_bytes = max(vector.nbytes for vector in fallbacks.values())
    blocks = partition_into_blocks(
        packed_df,
        group_keys,
        {(key,): table for key, table in large_tables.items()},
        value_bytes,
    )
    combined_df = blocks.dealt
    keys = list(tables)
    columns_by_source = {PACKED: [*passthrough_cols, PACKED]}
    for key, table in large_tables.items():
        combined_df = combined_df.unionByName(
            _replicate_to_blocks(table, blocks.requests([key])),
            allowMissingColumns=True,
        )
        columns_by_source[key] = table.columns

    def concat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches_by_source = {
            name: [] for name in columns_by_source
        } | broadcast_tables.value
        for batch in batches:
            for name, columns in columns_by_source.items():
                batches_by_source[name].append(
                    batch.select(columns).filter(batch[name].is_valid())
                )
        if any(map(len, batches_by_source[PACKED])):
            block = pa.concat_batches(batches_by_source.pop(PACKED))
            steps = block[PACKED].flatten()
            vector_indexes = [
                _build_vector_index(
                    steps.field(key), batches_by_source.pop(key), fallbacks[key]
                )
                for key in keys
            ]
            yield from _concat_block_vectors(block, vector_indexes, as_bytes)

    count_cols = [lit(0).alias(name) for name in ("seq_len", "n_unknown")]
    inputs_col = (
        lit(None)
        .cast("binary" if as_bytes else tables[keys[0]].dtypes[1][1])
        .alias("inputs")
    )
    return blocks.placed(combined_df).mapInArrow(
        concat_partition,
        packed_df.select(*passthrough_cols, *count_cols, inputs_col).schema,
    )


def _build_vector_index(
    keys: pa.Array, entries: list[pa.RecordBatch], fallback: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries' vectors as a matrix with ``fallback`` last, and each key's row index (-1 if unmatched)."""
    entry_keys = pa.chunked_array(
        [batch[0].cast(pa.int64()) for batch in entries], pa.int64()
    )
    matrix = np.concatenate(
        [*(batch[1].flatten().to_numpy() for batch in entries), fallback]
    )
    row_indices = (
        pc.index_in(keys.cast(pa.int64()), entry_keys, skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
    )
    return matrix.reshape(-1, len(fallback)), row_indices


def _concat_block_vectors(
    block: pa.RecordBatch,
    vector_indexes: list[tuple[np.ndarray, np.ndarray]],
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the ``concat_per_block`` output for one block, in batches of ``OWNERS_PER_BATCH`` rows."""
    bounds = np.append(0, np.cumsum(block[PACKED].value_lengths().to_numpy()))
    for start in range(0, len(block), OWNERS_PER_BATCH):
        batch = block.slice(start, OWNERS_PER_BATCH).drop_columns(PACKED)
        batch_bounds = bounds[start : start + len(batch) + 1]
        step_slice, offsets = slice(batch_bounds[0], batch_bounds[-1]), (
            batch_bounds - batch_bounds[0]
        ).astype(np.int32)
        values = np.hstack(
            [matrix[row_indices[step_slice]] for matrix, row_indices in vector_indexes]
        )
        n_unknown = np.add.reduceat(
            sum(row_indices[step_slice] < 0 for _, row_indices in vector_indexes),
            offsets[:-1],
            dtype=np.int32,
        )
        if as_bytes:
            inputs = to_bytes(
                values.astype(FLOAT32, copy=False).ravel(),
                np.diff(offsets) * values.shape[1],
            )
        else:
            inputs = pa.ListArray.from_arrays(offsets * values.shape[1], values.ravel())
        names = [*batch.column_names, "seq_len", "n_unknown", "inputs"]
        yield pa.record_batch(
            [*batch.columns, np.diff(offsets), n_unknown, inputs], names=names
        )
