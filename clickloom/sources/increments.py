"""Parquet tables partitioned by batch ID, for incremental jobs that must be restartable.

Batch IDs are sequential from 0, and a batch is committed only once its marker file exists. Writes are idempotent:
a rerun overwrites the output of an uncommitted batch and skips a committed one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from clickloom.session import map_concurrently
from clickloom.sources import files
from clickloom.sources.tables import empty_table
from clickloom.sources.workspace import store

# Maximum number of bucket partitions per batch of an upsert table. The file count per bucket scales with its size.
N_BUCKETS = 16


@dataclass(frozen=True)
class BatchedTables:
    """Tables in one folder whose batches are committed together atomically. Assumes a single writer."""

    spark: SparkSession
    folder: str

    def next_batch(self) -> int:
        return (
            max(
                map(int, files.list_names(self.spark, f"{self.folder}/finished")),
                default=-1,
            )
            + 1
        )

    def has(self, batch_id: int) -> bool:
        return batch_id < self.next_batch()

    def add(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Append a batch to each table, partitioned by ``bucket`` if present, otherwise by ``cohort`` if present."""
        expected_id = self.next_batch()
        if batch_id < expected_id:
            return
        if batch_id > expected_id:
            raise ValueError(
                f"{self.folder} takes batch {expected_id} next, not {batch_id}"
            )

        def write_batch(name: str) -> None:
            partition_cols = [
                column
                for column in ("bucket", "cohort")
                if column in tables[name].columns
            ]
            store(
                tables[name],
                f"{self.folder}/{name}/batch={batch_id}",
                partition_cols[:1],
            )

        map_concurrently(self.spark, write_batch, tables)
        files.publish_json(
            self.spark, f"{self.folder}/finished", str(batch_id), sorted(tables)
        )

    def read(self, table: str, schema: str, latest_only: bool = False) -> DataFrame:
        """Read the rows of all committed batches, or only the latest one, including the ``batch`` column."""
        empty_df = empty_table(self.spark, f"{schema}, batch bigint")
        latest_id = self.next_batch() - 1
        if latest_id < 0:
            return empty_df
        base_path = f"{self.folder}/{table}"
        reader = self.spark.read.schema(empty_df.schema).option("basePath", base_path)
        rows = reader.parquet(
            f"{base_path}/batch={latest_id}" if latest_only else base_path
        )
        return rows.filter(col("batch") <= latest_id).select(*empty_df.columns)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Each batch appends its changed rows, and reads return the latest row per key."""

    store: BatchedTables
    name: str
    key: Sequence[str]
    schema: str

    def upsert(self, batch_id: int, updates: DataFrame, **appends: DataFrame) -> None:
        """Upsert ``updates`` and write ``appends`` to other tables in the same commit."""
        bucketed = updates.select(
            *StructType.fromDDL(self.schema).names, self._bucket()
        ).hint("rebalance", "bucket")
        self.store.add(batch_id, {self.name: bucketed, **appends})

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. If ``keys`` is given, filter to those keys and scan only their buckets."""
        rows = self.store.read(self.name, f"{self.schema}, bucket int")
        if keys is not None:
            bucket_ids = [
                bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
            ]
            rows = rows.filter(col("bucket").isin(bucket_ids)).join(
                keys.select(*self.key), list(self.key), "semi"
            )
        latest_row = max_by(struct(*StructType.fromDDL(self.schema).names), "batch")
        return (
            rows.groupBy(*self.key).agg(latest_row.alias("_latest")).select("_latest.*")
        )

    def _bucket(self) -> Column:
        table_schema = StructType.fromDDL(self.schema)
        key_cols = [col(name).cast(table_schema[name].dataType) for name in self.key]
        return pmod(xxhash64(*key_cols), lit(N_BUCKETS)).cast("int").alias("bucket")
