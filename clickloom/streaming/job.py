"""Write a stream to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.session import setting
from clickloom.sources.increments import BatchedTables, UpsertTable
from clickloom.sources.tables import SCHEMAS
from clickloom.sources.workspace import tidy_workspace

# Process a backlog in micro-batches of about this size, so that an interruption loses little work.
BATCH_BYTES = 64 * 2**30
# State grows without bound when there is no watermark, so keep it on disk rather than on the heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_inbox_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving anywhere under ``input_dir``, using the declared schema of ``table``."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**rate_limit)
        .parquet(input_dir, recursiveFileLookup=True)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a function that reads the result.

    After a restart, Spark replays the last micro-batch with the same batch id. ``store`` tracks
    committed batch ids, which makes replays idempotent.
    """

    stream: DataFrame
    store: BatchedTables
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    @classmethod
    def upserting(cls, updates: DataFrame, table: UpsertTable) -> StreamJob:
        """Create a job that upserts the output of a streaming aggregation into ``table``."""
        return cls(
            updates,
            table.store,
            lambda batch_df, batch_id: table.upsert(batch_id, batch_df),
            table.read,
        )

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query or resume it from its checkpoint, e.g. ``start(processingTime="1 minute")``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._apply_once
        )
        writer = writer.option("checkpointLocation", f"{self.store.folder}/progress")
        with setting(
            self.stream.sparkSession,
            "spark.sql.streaming.stateStore.providerClass",
            STATE_STORE,
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.has(batch_id):
            # A committed batch must still be evaluated so that Spark's state store advances.
            batch_df.write.format("noop").mode("append").save()
            return
        with tidy_workspace(batch_df.sparkSession):
            self.apply_batch(batch_df, batch_id)
