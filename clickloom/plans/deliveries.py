"""Incremental ingestion of newly delivered click files.

Both jobs are idempotent: they commit the processed file names in the same atomic batch as the data,
so reloading a file or rerunning after an interruption neither loses nor duplicates clicks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickloom.defaults import SEQUENCE_LENGTH, USER_KEY
from clickloom.operators.joins import lookup
from clickloom.operators.sequences import merge_summaries, summarise_users
from clickloom.sources.click_files import (
    CLICK_FIELD_FORMATS,
    STATUS_OK,
    parse_click_lines,
)
from clickloom.sources.increments import BatchedTables, UpsertTable
from clickloom.sources.tables import CLICK_FIELDS, empty_table
from clickloom.sources.workspace import materialize

FILE_SCHEMA = "file_name string"
LINE_METADATA_SCHEMA = "file_name string, line_no bigint, cohort string"
USER_SCHEMA = (
    "cohort string, user_id bigint, n_clicks bigint, last_time int, "
    "head array<struct<time: int, creative_id: bigint>>, n_logged bigint"
)


def _parse_new_files(
    store: BatchedTables, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the names of the files not yet recorded in ``store``, and their parsed lines."""
    new_files = (
        lines.select("file_name")
        .distinct()
        .join(store.read("files", FILE_SCHEMA), "file_name", "anti")
    )
    new_files = materialize(new_files, "new-files")
    return new_files, materialize(
        parse_click_lines(lookup(lines, new_files, ["file_name"], "semi")), "new-lines"
    )


@dataclass(frozen=True)
class ClickIngestionStore:
    """Valid clicks from all ingested files, split by cohort, plus a quarantine table of invalid lines."""

    spark: SparkSession
    folder: str

    @cached_property
    def _store(self) -> BatchedTables:
        return BatchedTables(self.spark, self.folder)

    def load(self, lines: DataFrame) -> int:
        """Ingest the new files in ``lines`` and return how many there were."""
        new_files, parsed = _parse_new_files(self._store, lines)
        n_files = new_files.count()
        if n_files:
            is_valid = col("status") == STATUS_OK
            tables = {
                "clicks": parsed.filter(is_valid).drop("line", "status"),
                "quarantine": parsed.filter(~is_valid).drop(*CLICK_FIELD_FORMATS),
                "files": new_files,
            }
            self._store.add(self._store.next_batch(), tables)
        return n_files

    def clicks(self) -> DataFrame:
        return self._store.read(
            "clicks", f"{LINE_METADATA_SCHEMA}, {CLICK_FIELDS}"
        ).drop("batch")

    def quarantine(self) -> DataFrame:
        """Return each invalid line with its source metadata, raw text and rejection reason (``status``)."""
        return self._store.read(
            "quarantine", f"{LINE_METADATA_SCHEMA}, line string, status string"
        ).drop("batch")


@dataclass(frozen=True)
class UserSequenceTable:
    """One row per user with their click count, last click time and earliest clicks, upserted from click files."""

    spark: SparkSession
    folder: str
    length: int = SEQUENCE_LENGTH

    @cached_property
    def _users(self) -> UpsertTable:
        return UpsertTable(
            BatchedTables(self.spark, self.folder), "users", USER_KEY, USER_SCHEMA
        )

    def initialise(self, clicks: DataFrame) -> None:
        """Bootstrap the table from the click log, which later merges never reread. No-op if already initialised."""
        users = summarise_users(clicks, length=self.length).withColumn(
            "n_logged", col("n_clicks")
        )
        self._users.upsert(0, users, files=empty_table(self.spark, FILE_SCHEMA))

    def merge(self, lines: DataFrame) -> int:
        """Merge the valid lines of the new files in ``lines``, and return the number of new files."""
        store = self._users.store
        if not store.has(0):
            raise FileNotFoundError(
                f"no user table in {self.folder}; initialise it first"
            )
        new_files, parsed = _parse_new_files(store, lines)
        n_files = new_files.count()
        if n_files:
            updates = summarise_users(
                parsed.filter(col("status") == STATUS_OK), length=self.length
            )
            updates = materialize(
                updates.withColumn("n_logged", lit(0).cast("bigint")), "new-users"
            )
            merged = merge_summaries(
                self._users.read(updates),
                updates,
                self.length,
                counts=["n_clicks", "n_logged"],
            )
            self._users.upsert(store.next_batch(), merged, files=new_files)
        return n_files

    def read(self) -> DataFrame:
        """Return users with their ``creative_ids`` and ``action``: inserted, updated or unchanged since initialisation."""
        n_logged = col("n_logged")
        action = (
            when(n_logged == 0, "inserted")
            .when(n_logged < col("n_clicks"), "updated")
            .otherwise("unchanged")
        )
        creative_ids = col("head.creative_id").alias("creative_ids")
        return self._users.read().select(
            *USER_KEY, "n_clicks", "last_time", creative_ids, action.alias("action")
        )
