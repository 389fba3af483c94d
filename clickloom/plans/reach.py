"""Daily bitmap store for counting distinct users and ad attribute values over any range of days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.defaults import AD_KEY, DOMAINS
from clickloom.operators import bitmaps
from clickloom.operators.joins import lookup
from clickloom.session import small_tasks
from clickloom.sources.click_files import STATUS_OK, parse_click_lines
from clickloom.sources.increments import BatchedTables
from clickloom.sources.workspace import materialize, tidy_workspace

REACH_COLUMNS = ("user_id", *DOMAINS)


@dataclass(frozen=True)
class ReachStore:
    """Stores the distinct values of matched clicks per cohort, column and day. Null counts as a distinct value.

    Updates are incremental: they read only the new clicks and the stored dictionary codes. Sets are merged by union, so
    updates are idempotent and independent of delivery order and batching. An interrupted update has no effect.
    """

    spark: SparkSession
    folder: str

    def add(self, clicks: DataFrame, ads: DataFrame) -> None:
        """Add the clicks that match an ad. Each is assigned to the day in its ``time``, even if it arrives late."""
        tables = BatchedTables(self.spark, self.folder)
        batch = tables.next_batch()
        existing_codes = tables.read("codes", bitmaps.CODE_SCHEMA).drop("batch")
        with tidy_workspace(self.spark), small_tasks(self.spark, clicks.count()):
            matched_clicks = lookup(clicks, ads, AD_KEY, hashed=True)
            values = materialize(
                bitmaps.aggregate_daily_values(matched_clicks, REACH_COLUMNS),
                "daily-values",
            )
            new_codes = materialize(
                bitmaps.assign_new_codes(values, existing_codes), "new-codes"
            )
            daily_bitmaps = materialize(
                bitmaps.build_daily_bitmaps(
                    values, existing_codes.unionByName(new_codes)
                ),
                "daily-bitmaps",
            )
            # Sort to enable data skipping for queries that filter on a few columns and days.
            tables.add(
                batch,
                {
                    "codes": new_codes,
                    "days": daily_bitmaps.orderBy(
                        "cohort", "column_name", "time", "block"
                    ),
                },
            )

    def add_delivery(self, lines: DataFrame, ads: DataFrame) -> None:
        """Parse lines from delivered click files and add the valid clicks."""
        self.add(parse_click_lines(lines).filter(col("status") == STATUS_OK), ads)

    def between(
        self, first_day: int, last_day: int, columns: Sequence[str] = REACH_COLUMNS
    ) -> DataFrame:
        """Return each column's exact distinct count, per cohort and across both, over an inclusive range of days."""
        reach_counts = bitmaps.reach(
            self._bitmaps(columns).filter(col("time").between(first_day, last_day))
        )
        requested_columns = self.spark.tvf.explode(lit(list(columns))).toDF(
            "column_name"
        )
        return requested_columns.join(reach_counts, "column_name", "left").fillna(0)

    def rolling(
        self,
        windows: Mapping[str, int | None] = bitmaps.WINDOW_DAYS,
        columns: Sequence[str] = REACH_COLUMNS,
    ) -> DataFrame:
        """Return the ``between`` counts for each rolling window (``span``) ending on each ``last_day`` with clicks."""
        return bitmaps.compute_rolling_reach(self._bitmaps(columns), windows)

    def _bitmaps(self, columns: Sequence[str]) -> DataFrame:
        tables = BatchedTables(self.spark, self.folder)
        if not tables.has(0):
            raise FileNotFoundError(f"no daily summaries in {self.folder}")
        if not columns or not set(columns) <= set(REACH_COLUMNS):
            raise ValueError(f"columns must be among {REACH_COLUMNS}, got {columns}")
        return (
            tables.read("days", bitmaps.BITMAP_SCHEMA)
            .filter(col("column_name").isin(*columns))
            .drop("batch")
        )
