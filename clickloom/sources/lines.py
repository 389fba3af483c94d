"""Read and write text files with one row per line. Lines are split on LF only, so carriage returns are preserved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
)

from clickloom.operators.joins import lookup
from clickloom.sources import files
from clickloom.sources.workspace import materialize


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write one line per row, preserving row order, optionally partitioned into ``key=value`` subfolders."""
    writer = (
        df.select(*partition_by, line.alias("line"))
        .write.mode("overwrite")
        .partitionBy(list(partition_by))
    )
    writer.text(files.require_overwritable(df.sparkSession, path), compression)


def read_lines(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a file or folder as a ``line`` column plus the ``partition_by`` columns, which are null if absent."""
    df = spark.read.text(path, lineSep="\n")
    key_cols = [
        (col(key) if key in df.columns else lit(None)).cast("string").alias(key)
        for key in partition_by
    ]
    return df.select(*key_cols, col("value").alias("line"))


def read_numbered_lines(
    spark: SparkSession, folder: str, join_parts: bool = False
) -> DataFrame:
    """Read every line under ``folder`` with its relative ``file_name`` and 1-based ``line_no``.

    Large files are still read in parallel: lines are numbered within each block, then offset by
    the line count of the preceding blocks. With ``join_parts``, the part files of one Spark output
    are treated as a single file named after their folder.
    """
    df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    file_uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    abs_path = regexp_replace(file_uri, r"\A[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    rows = df.select(
        substr(
            abs_path, lit(len(files.absolute_path(spark, folder).rstrip("/")) + 2)
        ).alias("part"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    rows = materialize(rows, "lines", "zstd")
    blocks = rows.groupBy("part", "block").agg(
        count("*").alias("size"), F.min("row").alias("first_row")
    )
    file_name = (
        regexp_replace("part", r"(\A|/)part-[^/]*\z", "") if join_parts else col("part")
    )
    blocks = blocks.withColumn("file_name", file_name)
    preceding_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("part", "block")
    ) - col("size")
    offsets = blocks.select(
        "part",
        "block",
        "file_name",
        (preceding_lines - col("first_row") + 1).alias("shift"),
    )
    with_offsets = lookup(rows, materialize(offsets, "line-blocks"), ["part", "block"])
    return with_offsets.select(
        "file_name", (col("row") + col("shift")).alias("line_no"), "line"
    )


def get_last_value_per_key(
    parsed: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    """Return the last value of ``column`` for each key, ordered by file name and then line number."""
    return parsed.groupBy(*key).agg(
        max_by(column, struct("file_name", "line_no")).alias(column)
    )


def get_last_line_per_key(parsed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the last line. Keys must be non-null.

    As long as few keys are duplicated, only keys and line positions are shuffled, not full rows.
    """
    position = struct("file_name", "line_no")
    key_stats = parsed.groupBy(*key).agg(
        F.max(position).alias("_last"), count("*").alias("_lines")
    )
    duplicates = materialize(
        key_stats.filter("_lines > 1").drop("_lines"), "repeated-keys"
    )
    return (
        lookup(parsed, duplicates, key, "left")
        .filter(isnull("_last") | (col("_last") == position))
        .drop("_last")
    )
