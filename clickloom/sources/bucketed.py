"""Bucketed, sorted Parquet tables that can be joined to each other without a shuffle.

Spark keeps a table's bucket spec in its catalog. This module also writes it to a metadata file next to the data, so
that a later session can load the table by path without a persistent metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources import files

BUCKET_METADATA_FILE = "_buckets.json"


def write_bucketed(
    df: DataFrame, path: str, columns: Sequence[str], n_buckets: int
) -> None:
    """Write one file per bucket, sorted by ``columns``, then the metadata file that marks the table complete."""
    spark = df.sparkSession
    writer = (
        df.repartition(n_buckets, *columns)
        .write.bucketBy(n_buckets, *columns)
        .sortBy(*columns)
    )
    with _temp_table_name(spark) as name:
        writer.saveAsTable(
            name,
            "parquet",
            "overwrite",
            path=files.qualified_path(spark, files.require_overwritable(spark, path)),
        )
    metadata = {
        "schema": df.schema.toDDL(),
        "columns": list(columns),
        "n_buckets": n_buckets,
    }
    files.write_json(spark, f"{path}/{BUCKET_METADATA_FILE}", metadata)


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the bucket count of the table at ``path``, or ``None`` if the table is missing or incomplete."""
    metadata_path = f"{path}/{BUCKET_METADATA_FILE}"
    return (
        files.read_json(spark, metadata_path)["n_buckets"]
        if files.exists(spark, metadata_path)
        else None
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_bucketed``, preserving its bucketing. Fails if it is missing or incomplete."""
    metadata = files.read_json(spark, f"{path}/{BUCKET_METADATA_FILE}")
    columns = ", ".join(f"`{column}`" for column in metadata["columns"])
    bucket_spec = f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {metadata['n_buckets']} BUCKETS"
    with _temp_table_name(spark) as name:
        statement = f"CREATE TABLE {name} ({metadata['schema']}) USING parquet {bucket_spec} LOCATION :path"
        spark.sql(statement, {"path": files.qualified_path(spark, path)})
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are left intact."""
    name = f"clickloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
