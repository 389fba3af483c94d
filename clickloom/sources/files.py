"""Small-file I/O and directory listings through the Hadoop file system that Spark uses."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme, host or URI escapes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, so that the catalog and readers resolve it to the same location."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def input_digest(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of the input files of ``df`` without opening them."""
    listing = df.sparkSession.read.format("binaryFile").load(
        [*map(unquote, df.inputFiles())]
    )
    return listing.select(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def require_overwritable(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is unused or holds complete or partial Spark output, else raise ``FileExistsError``."""
    if exists(spark, path) and not exists(spark, f"{path}/_SUCCESS"):
        unexpected = [
            name
            for name in list_names(spark, path)
            if not name.startswith("part-") and "=" not in name
        ]
        if unexpected:
            raise FileExistsError(
                f"will not replace {path}: {unexpected[0]} is not the output of a job"
            )
    return path


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename ``source`` to ``destination``, which must not already exist."""
    fs, source_path = get_fs_and_path(spark, source)
    if exists(spark, destination) or not fs.rename(
        source_path, get_fs_and_path(spark, destination)[1]
    ):
        raise OSError(f"could not move {source} to {destination}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, ensure_ascii=False) + "\n")


def publish_json(spark: SparkSession, folder: str, name: str, content: Any) -> None:
    """Write a new JSON file under a hidden name, then rename it so that readers never see a partial write."""
    write_json(spark, f"{folder}/_{name}", content)
    move(spark, f"{folder}/_{name}", f"{folder}/{name}")


def remove_created_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths that the caller created in this run."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
