"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clickloom.session import setting
from clickloom.sources import files

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shared_folder_lock = threading.Lock()
_shuffle_cleanup_lock = threading.Lock()
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_shuffle_cleanup_exit_stacks: dict[SparkSession, ExitStack] = {}
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_block")
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which MLlib also uses for its checkpoints.

    It may be left unset only in local mode, which falls back to a temporary folder deleted on process exit.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="clickloom-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage while preserving partitioning and ordering."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to an intermediate Parquet table and read it back, so that it is computed only once.

    This truncates lineage, survives executor loss, enables column pruning in later scans and gives
    the optimizer accurate size statistics.
    """
    path = new_folder(df.sparkSession, prefix)
    _scoped_paths.get([]).append(path)
    table = store(df, path, compression=compression)
    _table_paths[table] = path
    return table


def materialize_and_release_shuffles(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` and delete the job's shuffle files immediately instead of waiting for garbage collection.

    Peak local disk usage for a chain of large steps is then that of the largest step, not the sum of all steps.
    """
    with releasing_shuffles(df.sparkSession):
        return materialize(df, prefix)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files when it ends. If contexts overlap, the last to exit restores the setting."""
    with _shuffle_cleanup_lock:
        if not _shuffle_cleanup_ref_counts[spark]:
            _shuffle_cleanup_exit_stacks[spark] = ExitStack()
            _shuffle_cleanup_exit_stacks[spark].enter_context(
                setting(spark, SHUFFLE_CLEANUP_KEY, "true")
            )
        _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _shuffle_cleanup_ref_counts[spark] -= 1
            if not _shuffle_cleanup_ref_counts[spark]:
                del _shuffle_cleanup_ref_counts[spark]
                _shuffle_cleanup_exit_stacks.pop(spark).close()


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        files.remove_created_path(table.sparkSession, _table_paths.pop(table))


@contextmanager
def tidy_workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that ``materialize`` created inside this context.

    DataFrames that read such a table must not outlive the context, unless the table is retained by passing
    it to the yielded function.
    """
    paths, parent_paths = [], _scoped_paths.get([])

    def retain(table: DataFrame) -> DataFrame:
        paths.remove(_table_paths[table])
        parent_paths.append(_table_paths[table])
        return table

    token = _scoped_paths.set(paths)
    try:
        yield retain
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            files.remove_created_path(spark, path)


def store(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    writer = df.write.mode("overwrite").partitionBy(list(partition_by))
    writer.parquet(
        files.require_overwritable(df.sparkSession, path), compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
