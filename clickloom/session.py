"""Spark session setup, plus helpers for the configuration and size estimates that affect query plans."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

# Narrow rows take about 20x their on-disk size in a hash table. These limits give each task about a million rows.
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
SMALL_TASK_ROWS = 1_000_000

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster and caller configuration takes precedence over these defaults.
SQL_DEFAULTS = {
    # Use a shuffled hash join to avoid sorting the click log when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # A user's embedded sequence is about 20 KB per row, so the default batch sizes are too large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
    # Let joins use the sort order of a bucketed table's files instead of re-sorting them.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("clickloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if name not in spark.conf.getAll:
            spark.conf.set(name, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` overridden by ``settings``. The original is unaffected."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily cap partition sizes for scans and shuffles of ``n_rows`` narrow rows."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in SMALL_TASK_BYTES.items()
    }
    overrides["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), math.ceil(n_rows / SMALL_TASK_ROWS)
    )
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.enter_context(setting(spark, name, str(value)))
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which the cluster operator tunes to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` ahead of expensive per-row work if its scan is too small to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * min_split_bytes
        else df
    )


def compute_task_count(spark: SparkSession, size: int, fewest: int, most: int) -> int:
    """Return the task count for ``size`` items, which is always at least two.

    Defaults to one task per core, adjusted so that each task gets between ``fewest`` and ``most`` items.
    """
    return max(
        2,
        min(spark.sparkContext.defaultParallelism, size // fewest),
        math.ceil(size / most),
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently and return the results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
