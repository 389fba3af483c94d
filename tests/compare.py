"""Test helpers for inspecting results, query plans and output files, and for order-independent row comparison."""

import json
import math
import time
import uuid
from contextlib import ExitStack, contextmanager, suppress
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql.functions import spark_partition_id

from clickloom.session import setting
from clickloom.sources.tables import SCHEMAS


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def rows_of(df):
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _mask_float(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_mask_float, value))
    return "fraction" if isinstance(value, float) else value


def is_close(actual, expected):
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return False


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: repr(_mask_float(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, folder):
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(rows_of(df), expected.fetchall())


def sql_rows(sql, folder):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def largest_partition_share(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_output_lines(folder):
    """Return the lines of all part files under a folder, with the files sorted by path."""
    return [
        line
        for part in sorted(Path(folder).rglob("part-*"))
        for line in part.read_text().splitlines()
    ]


def read_csv_output(folder):
    """Return the header and the sorted data lines of a CSV output."""
    header, *lines = read_output_lines(folder)
    return header, sorted(line for line in lines if line != header)


def read_json_output(path):
    return json.loads(Path(path).read_text())


@contextmanager
def cluster_of(spark, cores):
    """Simulate a cluster with ``cores`` cores by overriding the default parallelism and scan and shuffle partitions."""
    with ExitStack() as stack:
        stack.enter_context(
            mock.patch.object(type(spark.sparkContext), "defaultParallelism", cores)
        )
        for name in (
            "shuffle.partitions",
            "files.minPartitionNum",
            "leafNodeDefaultParallelism",
        ):
            stack.enter_context(setting(spark, f"spark.sql.{name}", str(cores)))
        yield


def collect_stage_metrics(spark, job):
    """Run ``job`` and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    job()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first. They did no work, so they can be ignored.
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def shuffle_records_written(spark, job):
    """Run ``job`` and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


def retained_shuffle_fraction(spark, job):
    """Run ``job`` and return the fraction of its shuffle bytes still on disk shortly after it finishes."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for folder in local_dirs
            for path in Path(folder).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    written_bytes = shuffle_bytes_written(spark, job)
    # Shuffle files are deleted asynchronously.
    time.sleep(1)
    retained_bytes = 0
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            retained_bytes += path.stat().st_size
    return retained_bytes / written_bytes


def shuffle_bytes_written(spark, job):
    """Run ``job`` and return the number of shuffle bytes written."""
    return sum(stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, job))


def collect_executed_plans(spark, job):
    """Run ``job`` and return the physical plans of all queries it executed, including writes."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    job()
    executions = (
        store.execution(i + 1) for i in range(previous_id, get_last_execution_id())
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
