"""Registry of streaming jobs, configured from the static tables in a data folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from clickloom.defaults import EMBEDDING_DIM
from clickloom.operators.voting import ensemble_members
from clickloom.plans.embeddings import read_item_vectors
from clickloom.plans.supplied import DENSE_NET, read_supplied_net
from clickloom.session import estimate_size_bytes, clone_session, compute_task_count
from clickloom.sources import files
from clickloom.sources.tables import read_ads, read_clicks, read_table
from clickloom.streaming import clicks, votes
from clickloom.streaming.job import StreamJob, read_inbox_stream

# Maps each job name to its source table.
STREAMED_TABLES = {
    "clean-log": "click_log",
    "daily-activity": "click_log",
    "user-sequences": "click_log",
    "user-scores": "click_log",
    "vote-fusion": "model_exports",
}

# Bounds on the source table bytes handled by each state store partition.
MIN_BYTES_PER_TASK = 2**16
MAX_BYTES_PER_TASK = 2**26


def open_job(
    spark: SparkSession,
    name: str,
    input_dir: str,
    data_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build the named job over files arriving in ``input_dir``. Reusing an ``output_dir`` resumes the earlier run."""
    stream = read_inbox_stream(spark, input_dir, STREAMED_TABLES[name], files_per_batch)
    if name == "daily-activity":
        return clicks.daily_activity(stream, output_dir)
    if name == "vote-fusion":
        return votes.vote_fusion(
            stream,
            ensemble_members(read_table(spark, data_dir, "model_runs")),
            output_dir,
        )
    ads = read_ads(spark, data_dir)
    if name == "clean-log":
        return clicks.clean_log(stream, ads, output_dir)
    known_clicks = spark.read.schema(stream.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    if name == "user-sequences":
        return clicks.user_sequences(stream, ads, output_dir, known_clicks)
    vectors = read_item_vectors(spark, data_dir, DENSE_NET.domains, EMBEDDING_DIM).table
    return clicks.user_scores(
        stream,
        ads,
        vectors,
        *read_supplied_net(spark, data_dir, DENSE_NET),
        output_dir,
        known_clicks,
    )


def run_on_table(
    spark: SparkSession, name: str, data_dir: str, output_dir: str, n_batches: int = 3
) -> DataFrame:
    """Replay the named job's source table from a data folder in several micro-batches and return the job's result.

    Micro-batches consist of whole files, so a table with too few Parquet part files is first split into a new folder.
    """
    table_name = STREAMED_TABLES[name]
    df = (
        read_clicks(spark, data_dir)
        if table_name == "click_log"
        else read_table(spark, data_dir, table_name)
    )
    source = f"{data_dir}/{table_name}.parquet"
    if _count_parquet_files(spark, source) < max(n_batches, 2):
        source = f"{output_dir}/source"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            source
        )
    # Spark never coalesces state partitions, so derive the partition count from the table size.
    n_partitions = compute_task_count(
        spark, estimate_size_bytes(df), MIN_BYTES_PER_TASK, MAX_BYTES_PER_TASK
    )
    session = clone_session(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})
    job = open_job(
        session,
        name,
        source,
        data_dir,
        output_dir,
        math.ceil(_count_parquet_files(spark, source) / n_batches),
    )
    job.catch_up()
    return job.result()


def _count_parquet_files(spark: SparkSession, folder: str) -> int:
    return sum(name.endswith(".parquet") for name in files.list_names(spark, folder))
