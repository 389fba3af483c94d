"""Test that incremental and streaming jobs neither lose nor duplicate data when restarted after a failure."""

from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql.functions import col, monotonically_increasing_id
from clickloom.plans.deliveries import ClickIngestionStore, UserSequenceTable
from clickloom.queries import exchange, streams
from clickloom.sources import files
from clickloom.sources.click_files import read_click_lines
from clickloom.sources.tables import read_ads, read_clicks, read_table
from clickloom.streaming import clicks
from clickloom.streaming.catalogue import run_on_table
from clickloom.streaming.job import read_inbox_stream
from tests.compare import assert_matches_sql, assert_same_rows, rows_of


@contextmanager
def dying_at_the_marker(written):
    """Fail a job once its data is written: just after it writes the commit marker if `written`, else just before."""
    publish_json = files.publish_json

    def failing_publish_json(*args):
        if written:
            publish_json(*args)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "publish_json", failing_publish_json)
        yield


def test_loading_csv_files_is_idempotent(spark, tmp_path):
    # Synthetic input files; the second has no header row.
    (tmp_path / "in/train").mkdir(parents=True)
    (tmp_path / "in/train/1.csv").write_bytes(
        b"user_id,time,creative_id,click_times\r\n7,92,5,\\N\r\n7,92\r\n"
    )
    store = ClickIngestionStore(spark, f"{tmp_path}/store")
    with dying_at_the_marker(written=False):
        store.load(read_click_lines(spark, f"{tmp_path}/in"))
    assert store.clicks().isEmpty()
    assert store.load(read_click_lines(spark, f"{tmp_path}/in")) == 1
    (tmp_path / "in/train/2.csv").write_text("93,7,5,1\n")
    assert [
        store.load(read_click_lines(spark, f"{tmp_path}/in")) for _ in range(2)
    ] == [1, 0]

    assert rows_of(store.clicks()) == [("train/1.csv", 2, "train", 92, 7, 5, None)]
    assert sorted(rows_of(store.quarantine())) == [
        ("train/1.csv", 3, "train", "7,92\r", "bad_width"),
        ("train/2.csv", 1, "train", "93,7,5,1", "bad_header"),
    ]


def test_merging_overlapping_batches_matches_full_rebuild(spark, odd_tables, tmp_path):
    table = UserSequenceTable(spark, str(tmp_path))
    lines = read_click_lines(spark, odd_tables)
    with pytest.raises(FileNotFoundError):
        table.merge(lines)
    table.initialise(read_clicks(spark, odd_tables))
    assert table.merge(lines.filter("cohort = 'train'")) == 1
    with dying_at_the_marker(written=False):
        table.merge(lines)
    assert [table.merge(lines) for _ in range(2)] == [4, 0]
    assert_matches_sql(table.read(), exchange.MERGE_NEW_CLICKS_SQL, odd_tables)


def run_with_two_restarts(spark, data_dir, table_name, inbox, make_job):
    """Stream the table in two batches, splitting duplicates across them, and fail and restart the job during each."""
    df = read_table(spark, data_dir, table_name).withColumn(
        "half", monotonically_increasing_id() % 2
    )
    for half, written in enumerate([True, False]):
        df.filter(col("half") == half).drop("half").write.parquet(f"{inbox}/{half}")
        with dying_at_the_marker(written):
            make_job(read_inbox_stream(spark, inbox, table_name)).catch_up()
        job = make_job(read_inbox_stream(spark, inbox, table_name))
        job.catch_up()
    assert job.store.next_batch() == 2
    return job.result()


@pytest.mark.parametrize(
    ("make_job", "sql"),
    [
        pytest.param(clicks.clean_log, streams.STREAM_CLEAN_CLICKS_SQL, id="clean log"),
        pytest.param(
            clicks.user_sequences, streams.STREAM_USER_SEQUENCES_SQL, id="sequences"
        ),
        pytest.param(
            lambda stream, _, out: clicks.daily_activity(stream, out),
            streams.STREAM_DAILY_ACTIVITY_SQL,
            id="days",
        ),
    ],
)
def test_click_streams_match_sql_after_restarts(
    spark, odd_tables, tmp_path, make_job, sql
):
    def build_job(stream):
        return make_job(stream, read_ads(spark, odd_tables), f"{tmp_path}/out")

    assert_matches_sql(
        run_with_two_restarts(
            spark, odd_tables, "click_log", f"{tmp_path}/in", build_job
        ),
        sql,
        odd_tables,
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_run_on_table_uses_multiple_batches_and_reads_in_place_when_possible(
    spark, odd_tables, tmp_path, n_files
):
    read_clicks(spark, odd_tables).repartition(n_files).write.parquet(
        f"{tmp_path}/click_log.parquet"
    )
    activity_df = run_on_table(
        spark, "daily-activity", str(tmp_path), f"{tmp_path}/out"
    )
    assert_matches_sql(activity_df, streams.STREAM_DAILY_ACTIVITY_SQL, odd_tables)
    assert len(list(tmp_path.glob("out/days/batch=*"))) == 3 and (
        tmp_path / "out/source"
    ).exists() == (n_files == 1)
    assert "RocksDB" in (tmp_path / "out/progress/offsets/2").read_text()
