from pathlib import Path
from types import SimpleNamespace

import pytest

from clickloom.session import run_concurrently, setting
from clickloom.sources import workspace
from clickloom.sources.delimited import read_delimited, write_delimited
from clickloom.sources.increments import BatchedTables, UpsertTable
from clickloom.sources.lines import read_numbered_lines
from clickloom.sources.run_log import RunLog
from tests.compare import assert_same_rows, read_output_lines, rows_of


def test_space_separated_text_without_header_round_trips(spark, tmp_path):
    schema = "id bigint, share float"
    df = spark.createDataFrame([(1, 0.03125), (2, None)], schema)
    write_delimited(df, f"{tmp_path}/t", " ", False, missing="\\N")
    assert sorted(read_output_lines(tmp_path / "t")) == ["1 0.0312", "2 \\N"]
    actual = sorted(rows_of(read_delimited(spark, f"{tmp_path}/t", schema, " ", False)))
    assert actual == [(1, pytest.approx(0.0312)), (2, None)]


def test_write_overwrites_only_previous_outputs(spark, tmp_path):
    (tmp_path / "mine.csv").write_text("id\n1\n")
    for path in (tmp_path, tmp_path / "mine.csv"):
        with pytest.raises(FileExistsError):
            write_delimited(spark.range(1), str(path))
    for n_rows in (3, 1):
        write_delimited(spark.range(n_rows), f"{tmp_path}/output", header=False)
    assert (
        read_output_lines(tmp_path / "output") == ["0"]
        and (tmp_path / "mine.csv").exists()
    )


def test_read_fails_on_missing_column_or_malformed_value(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,other\n1,a\nx,b\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_delimited(spark, f"{tmp_path}/t.csv", "id int, time int")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_delimited(spark, f"{tmp_path}/t.csv", "id int").collect()


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a b/é+%41.txt": [f"line {n}\r" if n % 7 else "" for n in range(1, 3_000)],
        "short.txt": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / "in put" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in put" / name).write_bytes("\n".join(lines).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        actual = rows_of(read_numbered_lines(spark, f"{tmp_path}/in put"))
    assert_same_rows(
        actual,
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_run_log_is_append_only(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.record("a", "parameters", {"note": "first\nversion ü"})
    log.record("a", "counts", {"n": 1})
    updates_df = spark.createDataFrame(
        [("a", "second"), ("b", None)], "model_name string, note string"
    )
    log.record_rows(updates_df, "parameters")
    records = rows_of(log.read("parameters", "note string").drop("recorded_at"))
    assert_same_rows(records, [("a", "first\nversion ü"), ("a", "second"), ("b", None)])
    assert_same_rows(
        rows_of(log.latest("parameters", "note string")), [("a", "second"), ("b", None)]
    )


KEY_VALUE_SCHEMA = "key int, value int"


def upsert_table(spark, base_dir):
    return UpsertTable(
        BatchedTables(spark, str(base_dir)), "t", ["key"], KEY_VALUE_SCHEMA
    )


def test_upsert_handles_empty_and_replayed_batches(spark, tmp_path):
    table = upsert_table(spark, tmp_path)
    expected = {}
    assert table.read().isEmpty()
    for batch_id, keys in enumerate([[1, 2, 3], [2], [], [3, 4], [1]]):
        table.upsert(
            batch_id,
            spark.createDataFrame([(key, batch_id) for key in keys], KEY_VALUE_SCHEMA),
        )
        table.upsert(batch_id, spark.createDataFrame([(1, -1)], KEY_VALUE_SCHEMA))
        expected |= dict.fromkeys(keys, batch_id)
        assert_same_rows(rows_of(table.read()), expected.items())
    with pytest.raises(ValueError, match="takes batch 5 next"):
        table.upsert(7, table.read())


def test_single_key_batch_reads_and_writes_one_bucket(spark, tmp_path):
    table = upsert_table(spark, tmp_path)
    key_df = spark.createDataFrame([(7,)], "key bigint")
    table.upsert(
        0, spark.createDataFrame([(key, 0) for key in range(500)], KEY_VALUE_SCHEMA)
    )
    for batch_id in range(1, 4):
        table.upsert(
            batch_id, table.read(key_df).selectExpr("key", "value + 1 AS value")
        )
    assert_same_rows(
        rows_of(table.read()), [(key, 3 * (key == 7)) for key in range(500)]
    )
    (key_bucket,) = {path.name for path in tmp_path.glob("t/batch=[1-3]/bucket=*")}
    # Corrupt the files of all other buckets so that reading any of them would fail.
    for part_file in set(tmp_path.glob("t/*/*/part-*")) - set(
        tmp_path.glob(f"t/*/{key_bucket}/part-*")
    ):
        part_file.write_text("unreadable")
    assert rows_of(table.read(key_df)) == [(7, 3)]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_workspace_cleanup_removes_only_its_own_intermediate_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = workspace.materialize(spark.range(3), "earlier")
    with workspace.tidy_workspace(spark) as retain:
        (temp_df,) = run_concurrently(
            spark, lambda: workspace.materialize(existing_df, "passing")
        )
        stored_df = workspace.store(temp_df, f"{tmp_path}/kept")
        retained_df = retain(workspace.materialize(temp_df, "spared"))
        assert list(checkpoint_dir.glob("passing-*"))
    assert (
        not list(checkpoint_dir.glob("passing-*"))
        and existing_df.count() == stored_df.count() == retained_df.count() == 3
    )


def test_only_tables_materialized_in_this_run_can_be_dropped(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    temp_df = workspace.materialize_and_release_shuffles(
        spark.range(3).distinct(), "spent"
    )
    with pytest.raises(KeyError):
        workspace.drop_materialized(workspace.store(temp_df, f"{tmp_path}/kept"))
    workspace.drop_materialized(temp_df)
    assert not list(checkpoint_dir.glob("spent-*")) and (tmp_path / "kept").exists()


def test_cluster_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(yarn_session)
