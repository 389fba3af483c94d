"""Test the file-based jobs on inputs small enough to verify by hand."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from clickloom import cli
from clickloom.functions.draws import random_hash
from clickloom.operators.vocabulary import build_vocabulary
from clickloom.queries import exploration, preparation, streams
from clickloom.queries.sql_parts import VOCABULARY_CTE
from tests.compare import (
    assert_same_rows,
    read_csv_output,
    read_json_output,
    rows_of,
    sql_rows,
)

ADS = r"""creative_id,ad_id,product_id,product_category,advertiser_id,industry
1,10,\N,2,100,6
2,10,7,2,100,\N
3,11,8,5,101,6
"""
RAW_FILES = {
    "train/ad.csv": ADS,
    "train/click_log.csv": (
        "time,user_id,creative_id,click_times\n3,1,2,1\n1,1,1,5\n3,1,3,1\n9,1,1,2\n2,2,2,1\n4,2,99,1\n5,3,99,1\n"
    ),
    "train/user.csv": "user_id,age,gender\n1,3,1\n2,11,2\n3,3,1\n",
    "test/ad.csv": ADS,
    "test/click_log.csv": "user_id,click_times,creative_id,time\n50,\\N,3,8\n",
}
CLEAN_HEADER = "time,user_id,creative_id,click_times,ad_id,product_id,product_category,advertiser_id,industry"


def write_files(base_dir, contents):
    for name, text in contents.items():
        Path(base_dir, name).parent.mkdir(parents=True, exist_ok=True)
        Path(base_dir, name).write_text(text)
    return str(base_dir)


def run(command):
    cli.main(command.split())


def round_to_four_decimals(values):
    return [float(np.float32(f"{value:.4f}")) for value in values]


@pytest.fixture
def raw(tmp_path):
    return write_files(tmp_path / "raw", RAW_FILES)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_profiling_accepts_csv_files(spark, raw):
    profile = exploration.profile_cohorts(spark, raw).filter(
        "cohort = 'train' AND column_name = 'product_id'"
    )
    expected = (
        "train",
        "ad_catalog",
        "product_id",
        3,
        1,
        3,
        7.5,
        0.5**0.5,
        7,
        7.25,
        7.5,
        7.75,
        8,
    )
    assert_same_rows(rows_of(profile), [expected])


def test_clean_click_log_downsamples_only_heavy_users(spark, odd_tables):
    cleaned = rows_of(preparation.clean_click_log(spark, odd_tables))
    matched = sql_rows(streams.STREAM_CLEAN_CLICKS_SQL, odd_tables)
    clicks_per_user = Counter((row[0], row[2]) for row in matched)
    assert Counter(cleaned) <= Counter(matched) and max(clicks_per_user.values()) > 156
    assert Counter((row[0], row[2]) for row in cleaned) == {
        user: min(n, 156) for user, n in clicks_per_user.items()
    }


def test_build_sequence_files(spark, odd_tables):
    sql = f"""
        WITH {VOCABULARY_CTE}
        SELECT cohort, user_id, domain, least(count(*), 156),
               if(count(*) > 156, NULL, 'user_' || user_id || ' ' || string_agg(concat_ws(
                   ':', token, time, if(click_times ISNULL, '\\N', least(click_times, 2)::VARCHAR)
                   ), ' ' ORDER BY position)),
               if(count(*) > 156, NULL, string_agg(token, ' ' ORDER BY position))
        FROM tokens JOIN matched USING (cohort, user_id, position) GROUP BY cohort, user_id, domain"""
    rows = rows_of(preparation.build_sequence_files(spark, odd_tables))
    assert_same_rows([row[:6] for row in rows], sql_rows(sql, odd_tables))
    assert all(
        (line is None) != (sampled_line is None) for *_, line, _, sampled_line in rows
    )
    sampled_events = [
        tuple(event.partition(":")[2] for event in row[6].split()[1:])
        for row in rows
        if row[6]
    ]
    assert len(sampled_events) == 6 and len(set(sampled_events)) == 1


@pytest.mark.parametrize("folder", ["odd_tables", "tables"])
def test_sequence_dataset(spark, request, folder):
    folder = request.getfixturevalue(folder)
    indexes = ", ".join(
        f"list_resize(list(coalesce(idx, 2) ORDER BY position) FILTER (domain = '{domain}'), 46, 0)"
        for domain in ("creative_id", "advertiser_id", "product_id")
    )
    sql = f"""
        WITH {VOCABULARY_CTE}
        SELECT cohort, user_id, {indexes}, least(max(position), 46),
               [(cohort = 'train' AND age = i)::INT FOR i IN range(1, 11)]
        FROM tokens LEFT JOIN vocabulary USING (domain, token) LEFT JOIN user_labels USING (user_id)
        WHERE cohort = 'test' OR age BETWEEN 1 AND 10 GROUP BY cohort, user_id, age"""
    samples = preparation.sequence_dataset(spark, folder)
    assert_same_rows(rows_of(samples.drop("split")), sql_rows(sql, folder))
    assert samples.filter("(cohort = 'test') <> (split = 'te')").isEmpty()


def test_dense_dataset_keeps_unlabelled_users(spark, odd_tables):
    rows = sorted(rows_of(preparation.dense_dataset(spark, odd_tables)))
    sql = "SELECT features, age FROM user_features LEFT JOIN user_labels USING (user_id) WHERE user_id > 5"
    source_rows = sql_rows(f"{sql} ORDER BY user_id", odd_tables)
    assert Counter(row[2] for row in rows) == {"tr": 22, "va": 3, "te": 10}
    for (_, cohort, _, features, one_hot), (source_features, age) in zip(
        rows, source_rows, strict=True
    ):
        assert features == round_to_four_decimals(source_features)
        assert one_hot == [
            int(cohort == "train" and label == age) for label in range(1, 11)
        ]


EXPORTS = {
    "a/age_export.csv": "user_id,predicted_age\n1,7\n1,7\n2,\n3,11\n",
    "b/age_export.csv": "predicted_age,user_id\n3,1\n4,3\n4,9\n",
    "c/age_export.csv": "user_id,predicted_age\n1,3\n3,4\n",
    "d/age_export.csv": "user_id,predicted_age\n1,7\n",
    "g/gender_export.csv": "user_id,predicted_gender\n1,2\n2,1\n9,1\n",
    "zero/gender_export.csv": "user_id,predicted_gender\n1,1\n9,0\n",
}


@pytest.mark.parametrize(("age_model", "gender_model"), [("a", "g"), ("d", "zero")])
def test_out_of_range_label_blocks_submission(
    spark, tmp_path, out, age_model, gender_model
):
    models_dir = write_files(tmp_path / "models", EXPORTS)
    with pytest.raises(SystemExit, match="not published"):
        run(
            f"submit --input {models_dir} --output {out} --age-model {age_model} --gender-model {gender_model} --tag t"
        )
    assert not Path(out, "t").exists()


def test_cli_pipeline_end_to_end(spark, raw, out):
    for cohort in ("train", "test"):
        run(f"clean --input {raw} --output {out} --cohort {cohort} --click-cap 4")
        run(f"build-sequences --input {out} --cohort {cohort} --domains creative_id")
    run(
        f"learn-vectors --input {out}/corpus --output {out}/models --epochs 1 --min-count 1 --width 32"
    )
    run(
        f"pool-users --input {out}/clean --vectors {out}/models --output {out}/features"
    )
    source_args = f"--labels {raw} --vectors {out}/models"
    sample_args = f"--output {out}/samples --target age --model-type txs"
    run(f"sequence-dataset --input {out}/clean {sample_args} {source_args}")
    run(
        f"samples-from-files --input {out} --word-maps {out}/models --cohort test {sample_args}"
    )
    train_args = (
        f"--output {out}/models --model-version 1 --epochs 1 --hidden 4 {source_args}"
    )
    run(
        f"train-network --input {out}/features --model-type mlp --target gender {train_args}"
    )
    run(
        f"train-network --input {out}/clean --model-type rnn --target age --units 3 {train_args}"
    )
    run(
        f"train-network --input {out}/samples --from-samples --model-type txs --target age {train_args}"
    )
    run(
        f"fuse --input {out}/models --output {out}/models --target age --model-version 1 --members rnn_age_1 txs_age_1"
    )
    run(
        f"submit --input {out}/models --output {out} --age-model fusion_age_1 --gender-model mlp_gender_1 --tag t"
    )
    for model, source in {
        "mlp_gender_1": f"{out}/features",
        "rnn_age_1": raw,
        "txs_age_1": raw,
    }.items():
        run(
            f"score-network --input {source} --model {out}/models/{model} --output {out}/new --cohort test"
        )
        before, after = (
            spark.read.parquet(f"{out}/{subdir}/{model}/scores")
            for subdir in ("models", "new/test")
        )
        assert after.first().prob == pytest.approx(
            before.filter("cohort = 'test'").first().prob, abs=1e-6
        )
        assert read_json_output(f"{out}/models/{model}/inputs.json")["width"] == 32
    run(f"query --name table_shapes --input {raw} --save {out}/shapes")

    assert read_csv_output(f"{out}/clean/cohort=train")[1][0].startswith("1,1,1,4,")
    assert [
        line.split(",")[0] for line in read_csv_output(f"{out}/t/submission_t.csv")[1]
    ] == ["50"]
    assert spark.read.parquet(f"{out}/shapes").count() == 5


def test_cli_dense_and_incremental_jobs(spark, odd_tables, tmp_path, out, capsys):
    run(
        f"dense-dataset --input {odd_tables} --output {out} --target gender --cohort train"
    )
    run(
        f"dense-dataset --input {odd_tables} --output {out} --target gender --cohort test"
    )
    model_args = f"--output {out} --target gender --model-version 1"
    run(
        f"train-network --input {out} --from-samples --model-type mlp --epochs 1 --hidden 4 {model_args}"
    )
    run(
        f"train-trees --input {odd_tables} --trees 1 --depth 1 --class-factors 1 1 {model_args}"
    )
    run(f"cross-validate --input {odd_tables} --folds 2 {model_args}")
    run(f"score --input {odd_tables} --model {out}/trees_gender_1")
    assert [
        len(read_csv_output(f"{out}/{model_type}_gender_1/gender_export.csv")[1])
        for model_type in ("mlp", "trees")
    ] == [10, 10]

    run(f"ingest --input {odd_tables} --output {out}/intake")
    run(f"merge --input {odd_tables} --output {out}/users --history {odd_tables}")
    assert capsys.readouterr().out == "5 new files loaded\n5 new files merged\n"

    (tmp_path / "inbox").mkdir()
    shutil.copy(Path(odd_tables, "click_log.parquet"), tmp_path / "inbox")
    run(
        f"stream --job clean-log --inbox {tmp_path}/inbox --input {odd_tables} --output {out}/live"
    )
    assert spark.read.parquet(f"{out}/live/clean").count() == len(
        sql_rows(streams.STREAM_CLEAN_CLICKS_SQL, odd_tables)
    )
