"""Test that the exploration report scans the click log once and matches the standalone queries."""

import pytest
from pyspark.sql.functions import concat, lit

from clickloom import cli
from clickloom.operators.exploration import compute_exploration_metrics
from clickloom.plans.exploration import explore_files, read_exploration_report
from clickloom.queries import exploration
from clickloom.sources.tables import read_ads, read_clicks, read_labels
from tests.compare import assert_same_rows, rows_of
from tests.test_file_jobs import RAW_FILES


def test_single_scan_metrics_match_standalone_queries(spark, tables):
    clicks = read_clicks(spark, tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    report = compute_exploration_metrics(
        clicks.mapInArrow(count_rows, clicks.schema),
        read_ads(spark, tables),
        read_labels(spark, tables),
    )
    metrics = rows_of(report)
    assert rows_read.value == clicks.count()

    profile = exploration.profile_cohorts(spark, tables)
    expected = [
        (*row[:3], name, float(row[name]))
        for row in profile.collect()
        for name in profile.columns[3:]
    ]
    assert_same_rows([row for row in metrics if row[3] in profile.columns], expected)
    metric_name = concat(lit("permille_"), "permille")
    thresholds = exploration.activity_thresholds(spark, tables).select(
        "cohort", "measure", metric_name, "value"
    )
    assert_same_rows(
        [(row[0], *row[2:]) for row in metrics if row[3].startswith("permille")],
        rows_of(thresholds),
    )


def test_explores_csv_files_per_cohort(spark, tmp_path):
    for name, text in RAW_FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    train_paths = [
        f"{tmp_path}/train/{name}.csv" for name in ("click_log", "ad", "user")
    ]
    explore_files(spark, *train_paths, f"{tmp_path}/out", "train")
    cli.main(
        f"explore --input {tmp_path} --output {tmp_path}/out --cohort test".split()
    )
    metrics = {
        "/".join(row[:4]): row[4]
        for row in rows_of(read_exploration_report(spark, f"{tmp_path}/out"))
    }
    # The train users have 4, 2 and 1 rows. Two clicks are on the ad with a null product_id, and two match no ad.
    expected = {
        "train/click_log/user_id/n_distinct": 3,
        "train/click_log/time/rows_at_3": 2,
        "train/click_log/user_record/permille_900": 3.6,
        "train/click_log/user_record/users_within_46": 1,
        "train/click_log/creative_record/keys_with_2": 3,
        "train/click_log/product_id/missing_rate": 2 / 7,
        "train/ad_catalog/product_id/missing_rate": 1 / 3,
        "train/user_labels/age/users_11": 1,
        "train/user_labels/age/rate_3": 0.6667,
        "test/click_log/click_times/n_missing": 1,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)
    assert not any(
        name.startswith(("test/user_labels", "test/click_log/click_times/mean"))
        for name in metrics
    )
    with pytest.raises(ValueError, match="only the train cohort"):
        explore_files(spark, *train_paths, f"{tmp_path}/out", "test")
