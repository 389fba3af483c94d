"""Test that the daily bitmap store gives exact distinct counts for any day range, however the data was ingested."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom import cli
from clickloom.plans.reach import ReachStore
from clickloom.queries.exploration import REACH_BY_DAY_RANGE_SQL
from clickloom.sources.tables import SCHEMAS, parse_ads, read_ads, read_clicks
from clickloom.sources.workspace import materialize
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    shuffle_records_written,
    rows_of,
)
from tests.test_restarts import dying_at_the_marker

ADS = [
    ("train", 1, 10, "\\N", 2, 100, "6"),
    ("train", 2, 10, "0", 2, 100, "6"),
    ("test", 3, 11, None, 2, 100, "006"),
]


def test_reach_counts_include_late_arriving_clicks(spark, tmp_path):
    def add_clicks(*clicks):
        store.add(
            spark.createDataFrame(
                [(*click, 1) for click in clicks], SCHEMAS["click_log"]
            ),
            ads,
        )

    def get_counts(first_day, last_day):
        return {
            name: counts
            for name, *counts in rows_of(
                store.between(first_day, last_day, ["user_id", "product_id"])
            )
        }

    store = ReachStore(spark, str(tmp_path))
    ads = parse_ads(spark.createDataFrame(ADS, SCHEMAS["ad_catalog"]))
    with pytest.raises(FileNotFoundError):
        store.between(1, 2)
    add_clicks(
        ("train", 1, -(2**63), 1),
        ("train", 3, 2**63 - 1, 2),
        ("test", 3, -(2**63), 3),
        ("test", 2, 5, 1),
    )
    assert get_counts(1, 3) == {"user_id": [2, 1, 1], "product_id": [2, 1, 1]}
    assert get_counts(2, 3) == {"user_id": [1, 1, 0], "product_id": [1, 1, 0]}
    assert get_counts(2, 2) == {"user_id": [0, 0, 0], "product_id": [0, 0, 0]}
    add_clicks(("train", 2, 0, 1), ("train", 3, 2**63 - 1, 2))
    assert get_counts(2, 3) == {"user_id": [2, 1, 0], "product_id": [2, 1, 1]}
    assert all(
        "/days/" in path
        for path in store.between(1, 3).inputFiles() + store.rolling().inputFiles()
    )
    with pytest.raises(ValueError, match="columns must be"):
        store.between(1, 3, ["time"])


def test_counts_are_unaffected_by_order_batching_duplicates_and_failures(
    spark, odd_tables, tmp_path, capfd
):
    store = ReachStore(spark, str(tmp_path))
    clicks = read_clicks(spark, odd_tables)
    ads = read_ads(spark, odd_tables)
    cli.main(
        f"summarise-days --input {odd_tables} --output {tmp_path} --deliveries {odd_tables}".split()
    )
    with dying_at_the_marker(written=False):
        store.add(clicks.withColumn("user_id", col("user_id") + 1_000), ads)
    store.add(clicks.filter("time > 2"), ads)
    store.add(clicks.filter("time < 5"), ads)
    assert_matches_sql(store.rolling(), REACH_BY_DAY_RANGE_SQL, odd_tables)
    cli.main(f"reach --input {tmp_path} --days 92 92 --columns user_id".split())
    assert "|user_id|2|0|0|" in capfd.readouterr().out.replace(" ", "")


def test_sparse_ids_are_packed_into_few_blocks(spark, tmp_path):
    # Train user n clicks on day n mod 4, and every third user also clicks in the test cohort a day later.
    train = spark.range(90_000).selectExpr(
        "'train'", "int(id % 4)", "xxhash64(id)", "1L"
    )
    test = spark.range(0, 90_000, 3).selectExpr(
        "'test'", "int(id % 4) + 1", "xxhash64(id)", "3L"
    )
    store = ReachStore(spark, str(tmp_path))
    ads = parse_ads(spark.createDataFrame(ADS, SCHEMAS["ad_catalog"]))
    store.add(train.union(test).toDF("cohort", "time", "user_id", "creative_id"), ads)
    assert spark.read.parquet(f"{tmp_path}/days").agg(F.max("block")).first()[0] == 3
    expected = [(0, 3, 0, 0), (1, 6, 1, 1), (2, 6, 2, 1), (3, 6, 2, 1), (4, 3, 2, 1)]
    actual_df = store.rolling({"two_days": 2}, ["user_id"]).drop("column_name", "span")
    assert_same_rows(
        rows_of(actual_df),
        [(day, *[7_500 * count for count in counts]) for day, *counts in expected],
    )


def test_add_does_not_shuffle_one_record_per_value_per_day(spark, tmp_path):
    # Each of 300 users clicks on every day from -70 to 129, except where the day and user ID are equal mod 10.
    clicks = spark.range(60_000).selectExpr(
        "'train'", "int(id % 200) - 70", "id div 200", "1L"
    )
    clicks = clicks.toDF("cohort", "time", "user_id", "creative_id").filter(
        "pmod(time, 10) <> user_id % 10"
    )
    ads = materialize(
        parse_ads(spark.createDataFrame(ADS, SCHEMAS["ad_catalog"])), "ads"
    )
    store = ReachStore(spark, str(tmp_path))
    assert shuffle_records_written(spark, lambda: store.add(clicks, ads)) < 20_000
    actual_df = store.rolling({"day": 1}, ["user_id"]).select(
        "last_day", "train_values"
    )
    assert sorted(rows_of(actual_df)) == [(day, 270) for day in range(-70, 130)]
