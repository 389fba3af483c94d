"""Filtering by a set of keys equals a plain null-safe join, and shuffles few rows outside the set."""

import pytest
from pyspark.sql.functions import col, when

from clickloom import cli
from clickloom.operators import membership
from clickloom.operators.cohorts import filter_clicks_by_overlap
from clickloom.operators.membership import (
    flag_matching_rows,
    rows_with_keys,
    selective_lookup,
    split_by_keys,
)
from clickloom.queries.sql_parts import ADS_CTE
from clickloom.session import setting
from clickloom.sources.tables import read_ads, read_clicks
from clickloom.sources.workspace import materialize
from tests.compare import (
    assert_same_rows,
    largest_partition_share,
    shuffle_records_written,
    rows_of,
    sql_rows,
)

ROWS = [
    (1, "a"),
    (1, "a"),
    (1, None),
    (None, "a"),
    (None, None),
    (None, None),
    (0, ""),
    (2, "a"),
    (-5, "é"),
]
KEYS = [
    (1, "a"),
    (1, "a"),
    (None, None),
    (1, None),
    (-5, "é"),
    (2**32 + 2, "a"),
    (0, None),
]


@pytest.mark.parametrize(
    "broadcast_limit, filter_bytes, more_keys",
    [("10m", 2**20, 0), ("-1", 2**20, 0), ("-1", 8, 20), ("-1", 8, 100)],
    ids=["broadcast", "filtered", "crowded filter", "too many for a filter"],
)
def test_null_is_a_key_and_repeated_rows_stay(
    spark, monkeypatch, broadcast_limit, filter_bytes, more_keys
):
    monkeypatch.setattr(membership, "MAX_FILTER_BYTES", filter_bytes)
    rows = spark.createDataFrame(ROWS, "number int, text string")
    keys = spark.createDataFrame(
        [*KEYS, *[(key, "b") for key in range(more_keys)]], "number bigint, text string"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        inside, outside = map(rows_of, split_by_keys(rows, keys, ["number", "text"]))
    assert_same_rows(inside, [row for row in ROWS if row in KEYS])
    assert_same_rows(outside, [row for row in ROWS if row not in KEYS])


def test_no_keys(spark, no_broadcast):
    rows = spark.createDataFrame(ROWS, "number int, text string")
    assert_same_rows(
        rows_of(flag_matching_rows(rows, rows.limit(0), ["text"], "listed")),
        [(*row, False) for row in ROWS],
    )


@pytest.mark.parametrize(
    "keep", [rows_with_keys, selective_lookup], ids=lambda keep: keep.__name__
)
def test_under_one_in_a_hundred_other_rows_is_shuffled(
    spark, no_broadcast, monkeypatch, keep
):
    monkeypatch.setattr(membership, "WORDS_PER_PAGE", 64)
    keys = materialize(spark.range(0, 4_000, 2, 1), "keys")
    kept = []

    def shuffled(n_rows):
        return shuffle_records_written(
            spark,
            lambda: kept.append(
                sorted(rows_of(keep(spark.range(n_rows), keys, ["id"])))
            ),
        )

    assert shuffled(1_004_000) - shuffled(4_000) < 10_000
    assert kept == [[(key,) for key in range(0, 4_000, 2)]] * 2


def test_a_hot_null_key_is_spread_over_tasks(spark, no_broadcast, no_coalescing):
    rows = spark.range(60_000).select(
        "id", when(col("id") % 5 > 1, col("id")).alias("product")
    )
    kept = rows_with_keys(rows, rows.select("product"), ["product"])
    assert kept.count() == 60_000 and largest_partition_share(kept) < 0.25


@pytest.mark.parametrize("column", ["creative_id", "industry"])
def test_every_matched_click_is_either_shared_or_not(
    spark, odd_tables, tmp_path, column
):
    cli.main(
        f"shared-clicks --input {odd_tables} --output {tmp_path}/shared --domain {column}".split()
    )
    unshared = filter_clicks_by_overlap(
        read_clicks(spark, odd_tables),
        read_ads(spark, odd_tables),
        column,
        shared=False,
    )
    shared = spark.read.parquet(f"{tmp_path}/shared").select(*unshared.columns)
    sql = f"""
        WITH {ADS_CTE}, described AS (SELECT *, count(DISTINCT cohort) OVER (PARTITION BY {column}) AS n_cohorts FROM ads)
        SELECT {", ".join(unshared.columns)}, n_cohorts FROM click_log JOIN described USING (cohort, creative_id)"""
    found = [
        (*row, n_cohorts)
        for n_cohorts, part in enumerate([unshared, shared], 1)
        for row in rows_of(part)
    ]
    assert_same_rows(found, sql_rows(sql, odd_tables))
