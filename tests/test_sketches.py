"""Test that sketch estimates stay within their error bounds, even when the input exceeds the sketch capacity."""

import bisect

import pytest
from pyspark.sql.functions import lit

from clickloom.operators import sketches
from clickloom.operators.activity import activity_counts, activity_measures
from clickloom.queries import exploration
from clickloom.queries.sql_parts import AD_COLUMNS, ADS_CTE
from clickloom.sources.tables import read_clicks
from tests.compare import assert_same_rows, rows_of, sql_rows


@pytest.fixture
def many_clicks(spark):
    """Return skewed clicks with a long tail of creatives and one user who accounts for a third of the rows."""
    return spark.range(0, 300_000, 1, 12).selectExpr(
        "'train' AS cohort",
        "if(id % 3 = 0, 0, id) AS user_id",
        "bigint(pow(200000, pmod(xxhash64(id), 100000) / 100000)) AS creative_id",
        "int(pmod(hash(id), 50000)) AS click_times",
    )


def test_cardinality_distinguishes_null_from_zero(spark, odd_tables):
    sql = f"""
        WITH {ADS_CTE} SELECT cohort, name, count(*), count(DISTINCT coalesce(value, -1))
        FROM (FROM click_log JOIN ads USING (cohort, creative_id))
        UNPIVOT INCLUDE NULLS (value FOR name IN (user_id, {AD_COLUMNS})) GROUP BY ALL"""
    assert_same_rows(
        rows_of(exploration.approx_cardinality(spark, odd_tables)),
        sql_rows(sql, odd_tables),
    )


def test_high_cardinality_estimate_is_within_tolerance(many_clicks):
    assert sketches.approx_cardinality(
        many_clicks, ["user_id"]
    ).first().estimate == pytest.approx(200_001, rel=0.05)


@pytest.mark.parametrize("folder", ["odd_tables", "empty_tables"])
def test_low_cardinality_overlap_is_exact(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = [row[:4] for row in sql_rows(exploration.COMPARE_COHORTS_SQL, folder)]
    assert_same_rows(
        rows_of(exploration.approx_cohort_overlap(spark, folder)), expected
    )


def test_high_cardinality_overlap_is_within_tolerance(spark):
    train = spark.range(300_000).withColumn("cohort", lit("train"))
    test = spark.range(200_000, 400_000)
    row = sketches.approx_cohort_overlap(
        train.union(test.withColumn("cohort", lit("test"))), ["id"]
    ).first()
    assert tuple(row)[1:] == pytest.approx((300_000, 200_000, 100_000), rel=0.05)


def assert_ranks_are_close(estimates, clicks):
    values_by_group = {}
    for cohort, measure, value in sorted(rows_of(activity_measures(clicks))):
        values_by_group.setdefault((cohort, measure), []).append(value)
    rows = rows_of(estimates)
    assert len(rows) == 9 * len(values_by_group)
    for cohort, measure, permille, n, estimate in rows:
        values = values_by_group[cohort, measure]
        target_rank = n * permille / 1000
        tolerance = 0.0005 * n + 1
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        assert (
            n == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_activity_thresholds_are_within_rank_error(spark, odd_tables, many_clicks):
    assert_ranks_are_close(
        exploration.approx_activity_thresholds(spark, odd_tables),
        read_clicks(spark, odd_tables),
    )
    assert_ranks_are_close(
        sketches.approx_activity_thresholds(many_clicks), many_clicks
    )


def assert_heavy_keys_are_found(estimates, clicks):
    estimated_counts = {row[:3]: row[3] for row in rows_of(estimates)}
    totals = dict(rows_of(clicks.groupBy("cohort").count()))
    for *key, count in rows_of(activity_counts(clicks)):
        error_bound = totals[key[0]] / 1000
        if tuple(key) in estimated_counts:
            assert (
                count >= error_bound
                and abs(estimated_counts[tuple(key)] - count) <= error_bound
            )
        else:
            assert count <= 2 * error_bound


def test_heavy_keys_are_detected_within_error_bound(spark, odd_tables, many_clicks):
    assert_heavy_keys_are_found(
        exploration.approx_heavy_keys(spark, odd_tables), read_clicks(spark, odd_tables)
    )
    assert_heavy_keys_are_found(sketches.approx_heavy_keys(many_clicks), many_clicks)
