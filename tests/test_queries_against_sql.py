"""Test that every query with a reference SQL statement matches DuckDB's result for that statement."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickloom.cli import discover_queries
from clickloom.session import setting
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}

# Broadcast join threshold per dataset. It is disabled for the edge-case data to exercise the large-table code paths.
BROADCAST_LIMITS = {"tables": "10m", "odd_tables": "-1", "empty_tables": "10m"}


@pytest.fixture(scope="module", params=BROADCAST_LIMITS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each barely uses one core, and return their futures by name."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMITS[request.param]
    ):
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(compare, *QUERIES_WITH_SQL[name])
                for name in sorted(selected)
            }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
