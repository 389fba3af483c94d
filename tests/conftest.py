import os
import shutil
from pathlib import Path

import pytest

from clickloom.session import build_session, setting
from tests import small_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow each task to fail once, so that tests can exercise retries.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Path to the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_tables():
    """Path to a generated dataset with over a hundred held-out users, enough to evaluate accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def _write_tables_with_weights(folder, rows, tables):
    shutil.copy(Path(tables, "net_weights.parquet"), folder)
    return small_tables.write(folder, rows)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, tables):
    return _write_tables_with_weights(
        tmp_path_factory.mktemp("odd"), small_tables.edge_case_rows(), tables
    )


@pytest.fixture(scope="session")
def learnable_tables(tmp_path_factory, tables):
    return _write_tables_with_weights(
        tmp_path_factory.mktemp("learnable"), small_tables.learnable_rows(), tables
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return small_tables.write(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(small_tables.edge_case_rows(), []),
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the code paths for tables above the broadcast threshold."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE partition coalescing so that tests can measure shuffle partition skew."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
