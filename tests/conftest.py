import os

import pytest

from tests import odd_rows, plans
from tests.tables import read_rows, write_tables
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def checkpoint_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def spark(checkpoint_dir):
    conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per task, since tasks can also be retried on a cluster.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_table_plans(spark):
    """Disable partition coalescing and automatic broadcast joins so that small tables are planned like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with plans.settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Directory of the smallest sample tables with edge-case rows appended."""
    sample_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    tables = {
        name: read_rows(sample_dir, name) + odd_rows.ROWS.get(name, [])
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Directory of sample tables with enough rows for model training and statistical estimates."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
