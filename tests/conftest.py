"""Shared fixtures for the Spark session and test data."""

import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rosterflow.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from rosterflow.scratch import SHARED_DIR_SETTING
from rosterflow.session import overridden
from rosterflow.sources.users import ParquetUsersTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the test feed at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overridden(spark, key, value))


@pytest.fixture
def shared_folder(tmp_path, configure) -> Path:
    """Create an empty directory and configure it as the session's shared directory."""
    shared_dir = tmp_path / "shared"
    shared_dir.mkdir()
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(SHARED_DIR_SETTING, str(shared_dir))
    return shared_dir


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths by lowering the hot key threshold and disabling broadcast joins."""
    configure(HOT_KEY_ROWS_SETTING, 3)
    configure(BROADCAST_ROWS_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def table(spark, tmp_path) -> ParquetUsersTable:
    """Create an empty users table in an isolated namespace."""
    users_table = ParquetUsersTable(
        spark, str(tmp_path / "team's tables"), f"test_{uuid.uuid4().hex}"
    )
    users_table.create()
    return users_table
