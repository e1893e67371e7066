import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetmeter.operators.series import MIN_SLICED_ROWS_SETTING
from tests.support.builders import FileStreamSource, settings
from tests.support.hostile import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession. The time zone is deliberately not UTC, since results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """A directory of realistic input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small tables with many ties, duplicates, restarts and other edge cases."""
    directory = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture
def slicing(spark: SparkSession) -> Iterator[None]:
    """Remove the minimum row threshold, so every series larger than one partition's share of rows is sliced."""
    with settings(spark, {MIN_SLICED_ROWS_SETTING: "0"}):
        yield


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> FileStreamSource:
    """A file-based telemetry source for a streaming job."""
    return FileStreamSource(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path: Path) -> str:
    """An output directory for a job."""
    return str(tmp_path / "output")
