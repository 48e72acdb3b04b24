"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crossfoot.session import build_session
from crossfoot.sources.schemas import TABLES
from crossfoot.sources.store import BUCKETS_SETTING
from tests.made_up import generate_input_tables
from tests.support import SMALL_TASK_CONF, append_input_files, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "crossfoot tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            BUCKETS_SETTING: "3",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that small tables exercise the skew-handling code paths."""
    with settings(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return generate_input_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(
    tmp_path_factory: pytest.TempPathFactory, messy: dict[str, list[dict]]
) -> str:
    return append_input_files(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )
