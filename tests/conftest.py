from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_tables
from tests.dirty_data import write_dirty_tables
from tidegauge.runtime import SESSION_TUNING
from tidegauge.sources.state import StateFolder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_TUNING)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def state(spark: SparkSession, tmp_path: Path) -> StateFolder:
    return StateFolder(spark, str(tmp_path / "state"))


@pytest.fixture(scope="session", params=["given", "dirty", "empty"])
def any_data_dir(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return a data directory, parametrised over the provided, dirty and empty datasets."""
    if request.param == "given":
        return request.getfixturevalue("data_dir")
    write_dataset = write_dirty_tables if request.param == "dirty" else write_tables
    return write_dataset(tmp_path_factory.mktemp(request.param))
