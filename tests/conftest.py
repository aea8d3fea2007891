from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerlake.queries.book import Sandbox
from ledgerlake.session import start_session
from tests import awkward_book
from tests.rows import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(root / "scratch"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
    }
    session = start_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def box(spark: SparkSession) -> Sandbox:
    return Sandbox.create(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def books(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the extract directories for a small typical dataset, an edge-case dataset and an empty dataset."""
    return {
        "typical": str(data_root / "sf0.001"),
        "awkward": write_extracts(
            tmp_path_factory.mktemp("awkward"), **awkward_book.extracts()
        ),
        "empty": write_extracts(tmp_path_factory.mktemp("empty")),
    }
