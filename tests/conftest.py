from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tickloom import Store, build_session
from tickloom.operators.ordered import HOT_KEY_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Running thousands of tiny jobs requires a large JIT code cache, small memory pages and short plan strings.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[6,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that ordered operators split even small test inputs into slices."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "10")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture(scope="session")
def tiny_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, tiny_dir: Path) -> Path:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, like=tiny_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, tiny_dir: Path) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir, like=tiny_dir)
    return data_dir
