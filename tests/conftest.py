"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
import shutil
from pathlib import Path

import pytest

from tests.landing import DirtyDataGenerator, build_edge_case_file_feed, write_landing
from tests.support import DuckDBReference
from touchline.session import build_session
from touchline.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Path to a landing directory of realistic sample data."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_sql(sample) -> DuckDBReference:
    return DuckDBReference(sample)


@pytest.fixture(scope="session")
def dirty(tmp_path_factory) -> str:
    """Path to a landing directory of dirty data with edge cases and hot keys."""
    return write_landing(
        tmp_path_factory.mktemp("dirty"),
        DirtyDataGenerator(seed=1).tables(),
        build_edge_case_file_feed(),
    )


@pytest.fixture(scope="session")
def dirty_sql(dirty) -> DuckDBReference:
    return DuckDBReference(dirty)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def copy_of(spark, tmp_path_factory):
    """Return a function that copies a warehouse, for tests that modify it."""

    def copy_warehouse(source: Warehouse) -> Warehouse:
        return Warehouse(
            spark,
            str(
                shutil.copytree(
                    source.root, tmp_path_factory.mktemp("copy") / "warehouse"
                )
            ),
        )

    return copy_warehouse
