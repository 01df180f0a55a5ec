from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sendscope import get_session
from tests.awkward import write_edge_case_tables
from tests.builders import DataFrameFactory
from tests.support import NO_BROADCAST, configured, get_data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    session = get_session("sendscope-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def make(spark: SparkSession) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset (about 38,000 sends)."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with configured(spark, NO_BROADCAST):
        yield
