import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallygraph import build_session
from tests import tables
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession that retries failed tasks once to mimic a cluster."""
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tables are so small that the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", local_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write(
        tmp_path_factory.mktemp("awkward"), **tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")
