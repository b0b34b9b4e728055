from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallygraph.llm.frames import BROADCAST_ROWS
from tallygraph.llm.near_duplicates import TILE_SHINGLES
from tallygraph.llm.tallies import FREQUENT_KEYS
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture
def large_corpus(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so small inputs use the large-corpus code paths (no broadcasts, multiple tiles)."""
    thresholds = {
        BROADCAST_ROWS.key: "0",
        TILE_SHINGLES.key: "1000",
        FREQUENT_KEYS.key: "40",
    }
    with settings(
        spark, CLUSTER_LIKE_CONF | thresholds | {"spark.sql.shuffle.partitions": "3"}
    ):
        yield
