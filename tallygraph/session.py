"""Spark session configuration tuned for these jobs. The jobs produce the same results in any other session."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # AQE splits skewed joins into many tasks at run time; see operators.keyed.lookup. The thresholds are low
    # because Spark measures partitions in compressed bytes, and rows with the same key compress very well.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports only the average size of a task's blocks, which hides skew
    # completely. This records accurate sizes for skewed blocks. It can only be set before the session starts.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join, avoiding the sort, when AQE finds every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streams never drop late rows, so their state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each job runs many queries, so planning and compilation overhead adds up. Disable per-column call site
    # capture, verbose plan descriptions and per-session class loaders, and enlarge the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# In local mode tables are small, so they need smaller partitions to keep all cores busy.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}


@dataclass(frozen=True)
class SizeSetting:
    """A size tunable through the Spark configuration. It controls how work is partitioned and never drops data."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate maximum number of children per row of a nested document.
PIECE_SIZE = SizeSetting("spark.tallygraph.pieceSize", 10_000)

# Row count above which a key is treated as hot and split across many tasks during an ordered scan.
HOT_KEY_ROWS = SizeSetting("spark.tallygraph.hotKeyRows", 20_000)

# Maximum number of requests processed per pass from a chain of sequentially dependent requests.
LEG_LENGTH = SizeSetting("spark.tallygraph.legLength", 200_000)

# Approximate maximum number of edges a task holds in memory while contracting a graph into connected components.
TIES_PER_BATCH = SizeSetting("spark.tallygraph.tiesPerBatch", 250_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallygraph").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@lru_cache(maxsize=1)
def warn_if_skew_is_hidden(context: SparkContext) -> None:
    """Warn once if an externally created cluster session lacks the setting that Spark needs to detect skew."""
    key = "spark.shuffle.accurateBlockSkewedFactor"
    if (
        not context.master.startswith("local")
        and float(context.getConf().get(key, "-1")) <= 0
    ):
        logger.warning(
            "start Spark with %s=%s, or large joins on a hot key will not be split",
            key,
            SETTINGS[key],
        )
