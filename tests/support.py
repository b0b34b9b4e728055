"""Shared test helpers."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygraph import Graph, GraphStore
from tallygraph.models import INVOICE_GRAPH
from tallygraph.session import HOT_KEY_ROWS, PIECE_SIZE, TIES_PER_BATCH
from tests.comparison import sorted_rows

# Force small inputs through the code paths used at scale: shuffle joins, multiple partitions, multiple batches
# per task, document chunking and hot-key handling.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    PIECE_SIZE.key: "8",
    HOT_KEY_ROWS.key: "20",
    TIES_PER_BATCH.key: "16",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_dataframe(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def open_output_store(spark: SparkSession, out_dir: str) -> GraphStore:
    return GraphStore.open(spark, f"{out_dir}/graph", INVOICE_GRAPH)


def contents(graph: Graph) -> dict[str, list[tuple]]:
    return {name: sorted_rows(df) for name, df in graph.tables.items()}


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written by all jobs that ``action`` triggers."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in _collect_task_metrics(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files, including scratch tables, by all jobs that ``action`` triggers."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    )


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` with a temporary Spark event log and return the metrics of every task."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as log_file:
            return [
                event["Task Metrics"]
                for event in map(json.loads, log_file)
                if "Task Metrics" in event
            ]
