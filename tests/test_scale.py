"""Tests for query plan scalability and hot key skew handling."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, spark_partition_id, when, xxhash64

from tallygraph.operators.keyed import lookup
from tallygraph.operators.nesting import nest
from tallygraph.operators.windows import apply_window_functions
from tallygraph.plans import reads, traversals
from tallygraph.plans.catalog import JOBS, discover_jobs
from tallygraph.session import warn_if_skew_is_hidden
from tests.support import executed_plan, settings

NUM_ROWS = 90_000

# Spark's partition size thresholds, scaled down to the test data. As in a default session, skew splitting is not forced.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    with settings(spark, SCALED_DOWN_CONF):
        yield spark.range(NUM_ROWS, numPartitions=12).select(
            "id", key.alias("key"), xxhash64("id").alias("noise")
        )


def largest_partition_fraction(df: DataFrame) -> float:
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / NUM_ROWS
    )


def test_lookup_splits_hot_key_when_plain_join_cannot(hot_rows):
    def measure_join_skew(join_fn):
        return largest_partition_fraction(
            join_fn(hot_rows, hot_rows.groupBy("key").count(), "key").where(
                "noise <> count"
            )
        )

    assert measure_join_skew(DataFrame.join) > 1 / 3
    assert measure_join_skew(lookup) < 0.1


def test_lookup_splits_hot_key_with_thousands_of_shuffle_partitions(spark, hot_rows):
    df = hot_rows.withColumn("key", when(col("key") == 0, 0).otherwise(col("id")))
    conf = {
        "spark.sql.shuffle.partitions": "2100",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(
        spark, conf | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    ):
        assert (
            largest_partition_fraction(
                lookup(df, df.groupBy("key").count(), "key").where("noise <> count")
            )
            < 0.1
        )


def test_warns_once_when_cluster_cannot_detect_skew(caplog):
    context = Mock(master="yarn", getConf=dict)
    warn_if_skew_is_hidden(context)
    warn_if_skew_is_hidden(context)
    assert caplog.text.count("accurateBlockSkewedFactor=5") == 1


def test_nest_splits_hot_parent_into_bounded_chunks(spark, hot_rows):
    chunks_df = nest(
        spark.range(1000).toDF("key"),
        hot_rows,
        "key",
        "id",
        col("noise"),
        piece_size=500,
    )
    max_chunk_size, total_entries = chunks_df.agg(
        F.max(size("entries")), F.sum(size("entries"))
    ).first()
    assert max_chunk_size < 600
    assert total_entries == NUM_ROWS


def test_window_over_hot_key_is_distributed_across_blocks(hot_rows):
    numbered_df = apply_window_functions(
        hot_rows, "key", ["id"], running={"place": lit(1)}
    )
    assert (
        numbered_df.agg(F.max("place")).first()[0]
        == hot_rows.where("key = 0").count()
        >= NUM_ROWS / 3
    )
    blocks_df = hot_rows.sparkSession.read.schema("id bigint").parquet(
        *numbered_df.inputFiles()
    )
    assert (
        blocks_df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
        < 0.1 * NUM_ROWS
    )


@pytest.mark.parametrize("name", discover_jobs(reads) | discover_jobs(traversals))
def test_reads_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, awkward_dir, cluster_like, name
):
    plan = executed_plan(JOBS[name](spark, awkward_dir))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|Broadcast", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = executed_plan(traversals.where_some(spark, awkward_dir))
    assert "GreaterThan(total,50.0)" in plan
    assert "ReadSchema: struct<uid:string,total:double>" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, awkward_dir, cluster_like):
    assert re.search(
        r"WindowGroupLimit .*, 3, Partial",
        executed_plan(traversals.top_items(spark, awkward_dir)),
    )
    assert "TakeOrderedAndProject(limit=300" in executed_plan(
        reads.limit_offset(spark, awkward_dir)
    )
