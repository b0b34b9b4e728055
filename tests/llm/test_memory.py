"""Tests that Python tasks process text in small batches and release freed memory. All texts are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, repeat

from tallygraph.llm import frames
from tallygraph.llm.text import CHUNK_BYTES
from tests.support import settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_max_batch_bytes(spark) -> int:
    """Return the size in bytes of the largest text batch a task receives from a 20 MB input."""
    texts_df = spark.range(2000, numPartitions=1).select(
        repeat(lit("some text "), 1000).alias("text")
    )
    sizes_df = frames.compute_text_columns(
        texts_df,
        lambda chunk: {"held": np.full(len(chunk), chunk.buffers()[2].size)},
        "held long",
    )
    row_count, max_bytes = sizes_df.agg(count("*"), F.max("held")).first()
    assert row_count == 2000
    return max_bytes


def test_default_batch_size_is_under_three_chunks(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    assert measure_max_batch_bytes(spark) < 3 * CHUNK_BYTES


def test_session_batch_size_overrides_default(spark):
    with settings(spark, {MAX_BATCH_BYTES_KEY: str(8 * CHUNK_BYTES)}):
        assert measure_max_batch_bytes(spark) > 7 * CHUNK_BYTES


def test_task_releases_freed_memory_to_os(spark, monkeypatch):
    def get_rss_mb() -> int:
        return (
            int(Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0])
            >> 10
        )

    def fragment_heap(batches):
        blocks = [b"x" * (20_000 + n % 7) for n in range(10_000)]
        # Live blocks between the freed ones prevent the allocator from trimming the heap automatically.
        live_blocks.extend(blocks[::100])
        yield pa.record_batch({"peak": [get_rss_mb()]})

    live_blocks, df = [], spark.range(1)
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda self, func, schema: list(func(iter([])))
    )
    (batch,) = frames.map_texts(df, fragment_heap, "peak bigint")
    assert get_rss_mb() < batch["peak"][0].as_py() - 150
