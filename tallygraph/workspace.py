"""Materialize intermediate tables in the cluster's shared folder.

Results reused across jobs or loop iterations are written as Parquet and read back.
Unlike a cache, the files survive executor loss and give Spark accurate size statistics, so it
broadcasts a table only if it is under the session's broadcast threshold and shuffles it otherwise.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallygraph.functions.scalars import named
from tallygraph.sources import filesystem

_WRITE_OPTIONS = {"parquet": {}, "json": {"ignoreNullFields": "false"}}
_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}

# Track the folder backing each scratch DataFrame, and the folders created in the innermost ``scratch_scope``.
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope_folders: ContextVar[set[str] | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class MaterializedTable:
    """A table read back from ``path``, with its row count and any metrics collected during the write."""

    rows: DataFrame
    path: str
    count: int
    metrics: dict[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallygraph-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tallygraph/{prefix}-{uuid.uuid4().hex}"


def read_folders(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all ``paths`` in a single scan, or return an empty DataFrame if there are none."""
    if not paths:
        return (
            spark.range(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )
    return spark.read.load(paths, file_format, schema, **_READ_OPTIONS[file_format])


def write_folder(
    rows: DataFrame, path: str, file_format: str = "parquet", **metrics: Column
) -> MaterializedTable:
    """Write ``rows`` to a new folder, computing the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, F.count("*").alias("_rows"), *named(metrics)
    )
    observed_df.write.save(path, file_format, **_WRITE_OPTIONS[file_format])
    values = dict(observation.get)
    row_count = values.pop("_rows")
    return MaterializedTable(
        read_folders(rows.sparkSession, [path], rows.schema, file_format),
        path,
        row_count,
        values,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once into a scratch table and return a DataFrame that reads it.

    The table exists until it is released, its ``scratch_scope`` exits or the application ends.
    """
    folder = _make_scratch_folder(rows.sparkSession)
    rows.write.parquet(f"{folder}/rows")
    scratch_df = read_folders(rows.sparkSession, [f"{folder}/rows"], rows.schema)
    _scratch_folder_by_df[scratch_df] = folder
    return scratch_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def measure(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``rows``, also collecting the row count and the aggregates in ``metrics``."""
    folder = _make_scratch_folder(rows.sparkSession)
    written = write_folder(rows, f"{folder}/rows", **metrics)
    _scratch_folder_by_df[written.rows] = folder
    return written


def release_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames in ``dfs`` are ignored."""
    for df in dfs:
        if df in _scratch_folder_by_df:
            filesystem.remove_temporary_folder(
                df.sparkSession, _scratch_folder_by_df.pop(df)
            )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all scratch tables created inside the block when it exits.

    Yields a function that materializes a result if needed and transfers its ownership to the enclosing scope.
    """
    outer_folders = _scratch_scope_folders.get()
    scope_folders = set()

    def retain(rows: DataFrame) -> DataFrame:
        scratch_df = rows if rows in _scratch_folder_by_df else materialize(rows)
        if _scratch_folder_by_df[scratch_df] in scope_folders:
            scope_folders.remove(_scratch_folder_by_df[scratch_df])
            if outer_folders is not None:
                outer_folders.add(_scratch_folder_by_df[scratch_df])
        return scratch_df

    token = _scratch_scope_folders.set(scope_folders)
    try:
        yield retain
    finally:
        _scratch_scope_folders.reset(token)
        for folder in scope_folders:
            filesystem.remove_temporary_folder(spark, folder)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps concurrently so straggler tasks do not leave the cluster idle. Returns their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has at most one split per core, as it may be a single row group."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


class ScratchTable:
    """An append-only scratch table that accumulates one part per loop iteration."""

    def __init__(self) -> None:
        self._parts: list[MaterializedTable] = []

    def append(self, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        """Write ``rows`` as a new part and return it."""
        self._parts.append(measure(rows, **metrics))
        return self._parts[-1]

    def read(self) -> DataFrame:
        """Read all parts written so far. Requires at least one part."""
        first_df = self._parts[0].rows
        return read_folders(
            first_df.sparkSession, [part.path for part in self._parts], first_df.schema
        )


def _make_scratch_folder(spark: SparkSession) -> str:
    folder = filesystem.make_temporary_folder(
        spark, f"{get_shared_folder(spark)}/tallygraph"
    )
    if (scope_folders := _scratch_scope_folders.get()) is not None:
        scope_folders.add(folder)
    return folder
