"""A folder of tables with atomic multi-table commits.

Spark commits one table at a time, but a graph's tables must stay consistent with each other. Each table is
therefore written to a new folder, and a small versioned manifest in ``_commits`` lists each table's folders.
Readers use the latest manifest. A job that fails before committing leaves no visible data, and
existing files are never modified.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygraph.sources import filesystem
from tallygraph.workspace import (
    MaterializedTable,
    read_folders,
    run_concurrently,
    write_folder,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """Table metadata. ``parts`` lists folders inside the dataset, and ``adopted`` lists external paths."""

    schema: dict[str, Any]
    file_format: str = "parquet"
    adopted: Sequence[str] = ()
    parts: Sequence[str] = ()
    rows_in_parts: int = 0

    def with_part(self, part: str, written: MaterializedTable) -> "Table":
        """Return a copy with ``part`` appended and its schema merged in. Columns missing from a part read as null.

        An empty part is skipped unless the table has no other paths.
        """
        schema = StructType.fromJson(self.schema).toNullable()
        if schema != written.rows.schema:
            empty_df = read_folders(written.rows.sparkSession, [], schema)
            schema = empty_df.unionByName(written.rows, allowMissingColumns=True).schema
        parts = (
            [*self.parts, part]
            if written.count or not (self.parts or self.adopted)
            else self.parts
        )
        return Table(
            schema.jsonValue(),
            self.file_format,
            self.adopted,
            parts,
            self.rows_in_parts + written.count,
        )


class Dataset:
    """A snapshot of the tables at ``path`` as of ``version`` (default: latest), advanced by this object's commits.

    ``report`` holds the committing job's report, and ``batches`` maps each stream to its last committed batch ID.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(filesystem.read_text(spark, self._commit_file(self.version)))
            if self.version
            else {}
        )
        self.report: dict[str, Any] = manifest.get("report", {})
        self.batches: dict[str, int] = manifest.get("batches", {})
        self.tables = {
            name: Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self._pending: dict[str, Table] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str, adopted: bool = True) -> list[str]:
        """Return the paths of a table's committed data, excluding external paths if ``adopted`` is false."""
        if name not in self:
            raise FileNotFoundError(f"{self.path} holds no committed table {name!r}")
        table = self.tables[name]
        managed_paths = [f"{self.path}/{name}/{part}" for part in table.parts]
        return [*table.adopted, *managed_paths] if adopted else managed_paths

    def read(self, name: str, adopted: bool = True) -> DataFrame:
        """Read a table from the paths returned by ``folders``."""
        folders = self.folders(name, adopted)
        table = self.tables[name]
        return read_folders(
            self.spark, folders, StructType.fromJson(table.schema), table.file_format
        )

    def count(self, name: str) -> int:
        """Return the committed row count, or 0 for a missing table. Runs a Spark job only if it has external files."""
        if name not in self:
            return 0
        return (
            self.read(name).count()
            if self.tables[name].adopted
            else self.tables[name].rows_in_parts
        )

    def changed_in(self, name: str) -> int:
        """Return the version that last modified a table's rows, or 0 if none did."""
        parts = self.tables[name].parts if name in self else ()
        return int(parts[-1].partition("-")[0]) if parts else 0

    def declare(self, name: str, ddl: str, adopt: Sequence[str] = ()) -> None:
        """Create a table if it does not exist, either empty or backed by the external Parquet files at ``adopt``.

        External files are not copied and must remain in place until the table is next replaced.
        """
        if name not in self:
            external_paths = [filesystem.qualify(self.spark, path) for path in adopt]
            self.tables[name] = Table(
                StructType.fromDDL(ddl).jsonValue(), adopted=external_paths
            )

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        file_format: str = "parquet",
        **metrics: Column,
    ) -> dict[str, MaterializedTable]:
        """Write table replacements and appends concurrently, computing ``metrics`` for each.

        The writes are not visible to readers until ``commit``.
        """
        replace, append = replace or {}, append or {}
        tables = {**replace, **append}
        part = f"{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        steps = [
            partial(
                write_folder, df, f"{self.path}/{name}/{part}", file_format, **metrics
            )
            for name, df in tables.items()
        ]
        written = dict(zip(tables, run_concurrently(self.spark, steps), strict=True))

        existing_tables = self.tables | self._pending
        for name, df in tables.items():
            is_append = name in append and name in existing_tables
            table = (
                existing_tables[name]
                if is_append
                else Table(df.schema.jsonValue(), file_format)
            )
            self._pending[name] = table.with_part(part, written[name])
        return written

    def commit(
        self,
        report: Mapping[str, Any] | None = None,
        batches: Mapping[str, int] | None = None,
    ) -> None:
        """Commit all pending writes, along with the job's ``report`` and the processed batch IDs in ``batches``.

        Raises ``FileExistsError`` if another job has committed concurrently, since the pending writes may be
        based on stale data.
        """
        report = dict(report or {})
        batches = {**self.batches, **(batches or {})}
        tables = self.tables | self._pending
        manifest = {
            "report": report,
            "batches": batches,
            "tables": {name: asdict(t) for name, t in tables.items()},
        }
        filesystem.publish_text(
            self.spark, self._commit_file(self.version + 1), json.dumps(manifest)
        )
        self.version += 1
        self.report, self.batches, self.tables, self._pending = (
            report,
            batches,
            tables,
            {},
        )
        logger.info("committed version %d of %s: %s", self.version, self.path, report)

    def save(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace ``tables`` and commit, recording each table's row count in the report."""
        written = self.write(replace=tables)
        self.commit({name: table.count for name, table in written.items()})

    def compact(self) -> None:
        """Rewrite tables with multiple parts or external files into evenly sized files, without changing the data."""
        fragmented_tables = [
            name
            for name, table in self.tables.items()
            if table.adopted or len(table.parts) > 1
        ]
        if fragmented_tables:
            self.save(
                {name: self.read(name).hint("rebalance") for name in fragmented_tables}
            )

    def _newest_version(self) -> int:
        names = filesystem.list_names(self.spark, f"{self.path}/_commits")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:06d}.json"
