"""Persist a graph as a named dataset of node and edge tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallygraph.graph import ChangeResult, Graph
from tallygraph.schema import EdgeType, GraphSchema, NodeType
from tallygraph.sources.dataset import Dataset
from tallygraph.workspace import read_folders


class GraphStore(Dataset):
    """The graph stored at ``path``, along with the quarantine and other auxiliary tables written by its jobs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: GraphSchema,
        version: int | None = None,
    ) -> None:
        super().__init__(spark, path, version)
        self.schema = schema
        self._opened: dict[int, Graph] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: GraphSchema,
        version: int | None = None,
    ) -> "GraphStore":
        """Open an existing graph. Raises if there is none, whereas the constructor initializes an empty one."""
        store = cls(spark, path, schema, version)
        if not store.version:
            raise FileNotFoundError(f"no graph has been completely saved at {path}")
        return store

    @property
    def graph(self) -> Graph:
        """The committed graph."""
        if self.version not in self._opened:
            self._opened = {
                self.version: Graph(
                    self.schema, *map(self._rows_of, self.schema.elements)
                )
            }
        return self._opened[self.version]

    def new_key_prefix(self) -> str:
        """Return an unused prefix, such as 'g3', for the child keys in the next commit.

        It is derived from the commit version, so keys are deterministic for the same job and graph. Externally
        generated keys may use any prefix, hence the collision check, which Parquet statistics usually make cheap.
        """
        candidate = self.version + 1
        while not self.graph.child_ends.filter(
            col("src").startswith(f"g{candidate}:")
        ).isEmpty():
            candidate += 1
        return f"g{candidate}"

    def apply(self, change: ChangeResult) -> DataFrame:
        """Commit a change made to ``self.graph`` and return its outcome. Unchanged tables are not rewritten."""
        stored_tables = self.graph.tables
        changed_tables = {
            name: df.select(stored_tables[name].columns)
            for name, df in change.graph.tables.items()
            if df is not stored_tables[name] and name not in change.appended
        }
        written = self.write(
            replace=changed_tables, append=change.appended | change.findings
        )
        self.commit(
            {**change.report, **{name: written[name].count for name in change.findings}}
        )
        return change.outcome

    def _rows_of(self, element: NodeType | EdgeType) -> DataFrame:
        if element.table in self:
            return self.read(element.table)
        return read_folders(self.spark, [], StructType.fromDDL(element.ddl))
