"""A graph backed by three DataFrames, with edge traversal in both directions."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tallygraph.schema import EdgeType, GraphSchema, NodeType

# Edge endpoint columns: ``src`` is the child key and ``dst`` is the parent key.
EDGE_KEYS = ["src", "dst"]


@dataclass(frozen=True, eq=False)
class Hop:
    """A single-hop traversal from ``start`` to ``end`` nodes. ``edges`` joins to them on ``start_key`` and ``end_key``.

    The optional ``adjacency`` table has one row per connected pair with the end node's columns, so reads can skip
    the join. It is not copied by ``dataclasses.replace``, because the copy may use different tables.
    """

    start: DataFrame
    start_key: str
    edges: DataFrame
    end: DataFrame
    end_key: str
    adjacency: DataFrame | None = field(default=None, init=False)

    def with_adjacency(self, adjacency: DataFrame) -> "Hop":
        """Return a copy of this hop with a precomputed join of its edges and end nodes."""
        hop = replace(self)
        object.__setattr__(hop, "adjacency", adjacency)
        return hop


@dataclass(frozen=True, eq=False)
class Graph:
    """Parent nodes, child nodes and the edges from child (``src``) to parent (``dst``).

    Node keys are unique. Edges are unconstrained: they may be duplicated or dangling, and a child may have
    no parent or multiple parents.
    """

    schema: GraphSchema
    parents: DataFrame
    children: DataFrame
    edges: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The parent, child and edge DataFrames, keyed by table name."""
        names = [element.table for element in self.schema.elements]
        return dict(zip(names, (self.parents, self.children, self.edges), strict=True))

    @property
    def to_children(self) -> Hop:
        """The hop from each parent to its children."""
        return Hop(
            self.parents,
            self.schema.parent.key,
            self._keyed_edges,
            self.children,
            self.schema.child.key,
        )

    @property
    def to_parent(self) -> Hop:
        """The hop from each child to its parent, or to all its parents if the data violates cardinality."""
        return Hop(
            self.children,
            self.schema.child.key,
            self._keyed_edges,
            self.parents,
            self.schema.parent.key,
        )

    @property
    def parent_ends(self) -> DataFrame:
        """Parent keys aliased to ``dst`` for joining to edges."""
        return self.parents.select(self.schema.parent.key).toDF("dst")

    @property
    def child_ends(self) -> DataFrame:
        """Child keys aliased to ``src`` for joining to edges."""
        return self.children.select(self.schema.child.key).toDF("src")

    def nodes(self, node_type: NodeType) -> DataFrame:
        """Return all nodes of the given parent or child type."""
        return self.tables[node_type.table]

    def with_rows(self, element: NodeType | EdgeType, df: DataFrame) -> "Graph":
        """Return a copy of this graph with the table for ``element`` replaced by ``df``."""
        return Graph(self.schema, *(self.tables | {element.table: df}).values())

    def plus(self, new_rows: Mapping[str, DataFrame]) -> "Graph":
        """Return a copy of this graph with ``new_rows`` appended to the named tables."""
        combined_dfs = (
            df.unionByName(new_rows[name]) if name in new_rows else df
            for name, df in self.tables.items()
        )
        return Graph(self.schema, *combined_dfs)

    @property
    def _keyed_edges(self) -> DataFrame:
        return self.edges.withColumnsRenamed(
            {"src": self.schema.child.key, "dst": self.schema.parent.key}
        )


@dataclass(frozen=True, eq=False)
class ChangeResult:
    """The result of a bulk change.

    ``graph`` is the updated graph and ``outcome`` records the status of each request or node.
    ``findings`` holds named tables that need review, such as rejected requests.
    ``appended`` holds the new rows of tables with append-only changes, so saving can avoid a full rewrite.
    """

    graph: Graph
    outcome: DataFrame
    findings: dict[str, DataFrame] = field(default_factory=dict)
    report: dict[str, int] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
