"""Load relational tables into a schema-validated property graph on Spark, then query and update it."""

import sys

from pyspark import cloudpickle

from tallygraph.graph import Graph, Hop
from tallygraph.schema import (
    CsvTable,
    EdgeType,
    Field,
    GraphSchema,
    Kind,
    NodeType,
    SourceMapping,
)
from tallygraph.session import build_session
from tallygraph.sources.graph_store import GraphStore

__all__ = [
    "CsvTable",
    "EdgeType",
    "Field",
    "Graph",
    "GraphSchema",
    "GraphStore",
    "Hop",
    "Kind",
    "NodeType",
    "SourceMapping",
    "build_session",
]

# Pickle executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
