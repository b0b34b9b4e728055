"""Shared job helpers for resolving output folders, opening the graph store and formatting results."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tallygraph.functions.scalars import conditional_array
from tallygraph.graph import Graph
from tallygraph.models import INVOICE_GRAPH
from tallygraph.schema import EdgeType, NodeType
from tallygraph.sources import filesystem
from tallygraph.sources.graph_store import GraphStore
from tallygraph.sources.tables import get_table_paths
from tallygraph.workspace import make_unique_path

logger = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a unique path in the shared workspace."""
    folder = (out_dir or make_unique_path(spark, "output")).rstrip("/")
    logger.info("writing to %s", folder)
    return folder


def open_invoice_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    needs: Collection[NodeType | EdgeType] = INVOICE_GRAPH.elements,
) -> GraphStore:
    """Open the graph store in ``out_dir``, initialized from the graph tables in ``data_dir``.

    Only the tables listed in ``needs`` are required. The others are included if they exist.
    """
    store = GraphStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/graph", INVOICE_GRAPH
    )
    for element in INVOICE_GRAPH.elements:
        paths = get_table_paths(spark, data_dir, element.table)
        initial_paths = [
            path for path in paths if element in needs or filesystem.exists(spark, path)
        ]
        store.declare(element.table, element.ddl, adopt=initial_paths)
    return store


def explode_matching_filters(conditions: Mapping[str, Column]) -> Column:
    """Explode the names of the matching conditions into rows, so that multiple filters share one scan."""
    return explode(
        conditional_array(
            (condition, lit(name)) for name, condition in conditions.items()
        )
    )


def union_graph_tables(graph: Graph) -> DataFrame:
    """Union the node and edge tables, adding ``element`` and renaming each key (``src`` for edges) to ``node_key``."""
    schema = graph.schema

    def tag_rows(element: str, df: DataFrame, key: str) -> DataFrame:
        return df.withColumnRenamed(key, "node_key").select(
            lit(element).alias("element"), "*"
        )

    return (
        tag_rows(schema.parent.name, graph.parents, schema.parent.key)
        .unionByName(
            tag_rows(schema.child.name, graph.children, schema.child.key),
            allowMissingColumns=True,
        )
        .unionByName(
            tag_rows(schema.edge.name, graph.edges, "src"), allowMissingColumns=True
        )
    )
