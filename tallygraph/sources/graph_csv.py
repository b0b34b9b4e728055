"""Read and write graphs as CSV for graph database bulk importers, with one folder per node and edge type.

Headers include type annotations, such as ``id:ID(Invoice)``, ``price:double``, ``:LABEL``, ``:START_ID(InvoiceItem)``
and ``:TYPE``. Each node type has its own ID space, since parent and child keys may collide.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallygraph.graph import Graph
from tallygraph.schema import CsvTable, EdgeType, Field, GraphSchema, NodeType
from tallygraph.sources import filesystem
from tallygraph.sources.csv_files import read_csv, write_csv
from tallygraph.workspace import run_concurrently

_SUCCESS_MARKER = "_SUCCESS"


def write_graph_csv(graph: Graph, path: str) -> None:
    """Write all three tables under a new ``path`` without a shuffle, then write a ``_SUCCESS`` marker."""
    schema = graph.schema
    spark = graph.edges.sparkSession
    tables = {
        schema.parent.table: _to_node_records(graph.parents, schema.parent),
        schema.child.table: _to_node_records(graph.children, schema.child),
        schema.edge.table: _to_edge_records(graph.edges, schema),
    }
    run_concurrently(
        spark,
        [
            partial(write_csv, records, f"{path}/{name}")
            for name, records in tables.items()
        ],
    )
    filesystem.publish_text(spark, f"{path}/{_SUCCESS_MARKER}", "")


def read_graph_csv(spark: SparkSession, path: str, schema: GraphSchema) -> Graph:
    """Read a graph exported by ``write_graph_csv``. Fails on an incomplete export or a malformed record."""
    if _SUCCESS_MARKER not in filesystem.list_names(spark, path):
        raise FileNotFoundError(f"no graph has been completely exported to {path}")

    def read_table(element: NodeType | EdgeType) -> DataFrame:
        column_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(element.ddl)
        }
        table = CsvTable(
            element.table,
            "part-*.csv",
            {**column_types, "_label": "string"},
            element.columns[0],
        )
        return read_csv(spark, f"{path}/{element.table}", table).drop("_label")

    return Graph(
        schema,
        *run_concurrently(
            spark, [partial(read_table, element) for element in schema.elements]
        ),
    )


def _to_node_records(nodes: DataFrame, node_type: NodeType) -> DataFrame:
    header = [
        f"{node_type.key}:ID({node_type.name})",
        *map(_format_header_field, node_type.value_fields),
        ":LABEL",
    ]
    return nodes.select(*node_type.columns, lit(";".join(node_type.labels))).toDF(
        *header
    )


def _to_edge_records(edges: DataFrame, schema: GraphSchema) -> DataFrame:
    endpoint_columns = [
        f":START_ID({schema.child.name})",
        f":END_ID({schema.parent.name})",
    ]
    header = [
        *endpoint_columns,
        *map(_format_header_field, schema.edge.fields),
        ":TYPE",
    ]
    return edges.select(*schema.edge.columns, lit(schema.edge.name)).toDF(*header)


def _format_header_field(field: Field) -> str:
    return f"{field.name}:{field.kind.stored_type}"
