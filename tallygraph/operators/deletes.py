"""Delete nodes and their edges. Nodes are specified as single-column DataFrames of keys."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from tallygraph.functions.scalars import null_as_false, named
from tallygraph.graph import ChangeResult, Graph
from tallygraph.operators.keyed import lookup
from tallygraph.schema import NodeType
from tallygraph.workspace import MaterializedTable, measure, run_concurrently


def drop_nodes(graph: Graph, parent_keys: DataFrame, child_keys: DataFrame) -> Graph:
    """Return the graph without the specified nodes and their edges."""
    schema = graph.schema

    def exclude_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
        return lookup(df, keys.toDF(column).distinct(), column, "left_anti").select(
            df.columns
        )

    return Graph(
        schema,
        parents=exclude_keys(graph.parents, schema.parent.key, parent_keys),
        children=exclude_keys(graph.children, schema.child.key, child_keys),
        edges=exclude_keys(
            exclude_keys(graph.edges, "dst", parent_keys), "src", child_keys
        ),
    )


def delete(graph: Graph, parent_keys: DataFrame, child_keys: DataFrame) -> ChangeResult:
    """Delete the specified nodes and all edges left dangling. Null, unknown and duplicate keys are tolerated.

    Deletes do not cascade to neighbours, so children can be orphaned. The outcome has a row per original node:
    ``node_type``, ``node_key``, a ``deleted`` flag, ``edges_before`` and ``edges_after``.
    """
    schema = graph.schema
    absent_parents, absent_children = run_concurrently(
        graph.edges.sparkSession,
        [
            partial(
                _find_deleted_or_missing_keys,
                graph.parent_ends,
                parent_keys,
                graph.edges.select("dst"),
            ),
            partial(
                _find_deleted_or_missing_keys,
                graph.child_ends,
                child_keys,
                graph.edges.select("src"),
            ),
        ],
    )

    # Each flag is true if the endpoint is being deleted, false if it was already missing, and null if it is retained.
    flagged = lookup(
        graph.edges, absent_parents.rows.toDF("dst", "_parent"), "dst", "left"
    )
    flagged = lookup(flagged, absent_children.rows.toDF("src", "_child"), "src", "left")
    flags = {
        "dangling": null_as_false(~col("_parent") | ~col("_child")),
        "stays": col("_parent").isNull() & col("_child").isNull(),
    }
    edges = measure(
        flagged.select(*schema.edge.columns, *named(flags)),
        **{flag: count_if(flag) for flag in flags}
    )
    edges_removed = edges.count - edges.metrics["stays"]

    updated_graph, node_reports = graph, []
    if edges_removed:
        updated_graph = updated_graph.with_rows(
            schema.edge, edges.rows.filter("stays").select(schema.edge.columns)
        )
    for node_type, endpoint, absent in (
        (schema.parent, "dst", absent_parents),
        (schema.child, "src", absent_children),
    ):
        nodes = _mark_deleted(graph, node_type, absent)
        node_reports.append(
            _build_deletion_report(
                node_type, nodes, edges.rows.filter(~col("dangling")), endpoint
            )
        )
        if absent.metrics["deleted"]:
            updated_graph = updated_graph.with_rows(
                node_type, nodes.filter(~col("deleted")).drop("deleted")
            )
    report = {
        "nodes_deleted": absent_parents.metrics["deleted"]
        + absent_children.metrics["deleted"],
        "edges_deleted": edges_removed - edges.metrics["dangling"],
    }
    return ChangeResult(
        updated_graph, reduce(DataFrame.union, node_reports), report=report
    )


def _find_deleted_or_missing_keys(
    stored: DataFrame, requested: DataFrame, edge_ends: DataFrame
) -> MaterializedTable:
    """Return each referenced ``key`` with no node after the delete. ``deleted`` is true if the node existed."""

    def tag_keys(keys: DataFrame, is_stored: bool, is_requested: bool) -> DataFrame:
        return keys.toDF("key").withColumns(
            {"stored": lit(is_stored), "requested": lit(is_requested)}
        )

    tagged = tag_keys(stored, True, False).union(tag_keys(requested, False, True))
    keys = (
        tagged.union(tag_keys(edge_ends, False, False))
        .groupBy("key")
        .agg(
            bool_or("stored").alias("deleted"), bool_or("requested").alias("requested")
        )
    )
    absent_keys = keys.filter(col("requested") | ~col("deleted")).drop("requested")
    return measure(absent_keys, deleted=count_if("deleted"))


def _mark_deleted(
    graph: Graph, node_type: NodeType, absent_keys: MaterializedTable
) -> DataFrame:
    flagged = graph.nodes(node_type).join(
        absent_keys.rows.toDF(node_type.key, "deleted"), node_type.key, "left"
    )
    return flagged.fillna(False, ["deleted"])


def _build_deletion_report(
    node_type: NodeType, nodes: DataFrame, edges: DataFrame, endpoint: str
) -> DataFrame:
    degrees = edges.groupBy(col(endpoint).alias("node_key")).agg(
        count("*").alias("edges_before"), count_if("stays").alias("edges_after")
    )
    report = nodes.select(
        lit(node_type.name).alias("node_type"),
        col(node_type.key).alias("node_key"),
        "deleted",
    )
    return report.join(degrees, "node_key", "left").fillna(0)
