"""Repair a stored graph by restoring exactly one edge per child and merging duplicate children."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallygraph.functions.aggregates import count_by_value
from tallygraph.graph import EDGE_KEYS, ChangeResult, Graph
from tallygraph.operators.constraints import (
    cardinality_violations,
    without_dangling_edges,
)
from tallygraph.operators.keyed import flag_known_keys, max_per_key, lookup
from tallygraph.operators.updates import merge_into
from tallygraph.schema import EdgeType
from tallygraph.workspace import (
    MaterializedTable,
    materialize,
    measure,
    run_concurrently,
)


def repair_links(graph: Graph, hint: str) -> ChangeResult:
    """Relink each child with zero or multiple edges to the single parent referenced by its ``hint`` column.

    The new edge takes the maximum values of the child's existing edges to that parent. The outcome lists each such
    child as ``src`` with ``edges_before``, the new edge and the ``action``: 'repaired', or 'unresolved' if the
    hint matches no stored parent. Unresolved children are left unchanged.
    """
    edge_type = graph.schema.edge
    violations = cardinality_violations(graph).select(
        graph.schema.child.key, hint, "edge_count"
    )
    violations = materialize(
        flag_known_keys(
            violations.toDF("src", "dst", "edges_before"),
            graph.parent_ends,
            "dst",
            "_resolved",
        )
    )
    is_resolved = col("_resolved")
    existing_edges = _deduplicate_edges(
        lookup(graph.edges, violations.filter(is_resolved), EDGE_KEYS, "left_semi"),
        edge_type,
    )
    outcome_columns = {
        "action": when(is_resolved, "repaired").otherwise("unresolved"),
        "dst": when(is_resolved, col("dst")),
    }
    outcome = measure(
        violations.join(existing_edges, EDGE_KEYS, "left")
        .withColumns(outcome_columns)
        .drop("_resolved"),
        **count_by_value("action", "repaired", "unresolved"),
    )
    repaired = outcome.rows.filter(col("action") == "repaired")
    change = ChangeResult(graph, outcome.rows, {}, outcome.metrics)
    return merge_into(
        change, edge_type, repaired, "src", overwrites=outcome.metrics["repaired"]
    )


def merge_duplicates(graph: Graph) -> ChangeResult:
    """Deduplicate children on all value columns, keeping the one with the lowest key.

    The surviving child gets one edge to each parent of its duplicate group. The outcome lists each removed child
    as ``src`` with the ``kept`` key, the ``group_size`` and the surviving child's ``parent_count``.
    Dangling edges are dropped.
    """
    key = graph.schema.child.key
    tasks = [
        partial(_find_duplicate_children, graph),
        partial(without_dangling_edges, graph),
    ]
    duplicates, graph = run_concurrently(graph.edges.sparkSession, tasks)
    removed = duplicates.rows.filter(col("src") != col("kept"))

    remapped_edges = lookup(graph.edges, duplicates.rows, "src").withColumn(
        "src", col("kept")
    )
    merged_edges = materialize(_deduplicate_edges(remapped_edges, graph.schema.edge))
    if duplicates.count:
        edges = lookup(graph.edges, duplicates.rows, "src", "left_anti").unionByName(
            merged_edges
        )
        children = graph.children.join(
            removed.withColumnRenamed("src", key), key, "left_anti"
        )
        graph = replace(graph, children=children, edges=edges)

    parent_counts = merged_edges.groupBy(col("src").alias("kept")).agg(
        count("*").alias("parent_count")
    )
    outcome = lookup(removed, parent_counts, "kept", "left").fillna(0)
    return ChangeResult(graph, outcome, {}, duplicates.metrics)


def _find_duplicate_children(graph: Graph) -> MaterializedTable:
    """Return every child in a duplicate group as ``src``, with the group's ``kept`` key and ``group_size``."""
    key = graph.schema.child.key
    value_columns = graph.schema.child.value_columns
    groups = graph.children.groupBy(value_columns).agg(
        F.min(key).alias("kept"), count("*").alias("group_size")
    )
    duplicates = lookup(
        graph.children,
        groups.filter(col("group_size") > 1),
        value_columns,
        nulls_match=True,
    )
    key_mapping = duplicates.select(col(key).alias("src"), "kept", "group_size")
    return measure(key_mapping, nodes_deleted=count_if(col("src") != col("kept")))


def _deduplicate_edges(edges: DataFrame, edge_type: EdgeType) -> DataFrame:
    return max_per_key(edges.select(edge_type.columns), EDGE_KEYS)
