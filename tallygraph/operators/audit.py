"""Validate a stored graph against all schema constraints, since other programs may have written its tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, when

from tallygraph.functions.scalars import stored_value_violation
from tallygraph.graph import Graph
from tallygraph.operators.constraints import cardinality_violations
from tallygraph.operators.keyed import flag_known_keys, lookup
from tallygraph.operators.validation import build_error_array
from tallygraph.schema import NodeType


def graph_violations(graph: Graph, parent_copy: str | None = None) -> DataFrame:
    """Return all schema violations as ``element``, ``node_key`` (``src`` for edges), ``path`` and ``rule``.

    Node rules are 'repeated_key', 'missing' and 'not_finite', plus 'one_parent' for children. An edge is reported as
    'dangling' for each missing endpoint. If children store their parent's key in the column ``parent_copy``, an edge
    to a different parent is reported as 'disagrees'.
    """
    schema = graph.schema
    cardinality_checks = [(lit(schema.edge.name), lit("one_parent"))]
    violations = [
        *_node_violations(graph.parents, schema.parent),
        *_node_violations(graph.children, schema.child),
        _explode_violations(
            cardinality_violations(graph),
            schema.child.name,
            schema.child.key,
            cardinality_checks,
        ),
        _edge_violations(graph, parent_copy),
    ]
    return reduce(DataFrame.union, violations)


def _node_violations(nodes: DataFrame, node_type: NodeType) -> list[DataFrame]:
    key = col(node_type.key)
    checks = [(lit(node_type.key), when(key.isNull(), "missing"))]
    checks += [
        (lit(field.column), stored_value_violation(col(field.column), field))
        for field in node_type.value_fields
    ]
    duplicates = (
        nodes.filter(key.isNotNull()).groupBy(key).count().filter(col("count") > 1)
    )
    return [
        _explode_violations(nodes, node_type.name, node_type.key, checks),
        _explode_violations(
            duplicates,
            node_type.name,
            node_type.key,
            [(lit(node_type.key), lit("repeated_key"))],
        ),
    ]


def _edge_violations(graph: Graph, parent_copy: str | None) -> DataFrame:
    # Deduplicate the join keys: their uniqueness is being audited, so it cannot be assumed here.
    parent_key = col(parent_copy) if parent_copy else lit(None).cast("string")
    children = graph.children.groupBy(col(graph.schema.child.key).alias("src")).agg(
        F.min(parent_key).alias("_copy")
    )
    flagged_edges = flag_known_keys(
        graph.edges, graph.parent_ends.distinct(), "dst", "_has_parent"
    )
    flagged_edges = lookup(
        flagged_edges, children.withColumn("_has_child", lit(True)), "src", "left"
    )
    checks = [
        (lit("src"), when(col("_has_child").isNull(), "dangling")),
        (
            lit("dst"),
            when(~col("_has_parent"), "dangling").when(
                col("dst") != col("_copy"), "disagrees"
            ),
        ),
    ]
    return _explode_violations(flagged_edges, graph.schema.edge.name, "src", checks)


def _explode_violations(
    df: DataFrame, element: str, key: str, checks: list[tuple[Column, Column]]
) -> DataFrame:
    return df.select(
        lit(element).alias("element"),
        col(key).alias("node_key"),
        inline(build_error_array(checks)),
    )
