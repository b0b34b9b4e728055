"""Validate a schemaless graph against a declared schema and migrate the conforming records.

Nodes are ``(node_id, labels, props)`` and edges ``(edge_type, src, dst, props)``, with ``props`` a JSON object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    lit,
    map_filter,
    map_keys,
    struct,
    transform,
    when,
)

from tallygraph.functions import json_values as J
from tallygraph.functions.aggregates import count_by_value
from tallygraph.functions.labels import add_labels, has_all_labels, has_any_label
from tallygraph.functions.scalars import evaluate_once, named
from tallygraph.graph import ChangeResult, Graph
from tallygraph.operators.constraints import find_duplicate_keys
from tallygraph.operators.keyed import lookup
from tallygraph.operators.validation import build_error_array
from tallygraph.schema import GraphSchema, NodeType
from tallygraph.workspace import materialize, measure

QUARANTINED_NODES = "quarantined_nodes"


def add_missing_labels(nodes: DataFrame, node_type: NodeType) -> DataFrame:
    """Add a node type's missing labels to nodes that have at least one of its labels."""
    labels = col("labels")
    merged_labels = when(
        has_any_label(labels, node_type.labels), add_labels(labels, node_type.labels)
    )
    return nodes.withColumn("labels", merged_labels.otherwise(labels))


def find_key_conflicts(nodes: DataFrame, node_type: NodeType) -> DataFrame:
    """Return nodes of a type with duplicate keys: ``node_id``, ``key_kind``, ``key`` and the number of ``copies``.

    As in a graph database, the integer 5 and the string '5' are different keys.
    """
    value = col("members")[node_type.key]
    key_columns = {
        "key_kind": when(J.as_text(value).isNull(), "integer").otherwise("string"),
        "key": J.as_id(value),
    }
    parsed_nodes = J.with_json_object(
        nodes.filter(_is_node_type(node_type)), "props", "members"
    )
    node_keys = parsed_nodes.select("node_id", evaluate_once(key_columns)).filter(
        col("key").isNotNull()
    )
    return find_duplicate_keys(materialize(node_keys), list(key_columns))


def parse_typed_nodes(
    nodes: DataFrame, schema: GraphSchema
) -> tuple[DataFrame, DataFrame]:
    """Parse ``nodes`` into parents and children, each with ``node_id``, the declared fields and ``faults``.

    Each validation error in ``faults`` has the property name as ``path`` and a ``rule``: 'missing', 'kind', 'date'
    or 'unknown'. A node with the labels of both types is treated as a parent.
    """
    is_parent = _is_node_type(schema.parent)
    is_child = ~is_parent & _is_node_type(schema.child)
    return _parse_properties(nodes.filter(is_parent), schema.parent), _parse_properties(
        nodes.filter(is_child), schema.child
    )


def migrate(nodes: DataFrame, edges: DataFrame, schema: GraphSchema) -> ChangeResult:
    """Build a typed graph from the conforming nodes, dropping their undeclared properties.

    The outcome lists each parent and child by ``node_id`` with its ``status`` and, if 'migrated', its ``parent_key``.
    Nodes are quarantined as 'invalid' if they fail validation; as 'duplicate' if a valid parent with a lower
    ``node_id`` has the same key; or as 'unlinked' if they are not linked to exactly one migrated parent.
    """
    key, status = schema.parent.key, col("status")
    is_invalid = exists("faults", lambda error: error["rule"] != "unknown")
    metrics = count_by_value("status", "migrated")
    raw_parents, raw_children = parse_typed_nodes(nodes, schema)

    raw_parents = materialize(raw_parents)
    canonical_ids = (
        raw_parents.filter(~is_invalid)
        .groupBy(key)
        .agg(F.min("node_id").alias("_holder"))
    )
    status_expr = (
        when(is_invalid, "invalid")
        .when(col("node_id") > col("_holder"), "duplicate")
        .otherwise("migrated")
    )
    parents = measure(
        lookup(raw_parents, canonical_ids, key, "left").withColumn(
            "status", status_expr
        ),
        **metrics
    )
    migrated_parents = parents.rows.filter(status == "migrated")

    links = _get_single_parent_links(
        edges, migrated_parents.select(col("node_id").alias("dst"), key), schema
    )
    status_expr = (
        when(is_invalid, "invalid")
        .when(col(key).isNull(), "unlinked")
        .otherwise("migrated")
    )
    children = measure(
        raw_children.join(links, "node_id", "left").withColumn("status", status_expr),
        **metrics
    )
    child_key = col("node_id").cast("string")
    migrated_children = children.rows.filter(status == "migrated").withColumn(
        schema.child.key, child_key
    )

    graph = Graph(
        schema,
        migrated_parents.select(schema.parent.columns),
        migrated_children.select(schema.child.columns),
        migrated_children.withColumnsRenamed(
            {schema.child.key: "src", key: "dst"}
        ).select(schema.edge.columns),
    )
    outcome_columns = [
        "node_id",
        "status",
        when(status == "migrated", col(key)).alias("parent_key"),
        "faults",
    ]
    outcome = parents.rows.select(outcome_columns).union(
        children.rows.select(outcome_columns)
    )
    quarantined_nodes = nodes.join(
        outcome.filter(status != "migrated").drop("parent_key"), "node_id"
    )
    report = {"migrated": parents.metrics["migrated"] + children.metrics["migrated"]}
    return ChangeResult(
        graph, outcome.drop("faults"), {QUARANTINED_NODES: quarantined_nodes}, report
    )


def _is_node_type(node_type: NodeType) -> Column:
    return has_all_labels(col("labels"), node_type.labels)


def _parse_properties(nodes: DataFrame, node_type: NodeType) -> DataFrame:
    members = col("members")
    values = {
        field.column: J.as_field(members[field.name], field)
        for field in node_type.fields
    }
    checks = [
        (lit(f.name), J.field_violation(members[f.name], col(f.column), f))
        for f in node_type.fields
    ]
    field_names = [field.name for field in node_type.fields]
    unknown_keys = map_keys(
        map_filter(
            members, lambda name, value: ~name.isin(field_names) & ~J.is_absent(value)
        )
    )
    unknown_key_errors = transform(
        unknown_keys,
        lambda name: struct(name.alias("path"), lit("unknown").alias("rule")),
    )
    errors = concat(
        build_error_array(checks),
        when(J.has_extra_members(members, field_names), unknown_key_errors).otherwise(
            array()
        ),
    )
    return (
        J.with_json_object(nodes, "props", "members")
        .select("node_id", "members", *named(values))
        .select("node_id", *values, evaluate_once({"faults": errors}))
    )


def _get_single_parent_links(
    edges: DataFrame, parents: DataFrame, schema: GraphSchema
) -> DataFrame:
    """Return each ``node_id`` linked to exactly one of ``parents``, with the parent key and max valid edge values."""
    key = schema.parent.key
    values = {
        field.column: J.as_field(col("members")[field.name], field)
        for field in schema.edge.fields
    }
    parsed_edges = J.with_json_object(
        edges.filter(col("edge_type") == schema.edge.name), "props", "members"
    )
    return (
        lookup(parsed_edges.select("src", "dst", *named(values)), parents, "dst")
        .groupBy(col("src").alias("node_id"))
        .agg(
            F.min(key).alias(key),
            F.max(key).alias("_last"),
            *(F.max(column).alias(column) for column in values)
        )
        .filter(col(key) == col("_last"))
        .drop("_last")
    )
