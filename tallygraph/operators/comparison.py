"""Diff two snapshots of a graph, or reconcile a graph with its source tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnan,
    least,
    lit,
    struct,
    when,
)

from tallygraph.functions.scalars import any_of, null_as_false, named, to_stored_value
from tallygraph.graph import EDGE_KEYS, Graph
from tallygraph.operators.nesting import map_source
from tallygraph.operators.traversal import get_neighbours
from tallygraph.schema import EdgeType, Kind, NodeType, SourceMapping


def change_counts(before: Graph, after: Graph) -> DataFrame:
    """Return ``count_before``, ``created``, ``deleted`` and ``count_after`` for each node and edge type.

    Nodes are identified by key, and edges by their endpoints.
    """

    def select_keys(graph: Graph) -> list[DataFrame]:
        return [graph.parent_ends, graph.child_ends, graph.edges.select(EDGE_KEYS)]

    in_old = col("was")
    in_new = col("now")
    is_new = col("_new")
    filters = {
        "count_before": in_old,
        "created": in_new & ~in_old,
        "deleted": in_old & ~in_new,
        "count_after": in_new,
    }
    totals = [count_if(condition).alias(name) for name, condition in filters.items()]
    counts = []
    for element, old, new in zip(
        before.schema.elements, select_keys(before), select_keys(after), strict=True
    ):
        combined = old.withColumn("_new", lit(False)).union(
            new.withColumn("_new", lit(True))
        )
        presence = combined.groupBy(old.columns).agg(
            bool_or(~is_new).alias("was"), bool_or(is_new).alias("now")
        )
        counts.append(presence.agg(lit(element.name).alias("element"), *totals))
    return reduce(DataFrame.union, counts)


def differences(
    before: Graph, after: Graph, new_key_prefix: str | None = None
) -> Graph:
    """Return the row-level diff of two graphs, with ``change`` set to 'created', 'updated' or 'deleted'.

    Deleted nodes have their old values and all others their new values; updated nodes also list ``changed_fields``.
    Edges have no primary key, so they are only created or deleted, with the row count given in ``copies``.
    ``new_key_prefix`` is only an optimization: if no key in ``before`` has the prefix, children with that prefix
    and their edges are reported as created without being compared.
    """
    schema = before.schema
    return Graph(
        schema,
        parents=_node_differences(before.parents, after.parents, schema.parent),
        children=_node_differences(
            before.children, after.children, schema.child, new_key_prefix
        ),
        edges=_edge_differences(before.edges, after.edges, schema.edge, new_key_prefix),
    )


def reconcile(
    parents: DataFrame, children: DataFrame, mapping: SourceMapping, graph: Graph
) -> DataFrame:
    """Compare source and graph, returning one row per parent that is in the graph or has children in the source.

    Children match one-to-one when all mapped fields except the denormalized foreign key are equal; null and NaN
    never match. ``children_missing`` and ``children_extra`` count the unmatched source and graph children.
    ``status`` is 'source_only', 'graph_only', 'same' or 'differs'. Matching compares per-value counts on each side,
    so duplicate children cannot cause join fan-out.
    """
    key = mapping.schema.parent.key
    header_fields = mapping.head_fields
    headers, nodes = map_source(parents, children, mapping)
    source_header = struct(
        *(to_stored_value(col(f.name), f).alias(f.column) for f in header_fields)
    )
    joined = (
        headers.select(key, source_header.alias("source_head"))
        .join(
            graph.parents.select(
                key, struct(*(f.column for f in header_fields)).alias("graph_head")
            ),
            key,
            "full",
        )
        .join(_count_matched_children(nodes, mapping, graph), key, "left")
        .fillna(0, ["wanted", "held", "paired"])
    )
    in_source = col("source_head").isNotNull() & (col("wanted") > 0)
    in_graph = col("graph_head").isNotNull()
    header_differs = when(in_source, col("source_head") != col("graph_head"))
    # Count children only on a side where their parent exists.
    matched = when(in_source & in_graph, col("paired")).otherwise(0)
    missing = when(in_source, col("wanted") - matched).otherwise(0)
    extra = when(in_graph, col("held") - matched).otherwise(0)
    status = (
        when(~in_graph, "source_only")
        .when(~in_source, "graph_only")
        .when(header_differs | (missing + extra > 0), "differs")
        .otherwise("same")
    )
    columns = {
        "status": status,
        "header_differs": header_differs,
        "children_missing": missing,
        "children_extra": extra,
    }
    return joined.filter(in_source | in_graph).select(key, *named(columns))


def _count_matched_children(
    nodes: DataFrame, mapping: SourceMapping, graph: Graph
) -> DataFrame:
    """Count each parent's children in the source (``wanted``), in the graph (``held``) and in both (``paired``)."""
    key = mapping.schema.parent.key
    compared_fields = mapping.own_node_fields
    values = {
        field.column: to_stored_value(col("node")[field.name], field)
        for field in compared_fields
    }
    source_children = nodes.select(
        col("seq").cast("string").alias(key), *named(values), lit(True).alias("_source")
    )
    graph_children = get_neighbours(graph.to_children).select(
        key, *values, lit(False).alias("_source")
    )
    counts = (
        source_children.filter(col(key).isNotNull())
        .union(graph_children)
        .groupBy(key, *values)
        .agg(
            count_if("_source").alias("wanted"), count_if(~col("_source")).alias("held")
        )
    )
    has_null = any_of(col(field.column).isNull() for field in compared_fields)
    has_nan = any_of(
        isnan(field.column) for field in compared_fields if field.kind is Kind.FLOAT
    )
    matched = when(has_null | has_nan, 0).otherwise(least("wanted", "held"))
    return counts.groupBy(key).agg(
        *named(
            {"wanted": F.sum("wanted"), "held": F.sum("held"), "paired": F.sum(matched)}
        )
    )


def _node_differences(
    before: DataFrame,
    after: DataFrame,
    node_type: NodeType,
    new_key_prefix: str | None = None,
) -> DataFrame:
    key = node_type.key
    old = col("_old")
    new = col("_new")
    values = struct(*node_type.value_columns)
    before = before.select(key, values.alias("_old"))
    after = after.select(key, values.alias("_new"))
    if (is_new := _has_new_key_prefix(before, key, new_key_prefix)) is not None:
        joined = before.join(after.filter(~is_new), key, "full").unionByName(
            after.filter(is_new), allowMissingColumns=True
        )
    else:
        joined = before.join(after, key, "full")
    change = (
        when(old.isNull(), "created").when(new.isNull(), "deleted").otherwise("updated")
    )
    changed_fields = (
        when(~old[column].eqNullSafe(new[column]), column)
        for column in node_type.value_columns
    )
    columns = {
        **{
            column: col(key) if column == key else coalesce(new, old)[column]
            for column in node_type.columns
        },
        "change": change,
        "changed_fields": when(change == "updated", concat_ws(",", *changed_fields)),
    }
    return joined.filter(~old.eqNullSafe(new)).select(named(columns))


def _edge_differences(
    before: DataFrame, after: DataFrame, edge: EdgeType, new_key_prefix: str | None
) -> DataFrame:
    delta = col("_balance")
    is_new = _has_new_key_prefix(before, "src", new_key_prefix)
    before, after = before.withColumn("_balance", lit(-1)), after.withColumn(
        "_balance", lit(1)
    )

    def sum_deltas(current_edges: DataFrame) -> DataFrame:
        return (
            before.unionByName(current_edges)
            .groupBy(edge.columns)
            .agg(F.sum(delta).alias("_balance"))
        )

    # New edges can skip the aggregation only if they have no duplicates; a unique ``src`` is enough to prove that.
    if (
        is_new is not None
        and not after.filter(is_new).groupBy("src").count().filter("count > 1").count()
    ):
        edges = sum_deltas(after.filter(~is_new)).unionByName(
            after.filter(is_new).select(*edge.columns, delta)
        )
    else:
        edges = sum_deltas(after)
    change = {
        "change": when(delta > 0, "created").otherwise("deleted"),
        "copies": F.abs(delta),
    }
    return edges.filter(delta != 0).select(*edge.columns, *named(change))


def _has_new_key_prefix(
    before: DataFrame, key: str, prefix: str | None
) -> Column | None:
    """Return a predicate for ``key`` starting with ``prefix``, or None if the prefix is unset or used in ``before``."""
    if prefix and before.filter(col(key).startswith(prefix)).isEmpty():
        return null_as_false(col(key).startswith(prefix))
    return None
