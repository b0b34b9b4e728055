"""Incrementally merge source tables into an existing graph."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, struct, when

from tallygraph.functions.aggregates import count_by_value
from tallygraph.functions.scalars import any_of, named, to_stored_value
from tallygraph.graph import EDGE_KEYS, ChangeResult, Graph
from tallygraph.operators.keyed import lookup, filter_by_keys
from tallygraph.operators.loading import QUARANTINE_TABLE
from tallygraph.operators.nesting import extract_documents, map_source, get_source_rows
from tallygraph.operators.traversal import get_connections
from tallygraph.operators.updates import merge_into
from tallygraph.operators.validation import validate_source, get_document_errors
from tallygraph.schema import SourceMapping
from tallygraph.workspace import (
    MaterializedTable,
    materialize,
    measure,
    run_concurrently,
)

PARENT_ACTIONS = ("inserted", "updated", "unchanged")
CHILD_ACTIONS = ("inserted", "updated", "unlinked")


def sync(
    parents: DataFrame,
    children: DataFrame,
    mapping: SourceMapping,
    graph: Graph,
    key_prefix: str,
) -> ChangeResult:
    """Synchronize the graph with every valid source document. This operation is idempotent.

    A parent's ``action`` is 'inserted', 'updated' or 'unchanged'. Its source children are matched to its linked
    nodes by source key: unmatched source children are inserted, matched nodes that differ are overwritten, and
    unmatched nodes are unlinked from it. The outcome reports these counts per parent.
    Invalid documents are quarantined in full, and parents missing from the source are left unchanged. Tables with
    only inserts, as with an append-only source, are appended to rather than rewritten.
    """
    schema = mapping.schema
    key = mapping.schema.parent.key
    action = col("action")
    parent_diff = measure(
        _compare_parents(parents, children, mapping, graph),
        **count_by_value("action", *PARENT_ACTIONS),
    )
    valid = parent_diff.rows.filter("valid")
    invalid = parent_diff.rows.filter(~col("valid"))
    placed = _with_parent_action(children, mapping, parent_diff.rows)
    (inserted, late_children, changed, reused_keys), rejected = run_concurrently(
        parents.sparkSession,
        [
            partial(
                _compare_children, parents, placed, mapping, graph, valid, key_prefix
            ),
            partial(
                _build_rejected_documents,
                parents,
                placed.filter(col("_new_parent").isNull()),
                mapping,
                invalid,
            ),
        ],
    )
    report = {
        **parent_diff.metrics,
        "failed": parent_diff.count - sum(parent_diff.metrics.values()),
    }

    # Join only updated and unlinked rows to the stored tables, to avoid shuffling those tables when changes are small.
    child_changes = [
        changed.filter(col("step") == "updated").drop("step"),
        changed.filter(col("step") == "unlinked").select(schema.child.key, key),
    ]
    updated, unlinked = run_concurrently(
        parents.sparkSession, [partial(measure, df) for df in child_changes]
    )

    outcome = _summarize_sync(
        valid, key, inserted=late_children, updated=updated.rows, unlinked=unlinked.rows
    )
    change = ChangeResult(graph, outcome, {QUARANTINE_TABLE: rejected}, report)
    change = merge_into(
        change,
        schema.parent,
        valid.filter(action != "unchanged"),
        key,
        parent_diff.metrics["updated"],
    )
    change = _upsert_children(change, inserted, updated)
    return _apply_edge_changes(
        change,
        inserted.select(schema.child.key, key).toDF(*EDGE_KEYS),
        unlinked,
        reused_keys,
    )


def _summarize_sync(valid: DataFrame, key: str, **children: DataFrame) -> DataFrame:
    """Return each parent's ``action`` and its child counts per action.

    Counts come from ``children`` for existing parents and from the number of source entries for new parents.
    """
    child_actions = reduce(
        DataFrame.union,
        (df.select(key, lit(action).alias("step")) for action, df in children.items()),
    )
    counts = {
        f"children_{name}": count
        for name, count in count_by_value("step", *CHILD_ACTIONS).items()
    }
    parent_actions = valid.select(
        key,
        "action",
        when(col("action") == "inserted", col("_entries")).alias("_entries"),
    )
    summary = parent_actions.join(
        child_actions.groupBy(key).agg(*named(counts)), key, "left"
    ).fillna(0)
    # A parent that is duplicated in the source has its children inserted once per occurrence.
    inserted_count = col("children_inserted") + F.sum("_entries").over(
        Window.partitionBy(key)
    )
    return (
        summary.withColumn("children_inserted", inserted_count)
        .drop("_entries")
        .fillna(0)
    )


def _upsert_children(
    change: ChangeResult, inserted: DataFrame, updated: MaterializedTable
) -> ChangeResult:
    """Return ``change`` with the ``inserted`` children added and the ``updated`` values applied to existing ones."""
    node_type = change.graph.schema.child
    graph = change.graph
    if not updated.count:
        return merge_into(change, node_type, inserted, node_type.key, overwrites=0)
    columns = updated.rows.drop(graph.schema.parent.key, node_type.key).columns
    new_row = col("_new")
    updates = updated.rows.select(node_type.key, struct(*columns).alias("_new"))
    values = {
        column: when(new_row.isNull(), col(column)).otherwise(new_row[column])
        for column in columns
    }
    stored = (
        graph.children.join(updates, node_type.key, "left")
        .withColumns(values)
        .select(node_type.columns)
    )
    return replace(
        change,
        graph=graph.with_rows(
            node_type, stored.union(inserted.select(node_type.columns))
        ),
    )


def _apply_edge_changes(
    change: ChangeResult,
    inserted: DataFrame,
    unlinked: MaterializedTable,
    reused_keys: DataFrame | None,
) -> ChangeResult:
    """Return ``change`` with edges added for the ``inserted`` pairs and removed for the ``unlinked`` pairs.

    Stale edges to ``reused_keys`` are also removed, so a new parent does not inherit a deleted parent's children.
    """
    edge_type = change.graph.schema.edge
    edges = change.graph.edges
    null_fields = {
        field.column: to_stored_value(lit(None), field) for field in edge_type.fields
    }
    new_edges = {edge_type.table: inserted.select(*EDGE_KEYS, *named(null_fields))}
    if not unlinked.count and reused_keys is None:
        return replace(
            change,
            graph=change.graph.plus(new_edges),
            appended=change.appended | new_edges,
        )
    if reused_keys is not None:
        edges = lookup(edges, reused_keys, "dst", "left_anti")
    remaining_edges = lookup(
        edges, unlinked.rows.toDF(*EDGE_KEYS), EDGE_KEYS, "left_anti"
    )
    return replace(
        change,
        graph=change.graph.with_rows(
            edge_type, remaining_edges.sortWithinPartitions(EDGE_KEYS)
        ).plus(new_edges),
    )


def _compare_parents(
    parents: DataFrame, children: DataFrame, mapping: SourceMapping, graph: Graph
) -> DataFrame:
    """Compare source parents with stored parents.

    Returns one row per document with ``seq``, ``valid``, the entry count ``_entries``, the ``action`` (null if
    invalid) and the parent columns to store.
    """
    node_type = mapping.schema.parent
    stored = graph.parents.select(
        node_type.key, struct(*node_type.columns).alias("_old")
    )
    source_values = {
        field.column: to_stored_value(col(field.name), field)
        for field in mapping.head_fields
    }
    new_row = struct(
        *named(
            {
                column: source_values.get(column, col("_old")[column])
                for column in node_type.columns
            }
        )
    )
    action = (
        when(col("_old").isNull(), "inserted")
        .when(new_row != col("_old"), "updated")
        .otherwise("unchanged")
    )
    return (
        validate_source(parents, children, mapping)
        .join(stored, node_type.key, "left")
        .select(
            "seq",
            "valid",
            "entry_count",
            when(col("valid"), action).alias("action"),
            new_row.alias("_new"),
        )
        .select(
            "seq", "valid", col("entry_count").alias("_entries"), "action", "_new.*"
        )
    )


def _with_parent_action(
    children: DataFrame, mapping: SourceMapping, parent_diff: DataFrame
) -> DataFrame:
    """Return the source children that have a parent, with a ``_new_parent`` flag (null if the parent is invalid).

    Rows keep their source types, which are narrower than the document types, and are sorted to improve compression
    of this table and those derived from it. Clustering by the flag lets a scan for one value skip the other two.
    """
    columns = dict.fromkeys(
        [mapping.foreign_key, mapping.child_key, *mapping.child_fields.values()]
    )
    actions = parent_diff.select("seq", col("action") == "inserted").toDF(
        mapping.foreign_key, "_new_parent"
    )
    flagged_children = lookup(children.select(*columns), actions, mapping.foreign_key)
    return materialize(
        flagged_children.sortWithinPartitions(
            "_new_parent", mapping.foreign_key, mapping.child_key
        )
    )


def _compare_children(
    parents: DataFrame,
    placed: DataFrame,
    mapping: SourceMapping,
    graph: Graph,
    valid: DataFrame,
    key_prefix: str,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame | None]:
    """Compare the children of valid documents with stored children. All children of a new parent are inserts.

    ``placed`` contains the source children with their ``_new_parent`` flag.

    Returns all new children; the late-arriving subset whose parent already exists; the changed children with their
    new values and action (``step``); and the keys of new parents that stale edges point to, or None if there are
    none. The first three include the parent key.
    """
    node_key = mapping.schema.child.key
    key = mapping.schema.parent.key
    identity = mapping.identity_field.column
    source_values = {
        field.column: to_stored_value(col("node")[field.name], field)
        for field in mapping.node_fields
    }
    child_columns = [field.column for field in mapping.own_node_fields]
    min_node = col("_low")
    max_node = col("_high")
    in_source = col("_wanted")
    is_new_parent = col("_new_parent")

    def get_source_nodes(condition: Column) -> DataFrame:
        _, nodes = map_source(parents, placed.filter(condition), mapping)
        return nodes.select(col("seq").cast("string").alias(key), *named(source_values))

    def matches_source(node: Column) -> Column:
        differs = any_of(
            ~node[column].eqNullSafe(col(column))
            for column in child_columns
            if column != identity
        )
        return in_source.isNotNull() & node.isNotNull() & ~differs

    hop = graph.to_children
    node = struct(*(column for column in child_columns if column != identity), node_key)
    links = lookup(
        hop.edges,
        valid.select(key, (col("action") == "inserted").alias("_new_parent")),
        key,
    )
    flagged_hop = replace(
        hop, edges=links, end=hop.end.withColumn("_stored", lit(True))
    )
    stored_groups = get_connections(
        flagged_hop, col("_stored") | is_new_parent, dangling=True
    ).groupBy(key, identity)
    # Multiple nodes may share an identity. They all match the source if their min and max both do.
    # A stale edge to a new parent contributes no node, so its row has neither a source nor a stored child.
    stored_node = when(~is_new_parent, node)
    is_stale_edge = in_source.isNull() & min_node.isNull()
    stored_bounds = stored_groups.agg(
        F.min(stored_node).alias("_low"), F.max(stored_node).alias("_high")
    )
    source_nodes = get_source_nodes(~is_new_parent).withColumn("_wanted", lit(True))
    diff = source_nodes.join(stored_bounds, [key, identity], "full").filter(
        ~(matches_source(min_node) & matches_source(max_node))
    )
    diff = measure(
        diff, shared=count_if(min_node != max_node), left_over=count_if(is_stale_edge)
    )

    reused_keys = None
    if diff.metrics["left_over"]:
        reused_keys = materialize(
            diff.rows.filter(is_stale_edge).select(key).distinct().toDF("dst")
        )

    matched = diff.rows.filter(
        (min_node == max_node) & col(identity).isNotNull()
    ).withColumn("_node", min_node)
    if diff.metrics["shared"]:
        duplicate_identities = materialize(diff.rows.filter(min_node != max_node))
        candidate_nodes = materialize(
            filter_by_keys(hop.end, duplicate_identities, identity)
        )
        linked = get_connections(replace(hop, end=candidate_nodes)).select(
            key, identity, node.alias("_node")
        )
        matched = matched.unionByName(
            materialize(
                lookup(linked.distinct(), duplicate_identities, [key, identity])
            )
        )

    action = when(in_source, "updated").otherwise("unlinked").alias("step")
    changed = matched.filter(~matches_source(col("_node"))).select(
        key, col("_node")[node_key].alias(node_key), *child_columns, action
    )
    late_children = diff.rows.filter(in_source & min_node.isNull()).select(
        key, *source_values
    )
    new_key = concat_ws(":", lit(key_prefix), identity).alias(node_key)
    unmapped = {
        f.column: to_stored_value(lit(None), f)
        for f in mapping.schema.child.fields
        if f.column not in source_values
    }
    inserted = (
        get_source_nodes(is_new_parent)
        .union(late_children)
        .select(key, new_key, *source_values, *named(unmapped))
    )
    return inserted, late_children, changed, reused_keys


def _build_rejected_documents(
    parents: DataFrame, children: DataFrame, mapping: SourceMapping, invalid: DataFrame
) -> DataFrame:
    documents = extract_documents(
        *get_source_rows(
            materialize(invalid.select("seq")), parents, children, mapping
        ),
        mapping,
    )
    return documents.withColumns(
        {
            "rule": lit("invalid"),
            "faults": get_document_errors(documents, mapping.schema),
        }
    )
