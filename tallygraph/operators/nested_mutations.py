"""Apply nested mutation requests, each of which atomically updates a parent and its children."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tallygraph.functions.aggregates import count_by_value
from tallygraph.functions.scalars import null_as_false, named
from tallygraph.graph import EDGE_KEYS, ChangeResult, Graph
from tallygraph.operators.keyed import (
    flag_known_keys,
    latest_per_key,
    lookup,
    overlay,
    filter_by_keys,
)
from tallygraph.operators.updates import get_first_error, patch, get_patch_error
from tallygraph.workspace import ScratchTable, materialize, measure, run_concurrently

# Operations within a request are applied in this order, with ties broken by position.
OPERATIONS = ("update", "delete", "disconnect", "connect", "create")

REFUSED_REQUESTS = "refused_nested_requests"

_STATUSES = ("applied", "refused", "unmatched")


def apply_nested(
    graph: Graph, requests: DataFrame, operations: DataFrame, key_prefix: str
) -> ChangeResult:
    """Apply requests as if they were processed sequentially in ``seq`` order.

    ``requests`` has a unique ``seq``, the parent's key, its values and ``set_fields``. ``operations`` has one row per
    nested operation: its request's ``seq``, a ``position``, an ``op``, the child's key, the child and edge values,
    and ``set_fields``. Updates, deletes and disconnects only affect children linked to the parent at the time.

    The outcome has each request's ``status``: 'unmatched' if its parent does not exist; 'refused', with a ``reason``,
    if any value violates the schema or a child that it links or unlinks would not have exactly one parent; otherwise
    'applied'. One column per ``op`` counts the operations applied. New keys start with ``key_prefix``.
    """
    schema = graph.schema
    key = graph.schema.parent.key
    op = col("op")
    validated = materialize(_validate_requests(graph, requests, operations))
    valid_requests = validated.filter(col("_stored") & col("reason").isNull()).select(
        "seq", col(key).alias("dst")
    )
    candidate_ops = lookup(
        operations.withColumnRenamed(schema.child.key, "src"), valid_requests, "seq"
    )

    resolved_ops = _resolve_conflicts(_build_child_operations(graph, candidate_ops))
    refused_seqs = resolved_ops.filter(~col("accepted")).select("seq").distinct()
    is_applicable = (
        when(op == "create", True)
        .when(op == "connect", col("stays"))
        .otherwise(col("linked"))
    )
    candidate_ops = lookup(
        candidate_ops,
        resolved_ops.select("seq", "src", "linked", "stays", "relinks"),
        ["seq", "src"],
        "left",
    )
    applied_ops = materialize(
        lookup(candidate_ops.filter(is_applicable), refused_seqs, "seq", "left_anti")
    )

    reason = when(
        col("_stored"), coalesce("reason", when(col("_breaks"), "one_parent"))
    )
    status = (
        when(~col("_stored"), "unmatched")
        .when(reason.isNull(), "applied")
        .otherwise("refused")
    )
    op_counts = applied_ops.groupBy("seq").agg(
        *named(count_by_value("op", *OPERATIONS))
    )
    statuses = flag_known_keys(validated, refused_seqs, "seq", "_breaks").select(
        "seq", key, status.alias("status"), reason.alias("reason")
    )
    outcome = measure(
        statuses.join(op_counts, "seq", "left").fillna(0),
        **count_by_value("status", *_STATUSES),
    )

    accepted_requests = requests.join(
        outcome.rows.filter(col("status") == "applied"), "seq", "left_semi"
    )
    parent_result, updated_graph = run_concurrently(
        requests.sparkSession,
        [
            partial(patch, graph, schema.parent, accepted_requests),
            partial(_apply_child_changes, graph, applied_ops, key_prefix),
        ],
    )
    findings = {
        REFUSED_REQUESTS: outcome.rows.filter(col("status") == "refused").select(
            "seq", key, "reason"
        )
    }
    return ChangeResult(
        replace(updated_graph, parents=parent_result.graph.parents),
        outcome.rows,
        findings,
        outcome.metrics,
    )


def _validate_requests(
    graph: Graph, requests: DataFrame, operations: DataFrame
) -> DataFrame:
    """Return each request with a flag for whether its parent exists and its first validation error as ``reason``."""
    parent = graph.schema.parent
    child = graph.schema.child
    op = col("op")
    error = (
        when(op == "create", get_first_error(child.fields))
        .when(op == "update", get_patch_error(child.fields))
        .when(~null_as_false(op.isin(*OPERATIONS)), "unknown_op")
    )
    nested_errors = (
        operations.filter(error.isNotNull())
        .groupBy("seq")
        .agg(min_by(error, "position").alias("_nested"))
    )
    reason = coalesce(get_patch_error(parent.value_fields), "_nested")
    validated = requests.join(nested_errors, "seq", "left").select(
        "seq", parent.key, reason.alias("reason")
    )
    return flag_known_keys(validated, graph.parents, parent.key, "_stored")


def _build_child_operations(graph: Graph, operations: DataFrame) -> DataFrame:
    """Group operations by request and existing child.

    Each row has the requested operations (``_asks``), whether the child was initially linked to the request's parent
    (``_were_linked``), and the child's parent count (``_parents``).
    """
    child_ops = (
        operations.filter(col("op") != "create")
        .groupBy("seq", *EDGE_KEYS)
        .agg(collect_set("op").alias("_asks"))
    )
    child_ops = materialize(child_ops)
    edges = lookup(
        filter_by_keys(graph.edges, child_ops, "src"), graph.parent_ends, "dst"
    )
    links = materialize(edges.select(EDGE_KEYS).distinct())
    degrees = links.groupBy("src").agg(count("*").alias("_parents"))
    parent_counts = (
        filter_by_keys(graph.child_ends, child_ops, "src")
        .join(degrees, "src", "left")
        .fillna(0)
    )
    return materialize(
        lookup(
            flag_known_keys(child_ops, links, EDGE_KEYS, "_were_linked"),
            parent_counts,
            "src",
        )
    )


def _resolve_conflicts(child_ops: DataFrame) -> DataFrame:
    """Add the columns from ``_build_effect_columns`` and whether each row's request is ``accepted``.

    An accepted link change leaves a child with one parent, and any further one would violate that constraint, so a
    child's history is at most one link change and one deletion. Each iteration evaluates the pending operations
    against the history so far. A result is final unless an earlier pending request would change the same child.
    A request is refused if any final result violates the constraint, and otherwise accepted if all its results are
    final. Only unresolved requests carry over to the next iteration.
    """
    seq, accepted = col("seq"), col("accepted")
    events = {
        "_relinked": when(col("relinks"), struct("seq", "dst")),
        "_deleted": when(col("deletes"), seq),
    }
    pending_ops = child_ops.withColumn(
        "_relinked", lit(None).cast("struct<seq: bigint, dst: string>")
    )
    pending_ops = pending_ops.withColumn("_deleted", lit(None).cast("bigint"))
    results_table = ScratchTable()
    while True:
        evaluated_ops = pending_ops.withColumns(_build_effect_columns())
        changes = evaluated_ops.filter(
            col("deletes") | (col("relinks") & ~col("breaks"))
        )
        with_first_change = lookup(
            evaluated_ops,
            changes.groupBy("src").agg(F.min("seq").alias("_first_change")),
            "src",
            "left",
        )
        is_final = ~null_as_false(col("_first_change") < seq)
        accepted_expr = when(bool_or(is_final & col("breaks")), False).when(
            bool_and(is_final), True
        )
        evaluated_ops = lookup(
            evaluated_ops,
            with_first_change.groupBy("seq").agg(accepted_expr.alias("accepted")),
            "seq",
        )
        written = results_table.append(evaluated_ops, open=count_if(accepted.isNull()))
        if not written.metrics["open"]:
            return results_table.read().filter(accepted.isNotNull())
        new_events = struct(
            *(F.min(event).alias(name) for name, event in events.items())
        ).alias("_news")
        history = written.rows.filter(accepted).groupBy("src").agg(new_events)
        with_history = lookup(
            written.rows.filter(accepted.isNull()), history, "src", "left"
        )
        pending_ops = with_history.select(
            *child_ops.columns,
            *(coalesce(name, f"_news.{name}").alias(name) for name in events),
        )


def _build_effect_columns() -> dict[str, Column]:
    """Build boolean columns describing a request's net effect on a child it targets.

    ``linked``: the child is linked to the request's parent before the request.
    ``stays``: the child still exists after the request.
    ``deletes``: the request deletes the child.
    ``relinks``: the request adds or removes the link.
    ``breaks``: that link change violates the single-parent constraint.
    """
    seq = col("seq")
    has_op = {
        op: null_as_false(array_contains("_asks", op))
        for op in ("delete", "disconnect", "connect")
    }
    exists = col("_parents").isNotNull() & ~null_as_false(col("_deleted") < seq)
    was_relinked = null_as_false(col("_relinked.seq") < seq)
    link_toggled = was_relinked & (col("_relinked.dst") == col("dst"))
    linked_before = exists & (col("_were_linked") != link_toggled)
    deletes = linked_before & has_op["delete"]
    linked_after = has_op["connect"] | (linked_before & ~has_op["disconnect"])
    relinks = exists & ~deletes & (linked_after != linked_before)
    parent_count_after = when(was_relinked, 1).otherwise(col("_parents")) + when(
        linked_after, 1
    ).otherwise(-1)
    violates_constraint = relinks & (parent_count_after != 1)
    return {
        "linked": linked_before,
        "stays": exists & ~deletes,
        "deletes": deletes,
        "relinks": relinks,
        "breaks": violates_constraint,
    }


def _apply_child_changes(graph: Graph, done: DataFrame, key_prefix: str) -> Graph:
    """Return the graph with the operations in ``done`` applied to its children and edges."""
    child = graph.schema.child
    edge = graph.schema.edge
    new_key = concat_ws(":", lit(key_prefix), "seq", "position")
    created = done.filter(col("op") == "create").withColumns(
        {"src": new_key, child.key: new_key}
    )
    sequenced_ops = done.withColumns(
        {"seq": struct("seq", "position"), child.key: col("src")}
    )

    def filter_by_op(op: str) -> DataFrame:
        return sequenced_ops.filter(col("op") == op)

    deleted_keys = filter_by_op("delete").select("src").distinct()
    children = patch(graph, child, filter_by_op("update")).graph.children.join(
        deleted_keys.toDF(child.key), child.key, "left_anti"
    )
    edges = overlay(
        graph.edges,
        latest_per_key(filter_by_op("connect").select("seq", *edge.columns), EDGE_KEYS),
        EDGE_KEYS,
    )
    edges = lookup(
        edges,
        filter_by_op("disconnect").filter("relinks").select(EDGE_KEYS).distinct(),
        EDGE_KEYS,
        "left_anti",
    )
    updated_graph = Graph(
        graph.schema,
        graph.parents,
        children,
        lookup(edges, deleted_keys, "src", "left_anti"),
    )
    return updated_graph.plus(
        {
            child.table: created.select(child.columns),
            edge.table: created.select(edge.columns),
        }
    )
