"""Replay parent and child change logs as if their requests were applied sequentially in time order.

A request's validity depends on earlier requests in both logs: a rename on whether the id is in use, a delete on
whether children remain, and a link on whether the parent exists at that point. The replay has three steps:

1. Joins handle the stateless checks: invalid values, and unknown or already deleted children.
2. ``sequencing`` evaluates the requests that affect ids and links, in independent groups.
3. Aggregations reduce the accepted requests to final values and edges.

A parent is tracked across renames by a *token*, a surrogate key that is independent of its id.
Stored children and edges are joined to the logs once; those that no request references skip all three steps.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    when,
)

from tallygraph.functions.aggregates import count_by_value
from tallygraph.functions.scalars import null_as_false
from tallygraph.graph import ChangeResult, Graph
from tallygraph.operators import arithmetic
from tallygraph.operators.constraints import without_dangling_edges
from tallygraph.operators.history import replay_log
from tallygraph.operators.keyed import flag_known_keys, latest_per_key, lookup, overlay
from tallygraph.operators.ordering import add_row_numbers
from tallygraph.operators.sequencing import (
    LINK_OPERATIONS,
    make_created_token,
    decide,
    get_stored_key,
    make_stored_token,
)
from tallygraph.operators.updates import get_first_error, get_patch_error
from tallygraph.schema import GraphSchema
from tallygraph.workspace import (
    MaterializedTable,
    materialize,
    measure,
    run_concurrently,
)

REFUSED_CHANGES = "refused_changes"


def replay_change_logs(
    graph: Graph,
    parent_log: DataFrame,
    child_log: DataFrame,
    key_prefix: str,
    leg_length: int | None = None,
) -> ChangeResult:
    """Apply both logs in ``sent_at`` order, breaking ties by parent requests first and then by ``seq``.

    The outcome has one row per request: ``node_type``, ``seq``, ``op``, ``turn`` (its position in that order) and
    ``status``. A request is 'unmatched' if its target node or edge does not exist at that point. It is 'refused',
    with a ``reason``, if it would violate a field constraint or id uniqueness, leave a child that it links or
    unlinks without exactly one parent, or delete a parent that still has children. All others are 'applied'.
    A new child's key is built from ``key_prefix`` and its request's ``seq``. Dangling edges are dropped.
    """
    spark = graph.edges.sparkSession
    schema = graph.schema
    key = graph.schema.child.key
    op = col("op")
    children, graph = run_concurrently(
        spark,
        [
            partial(_flag_referenced_children, graph, child_log),
            partial(without_dangling_edges, graph),
        ],
    )
    referenced_children = children.filter("_named")
    requests = _merge_and_validate_logs(
        schema,
        referenced_children.select(key, "_named", "_end"),
        parent_log,
        child_log,
        key_prefix,
    )

    pending = requests.filter(col("verdict").isNull())
    is_child_update = col("of_child") & op.isin("update", *arithmetic.OPERATIONS)
    edge_change_keys = (
        pending.filter(col("of_child") & ~is_child_update)
        .select(col(key).alias("src"))
        .distinct()
    )
    edges = materialize(
        flag_known_keys(
            graph.edges, edge_change_keys, "src", "_moving"
        ).sortWithinPartitions("src")
    )
    unaffected_edges = edges.filter(~col("_moving")).drop("_moving")
    affected_graph = replace(
        graph,
        children=referenced_children.select(schema.child.columns),
        edges=edges.filter("_moving"),
    )
    (decisions, id_mapping), (updated_children, failed_updates) = run_concurrently(
        spark,
        [
            partial(
                decide,
                affected_graph,
                pending.filter(~is_child_update),
                unaffected_edges,
                leg_length,
            ),
            partial(
                _apply_child_updates, affected_graph, pending.filter(is_child_update)
            ),
        ],
    )

    all_decisions = decisions.unionByName(
        failed_updates.select("seq", "reason").toDF("turn", "verdict"),
        allowMissingColumns=True,
    )
    results = _with_status(
        requests.drop("sent_at", "new_id", "field_name", "operand"), all_decisions
    )
    applied = results.rows.filter(col("status") == "applied")
    deleted_keys = applied.filter(col("of_child") & (op == "delete")).select(key)
    remaining_children = children.filter(col("_named").isNull()).select(
        schema.child.columns
    )
    remaining_children = remaining_children.unionByName(
        updated_children.join(deleted_keys, key, "left_anti")
    )
    updated_graph = Graph(
        schema,
        parents=_parents(graph, applied, id_mapping),
        children=remaining_children.unionByName(
            applied.filter(op == "create").select(schema.child.columns)
        ),
        edges=_replay_edges(
            affected_graph, applied, id_mapping, deleted_keys
        ).unionByName(_remap_parent_ids(unaffected_edges, id_mapping, schema)),
    )
    node_type = when(col("of_child"), schema.child.name).otherwise(schema.parent.name)
    outcome = results.rows.select(
        node_type.alias("node_type"), "seq", "op", "turn", "status", "reason"
    )
    return ChangeResult(
        updated_graph,
        outcome,
        {REFUSED_CHANGES: outcome.filter(col("status") == "refused")},
        results.metrics,
    )


def _flag_referenced_children(graph: Graph, child_log: DataFrame) -> DataFrame:
    """Add ``_named`` (true if referenced by a request) and ``_end`` (the first delete, if any) to stored children."""
    key = graph.schema.child.key
    # Child deletes are never rejected, so a stored child exists until its first delete request.
    first_delete = F.min(when(col("op") == "delete", struct("sent_at", "seq"))).alias(
        "_end"
    )
    child_lifetimes = child_log.groupBy(key).agg(
        lit(True).alias("_named"), first_delete
    )
    return materialize(graph.children.join(child_lifetimes, key, "left"))


def _merge_and_validate_logs(
    schema: GraphSchema,
    child_lifetimes: DataFrame,
    parent_log: DataFrame,
    child_log: DataFrame,
    key_prefix: str,
) -> DataFrame:
    """Union both logs, number the rows as ``turn`` and set ``verdict`` where it does not depend on ids or links."""
    key, op = schema.child.key, col("op")
    is_missing = col("_named").isNull() | null_as_false(
        struct("sent_at", "seq") > col("_end")
    )
    child_log = (
        lookup(child_log, child_lifetimes, key, "left")
        .withColumn("_gone", is_missing)
        .drop("_named", "_end")
    )
    child_log = child_log.withColumnRenamed("target_id", schema.parent.key).withColumn(
        "of_child", lit(True)
    )
    logs = parent_log.withColumn("of_child", lit(False)).unionByName(
        child_log, allowMissingColumns=True
    )
    requests = add_row_numbers(
        logs, ["sent_at", "of_child", "seq"], "turn", distinct=True
    )
    derived_columns = {
        "verdict": when(
            col("of_child"), _validate_child_request(schema, col("_gone"))
        ).otherwise(_validate_parent_request(schema)),
        key: when(op == "create", concat_ws(":", lit(key_prefix), "seq")).otherwise(
            col(key)
        ),
    }
    return requests.withColumns(derived_columns).drop("_gone")


def _validate_parent_request(schema: GraphSchema) -> Column:
    parent, op = schema.parent, col("op")
    return (
        when(op == "upsert", get_first_error(parent.fields))
        .when(~op.isin("update", "rename", "delete"), "unknown_op")
        .when(col(parent.key).isNull(), "unmatched")
        .when(op == "update", get_patch_error(parent.value_fields))
        .when((op == "rename") & col("new_id").isNull(), f"{parent.key}: missing")
    )


def _validate_child_request(schema: GraphSchema, is_missing: Column) -> Column:
    child, op = schema.child, col("op")
    return (
        when(
            ~op.isin(
                "update",
                "delete",
                "disconnect",
                *LINK_OPERATIONS,
                *arithmetic.OPERATIONS,
            ),
            "unknown_op",
        )
        .when(is_missing & (op != "create"), "unmatched")
        .when(op == "update", get_patch_error(child.numeric_fields))
        .when(op.isin(*arithmetic.OPERATIONS), arithmetic.step_violation(child))
        .when(
            (op != "delete") & col(schema.parent.key).isNull(),
            f"{schema.parent.key}: missing",
        )
        .when(op == "create", get_first_error(child.fields))
    )


def _apply_child_updates(
    graph: Graph, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply update and arithmetic requests, returning all children with their final values and the failed steps."""
    child, op = graph.schema.child, col("op")
    columns = ["turn", child.key, "op", "field_name", "operand"]
    unpivoted = requests.filter(op == "update").unpivot(
        ["turn", child.key, "set_fields"],
        [field.column for field in child.numeric_fields],
        "field_name",
        "operand",
    )
    set_steps = unpivoted.filter(
        array_contains("set_fields", col("field_name"))
    ).withColumn("op", lit("set"))
    steps = (
        requests.filter(op != "update").select(columns).union(set_steps.select(columns))
    )
    return arithmetic.run_steps(
        graph.children, child, steps.withColumnRenamed("turn", "seq")
    )


def _with_status(requests: DataFrame, decisions: DataFrame) -> MaterializedTable:
    """Add ``status``, ``reason`` and the target ``token``. Requests without a ``verdict`` default to 'applied'."""
    decision = coalesce("verdict", "_later", lit("applied"))
    is_status = decision.isin("applied", "unmatched")
    joined = requests.join(
        decisions.withColumnRenamed("verdict", "_later"), "turn", "left"
    )
    status_columns = {
        "status": when(is_status, decision).otherwise("refused"),
        "reason": when(~is_status, decision),
    }
    return measure(
        joined.withColumns(status_columns),
        **count_by_value("status", "applied", "unmatched", "refused"),
    )


def _parents(graph: Graph, applied: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replay parent changes keyed by token, ignoring renames, then map each token to its final id."""
    parent = graph.schema.parent
    token_requests = applied.withColumns({"seq": col("turn"), parent.key: col("token")})
    implicit_creates = token_requests.filter(
        col("of_child") & (col("token") == make_created_token(col("turn")))
    )
    initial_values = {
        column: col("on_create")[column] for column in parent.value_columns
    }
    log = token_requests.filter(~col("of_child")).union(
        implicit_creates.withColumns({"op": lit("upsert"), **initial_values})
    )
    replayed = replay_log(
        graph.parents.withColumn(parent.key, make_stored_token(col(parent.key))),
        parent,
        log,
    )
    return (
        replayed.withColumnRenamed(parent.key, "token")
        .join(id_mapping, "token")
        .select(parent.columns)
    )


def _replay_edges(
    graph: Graph, applied: DataFrame, id_mapping: DataFrame, deleted_keys: DataFrame
) -> DataFrame:
    """Return each remaining child's latest applied link or, if it has none, its stored edges that were not removed."""
    edge, op = graph.schema.edge, col("op")
    requests = applied.withColumnRenamed(graph.schema.child.key, "src")
    stored_edges = graph.edges.select(
        "src", make_stored_token(col("dst")).alias("token"), *edge.value_columns
    )
    remaining_edges = lookup(
        stored_edges, requests.filter(op == "disconnect"), ["src", "token"], "left_anti"
    )
    latest_links = latest_per_key(
        requests.filter(op.isin(*LINK_OPERATIONS)).select(
            "turn", *stored_edges.columns
        ),
        "src",
        "turn",
    )
    edges = lookup(
        overlay(remaining_edges, latest_links, "src"),
        deleted_keys.toDF("src"),
        "src",
        "left_anti",
    )
    return lookup(
        edges, id_mapping.withColumnRenamed(graph.schema.parent.key, "dst"), "token"
    ).select(edge.columns)


def _remap_parent_ids(
    edges: DataFrame, id_mapping: DataFrame, schema: GraphSchema
) -> DataFrame:
    """Remap unaffected edges to their parents' final ids. These parents cannot have been deleted."""
    final_ids = id_mapping.select(
        get_stored_key(col("token")).alias("dst"),
        col(schema.parent.key).alias("_final"),
    )
    renamed = materialize(final_ids.filter(col("dst") != col("_final")))
    return (
        lookup(edges, renamed, "dst", "left")
        .withColumn("dst", coalesce("_final", "dst"))
        .drop("_final")
    )
