"""Create, move and remove edges in bulk, and create children together with their edges.

Requests are rows with a ``seq``, the child as ``src``, the parent as ``dst`` and the edge's values.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tallygraph.functions.aggregates import count_by_value
from tallygraph.functions.scalars import any_of, stored_value_violation
from tallygraph.graph import EDGE_KEYS, ChangeResult, Graph
from tallygraph.operators.constraints import filter_existing_endpoints
from tallygraph.operators.keyed import (
    earliest_per_key,
    flag_known_keys,
    latest_per_key,
    lookup,
    filter_by_keys,
)
from tallygraph.operators.updates import merge_into
from tallygraph.schema import GraphSchema
from tallygraph.workspace import materialize, measure, run_concurrently

MANY_PARENTS = "children_with_many_parents"
NO_EDGE = "children_without_edge"


def connect(graph: Graph, requests: DataFrame) -> ChangeResult:
    """Upsert edges between existing nodes, leaving one edge per requested pair with the latest request's values.

    The outcome contains those edges, a ``created`` flag and the child's resulting ``parent_count``.
    A child's edges to other parents are retained; children left with multiple parents are reported.
    """
    edges = filter_existing_endpoints(
        graph, _latest_requests(EDGE_KEYS, requests, graph.schema)
    )
    return _link(graph, materialize(edges))


def connect_or_create(graph: Graph, requests: DataFrame) -> ChangeResult:
    """Like ``connect``, but first create each missing parent from the ``on_create`` struct of its earliest request.

    Existing parents are never modified. The outcome also contains ``parent_created`` and the parent's values.
    """
    schema = graph.schema
    valid = materialize(
        lookup(requests.filter(col("dst").isNotNull()), graph.child_ends, "src")
    )
    targets, edges = run_concurrently(
        requests.sparkSession,
        [
            partial(
                measure,
                _resolve_parents(graph, valid, creators=valid),
                parents_created=count("_created_by"),
            ),
            partial(materialize, _latest_requests(EDGE_KEYS, valid, schema)),
        ],
    )
    added = {schema.parent.table: _created_parents(schema, targets.rows)}
    result = _link(graph.plus(added), edges)
    parents = targets.rows.withColumn(
        "parent_created", col("_created_by").isNotNull()
    ).drop("_created_by")
    outcome = lookup(result.outcome, parents, "dst")
    return ChangeResult(
        result.graph,
        outcome,
        result.findings,
        result.report | targets.metrics,
        result.appended | added,
    )


def disconnect(graph: Graph, requests: DataFrame) -> ChangeResult:
    """Remove all edges between the requested pairs, keeping the nodes. Newly orphaned children are reported.

    The outcome contains each requested pair with ``edges_removed`` and the child's ``edges_left``.
    """
    pairs = materialize(requests.select(EDGE_KEYS).dropna().distinct())
    edge_counts = (
        filter_by_keys(graph.edges, pairs, "src")
        .groupBy(EDGE_KEYS)
        .agg(count("*").alias("edges"))
    )
    edge_counts = materialize(
        flag_known_keys(edge_counts, pairs, EDGE_KEYS, "_requested")
    )
    remaining = (
        edge_counts.filter(~col("_requested"))
        .groupBy("src")
        .agg(F.sum("edges").alias("edges_left"))
    )
    removed = pairs.join(
        edge_counts.select(*EDGE_KEYS, col("edges").alias("edges_removed")),
        EDGE_KEYS,
        "left",
    )
    outcome = measure(
        lookup(removed, remaining, "src", "left").fillna(0),
        edges_deleted=_sum_or_zero("edges_removed"),
    )
    orphaned = (
        outcome.rows.filter((col("edges_removed") > 0) & (col("edges_left") == 0))
        .select("src")
        .distinct()
    )
    if outcome.metrics["edges_deleted"]:
        graph = replace(graph, edges=lookup(graph.edges, pairs, EDGE_KEYS, "left_anti"))
    return ChangeResult(graph, outcome.rows, {NO_EDGE: orphaned}, outcome.metrics)


def move(graph: Graph, requests: DataFrame) -> ChangeResult:
    """Reparent each requested child, replacing all its edges with one from its latest request between existing nodes.

    The outcome contains the new edges, the child's values and ``edges_removed``.
    """
    schema = graph.schema
    children = graph.children.withColumnRenamed(schema.child.key, "src")
    matched_requests = lookup(requests, graph.parent_ends, "dst")
    moves = materialize(
        _latest_requests(["src"], matched_requests, schema).join(children, "src")
    )
    removed = (
        filter_by_keys(graph.edges, moves, "src")
        .groupBy("src")
        .agg(count("*").alias("edges_removed"))
    )
    moves_with_counts = moves.join(removed, "src", "left").fillna(0, ["edges_removed"])
    outcome = measure(moves_with_counts, edges_deleted=_sum_or_zero("edges_removed"))
    result = ChangeResult(
        graph, outcome.rows, {}, {"edges_created": outcome.count, **outcome.metrics}
    )
    return merge_into(
        result, schema.edge, moves, "src", overwrites=outcome.metrics["edges_deleted"]
    )


def create_children(graph: Graph, requests: DataFrame, key_prefix: str) -> ChangeResult:
    """Create one child and one edge per request. Requests contain the child's values instead of ``src``.

    The outcome contains each request with its ``status``: 'invalid' if it violates the schema; 'linked' if the parent
    exists or was created by an earlier request; 'with_parent' if the request's ``on_create`` creates it; otherwise
    'no_parent'. Accepted requests also get the parent's values and a new key built from ``key_prefix`` and ``seq``.
    """
    schema = graph.schema
    seq = col("seq")
    created_by = col("_created_by")
    columns = [
        "seq",
        "dst",
        *schema.child.value_columns,
        *schema.edge.value_columns,
        "on_create",
    ]
    invalid = col("dst").isNull() | any_of(
        stored_value_violation(col(f.column), f).isNotNull()
        for f in schema.child.fields
    )
    requests = requests.select(columns).withColumn("_invalid", invalid)

    valid = requests.filter(~col("_invalid"))
    targets = _resolve_parents(
        graph, valid, creators=valid.filter(col("on_create").isNotNull())
    )
    targets = materialize(targets.withColumn("_exists", lit(True)))
    status = (
        when(col("_invalid"), "invalid")
        .when(col("_exists").isNull() | (seq < created_by), "no_parent")
        .when(seq == created_by, "with_parent")
        .otherwise("linked")
    )
    is_accepted = col("status").isin("linked", "with_parent")
    output_columns = {
        column: when(is_accepted, col(column)) for column in schema.parent.value_columns
    }
    output_columns[schema.child.key] = when(
        is_accepted, concat_ws(":", lit(key_prefix), seq)
    )
    joined = lookup(
        requests.drop("on_create").dropDuplicates(["seq"]), targets, "dst", "left"
    )
    outcome = measure(
        joined.withColumn("status", status)
        .withColumns(output_columns)
        .drop("_invalid", "_exists", "_created_by"),
        **count_by_value("status", "linked", "with_parent", "no_parent", "invalid"),
    )

    created = outcome.rows.filter(is_accepted)
    added = {
        schema.parent.table: _created_parents(schema, targets),
        schema.child.table: created.select(schema.child.columns),
        schema.edge.table: created.withColumnRenamed(schema.child.key, "src").select(
            schema.edge.columns
        ),
    }
    child_count = outcome.metrics["linked"] + outcome.metrics["with_parent"]
    report = {
        "nodes_created": child_count + outcome.metrics["with_parent"],
        "edges_created": child_count,
        **outcome.metrics,
    }
    return ChangeResult(graph.plus(added), outcome.rows, {}, report, added)


def _latest_requests(
    keys: list[str], requests: DataFrame, schema: GraphSchema
) -> DataFrame:
    return latest_per_key(requests.select("seq", *schema.edge.columns), keys).drop(
        "seq"
    )


def _link(graph: Graph, edges: DataFrame) -> ChangeResult:
    """Upsert ``edges`` into the graph. They must connect existing nodes and be unique per pair."""
    existing_pairs = materialize(
        filter_by_keys(graph.edges, edges, "src").select(EDGE_KEYS).distinct()
    )
    merged_pairs = lookup(
        existing_pairs.union(edges.select(EDGE_KEYS)).distinct(),
        graph.parent_ends,
        "dst",
    )
    counts = merged_pairs.groupBy("src").agg(count("*").alias("parent_count"))
    flagged = (
        flag_known_keys(edges, existing_pairs, EDGE_KEYS, "_linked")
        .withColumn("created", ~col("_linked"))
        .drop("_linked")
    )
    outcome = measure(lookup(flagged, counts, "src"), edges_created=count_if("created"))
    multi_parent_children = (
        outcome.rows.filter(col("parent_count") > 1)
        .select("src", "parent_count")
        .distinct()
    )
    result = ChangeResult(
        graph, outcome.rows, {MANY_PARENTS: multi_parent_children}, outcome.metrics
    )
    overwrites = outcome.count - outcome.metrics["edges_created"]
    return merge_into(result, graph.schema.edge, edges, EDGE_KEYS, overwrites)


def _resolve_parents(
    graph: Graph, requests: DataFrame, creators: DataFrame
) -> DataFrame:
    """Return the requested parents, existing or new, with ``dst``, values and the creating request's ``seq``."""
    columns = graph.schema.parent.value_columns
    existing = filter_by_keys(
        graph.parents.withColumnRenamed(graph.schema.parent.key, "dst"), requests, "dst"
    )
    candidates = creators.select(
        "dst",
        *(f"on_create.{name}" for name in columns),
        col("seq").alias("_created_by"),
    )
    # Existing parents take precedence: their _created_by is null, which sorts first in a struct.
    return earliest_per_key(
        candidates.unionByName(existing, allowMissingColumns=True),
        "dst",
        struct("_created_by"),
    )


def _created_parents(schema: GraphSchema, targets: DataFrame) -> DataFrame:
    created = targets.filter(col("_created_by").isNotNull())
    return created.withColumnRenamed("dst", schema.parent.key).select(
        schema.parent.columns
    )


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
