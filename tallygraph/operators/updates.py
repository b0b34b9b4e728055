"""Bulk updates to the values and keys of stored nodes.

Requests are rows ordered by ``seq``; rows with the same ``seq`` are duplicates and are applied once.
Each function reduces the requests to one row per node, materializes the result, and merges it into the stored table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from tallygraph.functions.aggregates import count_by_value
from tallygraph.functions.scalars import (
    null_as_false,
    named,
    apply_update,
    stored_value_violation,
)
from tallygraph.graph import EDGE_KEYS, ChangeResult, Graph
from tallygraph.operators.keyed import (
    Keys,
    flag_known_keys,
    latest_per_key,
    lookup,
    overlay,
    filter_by_keys,
)
from tallygraph.operators.traversal import get_triplets
from tallygraph.schema import EdgeType, Field, NodeType
from tallygraph.workspace import materialize, measure


def merge_into(
    change: ChangeResult,
    element: NodeType | EdgeType,
    df: DataFrame,
    on: Keys,
    overwrites: int,
) -> ChangeResult:
    """Merge ``df``, which must have unique keys, into a table that ``change`` has not modified yet.

    ``overwrites`` is the number of existing rows or keys being replaced. If it is zero, the merge is append-only.
    """
    existing_df = change.graph.tables[element.table]
    if overwrites:
        return replace(
            change, graph=change.graph.with_rows(element, overlay(existing_df, df, on))
        )
    appended = {element.table: df.select(element.columns)}
    return replace(
        change, graph=change.graph.plus(appended), appended=change.appended | appended
    )


def upsert(graph: Graph, requests: DataFrame) -> ChangeResult:
    """Upsert parents using the latest request per key. All existing values are overwritten, even by nulls.

    The outcome contains each upserted parent and its ``action``. Requests with a null key are rejected.
    """
    node_type = graph.schema.parent
    key = node_type.key
    requests = requests.select("seq", *node_type.columns)
    keyed_df = requests.filter(col(key).isNotNull())
    latest_df = flag_known_keys(
        latest_per_key(keyed_df, key),
        filter_by_keys(graph.parents, keyed_df, key),
        key,
        "_stored",
    )
    action = when(col("_stored"), "updated").otherwise("inserted").alias("action")
    outcome = measure(
        latest_df.select(*node_type.columns, action),
        **count_by_value("action", "inserted", "updated"),
    )
    findings = {"refused_upserts": requests.filter(col(key).isNull()).distinct()}
    change = ChangeResult(graph, outcome.rows, findings, outcome.metrics)
    return merge_into(
        change, node_type, outcome.rows, key, overwrites=outcome.metrics["updated"]
    )


def sets(field: Field) -> Column:
    """Return whether a request's ``set_fields`` contains ``field``."""
    return null_as_false(array_contains("set_fields", field.column))


def get_first_error(
    fields: Sequence[Field], is_set: Callable[[Field], Column] = lambda field: lit(True)
) -> Column:
    """The first rule that a request's ``given`` values break, such as 'price: missing', or null."""
    errors = (
        when(
            is_set(f),
            concat(lit(f"{f.column}: "), stored_value_violation(col(f.column), f)),
        )
        for f in fields
    )
    return coalesce(*errors, lit(None).cast("string"))


def get_patch_error(fields: Sequence[Field]) -> Column:
    """Return the first validation error among the fields that a partial update sets, or null."""
    return get_first_error(fields, sets)


def patch(
    graph: Graph,
    node_type: NodeType,
    requests: DataFrame,
    fields: Sequence[Field] | None = None,
) -> ChangeResult:
    """Apply partial updates in order. Each request sets only the ``fields`` listed in its ``set_fields``.

    A null clears a field. A request that would clear a required field or store a non-finite number is
    rejected entirely, and requests for unknown nodes are ignored. The outcome contains each targeted node with its
    final values and its ``applied`` and ``refused`` request counts.
    """
    key, nodes = node_type.key, graph.nodes(node_type)
    fields = node_type.value_fields if fields is None else fields
    # Wrap each value in a struct to distinguish an explicit null from an unset field.
    set_values = {
        f"_set_{f.column}": when(sets(f), struct(col(f.column).alias("value")))
        for f in fields
    }
    keyed_df = requests.filter(col(key).isNotNull())
    validated_df = keyed_df.select(
        "seq", key, get_patch_error(fields).alias("reason"), *named(set_values)
    )

    is_valid = col("reason").isNull()
    latest_values = {
        name: max_by(name, when(is_valid & col(name).isNotNull(), col("seq")))
        for name in set_values
    }
    counts = {"applied": count_if(is_valid), "refused": count("reason")}
    updates_df = (
        validated_df.distinct().groupBy(key).agg(*named(latest_values | counts))
    )
    final_values = {
        field.column: apply_update(f"_set_{field.column}", field.column)
        for field in fields
    }
    outcome = measure(
        nodes.join(updates_df, key)
        .withColumns(final_values)
        .select(*node_type.columns, *counts)
    )
    rejected_df = lookup(
        validated_df.filter(~is_valid).select("seq", key, "reason").distinct(),
        outcome.rows,
        key,
        "left_semi",
    )
    findings = {f"refused_{node_type.table}_updates": rejected_df}
    change = ChangeResult(
        graph, outcome.rows, findings, {"nodes_addressed": outcome.count}
    )
    return merge_into(change, node_type, outcome.rows, key, overwrites=outcome.count)


def update_where(
    graph: Graph, node_type: NodeType, where: Column, values: Mapping[str, Column]
) -> ChangeResult:
    """Update matching nodes using expressions over their current values. The outcome contains the updated nodes.

    The update is atomic: any new value that violates the schema fails the job.
    """
    flagged_df = graph.nodes(node_type).withColumn("_matched", null_as_false(where))
    updated_df = _update_selected_rows(
        flagged_df, "_matched", _cast_and_validate(values, node_type.value_fields)
    )
    return ChangeResult(
        graph.with_rows(node_type, updated_df.drop("_matched")),
        updated_df.filter("_matched").drop("_matched"),
    )


def update_related(
    graph: Graph, where: Column, values: Mapping[str, Column]
) -> ChangeResult:
    """Update the edges that match ``where`` and their endpoint nodes. Each node is updated once.

    ``where`` may reference an edge and both endpoints. ``values`` maps columns of any of the three to expressions:
    node expressions read that node's current values, and edge expressions may read all three. As in ``update_where``,
    a value that violates the schema fails the job. The outcome contains the distinct matched ``(src, dst)`` pairs.
    """
    schema, edge = graph.schema, graph.schema.edge
    values = _cast_and_validate(
        values, [*schema.parent.value_fields, *schema.child.fields, *edge.fields]
    )

    def get_assignments(columns: Sequence[str]) -> dict[str, Column]:
        return {column: value for column, value in values.items() if column in columns}

    endpoints = [
        col(schema.child.key).alias("src"),
        col(schema.parent.key).alias("dst"),
    ]
    new_edge_values = {
        f"_new_{column}": value
        for column, value in get_assignments(edge.value_columns).items()
    }
    triplets_df = get_triplets(graph.to_children, where).select(
        *endpoints, *edge.value_columns, *named(new_edge_values)
    )
    matched = measure(
        triplets_df.groupBy(triplets_df.columns).count(),
        edges_reached=coalesce(F.sum("count"), lit(0)),
    )
    change = ChangeResult(
        graph, matched.rows.select(EDGE_KEYS).distinct(), {}, matched.metrics
    )
    if not matched.count:
        return change

    updated = graph
    for node_type, endpoint in ((schema.parent, "dst"), (schema.child, "src")):
        if assignments := get_assignments(node_type.value_columns):
            keys_df = matched.rows.select(col(endpoint).alias(node_type.key)).distinct()
            flagged_df = flag_known_keys(
                graph.nodes(node_type), keys_df, node_type.key, "_reached"
            )
            updated = updated.with_rows(
                node_type,
                _update_selected_rows(flagged_df, "_reached", assignments).select(
                    node_type.columns
                ),
            )
    if new_edge_values:
        flagged_df = lookup(
            graph.edges, matched.rows, edge.columns, "left", nulls_match=True
        )
        flagged_df = flagged_df.withColumn("_reached", col("count").isNotNull())
        assignments = {
            column: col(f"_new_{column}")
            for column in get_assignments(edge.value_columns)
        }
        updated = replace(
            updated,
            edges=_update_selected_rows(flagged_df, "_reached", assignments).select(
                edge.columns
            ),
        )
    return replace(change, graph=updated)


def rename(graph: Graph, requests: DataFrame) -> ChangeResult:
    """Change parent keys to ``new_id`` and cascade the change to their edges, using the latest request per parent.

    All requests are validated against the graph as it was before the batch. The outcome contains ``old_id``, the
    resulting parent, its ``edge_count`` and a ``status``: 'no_id', 'same', 'renamed', or 'taken' if the new key
    already exists or appears in an earlier request.
    """
    key = graph.schema.parent.key
    new_id = col("new_id")
    latest_df = materialize(
        latest_per_key(requests.select("seq", key, "new_id"), key).join(
            graph.parents, key
        )
    )
    new_ids_df = latest_df.groupBy("new_id").agg(F.min("seq").alias("_first_seq"))
    new_ids_df = flag_known_keys(
        new_ids_df,
        filter_by_keys(graph.parent_ends.toDF("new_id"), latest_df, "new_id"),
        "new_id",
        "_stored",
    )
    status = (
        when(new_id.isNull(), "no_id")
        .when(new_id == col(key), "same")
        .when(col("_stored") | (col("seq") > col("_first_seq")), "taken")
        .otherwise("renamed")
    )
    degrees_df = (
        filter_by_keys(graph.edges.select(col("dst").alias(key)), latest_df, key)
        .groupBy(key)
        .count()
    )
    joined_df = lookup(latest_df, new_ids_df, "new_id", "left").join(
        degrees_df, key, "left"
    )
    outcome = measure(
        joined_df.select(
            col(key).alias("old_id"),
            status.alias("status"),
            when(status == "renamed", new_id).otherwise(col(key)).alias(key),
            *graph.schema.parent.value_columns,
            coalesce("count", lit(0)).alias("edge_count"),
        ),
        **count_by_value("status", "renamed", "taken", "same", "no_id"),
    )

    def remap_keys(df: DataFrame, column: str) -> DataFrame:
        mapping_df = (
            outcome.rows.filter(col("status") == "renamed")
            .select("old_id", key)
            .toDF(column, "_new")
        )
        return (
            lookup(df, mapping_df, column, "left")
            .withColumn(column, coalesce("_new", column))
            .select(df.columns)
        )

    if outcome.metrics["renamed"]:
        graph = replace(
            graph,
            parents=remap_keys(graph.parents, key),
            edges=remap_keys(graph.edges, "dst"),
        )
    return ChangeResult(graph, outcome.rows, {}, outcome.metrics)


def _cast_and_validate(
    values: Mapping[str, Column], fields: Sequence[Field]
) -> dict[str, Column]:
    """Cast ``values`` to their storage types. Each expression fails the job if it violates its field's constraints."""
    fields_by_column = {field.column: field for field in fields}
    if unknown := sorted(set(values) - set(fields_by_column)):
        raise ValueError(
            f"cannot set {unknown}; the columns that can be set are {list(fields_by_column)}"
        )
    validated = {}
    for column, value in values.items():
        cast_value = value.cast(fields_by_column[column].kind.stored_type)
        violation = stored_value_violation(cast_value, fields_by_column[column])
        error = raise_error(
            concat(lit(f"the update breaks the schema, {column}: "), violation)
        )
        validated[column] = when(violation.isNull(), cast_value).otherwise(error)
    return validated


def _update_selected_rows(
    df: DataFrame, flag_column: str, values: Mapping[str, Column]
) -> DataFrame:
    """Set ``values`` on the rows where ``flag_column`` is true."""
    return df.withColumns(
        {
            c: when(col(flag_column), value).otherwise(col(c))
            for c, value in values.items()
        }
    )
