"""Convert a graph back to relational parent and child tables with integer primary keys and a foreign key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallygraph.functions import aggregates as A
from tallygraph.functions.scalars import any_of, null_as_false, named
from tallygraph.graph import Graph
from tallygraph.operators.constraints import assign_serial_keys
from tallygraph.operators.keyed import lookup
from tallygraph.operators.traversal import aggregate_related
from tallygraph.schema import CsvTable, SourceMapping
from tallygraph.workspace import materialize, measure

_POSITIVE_INTEGER_PATTERN = r"\A[1-9][0-9]{0,17}\z"


def to_source_rows(
    graph: Graph, mapping: SourceMapping, parent_table: CsvTable, child_table: CsvTable
) -> tuple[DataFrame, DataFrame]:
    """Return all parents and children with ``node_key``, ``status`` and, for 'written' rows, their table's columns.

    A child is skipped as 'many_parents' if it has multiple parents, or as 'overflow' if a value does not fit its
    column type. An orphan child has a null foreign key. A node's id is reused as its primary key if it is a positive
    integer of up to 18 digits and no node with a lower key has the same id. The remaining nodes get sequential ids
    after the maximum, in key order.
    """
    parent_key = graph.schema.parent.key
    child_key = graph.schema.child.key
    status = col("status")
    parent_values = {
        mapping.parent_fields[field.name]: col(field.column)
        for field in mapping.head_fields
    }
    parents = graph.parents.select(
        named({"node_key": col(parent_key), "status": lit("written"), **parent_values})
    )
    # A parent's id is its unique key, so parent ids need no deduplication.
    parents, max_id = _parse_numeric_ids(parents, parent_table.primary_key)
    parents = _assign_missing_ids(parents, parent_table.primary_key, max_id)

    child_values = {
        mapping.child_fields[field.name]: col(field.column)
        for field in mapping.own_node_fields
    }
    child_id = child_values.pop(child_table.primary_key).alias(child_table.primary_key)
    cast_values = {
        column: value.try_cast(child_table.columns[column])
        for column, value in child_values.items()
    }
    has_overflow = any_of(
        child_values[column].isNotNull() & value.isNull()
        for column, value in cast_values.items()
    )
    has_multiple_parents = col("_parent") != col("_last")
    child_status = (
        when(has_multiple_parents, "many_parents")
        .when(has_overflow, "overflow")
        .otherwise("written")
    )
    with_parent_keys = aggregate_related(
        graph.to_parent,
        {"_parent": A.minimum(parent_key), "_last": A.maximum(parent_key)},
    )
    columns = (
        col(child_key).alias("node_key"),
        child_status.alias("status"),
        "_parent",
        child_id,
        *named(cast_values),
    )
    output_values = {
        name: when(status == "written", col(name))
        for name in ("_parent", child_table.primary_key, *cast_values)
    }
    children, max_id = _parse_numeric_ids(
        with_parent_keys.select(*columns).withColumns(output_values),
        child_table.primary_key,
    )
    children = _assign_missing_ids(
        _nullify_duplicate_ids(children, child_table.primary_key),
        child_table.primary_key,
        max_id,
    )

    parent_ids = parents.select("node_key", parent_table.primary_key).toDF(
        "_parent", child_table.foreign_key
    )
    return parents, materialize(
        lookup(children, parent_ids, "_parent", "left").drop("_parent")
    )


def _parse_numeric_ids(nodes: DataFrame, id_column: str) -> tuple[DataFrame, int]:
    """Parse ``id_column`` as a positive integer (null if invalid) and return the nodes and maximum id (0 if none)."""
    is_valid_id = (
        col(id_column).rlike(_POSITIVE_INTEGER_PATTERN) & col("node_key").isNotNull()
    )
    parsed = measure(
        nodes.withColumn(id_column, when(is_valid_id, col(id_column)).cast("bigint")),
        highest=F.max(id_column),
    )
    return parsed.rows, parsed.metrics["highest"] or 0


def _nullify_duplicate_ids(nodes: DataFrame, id_column: str) -> DataFrame:
    """Set each duplicate id in ``id_column`` to null, except on the node with the lowest key.

    Only duplicate ids are joined back, which avoids shuffling the nodes when there are few duplicates.
    """
    grouped_by_id = nodes.dropna(subset=[id_column]).groupBy(id_column)
    id_counts = grouped_by_id.agg(
        F.min("node_key").alias("_holder"), count("*").alias("_claims")
    )
    duplicate_ids = measure(id_counts.filter(col("_claims") > 1).drop("_claims"))
    if not duplicate_ids.count:
        return nodes
    unique_id = when(~null_as_false(col("node_key") != col("_holder")), col(id_column))
    return materialize(
        lookup(nodes, duplicate_ids.rows, id_column, "left")
        .withColumn(id_column, unique_id)
        .drop("_holder")
    )


def _assign_missing_ids(nodes: DataFrame, id_column: str, max_id: int) -> DataFrame:
    """Assign sequential ids after ``max_id`` to 'written' nodes whose ``id_column`` is null."""
    needs_id = (col("status") == "written") & col(id_column).isNull()
    # Key assignment scans its input twice (first for sampling), so materialize the filtered rows up front.
    with_new_ids = assign_serial_keys(
        materialize(nodes.filter(needs_id)), max_id, id_column, ["node_key"]
    )
    return nodes.filter(~needs_id).unionByName(with_new_ids)
