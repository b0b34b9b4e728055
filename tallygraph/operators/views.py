"""Query a schemaless graph by inferring a schema from its data.

``explode_properties`` returns every property of every node, regardless of how many distinct names there are.
``get_typed_nodes`` and ``infer_hop`` convert selected properties to typed columns, so that the filters, pagination
and traversals for graphs with a declared schema work on any label and edge type without a migration.

In both cases, each value has one of the ``VALUE_TYPES``: a string, a 64-bit integer, any other number representable
as a double, a boolean, or JSON text as a fallback.
"""

import re
from collections.abc import Container, Sequence
from itertools import chain, count
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    map_filter,
    when,
)

from tallygraph.functions import json_values as J
from tallygraph.functions.labels import has_all_labels
from tallygraph.functions.scalars import evaluate_once, named
from tallygraph.graph import Hop

VALUE_TYPES = ("string", "integer", "number", "boolean", "json")


def explode_properties(df: DataFrame) -> DataFrame:
    """Explode ``props`` into one row per ``property``, with its value in the ``<type>_value`` column.

    Rows without properties are preserved with a null property.
    """
    present_properties = map_filter("members", lambda _, value: ~J.is_absent(value))
    passthrough_columns = df.drop("props").columns
    parsed_df = J.with_json_object(df, "props", "members")
    exploded_df = parsed_df.select(
        *passthrough_columns,
        explode_outer(present_properties).alias("property", "_value"),
    )
    values = {
        f"{value_type}_value": value
        for value_type, value in _split_by_value_type(col("_value")).items()
    }
    return exploded_df.select(*passthrough_columns, "property", *named(values))


def get_typed_nodes(
    nodes: DataFrame,
    labels: Sequence[str],
    properties: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Return ``node_id`` and typed ``properties`` for nodes with all ``labels``, adding ``prefix`` to each column name.

    A property with a single type becomes one column. A mixed-type property gets one per type, such as ``id_string``
    and ``id_integer``. Integers share a column with other numbers only if they can be cast to double losslessly.
    """
    matched_df = nodes.filter(has_all_labels(col("labels"), labels))
    return _with_property_columns(
        matched_df.select(col("node_id").alias(f"{prefix}node_id"), "props"),
        properties,
        prefix,
    )


def infer_hop(
    nodes: DataFrame,
    edges: DataFrame,
    labels: Sequence[str],
    edge_type: str,
    direction: Literal["out", "in"],
    other_labels: Sequence[str],
    this: Sequence[str] = (),
    edge: Sequence[str] = (),
    other: Sequence[str] = (),
) -> Hop:
    """Build a hop from nodes with ``labels`` to nodes with ``other_labels``, along one edge type and direction.

    ``this``, ``edge`` and ``other`` list the properties to select from the start nodes, edges and end nodes; their
    columns are prefixed with the parameter name. JSON parsing is skipped where no properties are requested.
    """
    if direction not in ("out", "in"):
        raise ValueError(f"direction must be 'out' or 'in', not {direction!r}")
    endpoints = ["src", "dst"] if direction == "out" else ["dst", "src"]
    matched_df = edges.filter(col("edge_type") == edge_type).select(*endpoints, "props")
    return Hop(
        start=get_typed_nodes(nodes, labels, this, "this_"),
        start_key="this_node_id",
        edges=_with_property_columns(
            matched_df.toDF("this_node_id", "other_node_id", "props"), edge, "edge_"
        ),
        end=get_typed_nodes(nodes, other_labels, other, "other_"),
        end_key="other_node_id",
    )


def _split_by_value_type(value: Column) -> dict[str, Column]:
    """Return one column per value type, each null unless ``value`` has that type."""
    scalars = {
        "string": J.as_text(value),
        "integer": J.as_integer_text(value).try_cast("bigint"),
        "number": when(J.as_integer_text(value).isNull(), J.as_number(value)),
        "boolean": when(J.json_type(value) == "boolean", value.cast("boolean")),
    }
    has_scalar_type = coalesce(
        *(column.cast("string") for column in scalars.values())
    ).isNotNull()
    return {
        **scalars,
        "json": when(~has_scalar_type & ~J.is_absent(value), J.json_text(value)),
    }


def _with_property_columns(
    df: DataFrame, properties: Sequence[str], prefix: str
) -> DataFrame:
    """Replace ``props`` with typed columns. Property types are inferred in an initial pass over the data."""
    if not properties:
        return df.drop("props")
    parsed_df = J.with_json_object(df, "props", "members")
    values_df = parsed_df.select(explode("members").alias("name", "value")).filter(
        col("name").isin(*properties)
    )
    type_flags = {value_type: F.count(value_type) > 0 for value_type in VALUE_TYPES}
    type_flags["huge"] = count_if(~col("integer").between(-(2**53), 2**53)) > 0
    profiles_df = (
        values_df.select("name", evaluate_once(_split_by_value_type(col("value"))))
        .groupBy("name")
        .agg(*named(type_flags))
    )
    profiles = {row["name"]: row.asDict() for row in profiles_df.collect()}

    columns = {column: col(column) for column in df.drop("props").columns}
    for name in properties:
        typed = _build_typed_columns(col("members")[name], profiles.get(name, {}))
        for value_type, value in typed.items():
            columns[
                _make_unique_name(
                    prefix
                    + _sanitize_column_name(name)
                    + (f"_{value_type}" if len(typed) > 1 else ""),
                    columns,
                )
            ] = value
    return parsed_df.select(named(columns))


def _build_typed_columns(value: Column, profile: dict[str, bool]) -> dict[str, Column]:
    typed = {
        value_type: column
        for value_type, column in _split_by_value_type(value).items()
        if profile.get(value_type)
    }
    if "integer" in typed and "number" in typed and not profile["huge"]:
        del typed["integer"]
        typed["number"] = J.as_number(value)
    return typed or {"string": J.as_text(value)}


def _sanitize_column_name(name: str) -> str:
    """Convert a property name to a column name that needs no quoting, lowercased because Spark is case-insensitive."""
    return re.sub(r"[^a-z0-9_]", "_", name.lower()) or "_"


def _make_unique_name(name: str, used_names: Container[str]) -> str:
    return next(
        candidate
        for candidate in chain([name], (f"{name}_{i}" for i in count(2)))
        if candidate not in used_names
    )
