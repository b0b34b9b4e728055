"""Infer the schema of a schemaless graph.

Nodes are ``(node_id, labels, props)`` and edges ``(edge_type, src, dst, props)``, with ``props`` a JSON object.
A node's type is the name of its label set. Null properties are treated as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    map_entries,
    sort_array,
    struct,
    when,
)

from tallygraph.functions import json_values as J
from tallygraph.functions.labels import label_set_name
from tallygraph.functions.scalars import evaluate_once, named
from tallygraph.operators.keyed import lookup
from tallygraph.workspace import materialize

# 2^14 registers per sketch give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14

_RELATIONSHIP = ["node_type", "direction", "edge_type", "other_type"]


def profile_nodes(nodes: DataFrame) -> DataFrame:
    """Return ``kinds``, ``present_count``, ``node_count`` and ``mandatory`` per ``node_type`` and ``property``."""
    profile = _profile_properties(
        _with_node_type(nodes), ["node_type"], "node_count"
    ).filter(col("property").isNotNull())
    return profile.withColumn("mandatory", col("present_count") == col("node_count"))


def profile_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Profile edge properties by ``edge_type``, ``src_type``, ``dst_type`` and ``property``.

    Each row has ``kinds``, ``present_count`` and ``edge_count``. A group without properties has one row with a
    null property. Dangling edges are excluded.
    """
    return _profile_properties(
        _with_endpoint_types(nodes, edges),
        ["edge_type", "src_type", "dst_type"],
        "edge_count",
    )


def infer_type_definitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Infer each labelled ``node_type``'s fields: ``field_kind``, ``field_name``, ``field_type`` and ``required``.

    The type of a 'property' field is its JSON type, or 'mixed' if it has several. An 'out' or 'in' field is named
    after an edge type, and its type is the node type of the opposite endpoint.
    """
    labelled_nodes = nodes.filter(exists("labels", lambda label: label.isNotNull()))
    properties = profile_nodes(labelled_nodes).select(
        "node_type",
        lit("property").alias("field_kind"),
        col("property").alias("field_name"),
        when(col("kinds").contains(","), "mixed")
        .otherwise(col("kinds"))
        .alias("field_type"),
        col("mandatory").alias("required"),
    )
    relationships = (
        _to_bidirectional_edges(_with_endpoint_types(labelled_nodes, edges))
        .select(_RELATIONSHIP)
        .distinct()
    )
    return properties.union(relationships.withColumn("required", lit(False)))


def compute_edge_cardinalities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute degree statistics per ``node_type``, ``direction``, ``edge_type`` and ``other_type``.

    Of the type's ``node_count`` nodes, ``with_one`` have one such neighbour and ``with_several`` have more;
    ``most`` is the maximum degree. ``cardinality`` is the strictest constraint the data satisfies: 'exactly_one',
    'at_most_one', 'at_least_one' or 'any'. Parallel edges count once.
    """
    typed_edges = _with_endpoint_types(
        nodes, edges.select("edge_type", "src", "dst").distinct()
    )
    degree = col("count")
    degree_stats = (
        _to_bidirectional_edges(typed_edges)
        .groupBy(*_RELATIONSHIP, "node_id")
        .count()
        .groupBy(_RELATIONSHIP)
        .agg(
            count_if(degree == 1).alias("with_one"),
            count_if(degree > 1).alias("with_several"),
            F.max(degree).alias("most"),
        )
    )
    node_counts = (
        _with_node_type(nodes).groupBy("node_type").agg(count("*").alias("node_count"))
    )
    at_least_one = col("with_one") + col("with_several") == col("node_count")
    at_most_one = col("most") == 1
    cardinality = (
        when(at_least_one & at_most_one, "exactly_one")
        .when(at_most_one, "at_most_one")
        .when(at_least_one, "at_least_one")
    )
    return lookup(degree_stats, node_counts, "node_type").select(
        *_RELATIONSHIP,
        "node_count",
        "with_one",
        "with_several",
        "most",
        cardinality.otherwise("any").alias("cardinality"),
    )


def estimate_distinct_values(nodes: DataFrame) -> DataFrame:
    """Return the ``value_count`` and ``distinct_estimate`` of scalar values per ``node_type`` and ``property``.

    Only a fixed-size HyperLogLog sketch per group and task is shuffled, never the values.
    """
    value, json_type = col("value"), col("kind")
    scalars = (
        J.with_json_object(_with_node_type(nodes), "props", "members")
        .select("node_type", explode("members").alias("property", "value"))
        .select("*", evaluate_once({"kind": J.json_type(value)}))
        .filter(json_type.isin("string", "number", "boolean"))
    )
    estimate = hll_sketch_estimate(
        hll_sketch_agg(J.value_hash(value, json_type), _SKETCH_BITS)
    )
    return scalars.groupBy("node_type", "property").agg(
        count("*").alias("value_count"),
        least(estimate, count("*")).alias("distinct_estimate"),
    )


def _with_node_type(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("node_type", label_set_name(col("labels")))


def _with_endpoint_types(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    node_types = _with_node_type(nodes).select("node_id", "node_type")
    return lookup(
        lookup(edges, node_types.toDF("src", "src_type"), "src"),
        node_types.toDF("dst", "dst_type"),
        "dst",
    )


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return two rows per typed edge, one with each endpoint as ``node_id``."""

    def build_endpoint_struct(
        endpoint: str, other_endpoint: str, direction: str
    ) -> Column:
        fields = {
            "node_id": col(endpoint),
            "node_type": col(f"{endpoint}_type"),
            "other_type": col(f"{other_endpoint}_type"),
        }
        return struct(lit(direction).alias("direction"), *named(fields))

    return edges.select(
        "edge_type",
        inline(
            array(
                build_endpoint_struct("src", "dst", "out"),
                build_endpoint_struct("dst", "src", "in"),
            )
        ),
    )


def _profile_properties(
    df: DataFrame, group_columns: Sequence[str], size: str
) -> DataFrame:
    """Count properties and rows per group in one pass.

    A null sentinel property is appended to each row. Its count is the group's row count, returned in the
    column named by ``size``.
    """
    entries = array_append(coalesce(map_entries("members"), array()), None)
    counts = materialize(
        J.with_json_object(df, "props", "members")
        .select(*group_columns, explode(entries).alias("member"))
        .groupBy(
            *group_columns,
            col("member.key").alias("property"),
            J.json_type(col("member.value")).alias("kind"),
        )
        .count()
    )
    group_sizes = counts.filter(col("property").isNull()).select(
        *group_columns, col("count").alias(size)
    )
    json_types = array_join(sort_array(collect_set("kind")), ",")
    properties = (
        counts.filter(col("kind") != "null")
        .groupBy(*group_columns, "property")
        .agg(json_types.alias("kinds"), F.sum("count").alias("present_count"))
    )
    groups_without_props = group_sizes.join(
        properties.select(*group_columns).distinct(), list(group_columns), "left_anti"
    )
    return (
        lookup(properties, group_sizes, group_columns)
        .unionByName(groups_without_props, allowMissingColumns=True)
        .fillna(0, ["present_count"])
    )
