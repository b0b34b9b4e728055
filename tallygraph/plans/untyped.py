"""Profile, audit and migrate a schemaless graph exported as ``raw_nodes`` and ``raw_edges``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tallygraph.functions import aggregates as A
from tallygraph.functions.labels import has_all_labels, label_set_name
from tallygraph.models import BELONGS_TO, INVOICE, INVOICE_GRAPH, ITEM
from tallygraph.operators import migration, profiling, views
from tallygraph.operators.traversal import aggregate_related
from tallygraph.plans.common import resolve_output_folder
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.graph_store import GraphStore
from tallygraph.sources.tables import read_for_parsing, read_table


def infer_node_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per label set and property, the observed types and whether every node has the property."""
    return profiling.profile_nodes(_read_raw_nodes_for_parsing(spark, data_dir))


def infer_edge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report edge counts and property types per edge type and source and destination label set."""
    profile = profiling.profile_edges(
        _read_raw_nodes(spark, data_dir), _read_raw_edges(spark, data_dir)
    )
    return profile.select(
        "edge_type",
        "src_type",
        "dst_type",
        "property",
        "edge_count",
        "present_count",
        "kinds",
    )


def infer_edge_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each relationship is to-one or to-many and whether it is required, and count the exceptions."""
    return profiling.compute_edge_cardinalities(
        _read_raw_nodes(spark, data_dir), _read_raw_edges(spark, data_dir)
    )


def rebuild_graph_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the graph's type definitions: each node type's properties and incoming and outgoing relationships."""
    return profiling.infer_type_definitions(
        _read_raw_nodes(spark, data_dir), _read_raw_edges(spark, data_dir)
    )


def read_inferred_nodes(
    spark: SparkSession,
    data_dir: str,
    label: str = INVOICE.name,
    edge_type: str = BELONGS_TO.name,
    direction: str = "in",
    other_label: str = ITEM.name,
    properties: Sequence[str] = (),
) -> DataFrame:
    """Return the nodes that have ``label`` with their neighbour counts, as one typed row per property.

    If ``properties`` is given, return one row per node with those properties as typed columns instead.
    """
    nodes = _read_raw_nodes(spark, data_dir)
    edges = _read_raw_edges(spark, data_dir)
    hop = views.infer_hop(nodes, edges, [label], edge_type, direction, [other_label])
    if properties:
        start_nodes = views.get_typed_nodes(nodes, [label], properties)
    else:
        start_nodes = nodes.filter(has_all_labels(col("labels"), [label])).select(
            "node_id", "props"
        )
    hop = replace(hop, start=start_nodes.withColumnRenamed("node_id", hop.start_key))
    nodes_with_counts = aggregate_related(
        hop, {"neighbour_count": A.count()}
    ).withColumnRenamed(hop.start_key, "node_id")
    return (
        nodes_with_counts if properties else views.explode_properties(nodes_with_counts)
    )


def approx_property_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property's distinct count; an estimate close to its total count suggests a candidate key."""
    return profiling.estimate_distinct_values(
        _read_raw_nodes_for_parsing(spark, data_dir)
    )


def assert_unique_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that violate a unique constraint on invoice ids; the result is empty if it holds."""
    conflicts = migration.find_key_conflicts(_read_raw_nodes(spark, data_dir), INVOICE)
    return conflicts.select("node_id", "key_kind", "key", "copies").toDF(
        "node_id", "id_kind", "id", "holders"
    )


def audit_raw_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice or item property that violates the declared schema."""
    typed_nodes = migration.parse_typed_nodes(
        _read_raw_nodes_for_parsing(spark, data_dir), INVOICE_GRAPH
    )
    invoice_errors, item_errors = (
        nodes.select("node_id", inline("faults")) for nodes in typed_nodes
    )
    return invoice_errors.union(item_errors).withColumnRenamed("path", "property")


def node_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing item labels. Return all items, flagging those that were already visible to typed reads."""
    is_item = has_all_labels(col("labels"), ITEM.labels)
    nodes = migration.add_missing_labels(
        _read_raw_nodes(spark, data_dir).withColumn("readable", is_item), ITEM
    )
    Dataset(spark, f"{resolve_output_folder(spark, out_dir)}/relabelled").save(
        {"raw_nodes": nodes.drop("readable")}
    )
    return nodes.filter(is_item).select(
        "node_id", "readable", label_set_name(col("labels")).alias("labels_after")
    )


def migrate_raw_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the valid records as a typed graph and report a reason for each rejected invoice or item."""
    store = GraphStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/migrated", INVOICE_GRAPH
    )
    outcome = store.apply(
        migration.migrate(
            _read_raw_nodes(spark, data_dir),
            _read_raw_edges(spark, data_dir),
            INVOICE_GRAPH,
        )
    )
    return outcome.withColumnRenamed("parent_key", "invoice_id")


def _read_raw_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_nodes")


def _read_raw_nodes_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "raw_nodes")


def _read_raw_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_edges")
