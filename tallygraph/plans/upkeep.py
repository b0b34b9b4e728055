"""Maintenance jobs for the stored graph: copy, export, audit, reconcile with the source, and repair."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tallygraph.functions.scalars import any_of, named
from tallygraph.models import (
    INVOICE,
    INVOICE_GRAPH,
    INVOICE_SOURCE,
    INVOICES_CSV,
    ITEM,
    ITEMS_CSV,
)
from tallygraph.operators import repair
from tallygraph.operators.audit import graph_violations
from tallygraph.operators.comparison import differences, reconcile
from tallygraph.operators.components import parent_groups
from tallygraph.operators.constraints import cardinality_violations
from tallygraph.operators.nesting import get_entries, export_documents, flatten
from tallygraph.operators.relational import to_source_rows
from tallygraph.operators.sync import CHILD_ACTIONS, sync
from tallygraph.operators.updates import sets
from tallygraph.plans.common import (
    union_graph_tables,
    open_invoice_store,
    resolve_output_folder,
)
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.graph_csv import read_graph_csv, write_graph_csv
from tallygraph.sources.graph_store import GraphStore
from tallygraph.sources.staging import read_staged_documents, stage_documents
from tallygraph.sources.tables import read_invoice_graph, read_source, read_table


def graph_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, name: str = "graph"
) -> DataFrame:
    """Save the graph as ``name``, reopen it and return every node and edge. No data cleaning is applied."""
    path = f"{resolve_output_folder(spark, out_dir)}/{name}"
    GraphStore(spark, path, INVOICE_GRAPH).save(
        read_invoice_graph(spark, data_dir).tables
    )
    return union_graph_tables(GraphStore.open(spark, path, INVOICE_GRAPH).graph)


def export_graph_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the graph as JSON create documents, including invoices without items, and return the entries read back."""
    path = f"{resolve_output_folder(spark, out_dir)}/export"
    stage_documents(export_documents(read_invoice_graph(spark, data_dir)), path, "json")
    item_columns = {
        field.column: col("entry.node")[field.name] for field in ITEM.fields
    }
    entries = flatten(read_staged_documents(spark, path), get_entries(INVOICE_GRAPH))
    return entries.select(
        "id",
        "issued",
        "pos",
        *named(item_columns),
        col("entry.edge.date").alias("edge_date"),
    )


def export_graph_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the graph as CSV files for a graph database's bulk importer, and return every row read back."""
    path = f"{resolve_output_folder(spark, out_dir)}/csv"
    write_graph_csv(read_invoice_graph(spark, data_dir), path)
    return union_graph_tables(read_graph_csv(spark, path, INVOICE_GRAPH))


def graph_to_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the graph as the two source tables, enforcing their keys and types and quarantining invalid items.

    Return every node with its status and the row written for it.
    """
    invoices, items = to_source_rows(
        read_invoice_graph(spark, data_dir), INVOICE_SOURCE, INVOICES_CSV, ITEMS_CSV
    )
    # Filter on the stored status before remapping it, so the scan can skip files with no rejected items.
    is_written = col("status") == "written"
    status_mapping = {"many_parents": "many_invoices"}
    items, rejected_items = (
        df.replace(status_mapping, subset="status")
        for df in (items, items.filter(~is_written))
    )
    invoice_columns = ["id", "issue_date", "pos"]
    item_columns = ["invoice_id", "price", "quantity"]
    tables = {
        INVOICES_CSV.name: invoices.select(invoice_columns),
        ITEMS_CSV.name: items.filter(is_written).select("id", *item_columns),
        "set_aside_items": rejected_items.select("node_key", "status").toDF(
            "uid", "reason"
        ),
    }
    Dataset(spark, f"{resolve_output_folder(spark, out_dir)}/source").save(tables)
    nodes = invoices.withColumn("node_type", lit(INVOICE.name))
    nodes = nodes.unionByName(
        items.withColumn("node_type", lit(ITEM.name)), allowMissingColumns=True
    )
    return nodes.select(
        "node_type", "node_key", "status", *invoice_columns, *item_columns
    )


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that are not linked to exactly one invoice by exactly one edge."""
    invoice_count = col("parent_count")
    rule = (
        when(invoice_count == 0, "no_invoice")
        .when(invoice_count > 1, "many_invoices")
        .otherwise("repeated_edge")
    )
    violations = cardinality_violations(read_invoice_graph(spark, data_dir))
    return violations.select(
        "uid",
        "item_id",
        "edge_count",
        invoice_count.alias("invoice_count"),
        rule.alias("rule"),
    )


def check_stored_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored graph's schema violations and any edges that conflict with their item's invoice id."""
    return graph_violations(
        read_invoice_graph(spark, data_dir), parent_copy="invoice_id"
    )


def deprecated_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored items and pending requests that populate a deprecated field. Setting one to null is not counted."""
    deprecated = [field for field in ITEM.fields if field.deprecated]
    op = col("op")
    is_populated = any_of(col(field.column).isNotNull() for field in deprecated)
    is_set = any_of(
        col(field.column).isNotNull() & ((op == "create") | sets(field))
        for field in deprecated
    )

    def count_usage(name: str, in_scope: Column, uses_deprecated: Column) -> Column:
        counts = {
            "rows_seen": count_if(in_scope),
            "rows_using": count_if(in_scope & uses_deprecated),
        }
        return struct(lit(name).alias("place"), *named(counts))

    stored_usage = read_table(spark, data_dir, ITEM.table).agg(
        array(count_usage("stored", lit(True), is_populated)).alias("places")
    )
    op_types = ["create", "update"]
    requests = (
        read_table(spark, data_dir, "item_changes")
        .filter(op.isin(op_types))
        .select("seq", op, is_set.alias("uses"))
    )
    pending_usage = requests.distinct().agg(
        array(
            *(count_usage(op_type, op == op_type, col("uses")) for op_type in op_types)
        )
    )
    return stored_usage.union(pending_usage).select(inline("places"))


def linked_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of invoices that share items; each must be repaired, moved or deleted as a unit."""
    return parent_groups(read_invoice_graph(spark, data_dir))


def reconcile_source_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source with the graph per invoice to find missing, extra or changed records."""
    comparison = reconcile(
        *read_source(spark, data_dir),
        INVOICE_SOURCE,
        read_invoice_graph(spark, data_dir),
    )
    return comparison.withColumnsRenamed(
        {"children_missing": "items_missing", "children_extra": "items_extra"}
    )


def sync_source_to_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently merge the full source into the graph, including late-arriving items and updates."""
    store = open_invoice_store(spark, data_dir, out_dir)
    outcome = store.apply(
        sync(
            *read_source(spark, data_dir),
            INVOICE_SOURCE,
            store.graph,
            store.new_key_prefix(),
        )
    )
    return outcome.withColumnsRenamed(
        {f"children_{action}": f"items_{action}" for action in CHILD_ACTIONS}
    )


def sync_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the source into the graph and return a change feed of nodes and edges for downstream replicas."""
    folder = resolve_output_folder(spark, out_dir)
    store = open_invoice_store(spark, data_dir, folder)
    graph_before = store.graph
    key_prefix = store.new_key_prefix()
    sync_source_to_graph(spark, data_dir, folder)
    return union_graph_tables(
        differences(
            graph_before, open_invoice_store(spark, data_dir, folder).graph, key_prefix
        )
    )


def repair_item_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Relink each item to exactly one invoice using its invoice id, and report the items that cannot be repaired."""
    store = open_invoice_store(spark, data_dir, out_dir)
    outcome = store.apply(repair.repair_links(store.graph, hint="invoice_id"))
    return outcome.select(
        col("src").alias("uid"), "action", "edges_before", "dst", "edge_date"
    )


def merge_duplicate_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate items created by retried calls, preserving their edges. Return the removed duplicates."""
    store = open_invoice_store(spark, data_dir, out_dir)
    outcome = store.apply(repair.merge_duplicates(store.graph)).select(
        "src", "kept", "group_size", "parent_count"
    )
    return outcome.toDF("uid", "kept_uid", "group_size", "invoice_count")
