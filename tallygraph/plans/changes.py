"""Apply pending requests from ``invoice_changes`` and ``item_changes``, or rule-based changes, to the stored graph."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, when

from tallygraph.functions.scalars import null_as_false
from tallygraph.graph import EDGE_KEYS, ChangeResult
from tallygraph.models import BELONGS_TO, INVOICE, ITEM
from tallygraph.operators import (
    arithmetic,
    chains,
    comparison,
    deletes,
    history,
    links,
    updates,
)
from tallygraph.operators.constraints import (
    filter_existing_endpoints,
    without_dangling_edges,
)
from tallygraph.operators.keyed import flag_known_keys, lookup
from tallygraph.operators.nested_mutations import apply_nested
from tallygraph.operators.replay import replay_change_logs
from tallygraph.operators.traversal import get_related_keys, get_triplets
from tallygraph.plans.common import open_invoice_store, resolve_output_folder
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.graph_store import GraphStore
from tallygraph.sources.tables import read_invoice_graph, read_table
from tallygraph.workspace import materialize


def upsert_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new invoices and overwrite the date and point of sale of existing ones."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[INVOICE])
    return store.apply(
        updates.upsert(store.graph, _read_invoice_requests(spark, data_dir, "upsert"))
    )


def update_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply partial updates to invoices: omitted fields are unchanged and a null clears a field. Returns all invoices."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[INVOICE])
    patched_df = store.apply(
        updates.patch(
            store.graph, INVOICE, _read_invoice_requests(spark, data_dir, "update")
        )
    )
    request_counts_df = patched_df.select(
        "id", (col("applied") + col("refused")).alias("requests")
    )
    return store.graph.parents.join(request_counts_df, "id", "left").fillna(
        0, ["requests"]
    )


def update_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply partial updates to numeric item fields, rejecting any request that would violate the schema."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[ITEM])
    requests = _read_item_requests(spark, data_dir, "update")
    return store.apply(
        updates.patch(store.graph, ITEM, requests, ITEM.numeric_fields)
    ).drop("item_id", "invoice_id")


def update_arithmetic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add to, subtract from, multiply or divide item fields in request order, rejecting invalid operations."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[ITEM])
    requests = _read_item_requests(spark, data_dir, *arithmetic.OPERATIONS)
    return store.apply(arithmetic.apply_arithmetic(store.graph, ITEM, requests)).drop(
        "item_id", "invoice_id"
    )


def update_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set the deprecated ``total`` to null on every item that still has one. Returns the updated items."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[ITEM])
    return store.apply(
        updates.update_where(
            store.graph, ITEM, col("total").isNotNull(), {"total": lit(None)}
        )
    )


def update_related(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    where: str = "pos = 'WEB-0001' AND quantity > 2",
    price_factor: float = 0.9,
) -> DataFrame:
    """Discount the items in matching item-invoice pairs and set those edges' dates to the invoice's issue date.

    Returns every edge of the written graph, with its item's price and whether the update matched it.
    """
    store = open_invoice_store(spark, data_dir, out_dir)
    values = {"price": col("price") * price_factor, "edge_date": col("issued")}
    matched_df = store.apply(updates.update_related(store.graph, expr(where), values))
    edges = get_triplets(store.graph.to_children).withColumnsRenamed(
        {"uid": "src", "id": "dst"}
    )
    return flag_known_keys(edges, matched_df, EDGE_KEYS, "reached").select(
        "src", "dst", "edge_date", "price", "reached"
    )


def update_parent_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    where: str = "quantity < 0 AND (edge_date IS NULL OR edge_date < '2026-01-01')",
    pos: str = "RETURNS",
) -> DataFrame:
    """Update the point of sale on the invoices of matching items and set those edges' dates to the issue date.

    Returns every edge after the update, with its invoice's point of sale and whether the update matched it.
    """
    store = open_invoice_store(spark, data_dir, out_dir)
    edges = (
        get_triplets(store.graph.to_parent)
        .withColumn("reached", null_as_false(expr(where)))
        .drop("pos")
    )
    store.apply(
        updates.update_related(
            store.graph, expr(where), {"pos": lit(pos), "edge_date": col("issued")}
        )
    )
    edge_date = when(col("reached"), col("issued")).otherwise(col("edge_date"))
    updated_df = lookup(edges, store.graph.parents.select("id", "pos"), "id")
    return updated_df.select("uid", "id", edge_date, "pos", "reached").toDF(
        *BELONGS_TO.columns, "pos", "reached"
    )


def rename_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Change invoice ids in one batch, preserving uniqueness and referential integrity."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[INVOICE, BELONGS_TO])
    return store.apply(
        updates.rename(store.graph, _read_invoice_requests(spark, data_dir, "rename"))
    ).drop("issued")


def create_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create items, linking each to an existing invoice or to one created along with it."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[INVOICE, ITEM])
    requests = _read_link_requests(spark, data_dir, "create")
    outcome = store.apply(
        links.create_children(store.graph, requests, store.new_key_prefix())
    )
    stored_values = (
        when(col("uid").isNotNull(), col(column)).alias(column)
        for column in ("price", "edge_date")
    )
    relabeled_df = outcome.replace(
        {"with_parent": "with_invoice", "no_parent": "no_invoice"}, subset="status"
    )
    return relabeled_df.select(
        "seq",
        "status",
        col("dst").alias("target_id"),
        "uid",
        *stored_values,
        "issued",
        "pos",
    )


def connect_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link existing items to existing invoices, overwriting the edge if a pair is already linked."""
    store = open_invoice_store(spark, data_dir, out_dir)
    outcome = store.apply(
        links.connect(store.graph, _read_link_requests(spark, data_dir, "connect"))
    )
    action = when(col("created"), "created").otherwise("overwritten").alias("action")
    return outcome.select(
        "src", "dst", "edge_date", action, col("parent_count").alias("invoice_count")
    )


def connect_or_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link items to invoices by id, creating any invoice that does not exist."""
    store = open_invoice_store(spark, data_dir, out_dir)
    outcome = store.apply(
        links.connect_or_create(
            store.graph, _read_link_requests(spark, data_dir, "connect_or_create")
        )
    )
    renamed_df = outcome.withColumnsRenamed(
        {"created": "edge_created", "parent_created": "invoice_created"}
    )
    return renamed_df.select(
        "src", "dst", "edge_date", "edge_created", "invoice_created", "issued", "pos"
    )


def disconnect_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove the requested edges and keep their endpoint nodes."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[BELONGS_TO])
    return store.apply(
        links.disconnect(
            store.graph, _read_link_requests(spark, data_dir, "disconnect")
        )
    )


def move_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move items to other invoices, leaving each moved item with exactly one edge."""
    store = open_invoice_store(spark, data_dir, out_dir)
    outcome = store.apply(
        links.move(store.graph, _read_link_requests(spark, data_dir, "move"))
    )
    return outcome.select(
        col("src").alias("uid"), "dst", "edge_date", "edges_removed", "invoice_id"
    )


def delete_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    items_where: str = "total > 500",
) -> DataFrame:
    """Delete the requested nodes and the matching items, along with their edges. Returns the remaining nodes."""
    store = open_invoice_store(spark, data_dir, out_dir)
    invoice_keys, item_keys = _read_delete_keys(spark, data_dir)
    matched_keys = store.graph.children.filter(items_where).select("uid")
    outcome = store.apply(
        deletes.delete(store.graph, invoice_keys, item_keys.union(matched_keys))
    )
    return outcome.filter(~col("deleted")).select(
        "node_type", "node_key", "edges_before", "edges_after"
    )


def delete_related(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    purge_invoices: str = "issued < '2025-03-01'",
    trim_invoices: str = "startswith(pos, 'KSK-')",
    trim_items: str = "quantity < 1",
) -> DataFrame:
    """Cascade-delete the invoices matching ``purge_invoices`` and all their items.

    Also deletes items matching ``trim_items`` from invoices matching ``trim_invoices``. Returns the deleted nodes.
    """
    store = open_invoice_store(spark, data_dir, out_dir)
    graph = store.graph
    purge_keys = get_related_keys(graph.to_children, expr(purge_invoices))
    trim_keys = get_related_keys(
        graph.to_children, expr(trim_invoices), expr(trim_items)
    )
    change = deletes.delete(
        graph,
        graph.parents.filter(purge_invoices).select("id"),
        purge_keys.union(trim_keys),
    )
    deleted_df = store.apply(change).filter("deleted")
    return deleted_df.select(
        "node_type", "node_key", col("edges_before").alias("edges_removed")
    )


def delete_parent_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    items_where: str = "quantity < 0",
    links_where: str = "edge_date < '2026-01-01'",
) -> DataFrame:
    """Delete matching items and the invoices linked to them by matching edges, keeping those invoices' other items.

    Returns each node that is deleted or loses an edge.
    """
    store = open_invoice_store(spark, data_dir, out_dir)
    items = store.graph.children.filter(items_where)
    invoices = get_triplets(
        replace(store.graph.to_children, end=items), expr(links_where)
    )
    outcome = store.apply(
        deletes.delete(store.graph, invoices.select("id"), items.select("uid"))
    )
    removed = col("edges_before") - col("edges_after")
    remaining = col("edges_after")
    affected_df = outcome.filter(col("deleted") | (removed > 0))
    return affected_df.select(
        "node_type",
        "node_key",
        "deleted",
        removed.alias("edges_removed"),
        remaining.alias("edges_left"),
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges that pending upserts, connects, disconnects and deletes would add and remove.

    Changes are evaluated in that order. Existing dangling edges are ignored, even if an upsert adds the missing endpoint.
    """
    before = without_dangling_edges(read_invoice_graph(spark, data_dir))
    upsert_keys = (
        _read_invoice_requests(spark, data_dir, "upsert").select("id").dropna()
    )
    after_upserts = replace(
        before, parents=before.parents.select("id").union(upsert_keys).distinct()
    )
    connect_keys = filter_existing_endpoints(
        after_upserts, _read_link_requests(spark, data_dir, "connect").select(EDGE_KEYS)
    )
    disconnect_keys = (
        _read_link_requests(spark, data_dir, "disconnect").select(EDGE_KEYS).distinct()
    )
    edges = lookup(
        before.edges.select(EDGE_KEYS).union(connect_keys),
        disconnect_keys,
        EDGE_KEYS,
        "left_anti",
    )
    after = deletes.drop_nodes(
        replace(after_upserts, edges=edges), *_read_delete_keys(spark, data_dir)
    )
    return comparison.change_counts(before, after)


def replay_invoice_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the invoice table by replaying its change log of upserts, partial updates and deletes."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[INVOICE])
    change_log = read_table(spark, data_dir, "invoice_changes")
    invoices = materialize(history.replay_log(store.graph.parents, INVOICE, change_log))
    return store.apply(
        ChangeResult(replace(store.graph, parents=invoices.drop("last_seq")), invoices)
    )


def replay_all_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay both change logs in chronological order.

    Changes that violate a required-field, unique-id or one-invoice-per-item constraint are rejected.
    """
    store = open_invoice_store(spark, data_dir, out_dir)
    change_logs = (
        read_table(spark, data_dir, name)
        for name in ("invoice_changes", "item_changes")
    )
    return store.apply(
        replay_change_logs(store.graph, *change_logs, store.new_key_prefix())
    )


def apply_nested_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply pending invoice updates with nested item operations in order. Each request is atomic."""
    requests = read_table(spark, data_dir, "nested_requests")
    operations = requests.select(
        "seq", posexplode("operations").alias("position", "step")
    )
    store = open_invoice_store(spark, data_dir, out_dir)
    return run_nested_requests(
        store,
        requests.drop("operations"),
        operations.select("seq", "position", "step.*"),
    )


def run_nested_requests(
    store: GraphStore, requests: DataFrame, operations: DataFrame
) -> DataFrame:
    """Apply each invoice update and its nested item operations atomically, then commit the graph."""
    count_aliases = {
        "update": "items_updated",
        "delete": "items_deleted",
        "disconnect": "items_disconnected",
        "connect": "items_connected",
        "create": "items_created",
    }
    outcome = store.apply(
        apply_nested(store.graph, requests, operations, store.new_key_prefix())
    )
    return outcome.withColumnsRenamed(count_aliases)


def invoice_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save every version of each invoice, including those overwritten by upserts, with its validity range in the log."""
    invoices, change_log = (
        read_table(spark, data_dir, name) for name in (INVOICE.table, "invoice_changes")
    )
    target = Dataset(spark, f"{resolve_output_folder(spark, out_dir)}/history")
    target.save(
        {
            "invoice_history": history.build_version_history(
                invoices, INVOICE, change_log
            )
        }
    )
    return target.read("invoice_history")


def resolve_renamed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of rename requests to the final id of each stored invoice."""
    invoices = read_table(spark, data_dir, INVOICE.table)
    return chains.resolve_renames(
        invoices, _read_invoice_requests(spark, data_dir, "rename"), "id"
    )


def _read_invoice_requests(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_changes").filter(col("op") == op)


def _read_item_requests(spark: SparkSession, data_dir: str, *ops: str) -> DataFrame:
    return read_table(spark, data_dir, "item_changes").filter(col("op").isin(*ops))


def _read_link_requests(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    return _read_item_requests(spark, data_dir, op).withColumnsRenamed(
        {"uid": "src", "target_id": "dst"}
    )


def _read_delete_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    invoices = _read_invoice_requests(spark, data_dir, "delete")
    items = _read_item_requests(spark, data_dir, "delete")
    return invoices.select("id"), items.select("uid")
