"""Tests for the tables and reports written by graph mutation jobs. Job results are compared with SQL elsewhere."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_add, lit, size

from tallygraph.models import INVOICE, INVOICE_GRAPH, INVOICE_SOURCE, ITEM
from tallygraph.operators import links
from tallygraph.operators.comparison import reconcile
from tallygraph.operators.constraints import filter_existing_endpoints
from tallygraph.operators.deletes import delete
from tallygraph.operators.loading import QUARANTINE_TABLE
from tallygraph.operators.traversal import get_related_keys
from tallygraph.operators.updates import update_related, update_where
from tallygraph.plans.catalog import JOBS
from tallygraph.plans.common import open_invoice_store
from tallygraph.plans.sql import load_statement
from tallygraph.sources.tables import read_invoice_graph, read_source
from tests.comparison import sorted_rows, run_sql
from tests.support import contents, open_output_store

ENDPOINTS_EXIST_PREDICATE = (
    "src IN (SELECT uid FROM item_nodes) AND dst IN (SELECT id FROM invoice_nodes)"
)
RESULT_INVOICE_KEYS_SQL = "(SELECT node_key FROM result WHERE node_type = 'Invoice')"
RESULT_ITEM_KEYS_SQL = "(SELECT node_key FROM result WHERE node_type = 'InvoiceItem')"
UPDATED_ITEMS_SQL = """FROM item_nodes ANTI JOIN result USING (uid) UNION ALL
    SELECT uid, t.item_id, t.invoice_id, r.price, r.quantity, r.total FROM item_nodes t JOIN result r USING (uid)"""
UPSERTED_EDGES_SQL = "FROM belongs_to ANTI JOIN result USING (src, dst) UNION ALL SELECT src, dst, edge_date FROM result"

# Expected output tables per job, as SQL over the input tables and the job's result. Other graph tables are unchanged.
EXPECTED_TABLES_SQL = {
    "upsert_invoices": {
        "invoice_nodes": "FROM invoice_nodes ANTI JOIN result USING (id) UNION ALL SELECT id, issued, pos FROM result",
        "refused_upserts": """SELECT DISTINCT seq, id, issued, pos FROM invoice_changes
            WHERE op = 'upsert' AND id IS NULL""",
    },
    "update_invoices": {"invoice_nodes": "SELECT id, issued, pos FROM result"},
    "replay_invoice_changes": {"invoice_nodes": "SELECT id, issued, pos FROM result"},
    "update_items": {"item_nodes": UPDATED_ITEMS_SQL},
    "update_arithmetic": {"item_nodes": UPDATED_ITEMS_SQL},
    "update_nodes": {"item_nodes": UPDATED_ITEMS_SQL},
    "update_related": {
        "item_nodes": """SELECT DISTINCT t.* REPLACE (coalesce(r.price, t.price) AS price)
            FROM item_nodes t LEFT JOIN result r ON src = uid""",
        "belongs_to": f"FROM belongs_to WHERE NOT ({ENDPOINTS_EXIST_PREDICATE}) UNION ALL SELECT src, dst, edge_date FROM result",
    },
    "rename_invoices": {
        "invoice_nodes": """SELECT coalesce(r.id, i.id), issued, i.pos
            FROM invoice_nodes i LEFT JOIN result r ON old_id = i.id""",
        "belongs_to": "SELECT src, coalesce(id, dst), edge_date FROM belongs_to LEFT JOIN result ON old_id = dst",
    },
    "create_items": {
        "invoice_nodes": """FROM invoice_nodes UNION ALL
            SELECT target_id, issued, pos FROM result WHERE status = 'with_invoice'""",
        "item_nodes": """FROM item_nodes UNION ALL SELECT DISTINCT r.uid, item_id, invoice_id, r.price, quantity, total
            FROM result r JOIN item_changes USING (seq) WHERE r.uid IS NOT NULL""",
        "belongs_to": "FROM belongs_to UNION ALL SELECT uid, target_id, edge_date FROM result WHERE uid IS NOT NULL",
    },
    "connect_items": {
        "belongs_to": UPSERTED_EDGES_SQL,
        links.MANY_PARENTS: "SELECT DISTINCT src, invoice_count FROM result WHERE invoice_count > 1",
    },
    "connect_or_create": {
        "invoice_nodes": "FROM invoice_nodes UNION SELECT dst, issued, pos FROM result",
        "belongs_to": UPSERTED_EDGES_SQL,
        links.MANY_PARENTS: f"""SELECT src, count(DISTINCT dst) AS n FROM ({UPSERTED_EDGES_SQL})
            WHERE src IN (SELECT src FROM result)
            AND dst IN (SELECT id FROM invoice_nodes UNION SELECT dst FROM result) GROUP BY src HAVING n > 1""",
    },
    "disconnect_items": {
        "belongs_to": "FROM belongs_to ANTI JOIN result USING (src, dst)",
        links.NO_EDGE: "SELECT DISTINCT src FROM result WHERE edges_removed > 0 AND edges_left = 0",
    },
    "move_items": {
        "belongs_to": "FROM belongs_to ANTI JOIN result ON src = uid UNION ALL SELECT uid, dst, edge_date FROM result"
    },
    "repair_item_links": {
        "belongs_to": """FROM belongs_to ANTI JOIN result ON src = uid AND action = 'repaired'
            UNION ALL SELECT uid, dst, edge_date FROM result WHERE action = 'repaired'"""
    },
    "delete_nodes": {
        "invoice_nodes": f"FROM invoice_nodes WHERE id IN {RESULT_INVOICE_KEYS_SQL}",
        "item_nodes": f"FROM item_nodes WHERE uid IN {RESULT_ITEM_KEYS_SQL}",
        "belongs_to": f"FROM belongs_to WHERE src IN {RESULT_ITEM_KEYS_SQL} AND dst IN {RESULT_INVOICE_KEYS_SQL}",
    },
    "delete_related": {
        "invoice_nodes": f"FROM invoice_nodes WHERE id NOT IN {RESULT_INVOICE_KEYS_SQL}",
        "item_nodes": f"FROM item_nodes WHERE uid NOT IN {RESULT_ITEM_KEYS_SQL}",
        "belongs_to": f"""FROM belongs_to
            WHERE {ENDPOINTS_EXIST_PREDICATE} AND src NOT IN {RESULT_ITEM_KEYS_SQL} AND dst NOT IN {RESULT_INVOICE_KEYS_SQL}""",
    },
    "merge_duplicate_items": {
        "item_nodes": "FROM item_nodes ANTI JOIN result USING (uid)",
        "belongs_to": f"""FROM belongs_to ANTI JOIN result ON src IN (uid, kept_uid) WHERE {ENDPOINTS_EXIST_PREDICATE} UNION ALL
            SELECT kept_uid, dst, max(edge_date) FROM belongs_to JOIN result ON src IN (uid, kept_uid)
            WHERE {ENDPOINTS_EXIST_PREDICATE} GROUP BY ALL""",
    },
}


@pytest.mark.parametrize("name", EXPECTED_TABLES_SQL)
def test_written_tables(spark, awkward_dir, out_dir, name):
    JOBS[name](spark, awkward_dir, out_dir)
    store = open_output_store(spark, out_dir)
    unchanged_tables_sql = {
        element.table: f"FROM {element.table}" for element in INVOICE_GRAPH.elements
    }
    for table, sql in (unchanged_tables_sql | EXPECTED_TABLES_SQL[name]).items():
        expected = run_sql(
            awkward_dir, f"WITH result AS ({load_statement(name)}) {sql}"
        )
        assert sorted_rows(store.read(table)) == sorted_rows(expected), table


@pytest.mark.parametrize(
    "name",
    [
        "upsert_invoices",
        "disconnect_items",
        "merge_duplicate_items",
        "sync_source_to_graph",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, out_dir, name):
    JOBS[name](spark, awkward_dir, out_dir)
    first_run_contents = contents(open_output_store(spark, out_dir).graph)
    JOBS[name](spark, awkward_dir, out_dir)
    store = open_output_store(spark, out_dir)
    assert store.version == 2
    assert contents(store.graph) == first_run_contents


def test_valid_documents_match_source_after_sync(spark, awkward_dir, out_dir):
    synced_df = JOBS["sync_source_to_graph"](spark, awkward_dir, out_dir)
    store = open_output_store(spark, out_dir)
    reconciled_df = reconcile(
        *read_source(spark, awkward_dir), INVOICE_SOURCE, store.graph
    )
    assert sorted_rows(
        reconciled_df.join(synced_df, "id").select("status").distinct()
    ) == [("same",)]

    unsynced_sql = f"FROM invoice_nodes ANTI JOIN ({load_statement('sync_source_to_graph')}) USING (id)"
    invalid_sql = f"SELECT id, item_count FROM ({load_statement('daily_invoice_load_quarantine')}) WHERE status = 'quarantined'"
    assert sorted_rows(
        store.graph.parents.join(synced_df, "id", "left_anti")
    ) == sorted_rows(run_sql(awkward_dir, unsynced_sql))
    quarantined_df = store.read(QUARANTINE_TABLE).select("id", size("items.create"))
    assert sorted_rows(quarantined_df) == sorted_rows(run_sql(awkward_dir, invalid_sql))
    assert (
        store.graph.children.count()
        == store.graph.children.select("uid").distinct().count()
    )


def test_replaying_change_feed_reproduces_synced_graph(spark, awkward_dir, out_dir):
    feed = JOBS["sync_change_feed"](spark, awkward_dir, out_dir).collect()
    before = contents(read_invoice_graph(spark, awkward_dir))
    after = contents(open_output_store(spark, out_dir).graph)

    for node_type in (INVOICE, ITEM):
        nodes = {key: tuple(values) for key, *values in before[node_type.table]}
        for row in (row for row in feed if row.element == node_type.name):
            old_values, new_values = nodes.get(row.node_key), tuple(
                row[column] for column in node_type.value_columns
            )
            assert row.change == ("updated" if old_values else "created")
            if old_values:
                changed_columns = [
                    c
                    for c, old, new in zip(
                        node_type.value_columns, old_values, new_values, strict=True
                    )
                    if old != new
                ]
                assert row.changed_fields.split(",") == changed_columns
            nodes[row.node_key] = new_values
        assert nodes == {key: tuple(values) for key, *values in after[node_type.table]}

    edge_counts = Counter(before["belongs_to"])
    for row in (row for row in feed if row.element == "BELONGS_TO"):
        edge_counts[row.node_key, row.dst, row.edge_date] += (
            row.copies if row.change == "created" else -row.copies
        )
    assert edge_counts == Counter(after["belongs_to"])
    assert {row.change for row in feed} == {"created", "updated", "deleted"}
    assert JOBS["sync_change_feed"](spark, awkward_dir, out_dir).isEmpty()


def test_updates_and_deletes_invoices_by_item_predicate(spark, awkward_dir):
    graph = read_invoice_graph(spark, awkward_dir)
    is_expensive = col("price") > 100
    has_expensive_item = "id IN (SELECT dst FROM belongs_to JOIN item_nodes ON uid = src WHERE price > 100)"

    updated_graph = update_related(
        graph, is_expensive, {"issued": date_add("issued", 1)}
    ).graph
    expected_sql = (
        f"SELECT id, issued + ({has_expensive_item})::INTEGER, pos FROM invoice_nodes"
    )
    assert sorted_rows(updated_graph.parents) == sorted_rows(
        run_sql(awkward_dir, expected_sql)
    )
    assert (
        updated_graph.children is graph.children and updated_graph.edges is graph.edges
    )

    remaining_graph = delete(
        graph,
        get_related_keys(graph.to_parent, is_expensive),
        graph.child_ends.limit(0),
    ).graph
    assert sorted_rows(remaining_graph.parents) == sorted_rows(
        run_sql(awkward_dir, f"FROM invoice_nodes WHERE NOT {has_expensive_item}")
    )
    assert sorted_rows(remaining_graph.children) == sorted_rows(graph.children)


def test_rejected_item_updates_are_quarantined_with_reason(spark, awkward_dir, out_dir):
    rejected_counts_df = (
        JOBS["update_items"](spark, awkward_dir, out_dir)
        .filter("refused > 0")
        .select("uid", "refused")
    )
    quarantined_df = open_output_store(spark, out_dir).read(
        "refused_item_nodes_updates"
    )
    assert sorted_rows(quarantined_df.groupBy("uid").count()) == sorted_rows(
        rejected_counts_df
    )
    assert {"price: not_finite", "total: not_finite"} <= {
        row.reason for row in quarantined_df.collect()
    }


def test_delete_reports_deleted_node_and_edge_counts(spark, awkward_dir, out_dir):
    store = open_invoice_store(spark, awkward_dir, out_dir)
    initial_edge_count = filter_existing_endpoints(
        store.graph, store.graph.edges
    ).count()
    deleted_df = JOBS["delete_related"](spark, awkward_dir, out_dir)
    store = open_output_store(spark, out_dir)
    assert store.report == {
        "nodes_deleted": deleted_df.count(),
        "edges_deleted": initial_edge_count - store.graph.edges.count(),
    }


def test_update_violating_schema_is_not_committed(spark, awkward_dir, out_dir):
    store = open_invoice_store(spark, awkward_dir, out_dir)
    with pytest.raises(PySparkException, match="price: missing"):
        store.apply(
            update_where(
                store.graph, ITEM, col("quantity") > 2, {"price": col("total")}
            )
        )
    with pytest.raises(ValueError, match="cannot set"):
        update_where(store.graph, INVOICE, lit(True), {"id": lit("same for all")})
    assert open_invoice_store(spark, awkward_dir, out_dir).version == 0
