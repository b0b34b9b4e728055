"""A stored table is rewritten only when a change deletes or updates existing rows."""

from decimal import Decimal

import pytest

from tallygraph.models import INVOICE_GRAPH
from tallygraph.plans.catalog import JOBS
from tests import tables
from tests.support import contents, open_output_store

VALID_GRAPH = {
    "invoice_nodes": [("1", None, "north"), ("2", None, "south")],
    "item_nodes": [("a", "10", "1", 2.0, 1.0, None)],
    "belongs_to": [("a", "1", None)],
}
SOURCE_TABLES = {
    "invoices": [(1, None, "north"), (3, None, "east")],
    "invoice_items": [
        (10, 1, 2.0, Decimal(1)),
        (11, 1, 5.0, Decimal(1)),
        (12, 3, 7.0, Decimal(2)),
    ],
}


def get_rewritten_tables(store) -> list[str]:
    return [
        element.table
        for element in INVOICE_GRAPH.elements
        if not store.tables[element.table].adopted
    ]


def sizes(store) -> list[int]:
    return [len(rows) for rows in contents(store.graph).values()]


@pytest.mark.parametrize(
    "name",
    [
        "update_items",
        "update_related",
        "rename_invoices",
        "disconnect_items",
        "delete_nodes",
        "repair_item_links",
        "merge_duplicate_items",
    ],
)
def test_noop_job_does_not_rewrite_files(spark, tmp_path, out_dir, name):
    JOBS[name](spark, tables.write(tmp_path, **VALID_GRAPH), out_dir)
    store = open_output_store(spark, out_dir)
    assert [store.changed_in(table) for table in VALID_GRAPH] == [0, 0, 0]
    assert contents(store.graph) == VALID_GRAPH


def test_new_invoices_and_edges_are_appended(spark, tmp_path, out_dir):
    upserts = [{"seq": 1, "op": "upsert", "id": "3"}]
    item_changes = [{"seq": 1, "op": "connect_or_create", "uid": "a", "target_id": "4"}]
    data_dir = tables.write(
        tmp_path, **VALID_GRAPH, invoice_changes=upserts, item_changes=item_changes
    )
    JOBS["upsert_invoices"](spark, data_dir, out_dir)
    JOBS["connect_or_create"](spark, data_dir, out_dir)
    store = open_output_store(spark, out_dir)
    assert (get_rewritten_tables(store), sizes(store)) == ([], [4, 1, 2])


def test_deleting_invoice_without_items_rewrites_only_invoice_table(
    spark, tmp_path, out_dir
):
    deletes = [{"seq": 1, "op": "delete", "id": "2"}]
    JOBS["delete_nodes"](
        spark, tables.write(tmp_path, **VALID_GRAPH, invoice_changes=deletes), out_dir
    )
    store = open_output_store(spark, out_dir)
    assert (get_rewritten_tables(store), sizes(store)) == (["invoice_nodes"], [1, 1, 1])


def test_sync_appends_when_source_has_only_inserts(spark, tmp_path, out_dir):
    JOBS["sync_source_to_graph"](
        spark, tables.write(tmp_path, **VALID_GRAPH, **SOURCE_TABLES), out_dir
    )
    store = open_output_store(spark, out_dir)
    assert (get_rewritten_tables(store), sizes(store)) == ([], [3, 3, 3])


def test_sync_drops_stale_edge_to_new_invoice_id(spark, tmp_path, out_dir):
    graph = VALID_GRAPH | {"belongs_to": [("a", "1", None), ("a", "3", None)]}
    JOBS["sync_source_to_graph"](
        spark, tables.write(tmp_path, **graph, **SOURCE_TABLES), out_dir
    )
    store = open_output_store(spark, out_dir)
    assert get_rewritten_tables(store) == ["belongs_to"]
    assert contents(store.graph)["belongs_to"] == [
        ("a", "1", None),
        ("g1:11", "1", None),
        ("g1:12", "3", None),
    ]
