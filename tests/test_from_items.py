"""Tests for jobs that traverse from items or edges, with hand-computed results for duplicate edges and null dates."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallygraph.plans import changes, traversals, upkeep
from tallygraph.sources.dataset import Dataset
from tests import tables
from tests.comparison import sorted_rows
from tests.support import contents, open_output_store

ISSUED = date(2025, 2, 2)
EARLY = date(2025, 1, 1)
JUNE = date(2025, 6, 1)
LATE = date(2026, 1, 1)
INVOICES = [("web", ISSUED, "WEB-00001"), ("kiosk", None, "KSK"), ("empty", None, None)]
ITEMS = [("return", "1", "x", 3.0, -1.0, None), ("sale", "2", "x", 2.0, 1.0, None)]
ITEMS += [("loose", "3", "x", 1.0, -1.0, None)]
EDGES = [
    *[("return", "web", JUNE)] * 2,
    ("return", "web", LATE),
    ("return", "kiosk", None),
]
EDGES += [("sale", "web", None), ("sale", "kiosk", EARLY), ("loose", "gone", EARLY)]


@pytest.fixture(scope="module")
def graph_dir(tmp_path_factory):
    return tables.write(
        tmp_path_factory.mktemp("graph"),
        invoice_nodes=INVOICES,
        item_nodes=ITEMS,
        belongs_to=EDGES,
    )


def test_pagination_sorts_null_dates_first_and_counts_duplicate_edges(spark, graph_dir):
    assert Counter(
        sorted_rows(traversals.page_by_edge_date(spark, graph_dir, page_size=3))
    ) == {
        ("web", 1, 1, None, "sale", 2.0, 4, False, True): 1,
        ("web", 2, 1, LATE, "return", 3.0, 4, False, True): 1,
        ("web", 3, 1, JUNE, "return", 3.0, 4, False, True): 1,
        ("web", 4, 2, JUNE, "return", 3.0, 4, True, False): 1,
        ("kiosk", 1, 1, None, "return", 3.0, 2, False, False): 1,
        ("kiosk", 2, 1, EARLY, "sale", 2.0, 2, False, False): 1,
    }


def test_items_are_filtered_by_their_edges_and_invoices(spark, graph_dir):
    expected = [("return", name, 4) for name in ("some", "shared", "long_pos")] + [
        ("loose", "none", 0)
    ]
    expected += [
        ("sale", name, 2) for name in ("none", "shared", "long_pos", "old_links")
    ]
    assert sorted_rows(traversals.filter_items_by_links(spark, graph_dir)) == sorted(
        expected
    )


def test_parent_update_changes_only_traversed_edges(spark, graph_dir, out_dir):
    edges_df = changes.update_parent_invoices(spark, graph_dir, out_dir)
    traversed_edges = [
        ("return", "web", ISSUED),
        ("return", "web", ISSUED),
        ("return", "kiosk", None),
    ]
    assert (
        sorted_rows(edges_df.filter("reached").select("src", "dst", "edge_date"))
        == traversed_edges
    )
    rows_by_table = contents(open_output_store(spark, out_dir).graph)
    assert Counter(rows_by_table["belongs_to"]) == Counter(
        [*traversed_edges, EDGES[2], *EDGES[4:]]
    )
    assert rows_by_table["invoice_nodes"] == [
        ("web", ISSUED, "RETURNS"),
        ("kiosk", None, "RETURNS"),
        ("empty", None, None),
    ]
    assert rows_by_table["item_nodes"] == sorted(ITEMS)


def test_parent_delete_cascades_one_hop_and_is_idempotent(spark, graph_dir, out_dir):
    assert sorted_rows(changes.delete_parent_invoices(spark, graph_dir, out_dir)) == [
        ("Invoice", "kiosk", False, 1, 1),
        ("Invoice", "web", True, 4, 0),
        ("InvoiceItem", "loose", True, 0, 0),
        ("InvoiceItem", "return", True, 4, 0),
        ("InvoiceItem", "sale", False, 1, 1),
    ]
    store = open_output_store(spark, out_dir)
    assert (sorted_rows(store.graph.edges), store.report) == (
        [EDGES[5]],
        {"nodes_deleted": 3, "edges_deleted": 5},
    )
    assert changes.delete_parent_invoices(spark, graph_dir, out_dir).isEmpty()


def test_graph_to_source_tables_preserves_canonical_numeric_ids_and_quarantines_invalid_items(
    spark, tmp_path, out_dir
):
    quantities = {"a": 99999999.995, "b": 2.675, "c": -1.005, "d": 1.0, "e": 1.0}
    item_ids = {"a": "5", "b": "5", "c": "5", "d": "900", "e": "1" * 19}
    data_dir = tables.write(
        tmp_path,
        invoice_nodes=[("W-1", None, None), ("007", None, None), ("7", ISSUED, "P")],
        item_nodes=[
            (uid, item_ids[uid], "7", 1.0, quantity, None)
            for uid, quantity in quantities.items()
        ],
        belongs_to=[
            (*pair.split(), None)
            for pair in ("b W-1", "b W-1", "c 7", "c gone", "d 7", "d 007")
        ],
    )
    upkeep.graph_to_source_tables(spark, data_dir, out_dir)
    source = Dataset(spark, f"{out_dir}/source")
    assert sorted_rows(source.read("invoices")) == [
        (7, ISSUED, "P"),
        (8, None, None),
        (9, None, None),
    ]
    expected_items = [
        (5, 9, 1.0, Decimal("2.68")),
        (6, 7, 1.0, Decimal("-1.01")),
        (7, None, 1.0, Decimal(1)),
    ]
    assert sorted_rows(source.read("invoice_items")) == expected_items
    assert sorted_rows(source.read("set_aside_items")) == [
        ("a", "overflow"),
        ("d", "many_invoices"),
    ]
