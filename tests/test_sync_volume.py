"""A sync compares only the rows that may have changed, without missing any changed node."""

from collections import Counter
from decimal import Decimal

from tallygraph.plans.upkeep import sync_source_to_graph
from tests import tables
from tests.comparison import sorted_rows
from tests.support import (
    contents,
    count_scanned_rows,
    settings,
    count_shuffled_rows,
    open_output_store,
)

NUM_ITEMS = 20_000


def test_items_of_new_invoices_are_shuffled_once(spark, tmp_path, cluster_like):
    data_dir = tables.write(
        tmp_path,
        invoices=[(n, None, "north") for n in range(11)],
        invoice_items=[
            (0, 0, 3.0, Decimal(1)),
            *((n, 1 + n % 10, 2.0, Decimal(1)) for n in range(1, NUM_ITEMS)),
        ],
        invoice_nodes=[("0", None, "north")],
        item_nodes=[("a", "0", "0", 2.0, 1.0, None)],
        belongs_to=[("a", "0", None)],
    )
    assert (
        NUM_ITEMS
        <= count_shuffled_rows(
            spark, lambda: sync_source_to_graph(spark, data_dir).collect()
        )
        < 1.1 * NUM_ITEMS
    )


def test_each_step_scans_only_required_items(spark, tmp_path):
    data_dir = tables.write(
        tmp_path,
        invoices=[(n, None, "north") for n in range(200)],
        invoice_items=[
            (n, n % 200, None if n % 10 == 1 else 2.0, Decimal(1))
            for n in range(NUM_ITEMS)
        ],
        invoice_nodes=[(str(n), None, "north") for n in range(0, 200, 10)],
    )
    with settings(spark, {"parquet.page.row.count.limit": "1000"}):
        assert (
            2 * NUM_ITEMS
            < count_scanned_rows(
                spark, lambda: sync_source_to_graph(spark, data_dir).collect()
            )
            < 5.5 * NUM_ITEMS
        )


def test_edges_are_scanned_once_when_none_are_removed(spark, tmp_path):
    data_dir = tables.write(
        tmp_path,
        invoices=[(1, None, None), (2, None, None)],
        invoice_items=[(10, 1, 2.0, Decimal(1)), (20, 2, 2.0, Decimal(1))],
        invoice_nodes=[("1", None, None)],
        item_nodes=[("a", "10", "1", 2.0, 1.0, None)],
        belongs_to=[("a", "1", None)] * NUM_ITEMS,
    )
    assert (
        NUM_ITEMS
        < count_scanned_rows(
            spark, lambda: sync_source_to_graph(spark, data_dir).collect()
        )
        < 1.1 * NUM_ITEMS
    )


def test_sync_handles_null_keys_duplicate_rows_and_dangling_edges(
    spark, tmp_path, out_dir
):
    items = [
        (10, 1),
        (11, 1),
        (11, 1),
        (20, 2),
        (21, 2),
        (30, 3),
        (None, 4),
        (50, None),
        (60, 6),
    ]
    edges = [
        ("a", "1"),
        ("a", "1"),
        ("gone", "1"),
        ("gone", "2"),
        (None, "3"),
        ("a", "4"),
        ("a", None),
        ("b", "1"),
    ]
    data_dir = tables.write(
        tmp_path,
        invoices=[(n, None, None) for n in (1, 2, 2, 3, 4, 5, None)],
        invoice_items=[(*keys, 2.0, Decimal(1)) for keys in items],
        invoice_nodes=[("1", None, None)],
        item_nodes=[("a", "10", "1", 2.0, 1.0, None), ("b", None, "1", 2.0, 1.0, None)],
        belongs_to=[(*pair, None) for pair in edges],
    )
    expected = [
        ("1", "unchanged", 2, 0, 0),
        *[("2", "inserted", 4, 0, 0)] * 2,
        ("3", "inserted", 1, 0, 0),
    ]
    assert sorted_rows(sync_source_to_graph(spark, data_dir, out_dir)) == expected
    retained_edges = [pair for pair in edges if pair[1] not in ("2", "3")]
    new_edges = [*[("g1:11", "1"), ("g1:20", "2"), ("g1:21", "2")] * 2, ("g1:30", "3")]
    assert Counter(
        edge[:2] for edge in sorted_rows(open_output_store(spark, out_dir).graph.edges)
    ) == Counter(retained_edges + new_edges)


def test_nodes_with_duplicate_item_id_are_each_updated_or_unlinked(
    spark, tmp_path, out_dir
):
    prices = {"low": 1.0, "right": 2.0, "middle": 3.0, "high": 4.0}
    matched_nodes = [
        (uid, "10", "old", price, 1.0, 9.0) for uid, price in prices.items()
    ]
    unmatched_nodes = [(uid, "11", "1", 1.0, 1.0, None) for uid in ("x", "y", "z")]
    data_dir = tables.write(
        tmp_path,
        invoices=[(1, None, None)],
        invoice_items=[(10, 1, 2.0, Decimal(1))],
        invoice_nodes=[("1", None, None), ("2", None, None)],
        item_nodes=[
            *matched_nodes,
            *unmatched_nodes,
            ("elsewhere", "10", "2", 5.0, 1.0, None),
        ],
        belongs_to=[
            ("elsewhere", "2", None),
            *((uid, "1", None) for uid in [*prices, "middle", "x", "y", "y", "z"]),
        ],
    )
    assert sorted_rows(sync_source_to_graph(spark, data_dir, out_dir)) == [
        ("1", "unchanged", 0, 3, 3)
    ]
    synced_tables = contents(open_output_store(spark, out_dir).graph)
    updated_nodes = [(uid, "10", "old", 2.0, 1.0, 9.0) for uid in prices]
    assert set(synced_tables["item_nodes"]) == {
        *updated_nodes,
        *unmatched_nodes,
        ("elsewhere", "10", "2", 5.0, 1.0, None),
    }
    assert [src for src, _, _ in synced_tables["belongs_to"]] == sorted(
        ["elsewhere", *prices, "middle"]
    )
