"""Test that the graph-to-table export minimizes node scans and shuffles, and still assigns IDs in edge cases."""

from decimal import Decimal

from tallygraph.plans.upkeep import graph_to_source_tables
from tallygraph.sources.dataset import Dataset
from tests import tables
from tests.comparison import sorted_rows
from tests.support import count_scanned_rows, settings, count_shuffled_rows

NUM_NODES = 20_000


def test_single_id_collision_does_not_add_full_item_scans(spark, tmp_path):
    items = [(f"u{n}", str(max(n, 1)), "1", 2.0, 1.0, None) for n in range(NUM_NODES)]
    data_dir = tables.write(tmp_path, item_nodes=items)
    assert (
        NUM_NODES
        < count_scanned_rows(
            spark, lambda: graph_to_source_tables(spark, data_dir).collect()
        )
        < 7.1 * NUM_NODES
    )


def test_id_assignment_does_not_shuffle_invoices_that_keep_their_ids(spark, tmp_path):
    data_dir = tables.write(
        tmp_path, invoice_nodes=[(str(n), None, None) for n in range(NUM_NODES)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(
                spark, lambda: graph_to_source_tables(spark, data_dir).collect()
            )
            < 2.1 * NUM_NODES
        )


def test_table_export_handles_null_keys_and_duplicates(
    spark, tmp_path, out_dir, cluster_like
):
    item_keys = [
        (None, "90"),
        ("a", "5"),
        ("a", "5"),
        ("b", "5"),
        ("c", None),
        ("d", ""),
        ("e", "80"),
        ("f", "3"),
    ]
    edges = [
        ("a", "2"),
        ("b", "7"),
        ("c", "W"),
        ("d", None),
        (None, "2"),
        ("e", "2"),
        ("e", "7"),
        ("f", "gone"),
    ]
    data_dir = tables.write(
        tmp_path,
        invoice_nodes=[(key, None, None) for key in (None, "2", "7", "7", "W", "W")],
        item_nodes=[(*keys, None, None, 1.0, None) for keys in item_keys],
        belongs_to=[(*pair, None) for pair in edges * 2],
    )
    nodes_df = graph_to_source_tables(spark, data_dir, out_dir)
    assert sorted_rows(nodes_df.filter("status <> 'written'")) == [
        ("InvoiceItem", "e", "many_invoices", *[None] * 6)
    ]
    source = Dataset(spark, f"{out_dir}/source")
    assert sorted(row.id for row in source.read("invoices").collect()) == [
        2,
        7,
        7,
        8,
        9,
        10,
    ]
    expected_keys = [
        (3, None),
        (5, 2),
        (5, 2),
        (6, None),
        (7, 7),
        (7, 7),
        (8, 9),
        (8, 10),
        (9, None),
    ]
    written_rows = source.read("invoice_items").orderBy("id", "invoice_id").collect()
    assert written_rows == [(*pair, None, Decimal(1)) for pair in expected_keys]
