"""Tests for nested traversal results and the code paths used only for large page sizes."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tallygraph.operators import traversal
from tallygraph.operators.ordering import descending
from tallygraph.sources.tables import read_invoice_graph
from tests import tables
from tests.comparison import sorted_rows
from tests.support import settings


@pytest.fixture
def graph(spark, awkward_dir):
    return read_invoice_graph(spark, awkward_dir)


@pytest.fixture
def items_of(awkward_dir):
    """Map each invoice id to its item uids, sorted by descending price."""
    prices = {
        item["uid"]: item["price"] for item in tables.read(awkward_dir, "item_nodes")
    }
    edges = {
        (edge["src"], edge["dst"]) for edge in tables.read(awkward_dir, "belongs_to")
    }
    ranked_uids = sorted(prices, key=lambda uid: (-prices[uid], uid))
    invoice_keys = [
        invoice["id"] for invoice in tables.read(awkward_dir, "invoice_nodes")
    ]
    return {
        key: [uid for uid in ranked_uids if (uid, key) in edges] for key in invoice_keys
    }


def test_expand_chunks_cover_all_items_and_empty_list_is_not_null(graph, items_of):
    actual = defaultdict(list)
    for row in traversal.expand(graph.to_children, ["uid"], piece_size=4).collect():
        assert row.entry_count == len(items_of[row.id])
        actual[row.id] += [entry.uid for entry in row.entries]
    assert {key: sorted(uids) for key, uids in actual.items()} == {
        key: sorted(uids) for key, uids in items_of.items()
    }
    assert [] in actual.values()


def test_sorted_lists_nest_under_second_hop(graph, items_of):
    invoices_df = traversal.expand_top(
        graph.to_children, ["uid"], [descending("price")], limit=2, offset=1
    )
    pages = {
        row.id: (row.total_count, [entry.uid for entry in row.entries])
        for row in invoices_df.collect()
    }
    assert pages == {key: (len(uids), uids[1:3]) for key, uids in items_of.items()}

    for item in traversal.expand_one(
        replace(graph.to_parent, end=invoices_df)
    ).collect():
        parent_keys = sorted(key for key, uids in items_of.items() if item.uid in uids)
        siblings = item.neighbour and [entry.uid for entry in item.neighbour.entries]
        assert siblings == (items_of[parent_keys[0]][1:3] if parent_keys else None)


def test_pagination_is_correct_above_window_group_limit_threshold(
    spark, graph, items_of, cluster_like
):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        pages_df = traversal.get_top_related(
            graph.to_children, [descending("price")], limit=20, offset=2
        )
        expected = [
            (key, row_no, uid)
            for key, uids in items_of.items()
            for row_no, uid in enumerate(uids[2:22], 3)
        ]
        assert sorted_rows(pages_df.select("id", "row_no", "uid")) == sorted(expected)


@pytest.mark.parametrize("quantifier", traversal.QUANTIFIERS)
def test_filter_by_related_matches_evaluate_quantifiers_on_parent_hop(
    graph, quantifier
):
    condition = (col("pos") == "WEB-0001") | (col("edge_date") > "2025-01-01")
    expected_df = traversal.evaluate_quantifiers(
        graph.to_parent, condition, per_edge=True
    ).filter(col(quantifier))
    filtered_df = traversal.filter_by_related(
        graph.to_parent, quantifier, condition, per_edge=True
    )
    assert (
        sorted_rows(filtered_df)
        == sorted_rows(expected_df.select(filtered_df.columns))
        != []
    )
