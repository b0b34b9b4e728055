"""Tests that the new-key prefix optimization reduces shuffling in a graph diff without changing its result."""

import pytest

from tallygraph import Graph
from tallygraph.models import INVOICE_GRAPH
from tallygraph.operators.comparison import differences
from tests.support import contents, create_dataframe, count_shuffled_rows


def build_graph(spark, uids, linked_uids, price=1.0) -> Graph:
    table_rows = (
        [("1", None, None)],
        [(uid, "7", "1", price, 1.0, None) for uid in uids],
        [(uid, "1", None) for uid in linked_uids],
    )
    dfs = (
        create_dataframe(spark, element.ddl, rows)
        for element, rows in zip(INVOICE_GRAPH.elements, table_rows, strict=True)
    )
    return Graph(INVOICE_GRAPH, *dfs)


def test_new_items_are_listed_without_a_shuffle(spark, cluster_like):
    uids = ["a", *(f"g1:{n}" for n in range(5000))]
    item_diff_df = differences(
        build_graph(spark, ["a"], ["a"]), build_graph(spark, uids, uids, 2.0), "g1"
    ).children
    assert count_shuffled_rows(spark, item_diff_df.collect) == 2
    assert item_diff_df.filter("change = 'created'").count() == 5000


@pytest.mark.parametrize(
    ("old_uids", "old_links", "new_links"),
    [
        (["a", "b", None], ["a", "b"], ["a", "g1:1", "g1:2", None]),
        (["a", "g1:1"], ["a"], ["g1:1"]),
        (["a"], ["g1:1", "g1:9"], ["g1:1", "g1:2"]),
        (["a"], ["a"], ["g1:1", "g1:1"]),
    ],
    ids=["unused", "used_by_a_node", "used_by_a_dangling_edge", "repeated_new_edge"],
)
def test_key_prefix_does_not_change_diff(spark, old_uids, old_links, new_links):
    before = build_graph(spark, old_uids, old_links)
    after = build_graph(spark, ["a", "g1:1", "g1:2", None], new_links, 2.0)
    assert contents(differences(before, after, "g1")) == contents(
        differences(before, after)
    )
