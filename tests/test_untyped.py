"""Tests for schema inference, migration and relabelling of untyped graphs."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, count

from tallygraph import GraphStore
from tallygraph.models import INVOICE_GRAPH
from tallygraph.operators import traversal, views
from tallygraph.operators.audit import graph_violations
from tallygraph.operators.migration import QUARANTINED_NODES
from tallygraph.plans import untyped
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.tables import read_table
from tests import tables
from tests.comparison import sorted_rows
from tests.support import contents

ITEM_LABELS = ["PGInvoice", "InvoiceItem"]
NODES = [
    (1, ["Invoice"], '{"id": "a", "ID": 7, "paid": true, "net.sum": 2, "gone": null}'),
    (
        2,
        ["Archived", "Invoice"],
        '{"id": 5, "net.sum": 2.5, "node_id": "own", "tags": ["x"]}',
    ),
    (3, ["Invoice"], "[]"),
    (4, ITEM_LABELS, '{"itemId": 1, "invoiceId": "a", "price": 3, "quantity": 1}'),
    (5, ["InvoiceItem", None], '{"price": 40}'),
    (6, ["invoice"], '{"id": "unseen"}'),
]
EDGES = [
    (1, "BELONGS_TO", 4, 1, '{"date": "2025-01-02"}'),
    (2, "BELONGS_TO", 4, 1, "{}"),
    (3, "BELONGS_TO", 5, 1, '{"date": "2025-03-04"}'),
    (4, "BELONGS_TO", 2, 5, "{}"),
    (5, "BELONGS_TO", 99, 2, "{}"),
    (6, "belongs_to", 4, 3, "{}"),
]


@pytest.fixture(scope="module")
def dump_dir(tmp_path_factory):
    return tables.write(
        tmp_path_factory.mktemp("dump"), raw_nodes=NODES, raw_edges=EDGES
    )


def test_selected_properties_become_columns_of_inferred_types(spark, dump_dir):
    properties = ["id", "ID", "net.sum", "node_id", "paid", "tags", "gone"]
    invoices = (
        untyped.read_inferred_nodes(spark, dump_dir, properties=properties)
        .toArrow()
        .sort_by("node_id")
    )
    assert invoices.to_pydict() == {
        "node_id": [1, 2, 3],
        "neighbour_count": [2, 0, 0],
        "id_string": ["a", None, None],
        "id_integer": [None, 5, None],
        "id": [7, None, None],
        "net_sum": [2.0, 2.5, None],
        "node_id_2": [None, "own", None],
        "paid": [True, None, None],
        "tags": [None, '["x"]', None],
        "gone": [None, None, None],
    }


def test_integers_keep_precision_in_long_and_wide_formats(spark, tmp_path):
    ids = [9007199254740993, 9007199254740992, 10**38 + 1, 0.5, "CAF-0145", False]
    nodes = [
        (key, ["Invoice"], json.dumps({"id": value})) for key, value in enumerate(ids)
    ]
    data_dir = tables.write(tmp_path, raw_nodes=nodes)
    long_df = untyped.read_inferred_nodes(spark, data_dir).drop("property")
    wide_df = untyped.read_inferred_nodes(spark, data_dir, properties=["id"])
    for df in (long_df, wide_df):
        rows = df.drop("neighbour_count").sort("node_id").collect()
        actual = [
            (dtype, value)
            for _, *row in rows
            for dtype, value in zip(views.VALUE_TYPES, row, strict=True)
        ]
        dtypes = ["integer", "integer", "json", "number", "string", "boolean"]
        expected = [
            (dtype, str(value) if dtype == "json" else value)
            for dtype, value in zip(dtypes, ids, strict=True)
        ]
        assert [pair for pair in actual if pair[1] is not None] == expected


def test_inferred_view_preserves_all_values_of_edge_case_graph(spark, awkward_dir):
    def parse_properties(props):
        try:
            value = json.loads(props)
        except json.JSONDecodeError:
            return {}
        return value if isinstance(value, dict) else {}

    expected = {
        node["node_id"]: sum(
            value is not None for value in parse_properties(node["props"]).values()
        )
        for node in tables.read(awkward_dir, "raw_nodes")
        if "Invoice" in node["labels"]
    }
    value_count = sum(count(f"{dtype}_value") for dtype in views.VALUE_TYPES)
    assert (
        dict(
            untyped.read_inferred_nodes(spark, awkward_dir)
            .groupBy("node_id")
            .agg(value_count)
            .collect()
        )
        == expected
    )


def test_traversals_work_on_inferred_nodes_and_edges(spark, dump_dir):
    nodes_df = read_table(spark, dump_dir, "raw_nodes")
    edges_df = read_table(spark, dump_dir, "raw_edges")
    properties = {"this": ["price"], "edge": ["date"], "other": ["paid"]}
    hop = views.infer_hop(
        nodes_df,
        edges_df,
        ["InvoiceItem"],
        "BELONGS_TO",
        "out",
        ["Invoice"],
        **properties,
    )
    late_and_paid = (col("edge_date") > "2025-02") & col("other_paid")
    items_df = traversal.filter_by_related(hop, "some", late_and_paid)
    assert sorted_rows(items_df.select("this_node_id", "this_price")) == [(5, 40.0)]


def test_reads_high_cardinality_property_names(spark, tmp_path):
    nodes = [
        (key, ["Invoice", "InvoiceItem"], json.dumps({f"day {key}": key}))
        for key in range(1001)
    ]
    result_df = untyped.read_inferred_nodes(
        spark, tables.write(tmp_path, raw_nodes=nodes)
    )
    assert sorted_rows(result_df.select("node_id", "property", "integer_value")) == [
        (n, f"day {n}", n) for n in range(1001)
    ]


def test_migration_writes_valid_graph_and_quarantines_invalid_nodes(
    spark, dump_dir, out_dir
):
    untyped.migrate_raw_graph(spark, dump_dir, out_dir)
    store = GraphStore.open(spark, f"{out_dir}/migrated", INVOICE_GRAPH)
    assert contents(store.graph) == {
        "invoice_nodes": [("5", None, None), ("a", None, None)],
        "item_nodes": [("4", "1", "a", 3.0, 1.0, None)],
        "belongs_to": [("4", "a", date(2025, 1, 2))],
    }
    assert graph_violations(store.graph).isEmpty()
    assert sorted_rows(
        store.read(QUARANTINED_NODES).select("node_id", "props", "status")
    ) == [(3, "[]", "invalid")]


def test_relabelling_is_idempotent_and_updates_only_partially_labelled_items(
    spark, dump_dir, tmp_path
):
    untyped.node_labels(spark, dump_dir, f"{tmp_path}/first")
    rerun_df = untyped.node_labels(
        spark, f"{tmp_path}/first/relabelled", f"{tmp_path}/second"
    )
    assert sorted_rows(rerun_df.select("node_id", "readable")) == [(4, True), (5, True)]
    expected = [
        (key, [*labels, "PGInvoice"] if key == 5 else labels, props)
        for key, labels, props in NODES
    ]
    assert (
        sorted_rows(Dataset(spark, f"{tmp_path}/second/relabelled").read("raw_nodes"))
        == expected
    )
