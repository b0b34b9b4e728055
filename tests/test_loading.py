"""Test the outputs of the load jobs: the graph, staged documents, quarantine tables and report."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, left, lit, size

from tallygraph import GraphStore
from tallygraph.models import INVOICE_GRAPH, INVOICE_SOURCE
from tallygraph.operators.loading import QUARANTINE_TABLE, load_documents, load_staged
from tallygraph.operators.nesting import export_documents, extract_documents
from tallygraph.operators.ordering import add_row_numbers
from tallygraph.operators.requests import REQUEST_FAULTS, REQUEST_QUARANTINE
from tallygraph.operators.traversal import get_triplets
from tallygraph.plans import documents, extracts, loads
from tallygraph.plans.catalog import JOBS
from tallygraph.plans.sql import load_statement
from tallygraph.session import PIECE_SIZE
from tallygraph.sources import filesystem
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.tables import read_invoice_graph, read_source, read_table
from tallygraph.workspace import materialize
from tests import tables
from tests.comparison import sorted_rows, run_sql
from tests.support import contents, create_dataframe, settings, open_output_store

DAY = date(2025, 5, 6)
INVOICES = [
    (1, DAY, "P1"),
    (2, None, None),
    (9, DAY, "P1"),
    (10, DAY, ""),
    (11, DAY, "childless"),
]
ITEMS = [(1, 1, 2.0, "1.50"), (2, 1, 0.5, "3"), (3, 2, 7.0, "1")]
ITEMS += [(4, 9, 4.0, "1"), (5, 9, None, "1"), (6, 10, 1.0, "1")]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    items = [(*item, Decimal(quantity)) for *item, quantity in ITEMS]
    return tables.write(
        tmp_path_factory.mktemp("shop"), invoices=INVOICES, invoice_items=items
    )


def test_daily_load_stops_at_first_invalid_invoice_in_numeric_order(
    spark, shop_dir, out_dir
):
    loads.daily_invoice_load(spark, shop_dir, out_dir)
    store = open_output_store(spark, out_dir)
    assert contents(store.graph) == {
        "invoice_nodes": [("1", DAY, "P1"), ("2", None, None)],
        "item_nodes": [
            ("g1:1", "1", "1", 2.0, 1.5, None),
            ("g1:2", "2", "1", 0.5, 3.0, None),
            ("g1:3", "3", "2", 7.0, 1.0, None),
        ],
        "belongs_to": [("g1:1", "1", None), ("g1:2", "1", None), ("g1:3", "2", None)],
    }
    stopped_at = {"seq": 9, "id": "9", "rule": "invalid"}
    assert store.report == {
        "extracted": 4,
        "processed": 2,
        "failed": 1,
        "unattempted": 1,
        "stopped_at": stopped_at,
    }
    errors_df = store.read(QUARANTINE_TABLE).select("id", inline("faults"))
    assert sorted_rows(errors_df) == [("9", "items.create[1].node.price", "missing")]


def test_load_step_can_be_rerun_from_staged_documents(spark, shop_dir, out_dir):
    loads.daily_invoice_load(spark, shop_dir, out_dir)
    rerun = load_staged(open_output_store(spark, out_dir), f"{out_dir}/staged")
    assert (rerun.report["processed"], rerun.report["stopped_at"]["rule"]) == (
        0,
        "stored",
    )

    load_staged(open_output_store(spark, out_dir), f"{out_dir}/staged", "quarantine")
    stored_df = get_triplets(
        open_output_store(spark, out_dir).graph.to_children
    ).select("id", "item_id")
    assert sorted_rows(stored_df) == [("1", "1"), ("1", "2"), ("10", "6"), ("2", "3")]


def test_staged_json_preserves_null_fields_and_is_overwritten_on_rerun(
    spark, shop_dir, empty_dir, out_dir
):
    extracts.extract_invoice_documents(spark, shop_dir, out_dir)
    lines = [
        line
        for file in Path(out_dir).glob("staged/documents/*/*.json")
        for line in file.read_text().splitlines()
    ]
    node = {"itemId": "3", "invoiceId": "2", "price": 7.0, "quantity": 1.0}
    document = {
        "id": "2",
        "issued": None,
        "pos": None,
        "items": {"create": [{"node": node}]},
    }
    assert {"seq": 2, "piece": 0, "entry_count": 1, **document} in map(
        json.loads, lines
    )
    assert Dataset(spark, f"{out_dir}/staged").report["documents"] == 4
    assert extracts.extract_invoice_documents(spark, empty_dir, out_dir).isEmpty()


def test_load_from_staged_json_matches_direct_load(spark, awkward_dir, tmp_path):
    extracts.extract_invoice_documents(spark, awkward_dir, f"{tmp_path}/json")
    store = GraphStore(spark, f"{tmp_path}/json/graph", INVOICE_GRAPH)
    json_load = load_staged(store, f"{tmp_path}/json/staged", "quarantine")
    direct_load = loads.load_source(
        *read_source(spark, awkward_dir), f"{tmp_path}/direct", "quarantine"
    )
    assert (json_load.report, contents(json_load.added)) == (
        direct_load.report,
        contents(direct_load.added),
    )


def test_nested_documents_match_python_reference(spark, awkward_dir):
    items = sorted(
        tables.read(awkward_dir, "invoice_items"), key=lambda item: item["id"]
    )
    expected = []
    for invoice in tables.read(awkward_dir, "invoices"):
        key, issue_date = invoice["id"], invoice["issue_date"]
        nodes = [
            {
                "itemId": str(item["id"]),
                "invoiceId": str(key),
                "price": item["price"],
                "quantity": item["quantity"],
            }
            for item in items
            if item["invoice_id"] == key
        ]
        header = {
            "seq": key,
            "id": str(key),
            "issued": issue_date and issue_date.isoformat(),
            "pos": invoice["pos"],
        }
        if nodes:
            expected.append(
                {**header, "items": {"create": [{"node": node} for node in nodes]}}
            )

    nested_table, json_table = (
        extracts.nest_items(spark, awkward_dir, nested)
        .drop("piece", "entry_count")
        .toArrow()
        .sort_by("seq")
        for nested in (True, False)
    )
    # Compare serialized JSON so that NaN values compare equal.
    expected_json = json.dumps(expected, default=float)
    assert json.dumps(nested_table.to_pylist()) == expected_json
    parsed = [
        {**row, "items": json.loads(row["items"])} for row in json_table.to_pylist()
    ]
    assert parsed == json.loads(expected_json, parse_constant=str)


def test_duplicate_source_primary_key_aborts_load(spark, tmp_path, out_dir):
    invoices = [(1, DAY, "P1"), (1, DAY, "P2")]
    data_dir = tables.write(
        tmp_path, invoices=invoices, invoice_items=[(1, 1, 2.0, Decimal(1))]
    )
    with pytest.raises(
        PySparkException, match="repeated or missing pieces in document 1"
    ):
        loads.daily_invoice_load(spark, data_dir, out_dir)
    assert not Path(out_dir, "graph").exists()


def test_missing_document_chunk_aborts_load(spark, awkward_dir, out_dir):
    chunks_df = materialize(
        extract_documents(
            *read_source(spark, awkward_dir), INVOICE_SOURCE, piece_size=20
        )
    )
    with pytest.raises(
        PySparkException, match="repeated or missing pieces in document 7"
    ):
        load_documents(
            chunks_df.filter("piece <> 1"), GraphStore(spark, out_dir, INVOICE_GRAPH)
        )


def test_empty_input_writes_nothing(spark, empty_dir, tmp_path, out_dir):
    unmatched_dir = tables.write(
        tmp_path / "in",
        invoices=[(1, DAY, "P1")],
        invoice_items=[(1, 2, 1.0, Decimal(1))],
    )
    loads.daily_invoice_load(spark, empty_dir, out_dir)
    loads.daily_invoice_load(spark, unmatched_dir, out_dir)
    loads.load_invoice_documents(spark, empty_dir, out_dir)
    assert not Path(out_dir).exists()


def test_empty_extract_clears_stale_staged_documents(
    spark, shop_dir, empty_dir, out_dir
):
    extracts.extract_invoice_documents(spark, shop_dir, out_dir)
    assert loads.daily_invoice_load(spark, empty_dir, out_dir).isEmpty()
    store = GraphStore(spark, f"{out_dir}/graph", INVOICE_GRAPH)
    assert load_staged(store, f"{out_dir}/staged").report["extracted"] == 0


def test_item_keys_do_not_depend_on_chunk_size(spark, awkward_dir, tmp_path):
    graphs = []
    for chunk_size in ("2", "1000"):
        with settings(spark, {PIECE_SIZE.key: chunk_size}):
            load = loads.load_source(
                *read_source(spark, awkward_dir), f"{tmp_path}/{chunk_size}"
            )
        graphs.append(contents(load.added))
    assert graphs[0] == graphs[1]


@pytest.mark.parametrize(
    "job",
    ["load_invoice_documents", "incremental_load", "create_invoices_from_requests"],
)
def test_recreated_invoice_does_not_inherit_dangling_edges(
    spark, tmp_path, out_dir, job
):
    node = {"itemId": "1", "invoiceId": "x", "price": 1.0, "quantity": 1.0}
    document = {"id": "x", "items": {"create": [{"node": node}]}}
    data_dir = tables.write(
        tmp_path,
        item_nodes=[("u", "1", "x", 1.0, 1.0, None)],
        belongs_to=[("u", "x", None), ("u", "y", None)],
        invoice_documents=[{"seq": 1, "sent_at": tables.BASE_TIMESTAMP, **document}],
        invoice_requests=[(1, tables.BASE_TIMESTAMP, json.dumps({"input": document}))],
    )
    JOBS[job](spark, data_dir, out_dir)
    edges_df = open_output_store(spark, out_dir).graph.edges
    assert sorted_rows(edges_df.select(left("src", lit(2)), "dst")) == [
        ("g1", "x"),
        ("u", "y"),
    ]


@pytest.mark.parametrize("on_error", ["stop", "quarantine"])
def test_chunked_documents_load_atomically(
    spark, awkward_dir, tmp_path, cluster_like, on_error
):
    results = []
    for chunk_size in (2, 1000):
        chunks_df = materialize(
            extract_documents(
                *read_source(spark, awkward_dir), INVOICE_SOURCE, chunk_size
            )
        )
        load = load_documents(
            chunks_df,
            GraphStore(spark, f"{tmp_path}/{chunk_size}", INVOICE_GRAPH),
            on_error,
        )
        max_chunk_size = chunks_df.agg(F.max(size("items.create"))).first()[0]
        stored = sorted_rows(load.added.parents), sorted_rows(
            get_triplets(load.added.to_children).drop("uid")
        )
        results.append((max_chunk_size, load.report, sorted_rows(load.outcome), stored))
    assert results[0][0] < 10 < results[1][0]
    assert results[0][1:] == results[1][1:]


def test_chunked_export_loads_into_another_graph(spark, awkward_dir, out_dir):
    graph = read_invoice_graph(spark, awkward_dir)
    exported_df = export_documents(graph, piece_size=3).join(
        add_row_numbers(graph.parents.select("id"), ["id"], "seq"), "id"
    )
    loaded_graph = load_documents(
        materialize(exported_df), GraphStore(spark, out_dir, INVOICE_GRAPH)
    ).added
    expected = run_sql(
        awkward_dir,
        f"SELECT * FROM ({load_statement('export_graph_documents')}) WHERE item_id IS NOT NULL",
    )
    string_casts = {
        column: col(column).cast("string") for column in ("issued", "edge_date")
    }
    assert sorted_rows(loaded_graph.parents) == sorted_rows(graph.parents)
    assert sorted_rows(
        get_triplets(loaded_graph.to_children)
        .withColumns(string_casts)
        .select(expected.column_names)
    ) == sorted_rows(expected)


def test_resume_can_be_retried_after_write_failure(
    spark, awkward_dir, out_dir, monkeypatch
):
    def raise_write_error(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up"):
        patched.setattr(filesystem, "publish_text", raise_write_error)
        loads.resume_invoice_load(spark, awkward_dir, out_dir)

    resumed_df = loads.resume_invoice_load(spark, awkward_dir, out_dir)
    store = open_output_store(spark, out_dir)
    graph = contents(store.graph)
    assert sorted_rows(resumed_df) == sorted_rows(
        run_sql(awkward_dir, load_statement("resume_invoice_load"))
    )
    assert (
        sorted_rows(resumed_df.select("id", "issued", "pos")) == graph["invoice_nodes"]
    )
    assert len({uid for uid, *_ in graph["item_nodes"]}) == len(graph["item_nodes"])
    assert (
        store.report["processed"]
        == resumed_df.filter("origin = 'loaded'").count()
        > 0
        < store.report["skipped"]
    )

    loads.resume_invoice_load(spark, awkward_dir, out_dir)
    assert contents(open_output_store(spark, out_dir).graph) == graph


def test_task_retries_do_not_change_graph_or_counts(spark, awkward_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    documents_df = read_table(spark, awkward_dir, "invoice_documents")
    baseline_load, retried_load = (
        load_documents(
            df, GraphStore(spark, f"{tmp_path}/{index}", INVOICE_GRAPH), "quarantine"
        )
        for index, df in enumerate(
            [
                documents_df,
                documents_df.mapInArrow(fail_first_attempt, documents_df.schema),
            ]
        )
    )
    assert retried_load.report == baseline_load.report
    assert contents(retried_load.added) == contents(baseline_load.added)


def test_documents_are_invalid_when_schema_lacks_required_field(spark, out_dir):
    schema = "seq bigint, id string, items struct<create: array<struct<node: struct<itemId: string, price: double>>>>"
    documents_df = create_dataframe(
        spark,
        schema,
        [
            (1, "a", None),
            (2, "b", {"create": [{"node": {"itemId": "1", "price": 1.0}}]}),
        ],
    )
    store = GraphStore(spark, out_dir, INVOICE_GRAPH)
    assert sorted_rows(load_documents(documents_df, store).added.parents) == [
        ("a", None, None)
    ]
    error_paths_df = store.read(QUARANTINE_TABLE).select(explode("faults.path"))
    assert sorted_rows(error_paths_df) == [
        ("items.create[0].node.invoiceId",),
        ("items.create[0].node.quantity",),
    ]


def test_raw_request_load_stores_totals_and_edge_dates_and_quarantines_rejects(
    spark, tmp_path, out_dir
):
    node = {"itemId": 1, "invoiceId": "x", "price": 2, "quantity": 1.5, "total": 9}
    entry = {"node": node, "edge": {"date": str(DAY)}}
    inputs = [
        {"id": 1, "items": {"create": entry}},
        [{"id": "1"}, {"id": "2"}],
        {"id": "2", "issued": str(DAY)},
        [{"id": "3"}, {"id": 3}],
        {"id": "old"},
        {"id": "4", "colour": None},
    ]
    requests = [
        (seq, tables.BASE_TIMESTAMP, json.dumps({"input": payload}))
        for seq, payload in enumerate(inputs)
    ]
    data_dir = tables.write(
        tmp_path, invoice_requests=requests, invoice_nodes=[("old", None, None)]
    )

    documents.create_invoices_from_requests(spark, data_dir, out_dir)

    store = open_output_store(spark, out_dir)
    assert contents(store.graph) == {
        "invoice_nodes": [("2", DAY, None), ("1", None, None), ("old", None, None)],
        "item_nodes": [("g1:0:0:0", "1", "x", 2.0, 1.5, 9.0)],
        "belongs_to": [("g1:0:0:0", "1", DAY)],
    }
    reasons = {1: "created_earlier", 3: "repeated", 4: "stored", 5: "invalid"}
    assert sorted_rows(store.read(REQUEST_QUARANTINE)) == [
        (*requests[seq], reason) for seq, reason in reasons.items()
    ]
    assert sorted_rows(store.read(REQUEST_FAULTS)) == [
        (5, "input[0].colour", "unknown")
    ]
