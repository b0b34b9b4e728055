"""Test delivery of extracted invoices to a consumer."""

import json
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tallygraph import GraphStore
from tallygraph.models import INVOICE_GRAPH, INVOICE_SOURCE
from tallygraph.operators import windows
from tallygraph.operators.loading import load_documents
from tallygraph.operators.outbound import REQUEST_KEY, parse_received_documents
from tallygraph.plans.extracts import deliver_extracted_invoices
from tallygraph.plans.loads import daily_invoice_load
from tallygraph.session import HOT_KEY_ROWS
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.delivery import FolderConsumer
from tallygraph.workspace import materialize
from tests import tables
from tests.comparison import sorted_rows
from tests.support import (
    contents,
    create_dataframe,
    count_scanned_rows,
    settings,
    count_shuffled_rows,
    open_output_store,
)

NUM_ITEMS = 20_000


def test_delivery_retried_after_outage_reproduces_daily_load_graph(
    spark, awkward_dir, tmp_path, out_dir
):
    inbox = FolderConsumer(spark, str(tmp_path / "inbox"))
    recovery_marker = tmp_path / "outage over"

    def flaky_consumer(batch):
        if max(batch["request_no"].to_pylist()) > 1 and not recovery_marker.exists():
            raise ConnectionError("made-up outage")
        inbox(batch)

    with pytest.raises(PySparkException, match="made-up outage"):
        deliver_extracted_invoices(spark, awkward_dir, out_dir, 4, flaky_consumer)
    received_before_retry = inbox.received(spark, REQUEST_KEY).collect()
    recovery_marker.touch()
    deliver_extracted_invoices(spark, awkward_dir, out_dir, 4, flaky_consumer)

    received_df = inbox.received(spark, REQUEST_KEY)
    bodies = [json.loads(row.payload) for row in received_df.collect()]
    assert {
        len((body.get("input") or body["update"])["items"]["create"]) for body in bodies
    } == {1, 2, 3, 4}
    assert (
        len(received_before_retry)
        == sum("input" in body for body in bodies)
        < len(bodies)
    )

    replica_store = GraphStore(spark, f"{tmp_path}/copy", INVOICE_GRAPH)
    load_documents(
        materialize(parse_received_documents(received_df, INVOICE_SOURCE)),
        replica_store,
        identity="itemId",
    )
    daily_invoice_load(spark, awkward_dir, out_dir)
    direct_store = open_output_store(spark, out_dir)
    assert contents(replica_store.graph) == contents(direct_store.graph)
    assert Dataset(spark, f"{out_dir}/delivery").report == direct_store.report


def test_nothing_is_sent_for_empty_input(spark, empty_dir, out_dir):
    deliver_extracted_invoices(spark, empty_dir, out_dir)
    assert list(Path(out_dir, "delivered").iterdir()) == []


@pytest.mark.parametrize(("hot_key_rows", "scans"), [(1000, 2), (300, 3)])
def test_items_are_scanned_twice_plus_once_for_hot_keys(
    spark, tmp_path, hot_key_rows, scans
):
    items = [(n, n % 100 if n > 400 else 0, 2.0, Decimal(1)) for n in range(NUM_ITEMS)]
    data_dir = tables.write(
        tmp_path, invoices=[(n, None, None) for n in range(100)], invoice_items=items
    )
    with settings(spark, {HOT_KEY_ROWS.key: str(hot_key_rows)}):
        assert (
            count_scanned_rows(
                spark, lambda: deliver_extracted_invoices(spark, data_dir).collect()
            )
            // NUM_ITEMS
            == scans
        )


def test_matching_received_requests_to_invoices_avoids_shuffle(spark, tmp_path):
    items = [(n, n, 2.0, Decimal(1)) for n in range(NUM_ITEMS)]
    data_dir = tables.write(
        tmp_path,
        invoices=[(n, None, None) for n in range(NUM_ITEMS)],
        invoice_items=items,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert (
            count_shuffled_rows(
                spark, deliver_extracted_invoices(spark, data_dir).collect
            )
            == 0
        )


def test_delivery_handles_null_keys_duplicates_and_unmatched_hot_key(
    spark, tmp_path, out_dir, cluster_like
):
    items = [(n, 1, None, Decimal(1)) for n in range(100, 130)]
    items += [
        (*keys, 2.0, Decimal(1))
        for keys in [(20, 2), (21, 2), (21, 2), (30, 3), (40, None), (None, 5), (60, 6)]
    ]
    invoices = [(n, None, None) for n in (None, 2, 3, 3, 4, 5, 6)]
    data_dir = tables.write(tmp_path, invoices=invoices, invoice_items=items)
    with patch.object(windows, "in_blocks", wraps=windows.in_blocks) as in_blocks_spy:
        received_df = deliver_extracted_invoices(spark, data_dir, out_dir, 2).select(
            "item_id", "creates", "request_no"
        )
    assert in_blocks_spy.call_args.args[0].count() == 30
    assert sorted_rows(received_df) == [
        ("20", 1, 1),
        ("21", 1, 1),
        ("21", 1, 2),
        ("30", 1, 1),
    ]
    counts = {"extracted": 5, "processed": 3, "failed": 1, "unattempted": 1}
    stopped_at = {"seq": 5, "id": "5", "rule": "invalid"}
    assert Dataset(spark, f"{out_dir}/delivery").report == {
        **counts,
        "stopped_at": stopped_at,
    }


def test_parsing_drops_requests_without_matching_create(spark):
    # Synthetic input: a duplicate invoice create, updates without a create, a null id and malformed JSON.
    items = {"items": {"create": [{"node": {"itemId": "9"}}]}}
    creates = [
        {"input": {"id": key, "pos": pos, **items}}
        for key, pos in ("1a", "2b", "2c", (None, "d"))
    ]
    updates = [{"where": {"id": key}, "update": items} for key in "2344"]
    payloads = [*map(json.dumps, creates + updates), "{"]
    requests_df = create_dataframe(
        spark,
        "seq long, request_no long, payload string",
        [(n, 1, p) for n, p in enumerate(payloads)],
    )
    documents_df = parse_received_documents(requests_df, INVOICE_SOURCE)
    assert documents_df.columns == [
        "id",
        "seq",
        "piece",
        "items",
        "issued",
        "pos",
        "creates",
        "entry_count",
    ]
    expected = [("1", "a", 1, 1), *[("2", "c", 2, 3)] * 3]
    assert (
        sorted_rows(documents_df.select("id", "pos", "creates", "entry_count"))
        == expected
    )
