"""Tests for databases, consumers, datasets and the shared folder."""

import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tallygraph import GraphStore
from tallygraph.models import INVOICE_GRAPH
from tallygraph.plans import documents, loads, traversals
from tallygraph.plans.common import open_invoice_store
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.delivery import FolderConsumer, deliver
from tallygraph.sources.tables import read_invoice_graph
from tallygraph.workspace import get_shared_folder
from tests import tables
from tests.comparison import sorted_rows
from tests.support import contents, create_dataframe, open_output_store


def test_delivered_payloads_round_trip_to_source_documents(spark, awkward_dir, out_dir):
    received = {
        row.seq: row
        for row in documents.deliver_documents(spark, awkward_dir, out_dir).collect()
    }
    sent = tables.read(awkward_dir, "invoice_documents")
    assert len(received) == len(sent)
    for document in sent:
        row = received[document.pop("seq")]
        del document["sent_at"]
        assert json.loads(row.payload) == json.loads(
            json.dumps({"input": document}), parse_constant=str
        )
        entries = (document["items"] or {}).get("create") or []
        assert (row.id, row.issued, row.pos) == (
            document["id"],
            document["issued"],
            document["pos"],
        )
        assert row.entry_count == len(entries)


def test_failed_delivery_raises_and_retry_loses_no_payloads(
    spark, tmp_path, cluster_like
):
    payloads_df = spark.range(100, numPartitions=2).select(
        col("id").alias("seq"), lit("{}").alias("payload")
    )
    consumer = FolderConsumer(spark, str(tmp_path / "inbox"))
    outage_over_marker = tmp_path / "outage over"
    retry_marker = tmp_path / "hiccup over"

    def flaky_consumer(batch):
        if 40 in batch["seq"].to_pylist() and not retry_marker.exists():
            if outage_over_marker.exists():
                retry_marker.touch()
            raise ConnectionError("made-up outage")
        consumer(batch)

    with pytest.raises(PySparkException, match="made-up outage"):
        deliver(payloads_df, flaky_consumer)
    outage_over_marker.touch()
    assert deliver(payloads_df, flaky_consumer) == 100
    assert sorted_rows(consumer.received(spark)) == sorted_rows(payloads_df)


def test_uncommitted_writes_are_not_visible_to_readers(spark, awkward_dir, out_dir):
    graph = read_invoice_graph(spark, awkward_dir)
    GraphStore(spark, out_dir, INVOICE_GRAPH).write(graph.tables)
    with pytest.raises(FileNotFoundError):
        GraphStore.open(spark, out_dir, INVOICE_GRAPH)

    GraphStore(spark, out_dir, INVOICE_GRAPH).save(graph.tables)
    failing_edges_df = graph.edges.filter(assert_true(lit(False)).isNull())
    failing_tables = {
        "invoice_nodes": graph.parents.limit(1),
        "belongs_to": failing_edges_df,
    }
    with pytest.raises(PySparkException):
        GraphStore(spark, out_dir, INVOICE_GRAPH).save(failing_tables)
    assert sorted_rows(
        GraphStore.open(spark, out_dir, INVOICE_GRAPH).graph.parents
    ) == sorted_rows(graph.parents)


def test_only_first_concurrent_writer_commits(spark, out_dir):
    first_writer = Dataset(spark, out_dir)
    second_writer = Dataset(spark, out_dir)
    first_writer.save({"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.save({"numbers": spark.range(2)})
    assert sorted_rows(Dataset(spark, out_dir).read("numbers")) == [(0,)]


def test_compaction_preserves_rows_and_earlier_versions(spark, out_dir):
    dataset = Dataset(spark, out_dir)
    for start in (0, 10, 20):
        dataset.write(
            append={"numbers": spark.range(start, start + 10, numPartitions=3)}
        )
        dataset.commit(batches={"feed": start})
    dataset.compact()

    compacted = Dataset(spark, out_dir)
    assert sorted_rows(compacted.read("numbers")) == sorted_rows(spark.range(30))
    assert (
        len(compacted.read("numbers").inputFiles()),
        compacted.count("numbers"),
    ) == (1, 30)
    assert compacted.batches == {"feed": 20}
    assert sorted_rows(
        Dataset(spark, out_dir, version=2).read("numbers")
    ) == sorted_rows(spark.range(20))


def test_append_supports_schema_evolution(spark, out_dir):
    dataset = Dataset(spark, out_dir)
    dataset.save(
        {"log": create_dataframe(spark, "seq bigint, note string", [(1, "a")])}
    )
    dataset.write(
        append={"log": create_dataframe(spark, "piece bigint, seq bigint", [(0, 2)])}
    )
    dataset.commit()
    assert sorted_rows(Dataset(spark, out_dir).read("log")) == [
        (1, "a", None),
        (2, None, 0),
    ]


def test_new_key_prefix_avoids_collisions_with_stored_keys_and_earlier_commits(
    spark, tmp_path, out_dir
):
    items = [(uid, "1", "1", 1.0, 1.0, None) for uid in ("g2:1", "g3:", "g40:1")]
    graph = read_invoice_graph(spark, tables.write(tmp_path, item_nodes=items))
    store = GraphStore(spark, out_dir, INVOICE_GRAPH)
    assert store.new_key_prefix() == "g1"
    store.save(graph.tables)
    assert store.new_key_prefix() == "g4"


def test_jobs_accept_upstream_job_output_as_input(spark, awkward_dir, tmp_path):
    loaded_df = loads.daily_invoice_load(spark, awkward_dir, f"{tmp_path}/daily")
    matched_df = traversals.where_some(spark, f"{tmp_path}/daily/graph", "price > 100")
    assert (
        sorted_rows(matched_df.select("id"))
        == sorted_rows(loaded_df.filter("price > 100").select("invoice_id").distinct())
        != []
    )

    copied_store = open_invoice_store(
        spark, f"{tmp_path}/daily/graph", f"{tmp_path}/copy"
    )
    assert contents(copied_store.graph) == contents(
        open_output_store(spark, f"{tmp_path}/daily").graph
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
