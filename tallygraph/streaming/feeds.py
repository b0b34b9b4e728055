"""Streaming pipelines. None uses a watermark, so late data is never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from tallygraph.functions import json_values as J
from tallygraph.functions.scalars import (
    null_as_false,
    array_size_or_zero,
    parse_iso_date,
)
from tallygraph.operators.loading import load_documents
from tallygraph.operators.requests import (
    REQUEST_LOG,
    load_requests,
    parse_envelopes,
    explode_documents,
)
from tallygraph.schema import NodeType
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.graph_store import GraphStore
from tallygraph.streaming.batches import Receipt, process_available_batches
from tallygraph.streaming.current_table import MergeOnReadTable
from tallygraph.workspace import repartition_small_scan

LATE_AFTER_DAYS = 7


def load_document_stream(documents: DataFrame, store: GraphStore) -> None:
    """Append the valid documents of a stream to a graph and quarantine the rest.

    Keys are checked against the stored graph, so uniqueness holds regardless of the delay between duplicates.
    """

    def write_batch(batch_df: DataFrame, batch_ids: Receipt) -> None:
        load_documents(batch_df, store, "quarantine", batches=batch_ids, keep_log=True)

    process_available_batches(documents, store, "documents", write_batch)


def load_request_stream(requests: DataFrame, store: GraphStore) -> DataFrame:
    """Load a stream of raw create requests, each atomically, and return the outcomes of all requests so far."""

    def write_batch(batch_df: DataFrame, batch_ids: Receipt) -> None:
        load_requests(
            repartition_small_scan(batch_df), store, batches=batch_ids, keep_log=True
        )

    store.declare(
        REQUEST_LOG,
        "seq bigint, documents bigint, entries bigint, reason string, status string",
    )
    process_available_batches(requests, store, "requests", write_batch)
    return store.read(REQUEST_LOG)


def merge_change_stream(
    changes: DataFrame,
    target: Dataset,
    node_type: NodeType,
    snapshot_paths: Sequence[str] = (),
) -> DataFrame:
    """Merge possibly out-of-order 'upsert' and 'delete' requests into a node table and return its current nodes.

    The highest ``seq`` per key takes precedence and is stored as ``last_seq``. Deleted nodes remain in the table
    as tombstones, flagged ``deleted``, so a late-arriving older upsert cannot restore them. ``snapshot_paths`` points
    to the initial snapshot of nodes stored before the first run.
    """
    key, op = node_type.key, col("op")
    target.declare(
        node_type.table,
        f"{node_type.ddl}, last_seq bigint, deleted boolean",
        adopt=snapshot_paths,
    )
    table = MergeOnReadTable(target, node_type.table, [key], "last_seq")
    requests = changes.filter(col(key).isNotNull() & op.isin("upsert", "delete"))
    updates_df = requests.select(
        *node_type.columns,
        col("seq").alias("last_seq"),
        (op == "delete").alias("deleted"),
    )
    process_available_batches(updates_df, target, "changes", table.merge)
    return table.read().filter(~null_as_false(col("deleted"))).drop("deleted")


def route_request_stream(requests: DataFrame, target: Dataset) -> DataFrame:
    """Route the documents in raw requests to 'documents' and malformed requests to 'dead_letters'.

    Returns cumulative ``requests`` and ``documents`` counts per ``sent_day`` and ``form``.
    """
    target.declare(
        "daily_counts", "sent_day date, form string, requests bigint, documents bigint"
    )
    document_count = array_size_or_zero(
        F.filter("inputs", lambda value: J.as_object(value).isNotNull())
    )
    document_json = J.json_text(col("input")).alias("document")

    def write_batch(batch_df: DataFrame, batch_ids: Receipt) -> None:
        parsed_df = parse_envelopes(repartition_small_scan(batch_df)).persist()
        try:
            counts = parsed_df.groupBy(
                col("sent_at").cast("date").alias("sent_day"), "form"
            ).agg(
                count("*").alias("requests"), F.sum(document_count).alias("documents")
            )
            tables = {
                "documents": explode_documents(parsed_df).select(
                    "seq", "sent_at", "doc_index", document_json
                ),
                "dead_letters": parsed_df.filter(col("form") == "malformed").select(
                    batch_df.columns
                ),
            }
            written = target.write(append={**tables, "daily_counts": counts})
        finally:
            parsed_df.unpersist()
        target.commit({name: written[name].count for name in tables}, batch_ids)

    process_available_batches(requests, target, "requests", write_batch)
    totals = (F.sum(column).alias(column) for column in ("requests", "documents"))
    return target.read("daily_counts").groupBy("sent_day", "form").agg(*totals)


def aggregate_document_stream(
    documents: DataFrame, target: Dataset, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Maintain exact ``documents``, distinct invoice and ``late_documents`` counts per issue date and point of sale.

    Documents without an ID or a parseable date are dropped. Spark's state store holds one entry per invoice,
    distributed by invoice ID, and one per group; each batch updates only the affected groups.
    """
    keys = ["issued", "pos"]
    metrics = ["documents", "invoice_count", "late_documents"]
    valid_df = documents.withColumn("issued", parse_iso_date(col("issued"))).dropna(
        subset=["id", "issued"]
    )
    is_late = datediff(col("sent_at").cast("date"), "issued") > late_after_days
    document_rows = valid_df.select(*keys, lit(1), lit(0), is_late.cast("int")).toDF(
        *keys, *metrics
    )
    invoice_rows = (
        valid_df.select(*keys, "id")
        .dropDuplicates()
        .select(*keys, lit(0), lit(1), lit(0))
    )
    totals = (
        document_rows.union(invoice_rows)
        .groupBy(keys)
        .agg(*(F.sum(column).alias(column) for column in metrics))
    )

    target.declare(
        "daily_counts",
        f"issued date, pos string, {', '.join(f'{column} bigint' for column in metrics)}",
    )
    table = MergeOnReadTable(target, "daily_counts", keys, version="documents")
    process_available_batches(
        totals, target, "documents", table.merge, output_mode="update"
    )
    return table.read()
