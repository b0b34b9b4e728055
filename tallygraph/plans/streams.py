"""Streaming jobs that process a table's files on arrival. Reruns with the same ``out_dir`` read only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallygraph.models import BELONGS_TO, INVOICE
from tallygraph.operators.loading import LOAD_LOG_TABLE
from tallygraph.plans.common import open_invoice_store, resolve_output_folder
from tallygraph.plans.documents import count_created_nodes
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.tables import stream_table, get_table_paths
from tallygraph.streaming import feeds

# Maximum input size per micro-batch, so that a crash during a large backlog loses only one batch's work.
BATCH_BYTES = 256 * 2**30


def incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_bytes: int = 0
) -> DataFrame:
    """Validate and append incoming documents, deduplicating by id. Return the invoices loaded across all runs.

    For duplicate ids, the document in the earlier batch is kept, so by default all pending files form one batch.
    Set ``batch_bytes`` only if file modification times follow document order.
    """
    store = open_invoice_store(spark, data_dir, out_dir, needs=[INVOICE])
    feeds.load_document_stream(
        stream_table(spark, data_dir, "invoice_documents", batch_bytes), store
    )
    store.declare(LOAD_LOG_TABLE, "seq bigint, id string, status string")
    loaded = (
        store.read(LOAD_LOG_TABLE).filter(col("status") == "loaded").select("id", "seq")
    )
    invoices, edges = (
        store.read(element.table, adopted=False) for element in (INVOICE, BELONGS_TO)
    )
    item_counts = edges.groupBy(col("dst").alias("id")).agg(
        count("*").alias("item_count")
    )
    return (
        loaded.join(invoices, "id")
        .join(item_counts, "id", "left")
        .fillna(0, ["item_count"])
    )


def stream_create_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_bytes: int = 0
) -> DataFrame:
    """Validate and store incoming raw create requests. Return the request outcomes across all runs.

    As in ``incremental_load``, duplicate ids resolve to the earlier batch, so the default is a single batch.
    """
    requests = stream_table(spark, data_dir, "invoice_requests", batch_bytes)
    store = open_invoice_store(spark, data_dir, out_dir, needs=[INVOICE])
    return count_created_nodes(feeds.load_request_stream(requests, store))


def stream_upsert_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Merge upserts and deletes into the invoice table, handling late, duplicate and out-of-order changes."""
    target = Dataset(spark, f"{resolve_output_folder(spark, out_dir)}/current_invoices")
    changes = stream_table(spark, data_dir, "invoice_changes", batch_bytes)
    return feeds.merge_change_stream(
        changes, target, INVOICE, get_table_paths(spark, data_dir, INVOICE.table)
    )


def stream_request_triage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Forward documents from incoming requests, dead-letter unparseable requests, and count both per day."""
    target = Dataset(spark, f"{resolve_output_folder(spark, out_dir)}/triage")
    counts = feeds.route_request_stream(
        stream_table(spark, data_dir, "invoice_requests", batch_bytes), target
    )
    return counts.withColumnRenamed("form", "outcome")


def stream_daily_pos_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count streamed documents, distinct invoices and late arrivals per issue date and point of sale."""
    target = Dataset(spark, f"{resolve_output_folder(spark, out_dir)}/feed_counts")
    return feeds.aggregate_document_stream(
        stream_table(spark, data_dir, "invoice_documents", batch_bytes), target
    )
