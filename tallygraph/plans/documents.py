"""Validate, project, deliver and store incoming documents and raw create requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    max_by,
    posexplode_outer,
    when,
)

from tallygraph.functions import json_values as J
from tallygraph.functions.scalars import array_size_or_zero
from tallygraph.models import INVOICE, INVOICE_GRAPH, ITEM
from tallygraph.operators import requests, sending, validation
from tallygraph.operators.nesting import get_entries, build_request_body
from tallygraph.operators.projection import select_paths
from tallygraph.plans.common import open_invoice_store, resolve_output_folder
from tallygraph.sources.delivery import FolderConsumer, deliver
from tallygraph.sources.tables import read_for_parsing, read_table
from tallygraph.workspace import materialize

SELECTED_PATHS = ("id", "pos", "items.create.node.itemId", "items.create.node.price")


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required values in pending documents, including their nested items."""
    documents = read_table(spark, data_dir, "invoice_documents")
    errors = documents.select(
        "seq", "id", inline(validation.get_document_errors(documents, INVOICE_GRAPH))
    )
    return errors.filter(col("rule") == "missing").select("seq", "path", "id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid documents whose invoice id is already stored or used by an earlier valid document."""
    return _find_rejected_documents(spark, data_dir).filter(col("rule") != "invalid")


def uncorrected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that need follow-up because they are not stored and every submitted document is invalid."""
    validated = validation.validate_documents(
        read_table(spark, data_dir, "invoice_documents"), INVOICE_GRAPH
    )
    submission_stats = validated.groupBy("id").agg(
        bool_or("valid").alias("corrected"),
        count("*").alias("sends"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        max_by("entry_count", "seq").alias("items_blocked"),
    )
    uncorrected = submission_stats.filter(
        col("id").isNotNull() & ~col("corrected")
    ).drop("corrected")
    return uncorrected.join(
        read_table(spark, data_dir, "invoice_nodes"), "id", "left_anti"
    )


def select_fields(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = SELECTED_PATHS
) -> DataFrame:
    """Project documents to ``paths`` and flatten to one row per entry; ``entry_no`` is 0 if there are no entries."""
    projected = select_paths(
        read_table(spark, data_dir, "invoice_documents"), ["seq", *paths]
    )
    if "items" not in projected.columns:
        return projected
    entries = projected.select(
        "*", posexplode_outer(get_entries(INVOICE_GRAPH)).alias("index", "entry")
    )
    entry_no = coalesce(col("index") + 1, lit(0)).alias("entry_no")
    flattened = entries.select(
        "seq", entry_no, *projected.drop("seq", "items").columns, "entry.node.*"
    )
    return flattened.withColumnsRenamed(
        {field.name: field.column for field in ITEM.fields}
    )


def build_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each pending document as a JSON create request, without validating it."""
    documents = read_table(spark, data_dir, "invoice_documents")
    return documents.select(
        "seq", build_request_body(documents, INVOICE_GRAPH).alias("payload")
    )


def pack_requests(
    spark: SparkSession, data_dir: str, request_bytes: int = 65_536
) -> DataFrame:
    """Batch accepted documents into size-limited list requests to reduce the number of API calls.

    A batch is rejected as a whole, so documents that the stored graph would reject are excluded.
    """
    documents = read_table(spark, data_dir, "invoice_documents")
    accepted = documents.join(
        _find_rejected_documents(spark, data_dir), "seq", "left_anti"
    )
    return sending.pack_requests(accepted, INVOICE_GRAPH, request_bytes)


def deliver_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deliver every document to a folder as a create request, then read back the delivered requests."""
    consumer = FolderConsumer(
        spark, f"{resolve_output_folder(spark, out_dir)}/delivered"
    )
    deliver(build_json(spark, data_dir), consumer)
    envelope_schema = "input struct<id: string, issued: string, pos: string, items: struct<create: array<struct<>>>>"
    parsed = consumer.received(spark).withColumn(
        "body", from_json("payload", envelope_schema)
    )
    received = parsed.select("seq", "payload", "body.input.*")
    return received.withColumn(
        "entry_count", array_size_or_zero(get_entries(INVOICE_GRAPH))
    ).drop("items")


def unwrap_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw requests into one row per document, whether the input is a single object or a list."""
    document = col("document")
    return requests.explode_documents(
        requests.parse_envelopes(_read_raw_requests(spark, data_dir))
    ).select(
        "seq",
        (col("doc_index") + 1).alias("doc_no"),
        (col("form") == "list").alias("from_list"),
        J.as_id(document["id"]).alias("id"),
        J.as_text(document["pos"]).alias("pos"),
        array_size_or_zero(requests.get_raw_entries(INVOICE_GRAPH)).alias(
            "entry_count"
        ),
    )


def check_document_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown or missing fields, type mismatches and invalid dates in raw requests, each with its path."""
    return requests.find_request_errors(
        _read_raw_requests(spark, data_dir), INVOICE_GRAPH
    )


def request_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types used in requests, when each first appeared, and whether the schema declares it."""
    return requests.profile_field_usage(
        _read_raw_requests(spark, data_dir), INVOICE_GRAPH
    )


def create_invoices_from_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw requests against the schema and the unique id constraint, and store each one atomically."""
    store = open_invoice_store(spark, data_dir, out_dir, needs=[INVOICE])
    return count_created_nodes(
        requests.load_requests(_read_raw_requests(spark, data_dir), store).outcome
    )


def count_created_nodes(outcome: DataFrame) -> DataFrame:
    """Return each request's load ``status`` and the number of invoices and items it created."""
    is_created = col("status") == "created"
    return outcome.select(
        "seq",
        "status",
        when(is_created, col("documents")).otherwise(0).alias("invoices_created"),
        when(is_created, col("entries")).otherwise(0).alias("items_created"),
    )


def _read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "invoice_requests")


def _find_rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = validation.validate_documents(
        read_table(spark, data_dir, "invoice_documents"), INVOICE_GRAPH
    )
    validation_results = materialize(validated.select("seq", "id", "valid"))
    return validation.find_rejected_documents(
        validation_results, read_table(spark, data_dir, "invoice_nodes"), "id"
    )
