"""Extract documents from source tables: the full extract, its individual steps and pre-load data quality reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, trunc, when

from tallygraph.functions.scalars import named, to_json
from tallygraph.models import INVOICE_GRAPH, INVOICE_SOURCE
from tallygraph.operators import outbound
from tallygraph.operators.keyed import lookup, filter_by_keys
from tallygraph.operators.nesting import (
    get_entries,
    extract_documents,
    map_source,
    find_unextracted_rows,
)
from tallygraph.operators.ordering import add_row_numbers
from tallygraph.operators.validation import validate_source
from tallygraph.plans.common import resolve_output_folder
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.delivery import Consumer, FolderConsumer
from tallygraph.sources.staging import read_staged_documents, stage_documents
from tallygraph.sources.tables import read_source


def map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source invoices to document field names and types, with ids as decimal strings and dates as ISO strings."""
    invoices, _ = map_source(*read_source(spark, data_dir), INVOICE_SOURCE)
    return invoices


def join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each source item to its invoice, producing a flat extract with the document field types."""
    invoices, items = map_source(*read_source(spark, data_dir), INVOICE_SOURCE)
    return lookup(items, invoices, "seq").select(*invoices.columns, *_item_columns())


def nest_items(spark: SparkSession, data_dir: str, nested: bool = False) -> DataFrame:
    """Build a document in the graph schema for each invoice with items, splitting very large ones into chunks.

    ``items`` is a struct if ``nested`` is true, otherwise a JSON string.
    """
    documents = extract_documents(*read_source(spark, data_dir), INVOICE_SOURCE)
    return documents if nested else documents.withColumn("items", to_json(col("items")))


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the invoices that have items in load order. The order is numeric, so 2 comes before 10."""
    invoices, items = map_source(*read_source(spark, data_dir), INVOICE_SOURCE)
    return add_row_numbers(
        filter_by_keys(invoices.select("seq", "id"), items, "seq"), ["seq"], "turn"
    )


def extract_invoice_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the extract step: stage invoice documents as JSON and return their items as read back from staging."""
    staging_path = f"{resolve_output_folder(spark, out_dir)}/staged"
    stage_documents(
        nest_items(spark, data_dir, nested=True),
        staging_path,
        "json",
        INVOICE_SOURCE.identity_member,
    )
    entries = read_staged_documents(spark, staging_path).select(
        "*", inline(get_entries(INVOICE_GRAPH))
    )
    return entries.select(
        "seq",
        "id",
        "issued",
        "pos",
        col("entry_count").alias("item_count"),
        *_item_columns(),
    )


def deliver_extracted_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_entries: int = 250,
    consumer: Consumer | None = None,
) -> DataFrame:
    """Run the daily job for an external consumer: one create request per invoice, plus item appends for large ones.

    Stops before the first invalid invoice and writes a report to ``out_dir/delivery``. Without a ``consumer``,
    requests are written to a folder. Returns the items in the delivered requests.
    """
    folder = resolve_output_folder(spark, out_dir)
    sink = consumer or FolderConsumer(spark, f"{folder}/delivered")
    requests, report = outbound.deliver_source_documents(
        *read_source(spark, data_dir), INVOICE_SOURCE, sink, request_entries
    )
    Dataset(spark, f"{folder}/delivery").commit(report)

    received = requests if consumer else sink.received(spark, outbound.REQUEST_KEY)
    entries = outbound.parse_received_documents(received, INVOICE_SOURCE).select(
        "*", inline(get_entries(INVOICE_GRAPH))
    )
    items = entries.select(
        "issued",
        "pos",
        "creates",
        (col("piece") + 1).alias("request_no"),
        *_item_columns(),
    )
    return items.select(
        "item_id",
        "invoice_id",
        "issued",
        "pos",
        "price",
        "quantity",
        "creates",
        "request_no",
    )


def extract_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source rows that the extract silently drops, each with the reason."""
    invoices, items = find_unextracted_rows(
        *read_source(spark, data_dir), INVOICE_SOURCE
    )
    item_reason = when(col("invoice_id").isNull(), "null_invoice").otherwise(
        "unknown_invoice"
    )
    return (
        invoices.select(lit("invoices"), "id", lit("no_items"))
        .union(items.select(lit("invoice_items"), "id", item_reason))
        .toDF("table_name", "id", "reason")
    )


def reject_report_by_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices that fail schema validation by point of sale and month, with a breakdown by invalid field."""
    is_invalid = ~col("valid")
    return (
        validate_source(*read_source(spark, data_dir), INVOICE_SOURCE)
        .groupBy("pos", trunc(col("issued").cast("date"), "month").alias("month_start"))
        .agg(
            count("*").alias("documents"),
            count_if(is_invalid).alias("rejected"),
            count_if(col("bad_values.price") > 0).alias("bad_price"),
            count_if(col("bad_values.quantity") > 0).alias("bad_quantity"),
            F.sum(when(is_invalid, col("entry_count"))).alias("items_blocked"),
        )
        .filter(col("rejected") > 0)
    )


def _item_columns() -> list[Column]:
    return named(
        {field.column: col("node")[field.name] for field in INVOICE_SOURCE.node_fields}
    )
