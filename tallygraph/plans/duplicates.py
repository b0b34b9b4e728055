"""Read-only reports of duplicates that no constraint catches, for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygraph.functions.aggregates import digest
from tallygraph.models import INVOICE, INVOICE_GRAPH, INVOICE_SOURCE
from tallygraph.operators.lookalikes import (
    find_consecutive_duplicates,
    find_duplicate_rows,
    loose_id,
    find_spelling_variants,
)
from tallygraph.operators.sending import find_resent_documents
from tallygraph.operators.validation import validate_source
from tallygraph.sources.tables import read_source, read_table
from tallygraph.workspace import materialize


def classify_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify resent invoice documents as exact duplicates, corrections, changes or invalid."""
    return find_resent_documents(
        read_table(spark, data_dir, "invoice_documents"), INVOICE_GRAPH
    )


def double_scanned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source items with the same price and quantity as the previous item on their invoice."""
    return find_consecutive_duplicates(
        read_table(spark, data_dir, "invoice_items"),
        "invoice_id",
        "id",
        ["price", "quantity"],
    )


def double_billed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid source invoices with the same date, point of sale, prices and quantities as one with a lower id.

    Items are compared using a per-invoice digest, which avoids shuffling items and comparing invoices pairwise.
    """
    items_digest = digest(col("node.price"), col("node.quantity"))
    valid_invoices = validate_source(
        *read_source(spark, data_dir), INVOICE_SOURCE, items=items_digest
    ).filter("valid")
    match_columns = ["issued", "pos", "entry_count", "items"]
    duplicates = find_duplicate_rows(
        materialize(valid_invoices.select("seq", *match_columns)),
        match_columns,
        ["seq"],
    )
    return duplicates.select("seq", "first.seq", "copies", "entry_count").toDF(
        "id", "first_id", "copies", "item_count"
    )


def lookalike_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored invoices whose id differs from another only in case, spaces, accent encoding or leading zeros."""
    variants = find_spelling_variants(
        read_table(spark, data_dir, INVOICE.table), "id", loose_id
    )
    return variants.select("id", "usual").withColumnRenamed("usual", "looks_like")


def pos_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map point-of-sale spelling variants in the source, which split report groups, to their canonical spelling."""
    return find_spelling_variants(read_table(spark, data_dir, "invoices"), "pos").toDF(
        "pos", "usual_pos", "invoice_count"
    )
