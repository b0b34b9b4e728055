"""Load data into the graph: the daily job, its standalone load step, and the quarantine and resume variants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallygraph.functions import aggregates as A
from tallygraph.functions.scalars import named
from tallygraph.graph import Graph
from tallygraph.models import CUSTOMER_SOURCE, INVOICE, INVOICE_SOURCE
from tallygraph.operators.keyed import flag_known_keys, lookup
from tallygraph.operators.loading import (
    LoadResult,
    OnError,
    extract_and_load,
    load_documents,
)
from tallygraph.operators.traversal import (
    aggregate_related,
    get_connections,
    get_triplets,
)
from tallygraph.operators.validation import validate_source
from tallygraph.plans.common import open_invoice_store, resolve_output_folder
from tallygraph.schema import SourceMapping
from tallygraph.sources.graph_store import GraphStore
from tallygraph.sources.tables import read_source, read_table
from tallygraph.workspace import measure


def load_source(
    parents: DataFrame,
    children: DataFrame,
    out_dir: str | None,
    on_error: OnError = "stop",
    resume: bool = False,
    mapping: SourceMapping = INVOICE_SOURCE,
) -> LoadResult:
    """Run the daily job on the given tables: stage them in ``out_dir/staged`` and load them into ``out_dir/graph``."""
    folder = resolve_output_folder(parents.sparkSession, out_dir)
    store = GraphStore(parents.sparkSession, f"{folder}/graph", mapping.schema)
    return extract_and_load(
        parents, children, mapping, store, f"{folder}/staged", on_error, resume
    )


def daily_invoice_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily job: extract, stage and load invoices, stopping at the first invalid one.

    Returns each new item with its invoice, as read back from the graph.
    """
    load_result = load_source(*read_source(spark, data_dir), out_dir)
    columns = [
        "item_id",
        "invoice_id",
        "issued",
        "pos",
        "price",
        "quantity",
        "total",
        "edge_date",
    ]
    return get_triplets(load_result.added.to_children).select(columns)


def daily_invoice_load_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily job, quarantining invalid invoices with all their items. Returns each document's load status."""
    invoices, items = read_source(spark, data_dir)
    load_result = load_source(invoices, items, out_dir, "quarantine")
    documents = _with_stored_rows(load_result, _count_edges(load_result.added)).join(
        invoices.withColumnRenamed("id", "seq"), "seq"
    )
    return documents.select(
        "id",
        col("issue_date").alias("issued"),
        "pos",
        "status",
        col("entry_count").alias("item_count"),
        col("bad_entries").alias("bad_items"),
        coalesce("stored.item_count", lit(0)).alias("items_stored"),
    )


def resume_invoice_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume the daily job, skipping invoices that are already stored. Returns every invoice in the resulting graph."""
    folder = resolve_output_folder(spark, out_dir)
    store = open_invoice_store(spark, data_dir, folder)
    stored_invoices = aggregate_related(
        store.graph.to_children, {"item_count": A.count()}
    )
    load_result = extract_and_load(
        *read_source(spark, data_dir),
        INVOICE_SOURCE,
        store,
        f"{folder}/staged",
        resume=True,
    )
    return (
        stored_invoices.withColumn("origin", lit("stored"))
        .unionByName(
            _with_edge_counts(load_result.added).withColumn("origin", lit("loaded"))
        )
        .select("id", "issued", "pos", "origin", "item_count")
    )


def load_invoice_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the load step: add pending documents to the stored graph in order, stopping at the first rejection."""
    return _load_pending_documents(spark, data_dir, out_dir, "stop").drop("rule")


def admit_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load pending documents into the stored graph, quarantining rejected ones with the rule they violate."""
    return _load_pending_documents(spark, data_dir, out_dir, "quarantine")


def load_other_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the same extract and load pipeline with the customer and order schema."""
    customers = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders")
    load_result = load_source(
        customers, orders, out_dir, "quarantine", mapping=CUSTOMER_SOURCE
    )
    orders_by_customer = get_connections(load_result.added.to_children).groupBy("id")
    order_stats = orders_by_customer.agg(
        count("*").alias("orders"), F.max("placed").alias("last_placed")
    )
    orders_stored = coalesce("stored.orders", lit(0)).alias("orders_stored")
    documents = _with_stored_rows(load_result, order_stats).join(
        customers.select("c_custkey", "c_name").toDF("seq", "name"), "seq"
    )
    return documents.select("id", "name", "status", orders_stored, "stored.last_placed")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry-run counts for the daily job's first run, plain rerun and quarantine rerun. No graph is written."""
    validated = validate_source(*read_source(spark, data_dir), INVOICE_SOURCE)
    seq, is_invalid = col("seq"), ~col("valid")
    is_rejected = is_invalid | col("stored")
    documents = measure(
        flag_known_keys(
            validated, read_table(spark, data_dir, "invoice_nodes"), "id", "stored"
        ).select("seq", "valid", "stored"),
        first_run=F.min(when(is_invalid, seq)),
        rerun=F.min(when(is_rejected, seq)),
    )

    def summarize_run(kind: str, is_loaded: Column, is_failed: Column) -> Column:
        counts = {
            "extracted": count("*"),
            "processed": count_if(is_loaded),
            "failed": count_if(is_failed),
        }
        return struct(lit(kind).alias("run_kind"), *named(counts))

    runs = [
        summarize_run(kind, lit(stop_seq is None) | (seq < stop_seq), seq == stop_seq)
        for kind, stop_seq in documents.metrics.items()
    ]
    runs.append(summarize_run("quarantine", ~is_rejected, is_rejected))
    counts = documents.rows.agg(array(*runs).alias("runs")).select(inline("runs"))
    return counts.withColumn(
        "unattempted", col("extracted") - col("processed") - col("failed")
    )


def _load_pending_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None, on_error: OnError
) -> DataFrame:
    documents = read_table(spark, data_dir, "invoice_documents")
    load_result = load_documents(
        documents,
        open_invoice_store(spark, data_dir, out_dir, needs=[INVOICE]),
        on_error,
    )
    items_stored = coalesce("stored.item_count", lit(0)).alias("items_stored")
    outcome = _with_stored_rows(load_result, _with_edge_counts(load_result.added))
    return outcome.select("seq", "id", "status", "rule", "stored.issued", items_stored)


def _count_edges(graph: Graph) -> DataFrame:
    """Count the edges per invoice as ``item_count``, since a load writes exactly one edge per item."""
    return graph.edges.groupBy(col("dst").alias("id")).agg(
        count("*").alias("item_count")
    )


def _with_edge_counts(graph: Graph) -> DataFrame:
    return graph.parents.join(_count_edges(graph), "id", "left").fillna(
        0, ["item_count"]
    )


def _with_stored_rows(load_result: LoadResult, stored: DataFrame) -> DataFrame:
    """Left-join ``stored`` to the load outcome, adding each loaded document's matching row as a ``stored`` struct."""
    stored_structs = stored.select(
        "id", lit("loaded").alias("status"), struct("*").alias("stored")
    )
    return lookup(load_result.outcome, stored_structs, ["id", "status"], "left")
