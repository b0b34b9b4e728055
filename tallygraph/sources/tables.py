"""Schemas and readers for the input tables of the invoice jobs.

A data directory either contains each table as a Parquet file or folder named ``<table>.parquet``, or is a dataset
written by another job, such as a loaded graph.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygraph.graph import Graph
from tallygraph.models import INVOICE_GRAPH
from tallygraph.sources.dataset import Dataset
from tallygraph.workspace import repartition_small_scan

SCHEMAS = {
    "invoices": "id bigint, issue_date date, pos string",
    "invoice_items": "id bigint, invoice_id bigint, price double, quantity decimal(10,2)",
    "csv_lines": "export_id bigint, file_name string, line_no bigint, line_text string",
    "invoice_documents": """
        seq bigint, sent_at timestamp_ntz, id string, issued string, pos string,
        items struct<create: array<struct<
            node: struct<itemId: string, invoiceId: string, price: double, quantity: double>>>>""",
    "invoice_requests": "seq bigint, sent_at timestamp_ntz, body string",
    "invoice_changes": """
        seq bigint, sent_at timestamp_ntz, op string, id string, issued date, pos string,
        set_fields array<string>, new_id string""",
    "item_changes": """
        seq bigint, sent_at timestamp_ntz, op string, uid string, target_id string, edge_date date,
        item_id string, invoice_id string, price double, quantity double, total double, set_fields array<string>,
        field_name string, operand double, on_create struct<issued: date, pos: string>""",
    "nested_requests": """
        seq bigint, sent_at timestamp_ntz, id string, issued date, pos string, set_fields array<string>,
        operations array<struct<op: string, uid: string, item_id: string, invoice_id: string, price: double,
            quantity: double, total: double, set_fields: array<string>, edge_date: date>>""",
    "raw_nodes": "node_id bigint, labels array<string>, props string",
    "raw_edges": "edge_id bigint, edge_type string, src bigint, dst bigint, props string",
    **{element.table: element.ddl for element in INVOICE_GRAPH.elements},
}


def get_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the file or folder paths of a table."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.folders(name) if name in dataset else [f"{dataset.path}/{name}.parquet"]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    return spark.read.load(
        get_table_paths(spark, data_dir, name), "parquet", SCHEMAS.get(name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if small. Use for text that costs far more to parse than to shuffle."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the files of ``<name>.parquet``, oldest first. Each micro-batch contains at least one whole file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # A plain path must be a folder; a glob pattern also matches a single-file table.
    return reader.parquet(data_dir.rstrip("/") + "/{" + name + "}.parquet")


def read_invoice_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the invoice graph from the node and edge tables in ``data_dir``."""
    return Graph(
        INVOICE_GRAPH,
        *(
            read_table(spark, data_dir, element.table)
            for element in INVOICE_GRAPH.elements
        ),
    )


def read_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the relational source tables: invoices and invoice items."""
    return read_table(spark, data_dir, "invoices"), read_table(
        spark, data_dir, "invoice_items"
    )
