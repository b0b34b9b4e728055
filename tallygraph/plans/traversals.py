"""Queries that traverse the edges between items and invoices. ``where`` parameters are Spark SQL predicates."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, length, trunc, when

from tallygraph.functions import aggregates as A
from tallygraph.graph import Hop
from tallygraph.models import INVOICE_GRAPH
from tallygraph.operators import adjacency, traversal
from tallygraph.operators.nesting import flatten
from tallygraph.operators.ordering import ascending, descending, get_page_with_info
from tallygraph.plans.common import open_invoice_store, explode_matching_filters
from tallygraph.sources.graph_store import GraphStore
from tallygraph.sources.tables import read_invoice_graph
from tallygraph.workspace import materialize

_DECIMALS = 6


def index_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an adjacency table of items and their invoice ids, so later graph queries skip their largest join.

    Return every invoice with its item count and amount, computed from the new table.
    """
    store = open_invoice_store(spark, data_dir, out_dir)
    adjacency.refresh(store)
    aggregates = {
        "item_count": A.count(),
        "amount": A.total(col("price") * col("quantity"), _DECIMALS),
    }
    return traversal.aggregate_related(adjacency.to_children(store), aggregates)


def find_invoices(
    spark: SparkSession,
    data_dir: str,
    where: str = "startswith(pos, 'WEB-')",
    with_item: str = "price > 20",
    limit: int = 50,
    offset: int = 0,
    items_each: int = 3,
    nested: bool = False,
) -> DataFrame:
    """Return a page of matching invoices that have a matching item, newest first, with their highest-priced items.

    Only the invoices on the page are expanded. Items are returned as an array if ``nested``, else one per row.
    """
    hop = _read_hop_to_items(spark, data_dir)
    columns = ["uid", "price", "quantity"]
    matches = materialize(
        traversal.filter_by_related(hop, "some", expr(with_item)).filter(where)
    )
    page = get_page_with_info(matches, [descending("issued"), "id"], limit, offset)
    page = page.withColumnsRenamed(
        {"row_no": "invoice_no", "total_count": "match_count"}
    )
    expanded = traversal.expand_top(
        traversal.restrict_start_nodes(hop, page),
        columns,
        [descending("price")],
        items_each,
    )
    invoices = expanded.withColumnRenamed("total_count", "item_count")
    if nested:
        return invoices
    return (
        invoices.select("*", inline("entries"))
        .drop("entries")
        .withColumnRenamed("row_no", "item_no")
    )


def expand_items(
    spark: SparkSession,
    data_dir: str,
    where: str = "quantity > 2",
    nested: bool = False,
) -> DataFrame:
    """Return every invoice with its matching items, as an array if ``nested``, else one row per item."""
    expanded = traversal.expand(
        _read_hop_to_items(spark, data_dir), ["uid", "price", "quantity"], expr(where)
    )
    if nested:
        return expanded
    item_count = col("entry_count").alias("item_count")
    return flatten(expanded, col("entries")).select(
        "id", "issued", "pos", item_count, "entry.*"
    )


def expand_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item with its parent invoice and the number of invoices it is linked to."""
    expanded = traversal.expand_one(_read_hop_to_invoice(spark, data_dir))
    return expanded.select(
        "uid", "item_id", col("neighbour_count").alias("invoice_count"), "neighbour.*"
    )


def expand_nested(spark: SparkSession, data_dir: str, limit: int = 2) -> DataFrame:
    """Traverse two hops: from every item to its invoice, then to that invoice's highest-priced items."""
    siblings = traversal.expand_siblings(
        _read_hop_to_items(spark, data_dir),
        ["uid", "price"],
        [descending("price")],
        limit,
    )
    return siblings.withColumn("leader", explode("entries")).select(
        "uid",
        "id",
        "pos",
        col("total_count").alias("item_count"),
        col("leader.row_no").cast("int").alias("leader_no"),
        col("leader.uid").alias("leader_uid"),
        col("leader.price").alias("leader_price"),
    )


def expand_edges(
    spark: SparkSession,
    data_dir: str,
    where: str = "edge_date >= '2025-06-01' AND price > 20 AND pos IS NOT NULL",
) -> DataFrame:
    """Return (item, edge, invoice) triplets, filtered by a predicate over all three."""
    triplets = traversal.get_triplets(_read_hop_to_items(spark, data_dir), expr(where))
    return triplets.select(
        "uid", "item_id", "price", "edge_date", "id", "issued", "pos"
    )


def top_items(
    spark: SparkSession, data_dir: str, limit: int = 3, nested: bool = False
) -> DataFrame:
    """Return each invoice's highest-priced items, as an array if ``nested``, else one row per item."""
    hop = _read_hop_to_items(spark, data_dir)
    columns = ["uid", "item_id", "price", "quantity"]
    order = [descending("price")]
    if nested:
        return traversal.expand_top(hop, columns, order, limit)
    return traversal.get_top_related(hop, order, limit).select("id", "row_no", *columns)


def page_items(
    spark: SparkSession, data_dir: str, limit: int = 4, offset: int = 4
) -> DataFrame:
    """Return one page of each invoice's items by descending total, with its item count and a next-page flag."""
    pages = traversal.get_related_page(
        _read_hop_to_items(spark, data_dir),
        ["total"],
        [descending("total")],
        limit,
        offset,
    )
    return pages.select("id", "row_no", "uid", "total", "total_count", "has_next")


def page_by_edge_date(
    spark: SparkSession,
    data_dir: str,
    sort_keys: str = "-edge_date,price",
    page_size: int = 4,
) -> DataFrame:
    """Paginate each invoice's items, newest edge first by default, with the total count and previous/next-page flags.

    ``sort_keys`` is a comma-separated list of edge or item columns; a leading minus sign sorts descending.
    """
    keys = [key.strip() for key in sort_keys.split(",")]
    order = [
        descending(key[1:]) if key.startswith("-") else ascending(key) for key in keys
    ]
    columns = ["edge_date", "price", *(key.removeprefix("-") for key in keys)]
    pages = traversal.paginate_edges(
        _read_hop_to_items(spark, data_dir), columns, order, page_size
    )
    position_columns = ["id", "row_no", "page_no"]
    page_info_columns = ["total_count", "has_previous", "has_next"]
    return pages.select(
        *position_columns, "edge_date", "uid", "price", *page_info_columns
    )


def where_some(
    spark: SparkSession, data_dir: str, where: str = "total > 50"
) -> DataFrame:
    """Return invoices with at least one matching item."""
    return traversal.filter_by_related(
        _read_hop_to_items(spark, data_dir), "some", expr(where)
    )


def where_none(
    spark: SparkSession, data_dir: str, where: str = "total > 50"
) -> DataFrame:
    """Return invoices with no matching item, including those with no items at all."""
    return traversal.filter_by_related(
        _read_hop_to_items(spark, data_dir), "none", expr(where)
    )


def where_all(
    spark: SparkSession, data_dir: str, where: str = "total > 10"
) -> DataFrame:
    """Return invoices where the predicate is true for at least one item and false for none; nulls are ignored."""
    return traversal.filter_by_related(
        _read_hop_to_items(spark, data_dir), "all", expr(where)
    )


def where_single(
    spark: SparkSession, data_dir: str, where: str = "quantity > 2"
) -> DataFrame:
    """Return invoices with exactly one matching item."""
    return traversal.filter_by_related(
        _read_hop_to_items(spark, data_dir), "single", expr(where)
    )


def where_parent(
    spark: SparkSession,
    data_dir: str,
    where: str = "pos = 'WEB-0001' AND issued < '2026-01-01'",
) -> DataFrame:
    """Classify items by whether they belong to a matching invoice."""
    hop = _read_hop_to_invoice(spark, data_dir)
    items = traversal.evaluate_quantifiers(
        replace(hop, end=hop.end.filter(where)), expr(where)
    )
    filter_name = when(col("some"), "invoice").otherwise("invoice_not")
    return items.select("uid", "item_id", "price", filter_name.alias("filter_name"))


def where_edge(
    spark: SparkSession,
    data_dir: str,
    where: str = "edge_date >= '2025-06-01' AND price > 20",
) -> DataFrame:
    """Return the quantifiers that each invoice satisfies for a predicate over its edges and their items."""
    invoices = traversal.evaluate_quantifiers(
        _read_hop_to_items(spark, data_dir), expr(where), per_edge=True
    )
    quantifiers = {name: col(name) for name in traversal.QUANTIFIERS}
    return invoices.select(
        "id", explode_matching_filters(quantifiers).alias("quantifier")
    )


def filter_items_by_links(
    spark: SparkSession,
    data_dir: str,
    where: str = "edge_date >= '2025-06-01' AND startswith(pos, 'WEB-')",
) -> DataFrame:
    """Filter items by a predicate over their edges and invoices, and by aggregates over them."""
    aggregates = {
        "edge_count": A.count(),
        "lowest_id": A.minimum("id"),
        "highest_id": A.maximum("id"),
        "pos_length": A.maximum(length("pos")),
        "last_linked": A.maximum("edge_date"),
    }
    filters = {name: col(name) for name in traversal.QUANTIFIERS} | {
        "shared": col("lowest_id") != col("highest_id"),
        "long_pos": col("pos_length") > 8,
        "old_links": col("last_linked") < date(2025, 4, 1),
    }
    items = traversal.evaluate_quantifiers(
        _read_hop_to_invoice(spark, data_dir),
        expr(where),
        per_edge=True,
        aggregates=aggregates,
    )
    return items.select(
        "uid", explode_matching_filters(filters).alias("filter_name"), "edge_count"
    )


def where_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter invoices by the count, sum, average, minimum, maximum or id length of their items."""
    aggregates = {
        "item_count": A.count(),
        "price_sum": A.total("price", _DECIMALS),
        "price_min": A.minimum("price"),
        "price_max": A.maximum("price"),
        "quantity_avg": A.average("quantity"),
        "id_length": A.maximum(length("item_id")),
    }
    filters = {
        "empty": col("item_count") == 0,
        "large": (col("item_count") > 5) & (col("price_sum") > 300),
        "cheap": (col("price_min") > 0) & (col("price_max") <= 5),
        "bulk": F.round("quantity_avg", _DECIMALS) >= 10,
        "short_ids": col("id_length") <= 2,
    }
    invoices = traversal.aggregate_related(
        _read_hop_to_items(spark, data_dir), aggregates
    )
    return invoices.select(
        explode_matching_filters(filters).alias("filter_name"), "id", "item_count"
    )


def aggregate_items(
    spark: SparkSession, data_dir: str, where: str = "quantity > 0"
) -> DataFrame:
    """Compute the count, numeric statistics and shortest and longest id of each invoice's matching items."""
    aggregates = {
        "item_count": A.count(),
        "price_min": A.minimum("price"),
        "price_max": A.maximum("price"),
        "price_avg": A.average("price"),
        "price_sum": A.total("price", _DECIMALS),
        "quantity_sum": A.total("quantity", _DECIMALS),
        "total_avg": A.average("total"),
        "total_sum": A.total("total", _DECIMALS),
        "shortest_item_id": A.shortest("item_id"),
        "longest_item_id": A.longest("item_id"),
    }
    return traversal.aggregate_related(
        _read_hop_to_items(spark, data_dir), aggregates, expr(where)
    ).select("id", *aggregates)


def aggregate_invoice(
    spark: SparkSession, data_dir: str, where: str = "issued < '2026-07-01'"
) -> DataFrame:
    """Count each item's matching invoices and find their shortest and longest id and point of sale."""
    aggregates = {
        "invoice_count": A.count(),
        "shortest_id": A.shortest("id"),
        "longest_id": A.longest("id"),
        "shortest_pos": A.shortest("pos"),
        "longest_pos": A.longest("pos"),
    }
    items = traversal.aggregate_related(
        _read_hop_to_invoice(spark, data_dir), aggregates, expr(where)
    )
    return items.select("uid", *aggregates)


def pos_monthly_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invoice count, item count and invoiced amount per point of sale and month."""
    aggregates = {"items": A.count(), "amount": A.total(col("price") * col("quantity"))}
    return (
        traversal.aggregate_related(_read_hop_to_items(spark, data_dir), aggregates)
        .groupBy("pos", trunc("issued", "month").alias("month_start"))
        .agg(
            count("*").alias("invoice_count"),
            F.sum("items").alias("item_count"),
            A.total("amount", _DECIMALS).result.alias("amount"),
        )
    )


def _read_hop_to_items(spark: SparkSession, data_dir: str) -> Hop:
    store = GraphStore(spark, data_dir, INVOICE_GRAPH)
    return (
        adjacency.to_children(store)
        if store.version
        else read_invoice_graph(spark, data_dir).to_children
    )


def _read_hop_to_invoice(spark: SparkSession, data_dir: str) -> Hop:
    return read_invoice_graph(spark, data_dir).to_parent
