"""Filter, sort, paginate and aggregate the nodes of one type. Predicates are plain Spark columns."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from tallygraph.functions import aggregates as A
from tallygraph.functions.labels import label_set_name
from tallygraph.functions.scalars import any_of, named
from tallygraph.models import INVOICE, INVOICE_GRAPH, ITEM
from tallygraph.operators.ordering import (
    ascending,
    descending,
    add_row_numbers,
    get_page,
    get_page_with_info,
)
from tallygraph.operators.traversal import aggregate
from tallygraph.plans.common import explode_matching_filters
from tallygraph.sources.tables import read_table


def node_scan(spark: SparkSession, data_dir: str, label: str = ITEM.name) -> DataFrame:
    """Return all nodes with the given label, each with its full list of labels."""
    node_type = INVOICE_GRAPH.node_type(label)
    labels = label_set_name(lit(list(node_type.labels)))
    return read_table(spark, data_dir, node_type.table).withColumn("labels", labels)


def filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter nodes with equality, inequality, null and not-null predicates."""
    pos = col("pos")
    invoice_filters = {
        "pos_equal": pos == "WEB-0001",
        "pos_not": pos != "WEB-0001",
        "pos_absent": pos.isNull(),
        "issued_equal": col("issued") == date(2025, 1, 1),
    }
    item_filters = {
        "quantity_equal": col("quantity") == 3,
        "total_present": col("total").isNotNull(),
    }
    return _filter_nodes(spark, data_dir, invoice_filters, item_filters)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter nodes with IN and NOT IN predicates. A null field matches neither."""
    pos_in_list = col("pos").isin("SHP-0002", "KSK-0003", "NULL", "")
    dates = [date(1970, 1, 1), date(2025, 1, 1), date(2099, 12, 31)]
    invoice_filters = {
        "pos_in": pos_in_list,
        "pos_not_in": ~pos_in_list,
        "issued_in": col("issued").isin(dates),
    }
    return _filter_nodes(
        spark,
        data_dir,
        invoice_filters,
        {"quantity_not_in": ~col("quantity").isin(1, 2, 3, 4)},
    )


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter nodes with range predicates on dates and numbers."""
    issued = col("issued")
    invoice_filters = {
        "issued_march": (issued >= date(2025, 3, 1)) & (issued < date(2025, 4, 1)),
        "issued_after": issued > date(2026, 6, 30),
    }
    item_filters = {
        "price_above": col("price") > 100,
        "quantity_below": col("quantity") < 1,
        "total_between": col("total").between(10, 50),
    }
    return _filter_nodes(spark, data_dir, invoice_filters, item_filters)


def filter_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter nodes by case-sensitive prefix, suffix and substring matching, without wildcards."""
    pos = col("pos")
    invoice_filters = {
        "pos_starts": pos.startswith("WEB-"),
        "pos_not_starts": ~pos.startswith("WEB-"),
        "pos_ends": pos.endswith("02"),
        "pos_contains": pos.contains("%_"),
        "pos_not_contains": ~pos.contains("-"),
        "id_not_ends": ~col("id").endswith("7"),
    }
    return _filter_nodes(
        spark,
        data_dir,
        invoice_filters,
        {"item_id_starts": col("item_id").startswith("L-")},
    )


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter invoices with nested AND, OR and NOT under three-valued logic; a null result drops the row."""
    pos, issued = col("pos"), col("issued")
    web_or_early = pos.startswith("WEB-") | (issued < date(2025, 4, 1))
    recent_in_main_shop = (pos == "WEB-0001") & (issued > date(2025, 12, 31))
    invoices = read_table(spark, data_dir, INVOICE.table)
    return invoices.filter(
        ~web_or_early | (col("id").startswith("W-") & ~recent_in_main_shop)
    )


def sort_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to invoices ordered by point of sale, then date descending. Null sorts as the highest value."""
    return add_row_numbers(
        read_table(spark, data_dir, INVOICE.table),
        [ascending("pos"), descending("issued"), "id"],
    )


def limit_offset(
    spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 200
) -> DataFrame:
    """Return one page of items, ordered by price descending."""
    items = read_table(spark, data_dir, ITEM.table).select(
        "uid", "item_id", "price", "total"
    )
    return get_page(
        items, [descending("price"), ascending("total"), "uid"], limit, offset
    )


def page_with_total(
    spark: SparkSession, data_dir: str, limit: int = 50, offset: int = 100
) -> DataFrame:
    """Return one page of invoices that have a point of sale, with the total count and whether other pages exist."""
    invoices = read_table(spark, data_dir, INVOICE.table).filter(col("pos").isNotNull())
    return get_page_with_info(invoices, [descending("issued"), "id"], limit, offset)


def count_items(
    spark: SparkSession, data_dir: str, where: str = "price > 0"
) -> DataFrame:
    """Count the items that match a SQL predicate, returning 0 if none match."""
    return aggregate(
        read_table(spark, data_dir, ITEM.table), {"item_count": A.count()}, expr(where)
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, average and sum of each numeric item field for three filters in a single scan."""
    filters = {
        "all": lit(True),
        "bulk": col("quantity") >= 24,
        "no_total": col("total").isNull(),
    }
    statistics = {
        "min_value": A.minimum,
        "max_value": A.maximum,
        "avg_value": A.average,
        "sum_value": A.total,
    }

    def summarize_column(filter_name: str, column: str) -> Column:
        predicate = filters[filter_name]
        base_fields = {
            "filter_name": lit(filter_name),
            "field_name": lit(column),
            "item_count": count_if(predicate),
        }
        values = {
            name: statistic(when(predicate, col(column))).result
            for name, statistic in statistics.items()
        }
        return struct(*named(base_fields | values))

    summaries = array(
        *(
            summarize_column(name, field.column)
            for name in filters
            for field in ITEM.numeric_fields
        )
    )
    return (
        read_table(spark, data_dir, ITEM.table)
        .agg(summaries.alias("summaries"))
        .select(inline("summaries"))
    )


def string_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest and longest item id and invoice id among the stored items."""

    def get_extremes(column: str) -> Column:
        values = {
            "shortest": A.shortest(column).result,
            "longest": A.longest(column).result,
        }
        return struct(lit(column).alias("field_name"), *named(values))

    extremes = array(get_extremes("item_id"), get_extremes("invoice_id"))
    return (
        read_table(spark, data_dir, ITEM.table)
        .agg(extremes.alias("extremes"))
        .select(inline("extremes"))
    )


def _filter_nodes(
    spark: SparkSession,
    data_dir: str,
    on_invoices: Mapping[str, Column],
    on_items: Mapping[str, Column],
) -> DataFrame:
    """Return one row per named filter and matching node. Each table is scanned once, using the OR of its filters."""
    invoices, items = (
        read_table(spark, data_dir, node_type.table)
        .filter(any_of(filters.values()))
        .select(
            explode_matching_filters(filters).alias("filter_name"),
            col(node_type.key).alias("node_key"),
        )
        for node_type, filters in ((INVOICE, on_invoices), (ITEM, on_items))
    )
    return invoices.union(items)
