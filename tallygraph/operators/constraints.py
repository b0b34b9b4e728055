"""Key and cardinality constraints implemented as queries, since Parquet tables do not enforce them."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    size,
    struct,
    when,
)

from tallygraph.graph import EDGE_KEYS, Graph
from tallygraph.operators.keyed import (
    Keys,
    flag_known_keys,
    key_list,
    lookup,
    find_unmatched_keys,
)
from tallygraph.operators.ordering import Order, add_row_numbers
from tallygraph.schema import CsvTable
from tallygraph.workspace import materialize_all, measure, run_concurrently


def find_duplicate_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Return all rows with a duplicated non-null key, with the key's row count as ``copies``."""
    counts = df.groupBy(key_list(keys)).agg(count("*").alias("copies"))
    return lookup(df, counts.filter(col("copies") > 1), keys)


def primary_key_violations(
    df: DataFrame, key: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose key is null or duplicated within ``scope``, with ``rule`` and ``copies`` columns."""
    nulls = df.filter(col(key).isNull()).withColumn("rule", lit("null_key"))
    duplicates = find_duplicate_keys(df, [*scope, key]).withColumn(
        "rule", lit("repeated_key")
    )
    return nulls.unionByName(duplicates, allowMissingColumns=True)


def foreign_key_violations(
    df: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows that reference a nonexistent parent. Null foreign keys are allowed."""
    parent_keys = parents.select(col(parent_key).alias(foreign_key)).distinct()
    return lookup(
        df.filter(col(foreign_key).isNotNull()), parent_keys, foreign_key, "left_anti"
    )


def assign_serial_keys(
    new_rows: DataFrame, existing: DataFrame | int, key: str, order: Order
) -> DataFrame:
    """Assign consecutive keys to ``new_rows`` in ``order``, starting after the maximum key in ``existing``.

    If the maximum key is already known, pass it instead of the table to avoid a scan.
    """
    max_key = (
        existing
        if isinstance(existing, int)
        else existing.agg(coalesce(F.max(key), lit(0))).scalar()
    )
    return add_row_numbers(new_rows, order, key).withColumn(key, col(key) + max_key)


def validate_records(
    parents: DataFrame,
    children: DataFrame,
    tables: tuple[CsvTable, CsvTable],
    order: Sequence[str],
    scope: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add a rejection ``reason`` to parsed parent and child records, or null for valid records.

    The reasons are 'malformed', 'null_key', 'repeated_key' for all but the first well-formed record per key
    in ``order``, and 'orphan' for a child without a valid parent. Keys are compared within ``scope``.
    Only the violating keys are joined back to the records, which are scanned several times.
    """
    parent_table, child_table = tables
    is_malformed = size("faults") > 0
    sort_key = struct(*order)

    def summarize_duplicates(records: DataFrame, key: str) -> DataFrame:
        key_stats = (
            records.filter(~is_malformed)
            .groupBy(*scope, key)
            .agg(F.min(sort_key).alias("_first"), count(key))
        )
        return key_stats.toDF(*scope, key, "_first", "_copies").filter(
            col("_copies") > 1
        )

    def add_reason(records: DataFrame, key: str, duplicates: DataFrame) -> DataFrame:
        reason = (
            when(is_malformed, "malformed")
            .when(col(key).isNull(), "null_key")
            .when(sort_key > col("_first"), "repeated_key")
        )
        return lookup(records, duplicates, [*scope, key], "left").select(
            *records.columns, reason.alias("reason")
        )

    join_keys = [*scope, child_table.foreign_key]
    parent_keys = (
        parents.filter(~is_malformed)
        .select(*scope, parent_table.primary_key)
        .distinct()
        .toDF(*join_keys)
    )
    parent_dups, child_dups, missing = materialize_all(
        summarize_duplicates(parents, parent_table.primary_key),
        summarize_duplicates(children, child_table.primary_key),
        find_unmatched_keys(children, parent_keys, join_keys),
    )
    flagged = flag_known_keys(
        add_reason(children, child_table.primary_key, child_dups),
        missing,
        join_keys,
        "_orphan",
    )
    child_reason = coalesce("reason", when(col("_orphan"), "orphan"))
    return (
        add_reason(parents, parent_table.primary_key, parent_dups),
        flagged.select(*children.columns, child_reason.alias("reason")),
    )


def filter_existing_endpoints(graph: Graph, batch: DataFrame) -> DataFrame:
    """Filter ``batch`` to rows whose ``src`` is an existing child and whose ``dst`` is an existing parent."""
    return lookup(
        lookup(batch, graph.parent_ends, "dst"), graph.child_ends, "src"
    ).select(batch.columns)


def without_dangling_edges(graph: Graph, ends: Sequence[str] = EDGE_KEYS) -> Graph:
    """Return the graph without edges that reference a missing node in any of the ``ends`` columns.

    Only the missing keys are joined to the edges, which avoids shuffling the edges when few keys are missing.
    """
    node_keys = {"src": graph.child_ends, "dst": graph.parent_ends}
    jobs = [
        partial(
            measure, find_unmatched_keys(graph.edges, node_keys[endpoint], endpoint)
        )
        for endpoint in ends
    ]
    edges = graph.edges
    for endpoint, missing in zip(
        ends, run_concurrently(edges.sparkSession, jobs), strict=True
    ):
        if missing.count:
            edges = lookup(edges, missing.rows, endpoint, "left_anti").select(
                edges.columns
            )
    return replace(graph, edges=edges)


def cardinality_violations(graph: Graph) -> DataFrame:
    """Return children without exactly one edge to an existing parent, with ``edge_count`` and ``parent_count``."""
    key = graph.schema.child.key
    edges = without_dangling_edges(graph, ["dst"]).edges
    counts = edges.groupBy(col("src").alias(key)).agg(
        count("*").alias("edge_count"), count_distinct("dst").alias("parent_count")
    )
    children_with_counts = graph.children.join(counts, key, "left").fillna(
        0, ["edge_count", "parent_count"]
    )
    return children_with_counts.filter(col("edge_count") != 1)
