"""Sorting, row numbering and pagination without moving a whole table to a single partition.

Rows are range partitioned, which balances the partitions regardless of the key distribution.
Each partition is numbered independently and then offset by the row counts of the preceding partitions.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallygraph.workspace import materialize

Order = Sequence[Column | str]

# Maximum offset + limit for fetching a page with a top-k query, whose final stage is a single task.
TOP_K_ROWS = 100_000

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33


def ascending(column: str) -> Column:
    """Sort ascending with nulls last, since the graph treats null as the highest value."""
    return asc_nulls_last(column)


def descending(column: str) -> Column:
    """Sort descending with nulls first, since the graph treats null as the highest value."""
    return desc_nulls_first(column)


def add_row_numbers(
    rows: DataFrame, order: Order, output_column: str = "row_no", distinct: bool = False
) -> DataFrame:
    """Add consecutive 1-based row numbers in a total ``order``. Only partition sizes are collected to the driver.

    With ``distinct``, rows are deduplicated first. Duplicates share a partition, so this needs no extra shuffle.
    """
    indexed = materialize(in_blocks(rows, order, distinct))
    partition_sizes = dict(indexed.groupBy("_block").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        col("_block")
    ]
    return indexed.withColumn(output_column, partition_offset + col("_index")).drop(
        "_block", "_index"
    )


def get_page(
    rows: DataFrame,
    order: Order,
    limit: int,
    offset: int = 0,
    top_k_rows: int = TOP_K_ROWS,
) -> DataFrame:
    """Return up to ``limit`` rows after ``offset`` in a total ``order``, with the global row number as ``row_no``."""
    end = offset + limit
    if end <= top_k_rows:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered = rows.orderBy(*order).limit(end).withColumn("row_no", row_number)
    else:
        numbered = add_row_numbers(rows, order)
    return numbered.filter(col("row_no").between(offset + 1, end))


def get_page_with_info(
    rows: DataFrame, order: Order, limit: int, offset: int = 0
) -> DataFrame:
    """Return the result of ``get_page`` with ``total_count``, ``has_previous`` and ``has_next`` columns."""
    total_count = rows.agg(count("*")).scalar()
    return (
        get_page(rows, order, limit, offset)
        .withColumn("total_count", total_count)
        .withColumns(build_page_flags(limit, offset))
    )


def build_page_flags(limit: int, offset: int) -> dict[str, Column]:
    """Build the ``has_previous`` and ``has_next`` flags for a non-empty page with a ``total_count`` column."""
    return {
        "has_previous": lit(offset > 0),
        "has_next": col("total_count") > offset + limit,
    }


def in_blocks(rows: DataFrame, order: Order, distinct: bool = False) -> DataFrame:
    """Range partition and sort rows, adding the partition ID (``_block``) and the row index within it (``_index``).

    Partition boundaries are sampled, so materialize the result before reusing it.
    """
    index = monotonically_increasing_id().bitwiseAND((1 << _INDEX_BITS) - 1)
    partitioned = rows.repartitionByRange(*order)
    partitioned = (
        partitioned.distinct() if distinct else partitioned
    ).sortWithinPartitions(*order)
    return partitioned.withColumns({"_block": spark_partition_id(), "_index": index})
