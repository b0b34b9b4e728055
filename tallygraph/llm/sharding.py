"""Partition documents into size-balanced shards with a k-d tree over metadata, using only built-in Spark functions.

Each node is split along its widest dimension at the byte-weighted median, so each leaf (shard) holds documents with
similar metadata. The medians of a tree level are computed together by iterative histogram refinement: tasks
aggregate their rows into bins locally, and only the bins are shuffled. Ties along a dimension are broken by a hash,
so splits stay balanced under skew, even when a single source or text accounts for a third of all rows.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    floor,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tallygraph.llm.frames import text_or_empty
from tallygraph.operators.keyed import lookup
from tallygraph.workspace import materialize, measure, release_scratch_tables

_BINS = 4096
_SLOT_BLOCK_ROWS = 200_000

# A row's position along an axis is packed into one integer: its coordinate, a tie-breaking hash of its identity
# columns, and a salt that distinguishes duplicate rows.
_COORDINATE_BITS = 20
_TIE_BITS = 32
_SALT_BITS = 10

_IDENTITY_COLUMNS = ("doc_id", "size", "text_crc32")


class _MedianSearch(NamedTuple):
    """State of the search for a node's split point.

    The split lies ``wanted`` bytes into the node's rows with positions from ``low`` to ``high`` along ``axis``.
    """

    axis: int
    low: int
    high: int
    wanted: int


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Build a shard manifest with one row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``slot`` is a contiguous index within the shard, and ``size`` is the text's UTF-8 byte length plus 1. The shard
    count is ``shards`` if given, and is otherwise derived from ``target_bytes``. A node with an odd number of leaves
    is split proportionally. Each split is within half a document of its target, and a shard is empty only if the
    documents are too few or too large to fill it.

    Numeric columns in ``dimensions`` are ordered by value, with null and non-finite values lowest. Other columns are
    ordered by hash, which colocates equal values. Dimension widths are normalized to the whole table's range, and
    ties go to the first dimension. Duplicate rows each get their own slot.
    """
    values = array(*(_as_number(documents, name) for name in dimensions))
    axis_values = [col("values")[axis] for axis in range(len(dimensions))]
    metadata = measure(
        documents.select(
            *_identity_expressions(),
            values.alias("values"),
            monotonically_increasing_id().alias("row"),
        ),
        total=F.sum("size"),
        **{f"low_{axis}": F.min(value) for axis, value in enumerate(axis_values)},
        **{f"high_{axis}": F.max(value) for axis, value in enumerate(axis_values)},
    )
    stats = metadata.metrics
    shards = shards or max(1, math.ceil((stats["total"] or 0) / target_bytes))
    coordinates = [
        _quantize_coordinate(value, stats[f"low_{axis}"], stats[f"high_{axis}"])
        for axis, value in enumerate(axis_values)
    ]
    tiebreaker = shiftleft(
        shiftrightunsigned(xxhash64(*_IDENTITY_COLUMNS), 64 - _TIE_BITS), _SALT_BITS
    )

    # A node is identified by the index of its first leaf, which becomes the shard id once the node is itself a leaf.
    last_materialized = metadata.rows
    points = last_materialized.select(
        *_IDENTITY_COLUMNS,
        array(*coordinates).alias("point"),
        (tiebreaker + pmod(xxhash64("row"), lit(1 << _SALT_BITS))).alias("tie"),
        lit(0).alias("shard"),
        lit(shards).alias("leaves"),
    )
    for _ in range((shards - 1).bit_length() if metadata.count else 0):
        points = materialize(_split_nodes(points, len(dimensions)))
        release_scratch_tables(last_materialized)
        last_materialized = points
    return _with_slots(points, metadata.count // shards).select(
        *_IDENTITY_COLUMNS, "shard", "slot"
    )


def write_shards(documents: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write ``slot, doc_id, text`` to a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    texts = documents.select(*_identity_expressions(), "text").dropDuplicates(
        list(_IDENTITY_COLUMNS)
    )
    sharded = lookup(manifest, texts, _IDENTITY_COLUMNS, nulls_match=True).select(
        "shard", "slot", "doc_id", "text"
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _identity_expressions() -> list[Column]:
    size = octet_length(text_or_empty()).cast("bigint") + 1
    return [
        col("doc_id"),
        size.alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    ]


def _as_number(documents: DataFrame, name: str) -> Column:
    if not isinstance(documents.schema[name].dataType, NumericType):
        return xxhash64(documents[name]).cast("double")
    value = documents[name].cast("double")
    return when(F.abs(value) < math.inf, value)


def _quantize_coordinate(
    value: Column, low: float | None, high: float | None
) -> Column:
    if low == high:
        return lit(0).cast("bigint")
    normalized = (value / 2 - low / 2) / (high / 2 - low / 2)
    return coalesce(floor(normalized * ((1 << _COORDINATE_BITS) - 1)), lit(0))


def _split_nodes(points: DataFrame, num_dimensions: int) -> DataFrame:
    """Assign each row of a non-leaf node to the node's left or right child."""
    split = _lookup_by_node(
        _weighted_medians(points, _widest_axes(points, num_dimensions))
    )
    goes_right = _position(split[0]) > split[1]
    left_leaves = shiftright("leaves", 1)
    num_leaves = when(goes_right, col("leaves") - left_leaves).otherwise(
        greatest(left_leaves, lit(1))
    )
    shard = col("shard") + when(goes_right, left_leaves).otherwise(0)
    return points.withColumns({"shard": shard, "leaves": num_leaves})


def _widest_axes(points: DataFrame, num_dimensions: int) -> dict[int, _MedianSearch]:
    coordinates = [col("point")[axis] for axis in range(num_dimensions)]
    extents = array(*map(F.min, coordinates)), array(*map(F.max, coordinates))
    nodes = (
        points.filter(col("leaves") > 1)
        .groupBy("shard", "leaves")
        .agg(F.sum("size"), *extents)
    )
    searches, shift = {}, _TIE_BITS + _SALT_BITS
    for node, num_leaves, node_bytes, lows, highs in nodes.collect():
        widths = [high - low for low, high in zip(lows, highs, strict=True)]
        axis = widths.index(max(widths))
        left_bytes = max(1, node_bytes * (num_leaves // 2) // num_leaves)
        searches[node] = _MedianSearch(
            axis, lows[axis] << shift, ((highs[axis] + 1) << shift) - 1, left_bytes
        )
    return searches


def _weighted_medians(
    points: DataFrame, searches: Mapping[int, _MedianSearch]
) -> dict[int, tuple[int, int]]:
    """Return each node's split axis and the highest position assigned to its left child.

    Each pass narrows every search range to one of ``_BINS`` histogram bins.
    """
    splits = {}
    while searches:
        next_searches = {}
        for node, low, high, bin_bytes, left_bytes in _median_bins(
            points, searches
        ).collect():
            if low < high:
                next_searches[node] = _MedianSearch(
                    searches[node].axis, low, high, left_bytes
                )
            else:
                splits[node] = (
                    searches[node].axis,
                    low if 2 * left_bytes >= bin_bytes else low - 1,
                )
        searches = next_searches
    return splits


def _median_bins(points: DataFrame, searches: Mapping[int, _MedianSearch]) -> DataFrame:
    """Return the bin containing each node's split: min and max position, total bytes, and bytes for the left child."""
    axis, low, high, left_bytes = (
        _lookup_by_node(searches)[field] for field in range(len(_MedianSearch._fields))
    )
    position = _position(axis)
    bin_index = floor((position - low) / (high - low + 1) * _BINS)
    bins = points.filter(position.between(low, high)).groupBy(
        "shard", bin_index.alias("bin")
    )
    bins = bins.agg(
        F.min(position).alias("low"),
        F.max(position).alias("high"),
        F.sum("size").alias("size"),
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - col("size")
    bins = bins.select(
        "shard", "low", "high", "size", (left_bytes - preceding_bytes).alias("wanted")
    )
    return bins.filter(col("wanted").between(1, col("size")))


def _lookup_by_node(values_by_node: Mapping[int, Sequence[int]]) -> Column:
    """Look up the values for a row's node (null if absent) in a literal array with at most one entry per shard."""
    entries = [
        values_by_node.get(node) for node in range(max(values_by_node, default=-1) + 1)
    ]
    return get(from_json(lit(json.dumps(entries)), "array<array<bigint>>"), "shard")


def _position(axis: Column) -> Column:
    return shiftleft(get("point", axis.cast("int")), _TIE_BITS + _SALT_BITS) + col(
        "tie"
    )


def _with_slots(points: DataFrame, rows_per_shard: int) -> DataFrame:
    """Number each shard's rows in hash order by numbering blocks independently and adding each block's offset."""
    block_bits = min(
        max(6, (rows_per_shard // _SLOT_BLOCK_ROWS).bit_length()), _TIE_BITS
    )
    points = points.withColumn(
        "block", shiftright("tie", _TIE_BITS + _SALT_BITS - block_bits)
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    block_offsets = (
        points.groupBy("shard", "block")
        .count()
        .select("shard", "block", preceding_rows.alias("first"))
    )
    sort_keys = shiftright("tie", _SALT_BITS), *_IDENTITY_COLUMNS
    index = (
        row_number().over(Window.partitionBy("shard", "block").orderBy(*sort_keys)) - 1
    )
    return points.join(block_offsets, ["shard", "block"]).withColumn(
        "slot", col("first") + index
    )
