"""Traverse edges to list, count, rank and filter the neighbours of nodes.

Traversals take a ``Hop``, so they work in both directions. A node's neighbours are the distinct stored nodes at
the other end of its edges. Neighbours are aggregated per start node before the join to the start table, so even
a heavily skewed node with a third of all edges costs only one row per task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tallygraph.functions import aggregates as A
from tallygraph.functions.scalars import null_as_false, named
from tallygraph.graph import Hop
from tallygraph.operators.keyed import lookup, filter_by_keys
from tallygraph.operators.nesting import nest
from tallygraph.operators.ordering import Order, build_page_flags
from tallygraph.operators.windows import apply_window_functions
from tallygraph.workspace import materialize

QUANTIFIERS = ("some", "none", "single", "all")


def restrict_start_nodes(hop: Hop, start_nodes: DataFrame) -> Hop:
    """Restrict a hop to a subset of its start nodes, such as a single page.

    Edges are filtered first. If few remain, the end table is scanned without being shuffled.
    """
    start_nodes = materialize(start_nodes)
    edges = lookup(hop.edges, start_nodes, hop.start_key, "left_semi")
    if hop.adjacency is None:
        return replace(hop, start=start_nodes, edges=materialize(edges))
    adjacency = lookup(hop.adjacency, start_nodes, hop.start_key, "left_semi")
    return replace(hop, start=start_nodes, edges=edges).with_adjacency(adjacency)


def get_neighbours(hop: Hop, where: Column | None = None) -> DataFrame:
    """Return the start key and neighbour columns for each distinct (start key, neighbour) pair matching ``where``."""
    if hop.adjacency is not None:
        return _apply_filter(hop.adjacency, where)
    pairs = hop.edges.select(hop.start_key, hop.end_key).distinct()
    return lookup(pairs, _apply_filter(hop.end, where), hop.end_key)


def get_connections(
    hop: Hop, where: Column | None = None, dangling: bool = False
) -> DataFrame:
    """Join each edge to its stored neighbour. ``where`` may reference both edge and neighbour columns.

    If ``dangling`` is set, edges whose neighbour is missing are included with null neighbour fields.
    """
    return _apply_filter(
        lookup(hop.edges, hop.end, hop.end_key, "left" if dangling else "inner"), where
    )


def get_triplets(hop: Hop, where: Column | None = None) -> DataFrame:
    """Join each edge to its start and end nodes. ``where`` may reference columns from all three."""
    return _apply_filter(lookup(get_connections(hop), hop.start, hop.start_key), where)


def get_related_keys(
    hop: Hop, start_where: Column, where: Column | None = None
) -> DataFrame:
    """Return the distinct keys of neighbours matching ``where`` for start nodes matching ``start_where``."""
    edges = lookup(hop.edges, hop.start.filter(start_where), hop.start_key, "left_semi")
    return filter_by_keys(
        _apply_filter(hop.end, where).select(hop.end_key), edges, hop.end_key
    )


def aggregate(
    nodes: DataFrame, aggregates: Mapping[str, A.Aggregate], where: Column | None = None
) -> DataFrame:
    """Compute ``aggregates`` over the matching nodes and return a single row."""
    return _apply_filter(nodes, where).agg(
        *(agg.result.alias(name) for name, agg in aggregates.items())
    )


def aggregate_related(
    hop: Hop, aggregates: Mapping[str, A.Aggregate], where: Column | None = None
) -> DataFrame:
    """Return every start node with ``aggregates`` computed over its matching neighbours."""
    groups = get_neighbours(hop, where).groupBy(hop.start_key)
    aggregated = groups.agg(
        *(agg.column.alias(name) for name, agg in aggregates.items())
    )
    defaults = {name: agg.or_default(col(name)) for name, agg in aggregates.items()}
    return hop.start.join(aggregated, hop.start_key, "left").withColumns(defaults)


def expand(
    hop: Hop,
    columns: Sequence[str],
    where: Column | None = None,
    piece_size: int | None = None,
) -> DataFrame:
    """Return every start node with ``entries``, an array of its matching neighbours (possibly empty, never null).

    Large arrays are split into chunks; see ``nesting.nest``.
    """
    neighbours = _materialize_neighbours(hop, columns, where)
    return nest(
        hop.start, neighbours, hop.start_key, hop.end_key, struct(*columns), piece_size
    )


def expand_top(
    hop: Hop,
    columns: Sequence[str],
    order: Order,
    limit: int,
    offset: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Return every start node with its ``total_count`` of matching neighbours and the top ones as ``entries``.

    Entries are selected as in ``get_top_related``. The result has one row per node, so it can be used as the ``end``
    of another hop to nest reads to any depth.
    """
    return _with_top_neighbours(
        hop, get_neighbours(hop, where), columns, order, limit, offset
    )


def expand_siblings(
    hop: Hop, columns: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Join each neighbour's ``columns`` to the ``expand_top`` result for its start node.

    Siblings are first aggregated into one small row per start node, which avoids a quadratic self-join.
    """
    neighbours = _materialize_neighbours(hop, columns)
    return lookup(
        neighbours,
        _with_top_neighbours(hop, neighbours, columns, order, limit, 0),
        hop.start_key,
    )


def expand_one(hop: Hop) -> DataFrame:
    """Return every start node with a single ``neighbour`` struct and its ``neighbour_count``.

    ``neighbour`` is null if there is none. If there are several, the one with the lowest key is used.
    """
    neighbour = A.Aggregate(min_by(struct(*hop.end.columns), hop.end_key))
    return aggregate_related(
        hop, {"neighbour_count": A.count(), "neighbour": neighbour}
    )


def evaluate_quantifiers(
    hop: Hop,
    condition: Column,
    per_edge: bool = False,
    aggregates: Mapping[str, A.Aggregate] | None = None,
) -> DataFrame:
    """Return every start node with the boolean columns 'some', 'none', 'single' and 'all'.

    These indicate how many neighbours (or edges, if ``per_edge`` is set) satisfy ``condition``. A null condition
    counts as neither a match nor a failure. 'all' requires at least one match and no failures.
    With ``per_edge``, any ``aggregates`` over the node's edges and neighbours are computed in the same pass.
    """
    return _with_quantifiers(
        hop, _get_quantifier_rows(hop, per_edge), condition, per_edge, aggregates or {}
    )


def filter_by_related(
    hop: Hop, quantifier: str, condition: Column, per_edge: bool = False
) -> DataFrame:
    """Return the start nodes that satisfy ``quantifier``, as defined in ``evaluate_quantifiers``."""
    if quantifier not in QUANTIFIERS:
        raise ValueError(f"quantifier must be one of {QUANTIFIERS}, not {quantifier!r}")
    # Only 'all' needs the rows that fail the condition. In both cases the predicate is pushed down to the scans.
    relevant_rows = _get_quantifier_rows(hop, per_edge).filter(
        condition | ~condition if quantifier == "all" else condition
    )
    if quantifier in ("some", "none"):
        matched_keys = relevant_rows.select(hop.start_key).distinct()
        return hop.start.join(
            matched_keys,
            hop.start_key,
            "left_semi" if quantifier == "some" else "left_anti",
        )
    return (
        _with_quantifiers(hop, relevant_rows, condition, per_edge, {})
        .filter(col(quantifier))
        .select(hop.start.columns)
    )


def get_top_related(
    hop: Hop, order: Order, limit: int, offset: int = 0, where: Column | None = None
) -> DataFrame:
    """Return up to ``limit`` neighbours per start node after skipping ``offset``, with their rank as ``row_no``.

    The neighbour's key breaks ties in ``order``.
    """
    ranked = _slice_by_rank(get_neighbours(hop, where), hop, order, limit, offset)
    return ranked.join(hop.start.select(hop.start_key), hop.start_key)


def get_related_page(
    hop: Hop,
    columns: Sequence[str],
    order: Order,
    limit: int,
    offset: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Return the ``get_top_related`` rows with each start node's ``total_count``, ``has_previous`` and ``has_next``.

    Neighbours are joined once and projected to ``columns``, so ``order`` may only reference those columns.
    """
    neighbours = _materialize_neighbours(hop, columns, where)
    pages = _slice_by_rank(neighbours, hop, order, limit, offset).join(
        _count_neighbours(neighbours, hop), hop.start_key
    )
    return pages.join(hop.start.select(hop.start_key), hop.start_key).withColumns(
        build_page_flags(limit, offset)
    )


def paginate_edges(
    hop: Hop, columns: Sequence[str], order: Order, page_size: int
) -> DataFrame:
    """Paginate all edges of each start node, adding ``row_no``, ``page_no``, ``total_count`` and the two page flags.

    ``columns`` and ``order`` may reference both edge and neighbour columns. The neighbour's key breaks ties, and
    duplicate edges get consecutive row numbers.
    """
    selected_columns = dict.fromkeys([hop.start_key, hop.end_key, *columns])
    edges = materialize(get_connections(hop).select(*selected_columns))
    numbered = apply_window_functions(
        edges, hop.start_key, [*order, hop.end_key], running={"row_no": lit(1)}
    )
    totals = _count_neighbours(edges, hop).join(
        hop.start.select(hop.start_key), hop.start_key
    )
    page_no = ceil(col("row_no") / page_size)
    flags = {
        "has_previous": page_no > 1,
        "has_next": page_no * page_size < col("total_count"),
    }
    return lookup(numbered, totals, hop.start_key).withColumns(
        {"page_no": page_no, **flags}
    )


def _apply_filter(df: DataFrame, where: Column | None) -> DataFrame:
    return df if where is None else df.filter(where)


def _get_quantifier_rows(hop: Hop, per_edge: bool) -> DataFrame:
    """Return the rows on which a quantifier's condition is evaluated. Neighbours may be duplicated."""
    if per_edge:
        return get_connections(hop)
    if hop.adjacency is not None:
        return hop.adjacency
    return get_connections(hop).select(hop.start_key, *hop.end.columns)


def _materialize_neighbours(
    hop: Hop, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    selected_columns = dict.fromkeys([hop.start_key, hop.end_key, *columns])
    neighbours = get_neighbours(hop, where).select(*selected_columns)
    return materialize(neighbours) if hop.adjacency is None else neighbours


def _count_neighbours(neighbours: DataFrame, hop: Hop) -> DataFrame:
    return neighbours.groupBy(hop.start_key).agg(count("*").alias("total_count"))


def _with_top_neighbours(
    hop: Hop,
    neighbours: DataFrame,
    columns: Sequence[str],
    order: Order,
    limit: int,
    offset: int,
) -> DataFrame:
    sorted_entries = sort_array(collect_list(struct("row_no", *columns)))
    top_entries = (
        _slice_by_rank(neighbours, hop, order, limit, offset)
        .groupBy(hop.start_key)
        .agg(sorted_entries.alias("entries"))
    )
    nodes = hop.start.join(
        _count_neighbours(neighbours, hop), hop.start_key, "left"
    ).join(top_entries, hop.start_key, "left")
    return nodes.fillna(0, ["total_count"]).withColumn(
        "entries", coalesce("entries", array())
    )


def _with_quantifiers(
    hop: Hop,
    edges: DataFrame,
    condition: Column,
    per_edge: bool,
    aggregates: Mapping[str, A.Aggregate],
) -> DataFrame:
    # Exactly one neighbour matches when the min and max matching keys are equal, so no distinct is needed.
    matching_key = when(condition, col(hop.end_key))
    has_single_match = (
        count_if(condition) == 1
        if per_edge
        else F.min(matching_key) == F.max(matching_key)
    )
    quantifiers = {
        "some": bool_or(condition),
        "single": has_single_match,
        "all": bool_and(condition),
    }
    aggregated = edges.groupBy(hop.start_key).agg(
        *named(quantifiers | {name: agg.column for name, agg in aggregates.items()})
    )
    values = {name: null_as_false(col(name)) for name in quantifiers} | {
        name: agg.or_default(col(name)) for name, agg in aggregates.items()
    }
    return hop.start.join(aggregated, hop.start_key, "left").withColumns(
        {**values, "none": ~values["some"]}
    )


def _slice_by_rank(
    neighbours: DataFrame, hop: Hop, order: Order, limit: int, offset: int
) -> DataFrame:
    order = [*order, hop.end_key]
    max_rank = offset + limit
    # Up to this threshold, Spark keeps only each task's top-ranked rows per key before the shuffle.
    if max_rank <= int(
        neighbours.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold"
        )
    ):
        ranked = neighbours.withColumn(
            "row_no",
            row_number().over(Window.partitionBy(hop.start_key).orderBy(order)),
        )
    else:
        ranked = apply_window_functions(
            materialize(neighbours), hop.start_key, order, running={"row_no": lit(1)}
        )
    row_no = col("row_no")
    return ranked.filter((row_no <= max_rank) & (row_no > offset)).withColumn(
        "row_no", row_no.cast("bigint")
    )
