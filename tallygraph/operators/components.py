"""Connected components by randomised contraction.

Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020), show that merging every node
into its lowest neighbour under a new random ordering shrinks a graph by a constant fraction per pass. Here each
node merges into the lowest node reachable within a batch of edges, which contracts the graph at least as much.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tallygraph.graph import EDGE_KEYS, Graph
from tallygraph.operators.constraints import filter_existing_endpoints
from tallygraph.operators.keyed import lookup
from tallygraph.session import TIES_PER_BATCH
from tallygraph.workspace import (
    materialize,
    measure,
    release_scratch_tables,
    scratch_scope,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` connected to another node, with its ``component`` ID."""
    spark = edges.sparkSession
    batch_size = TIES_PER_BATCH.read(spark)
    with scratch_scope(spark) as keep:
        remaining = measure(_deduplicate_edges(edges.toDF("a", "b")))
        merges = []
        while remaining.count > batch_size:
            candidates = _propose_leaders(remaining.rows, len(merges), batch_size)
            leaders = materialize(
                candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
            )
            merges.append(leaders)
            contracted = lookup(
                lookup(remaining.rows, leaders.toDF("a", "x"), "a"),
                leaders.toDF("b", "y"),
                "b",
            )
            previous, remaining = remaining, measure(
                _deduplicate_edges(contracted.select("x", "y").toDF("a", "b"))
            )
            release_scratch_tables(previous.rows)

        # The remaining edges fit in a single batch, so one more pass contracts them completely.
        final_leaders = _propose_leaders(
            remaining.rows.coalesce(1), len(merges), batch_size
        )
        labels = final_leaders.select("node", col("leader").alias("component"))
        while merges:
            joined = lookup(
                merges.pop(), labels.toDF("leader", "component"), "leader", "left"
            )
            labels = materialize(
                joined.select(
                    "node", coalesce("component", "leader").alias("component")
                )
            )
        return keep(labels)


def star_edges(members: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return edges linking each group member to the lowest one, connecting the group without generating all pairs."""
    bounds = members.groupBy(group_col).agg(
        F.min(member_col).alias("_hub"), F.max(member_col).alias("_last")
    )
    return lookup(
        members, bounds.filter(col("_hub") != col("_last")), group_col
    ).select("_hub", member_col)


def parent_groups(graph: Graph) -> DataFrame:
    """Assign each parent key to a group of parents connected through shared children.

    ``group_id`` is the group's lowest key, and ``group_size`` is its number of parents.
    """
    key = graph.schema.parent.key
    child_flags = graph.edges.groupBy("src").agg(
        (F.min("dst") != F.max("dst")).alias("shared")
    )
    shared_edges = lookup(
        graph.edges.select(EDGE_KEYS), child_flags.filter("shared"), "src", "left_semi"
    ).distinct()
    labels = connected_components(
        star_edges(
            materialize(filter_existing_endpoints(graph, shared_edges)), "src", "dst"
        )
    )
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    memberships = lookup(labels, groups, "component").withColumnRenamed("node", key)
    return graph.parents.join(memberships, key, "left").select(
        key,
        coalesce("group_id", key).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each index below ``num_nodes`` with the lowest one reachable via edges ``a``-``b``. Runs within a task."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _propose_leaders(edges: DataFrame, seed: int, batch_size: int) -> DataFrame:
    ranks = {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    key_type = edges.schema["a"].dataType.simpleString()
    # Sort so that edges sharing their lower-ranked endpoint land in the same batch.
    ranked = edges.withColumns(ranks).sortWithinPartitions(least(*ranks))
    contract = partial(_contract_batches, size=batch_size)
    return ranked.mapInArrow(
        contract, f"node {key_type}, leader {key_type}, rank bigint"
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Combine record batches so that all but the last have at least ``size`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable within its batch, processing batches independently."""
    for batch in _coalesce_batches(batches, size):
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate([batch["rank_a"], batch["rank_b"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[codes], 2)
        leaders = rank_order[local_connected_components(a, b, len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "leader": nodes.take(leaders),
                "rank": ranks[leaders],
            }
        )
