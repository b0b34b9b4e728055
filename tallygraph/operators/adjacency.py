"""Maintain a materialized parent-to-children adjacency table for read-heavy graphs.

Every parent-to-child traversal starts by joining the two largest tables, edges and children. The adjacency table
stores the result of that join, so queries that use it shuffle only their per-parent aggregates.
"""

from tallygraph.graph import Hop
from tallygraph.operators.traversal import get_neighbours
from tallygraph.sources.graph_store import GraphStore

ADJACENCY = "adjacency"


def is_current(store: GraphStore) -> bool:
    """Return whether the store has an adjacency table newer than the latest change to its children and edges."""
    return all(
        store.changed_in(ADJACENCY) > store.changed_in(e.table)
        for e in (store.schema.child, store.schema.edge)
    )


def refresh(store: GraphStore) -> None:
    """Write and commit the adjacency table if it is missing or stale.

    The table is range-partitioned on both keys rather than bucketed by parent, so a hot parent is spread over many
    normal-sized files. Parquet statistics then let queries for a few parents skip most files.
    """
    if not is_current(store):
        hop = store.graph.to_children
        keys = [hop.start_key, hop.end_key]
        store.save(
            {
                ADJACENCY: get_neighbours(hop)
                .repartitionByRange(*keys)
                .sortWithinPartitions(keys)
            }
        )


def to_children(store: GraphStore) -> Hop:
    """Return the hop from stored parents to their children, using the adjacency table only if it is up to date."""
    hop = store.graph.to_children
    return hop.with_adjacency(store.read(ADJACENCY)) if is_current(store) else hop
