"""DataFrame operators that work with any declared graph schema.

Skew-resistant primitives that stay distributed when a key is hot:
    keyed, ordering, windows, chains, claims, components, estimates
Ingestion (rows to documents to a graph):
    constraints, nesting, projection, validation, loading, requests, sending
Export from the library's storage:
    outbound (to a consumer), relational (back to source tables)
Graph queries:
    traversal, adjacency
Graph mutations; these return a ``ChangeResult``, which ``GraphStore.apply`` commits:
    updates, arithmetic, links, deletes, nested_mutations, replay (with sequencing), repair, sync
Data quality and auditing of a graph and its source:
    audit, comparison, history, lookalikes, plausibility
Schemaless graphs:
    profiling, views, migration
"""
