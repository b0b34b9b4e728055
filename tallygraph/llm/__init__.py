"""Operators that turn raw pages and documents into training data for language models.

===================  =========================================================================
``extraction``       Web page content extraction by maximum-scoring span of words and tags
``toxicity``         Toxicity scoring by weak supervision with a label model
``quality``          Quality scoring with random-indexing embeddings and a calibrated network
``ppm``              Text log probabilities using prediction by partial matching (PPM)
``near_duplicates``  Near-duplicate clustering by BagMinHash and exact weighted Jaccard
``decontamination``  Benchmark contamination detection using a prefix-filtered set join
``secret_scan``      Secret scanning across all file versions, with a ledger of scanned blobs
``packing``          Bounded-length sequence packing using dominance reduction and best fit
``sharding``         Equal-size sharding using the leaves of a k-d tree over the metadata
``search``           Exact top-k inner product search using no-random-access (NRA) aggregation
===================  =========================================================================

A *documents* table has ``doc_id`` and ``text`` columns. Operators select only the columns they need, so extra
columns never cause name collisions, and filters preserve all columns. IDs may be null or duplicated, null text is
treated as empty, and empty input produces empty output. Texts are always processed whole: tasks work in batches of
about 1 MB, and a longer text forms its own batch.

``jobs`` applies each operator to a folder of tables.
"""
