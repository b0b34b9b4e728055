"""Cluster near-duplicate documents by the similarity of their bags of word shingles.

Exact duplicates collapse into one graph node. Nodes whose BagMinHash signatures match in a band share an LSH bucket
and become candidates. Two candidates get an edge if their exact weighted Jaccard similarity meets the threshold, and
each connected component is a duplicate class. Buckets are never capped or expanded into all pairs:

1. Verify each node against its most central candidate. This alone resolves a cluster of near duplicates of any
   size with a linear number of comparisons.
2. Buckets that still span several components mostly contain texts that share a passage. Prefix filtering prunes
   the nodes that cannot match a node in another component.
3. Compare the remaining nodes exactly in tiles of bounded size, each emitting only enough edges to connect its
   components. Only this step is quadratic, in the size of a candidate group that falls just below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallygraph.llm.arrays import (
    to_list_array,
    mix64,
    counts_to_offsets,
    list_parent_indices,
)
from tallygraph.llm.bag_minhash import Bags, paired_similarities, similarity_matrix
from tallygraph.llm.frames import (
    Columns,
    content_digest,
    compute_text_columns,
    map_texts,
    match_documents,
    with_join_hint,
)
from tallygraph.llm.text import chunks, window_hashes
from tallygraph.operators.components import (
    connected_components,
    local_connected_components,
    star_edges,
)
from tallygraph.operators.keyed import lookup
from tallygraph.session import SizeSetting
from tallygraph.workspace import MaterializedTable, materialize, measure, scratch_scope

# Approximate maximum number of shingles per side of a tile. Each text counts as at least 1/1000 of this limit.
TILE_SHINGLES = SizeSetting("spark.tallygraph.tileShingles", 250_000)

# Prevents floating-point error from rejecting a value that meets a bound exactly.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair of similarity s is missed with probability ``(1 - s ** band_length) ** bands``. By default that is
    1 in 20,000 at the threshold and 1 in 5 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_length: int = 5


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, content ``digest``, ``class_id``, ``class_size`` and ``is_representative`` for each row.

    The document with the lowest id is the representative, and its id is the ``class_id``. Null ids sort last and
    ties go to the lower digest; rows with the same id and text get the same result. A text shorter than a shingle
    counts as one shingle. A text without words is grouped only with its exact duplicates, and null text is treated
    as empty.
    """
    with scratch_scope(documents.sparkSession) as persist_result:
        texts = documents.select("doc_id", content_digest().alias("digest"), "text")
        compute_buckets = partial(_compute_lsh_buckets, similarity=similarity)
        rows = materialize(
            compute_text_columns(
                texts, compute_buckets, "size bigint, buckets array<bigint>"
            )
        )
        nodes = rows.groupBy("digest", "size", "buckets").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n")
        )
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

        members = materialize(_find_shared_buckets(nodes))
        candidates = materialize(
            _with_texts(nodes.join(members.select("node").distinct(), "node"), texts)
        )
        labels = connected_components(
            _verify_pairs(_select_central_partners(members), candidates, similarity)
        )
        unresolved = _find_unresolved_candidates(
            members, candidates, labels, similarity
        )
        if unresolved is not None:
            labels = connected_components(
                labels.union(
                    _compare_in_tiles(unresolved, members, candidates, similarity)
                )
            )
        return persist_result(
            _assign_classes_to_rows(rows, _with_component(nodes, labels))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each class's representative row with all its columns, keeping one copy if that row is duplicated."""
    classes = near_duplicate_classes(documents, similarity)
    key_counts = classes.groupBy("doc_id", "digest", "is_representative").count()
    duplicates = measure(
        key_counts.filter("NOT is_representative OR count > 1"),
        repeated=count_if("is_representative"),
    )
    unique_docs = match_documents(documents, duplicates, "left_anti")
    if not duplicates.metrics["repeated"]:
        return unique_docs
    repeated_docs = match_documents(
        documents, measure(duplicates.rows.filter("is_representative")), "left_semi"
    )
    keyed_docs = repeated_docs.select(
        "doc_id", content_digest().alias("digest"), struct("*").alias("row")
    )
    return unique_docs.union(
        keyed_docs.dropDuplicates(["doc_id", "digest"]).select("row.*")
    )


def _compute_lsh_buckets(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    bands = similarity.bands
    band_length = similarity.band_length
    bags = Bags.of(texts, similarity.shingle_words)
    hashes = mix64(bags.signatures(bands * band_length)[bags.sizes > 0].view(np.uint32))
    buckets = window_hashes(hashes.ravel(), band_length)[::band_length].reshape(
        -1, bands
    ) + mix64(np.arange(bands))
    offsets = counts_to_offsets(bands * (bags.sizes > 0))
    return {
        "size": bags.sizes,
        "buckets": to_list_array(buckets.ravel().view(np.int64), offsets),
    }


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's node ``count`` for every bucket with more than one node."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    return members.join(
        with_join_hint(measure(members.groupBy("bucket").count().filter("count > 1"))),
        "bucket",
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    node_keys = measure(
        nodes.select("node", "size", struct("doc_id", "digest").alias("key"))
    )
    matched = texts.select(struct("doc_id", "digest").alias("key"), "text").join(
        with_join_hint(node_keys), "key"
    )
    return matched.select("node", "size", "text").dropDuplicates(["node"])


def _select_central_partners(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with the most central ``partner`` in its buckets, ranked by the sum of bucket sizes.

    In a cluster of edited copies, this selects the original or the copy closest to it.
    """
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    hubs = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "node")).alias("hub"))
    )
    partners = (
        lookup(members, hubs, "bucket")
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("partner"))
    )
    return partners.filter(col("node") != col("partner"))


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            bags = (
                Bags.of(chunk[column], similarity.shingle_words)
                for column in ("text", "other_text")
            )
            yield chunk.select(["node", "partner"]).filter(
                paired_similarities(*bags) >= similarity.threshold
            )

    partners = candidates.toDF("partner", "other_size", "other_text")
    size_filter = least(
        "size", "other_size"
    ) + _TOLERANCE >= similarity.threshold * greatest("size", "other_size")
    text_pairs = lookup(pairs.join(candidates, "node"), partners, "partner").filter(
        size_filter
    )
    return map_texts(text_pairs, filter_similar_pairs, "node bigint, partner bigint")


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component, each with its row ``count``."""
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    return (
        rows.groupBy(key)
        .agg(spans_components, count("*").alias("count"))
        .filter("mixed")
        .drop("mixed")
    )


def _find_unresolved_candidates(
    members: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    similarity: SimilarityConfig,
) -> MaterializedTable | None:
    """Return ``node, size, component`` for candidates that may still match another component, or None if none can.

    Uses prefix filtering. Tokens unique to one component sort first, then the rest by ascending frequency. Counting
    from their first shared token, two similar texts must each have enough tokens left to reach the required overlap.
    """
    members = _with_component(members.select("node", "bucket"), labels)
    cross_component_members = lookup(
        members, _find_cross_component_keys(members, "bucket"), "bucket"
    )
    nodes_to_check = measure(
        cross_component_members.select("node", "component").distinct()
    )
    if not nodes_to_check.count:
        return None
    tokens = _explode_tokens(
        candidates.join(with_join_hint(nodes_to_check), "node"),
        similarity.shingle_words,
    )
    shared_tokens = tokens.join(
        with_join_hint(measure(_find_cross_component_keys(tokens, "token"))), "token"
    )
    remaining = (
        row_number().over(Window.partitionBy("node").orderBy(desc("count"), "token"))
        + _TOLERANCE
    )
    threshold = similarity.threshold
    prefixes = materialize(
        shared_tokens.withColumn("left", remaining).filter(
            col("left") >= threshold * col("size")
        )
    )

    min_sizes = prefixes.groupBy("token").agg(F.min("size").alias("smallest"))
    min_overlap = threshold / (1 + threshold) * (col("size") + col("smallest"))
    viable_tokens = lookup(prefixes.drop("count"), min_sizes, "token").filter(
        col("left") >= min_overlap
    )
    cross_component_tokens = lookup(
        viable_tokens, _find_cross_component_keys(viable_tokens, "token"), "token"
    )
    unresolved = measure(
        cross_component_tokens.select("node", "size", "component").distinct()
    )
    return unresolved if unresolved.count else None


def _explode_tokens(nodes: DataFrame, shingle_words: int) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            bags = Bags.of(chunk["text"], shingle_words)
            token_rows = chunk.select(["node", "size", "component"]).take(
                list_parent_indices(bags.sizes)
            )
            yield token_rows.append_column("token", pa.array(bags.tokens()))

    return map_texts(
        nodes,
        explode_batches,
        "node bigint, size bigint, component bigint, token bigint",
    )


def _compare_in_tiles(
    nodes: MaterializedTable,
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges connecting all similar ``nodes`` within each group (``crowd``) of nodes linked by shared buckets.

    Each group is split into blocks. Its largest component gets the last blocks, which are not compared with each other.
    """
    bucket_edges = star_edges(
        members.join(with_join_hint(nodes), "node"), "bucket", "node"
    )
    group_nodes = nodes.rows.join(
        connected_components(bucket_edges).toDF("node", "crowd"), "node"
    )
    load = greatest(col("size") / TILE_SHINGLES.read(members.sparkSession), lit(0.001))
    component_loads = group_nodes.groupBy("crowd", "component").agg(
        F.sum(least(load, lit(1.0))).alias("load")
    )
    layouts = component_loads.groupBy("crowd").agg(
        max_by("component", "load").alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("open"),
        ceil(F.max("load")).alias("settled"),
    )
    group_nodes = lookup(
        group_nodes, materialize(layouts.filter("open > 0")), "crowd"
    ).join(candidates.drop("size"), "node")

    in_largest = col("component") == col("largest")
    node_hash = xxhash64("node")
    block = when(in_largest, col("open") + pmod(node_hash, "settled")).otherwise(
        pmod(node_hash, "open")
    )
    num_partner_blocks = col("open") + when(in_largest, 0).otherwise(col("settled"))
    partner_block = explode(sequence(lit(0), num_partner_blocks - 1)).alias("other")
    tile_rows = group_nodes.select(
        "crowd", "node", "text", block.alias("block"), partner_block
    )
    tile_rows = tile_rows.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, similarity)

    return tile_rows.groupBy("crowd", "low", "high").applyInArrow(
        find_tile_edges, "node bigint, partner bigint"
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    nodes = tile["node"].to_numpy()
    bags = Bags.of(tile["text"].combine_chunks(), similarity.shingle_words)
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    left_matches, right_matches = np.nonzero(
        similarity_matrix(bags, left, right) >= similarity.threshold
    )
    partners = nodes[
        local_connected_components(left[left_matches], right[right_matches], len(nodes))
    ]
    return pa.table({"node": nodes, "partner": partners}).filter(nodes != partners)


def _assign_classes_to_rows(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias(
        "first"
    )
    classes = nodes.groupBy("component").agg(
        representative, F.sum("n").alias("class_size")
    )
    classes_by_digest = lookup(
        nodes.select("digest", "component"), classes, "component"
    )
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("digest") == col("first.digest")
    )
    return lookup(rows.select("doc_id", "digest"), classes_by_digest, "digest").select(
        "doc_id",
        "digest",
        col("first.doc_id").alias("class_id"),
        "class_size",
        is_first.alias("is_representative"),
    )
