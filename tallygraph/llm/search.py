"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2001). Each dimension is a list of the
candidates sorted by that component. Query weights can be positive or negative, so every list is scanned
sequentially from both ends. An unread component lies between the last two values read, which gives each candidate
a lower and an upper score bound. A query terminates once no upper bound outside its current top k reaches the
k-th best lower bound. Exact scores are computed only for the remaining candidates.

Candidates and queries are partitioned into blocks. Each task searches one candidate block for one query block,
and Spark merges the per-block top-k results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallygraph.llm.arrays import list_parent_indices, concat_ranges
from tallygraph.workspace import measure

# Number of queries whose bounds are updated together. Kept low so that their combined candidate set stays small.
_QUERIES_PER_GROUP = 16

# The unread part of the sorted lists shrinks by this factor between bound updates.
_SHRINK_FACTOR = 4


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component.
    """
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` candidates per query by highest inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. Ties are broken by ascending ``vec_id``,
    and ``skip_own`` excludes self-matches by id. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded at the end. Scores are exact
    within the int64 range and are clamped to it otherwise.
    """
    queries, num_query_blocks = _assign_blocks(queries, "query_block", block_rows)
    candidates, num_candidate_blocks = _assign_blocks(candidates, "block", block_rows)
    queries = queries.withColumn("block", _explode_range(num_candidate_blocks))
    candidates = candidates.withColumn("query_block", _explode_range(num_query_blocks))

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, candidate_block.sort_by("vec_id"), k + skip_own
        )

    block_pairs = queries.groupBy("query_block", "block").cogroup(
        candidates.groupBy("query_block", "block")
    )
    matches = block_pairs.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    if skip_own:
        matches = matches.filter(col("query_id") != col("vec_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def prune_candidates(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of queries as they terminate, with the sorted indices of their remaining top-k candidates."""
    all_candidates = np.arange(len(vectors))
    query_groups = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERIES_PER_GROUP)
    )
    active_groups = [(query_idx, all_candidates) for query_idx in query_groups]
    for low, high, exhausted in _read_sorted_lists(vectors):
        # Midpoints and radii are both doubled to keep them integral.
        midpoints, radii = high + low, high - low
        pending_groups = []
        for query_idx, vec_idx in active_groups:
            estimate = queries[query_idx] @ midpoints[vec_idx].T
            margin = abs(queries[query_idx]) @ radii[vec_idx].T
            threshold = np.partition(estimate - margin, -k, axis=1)[:, [-k]]
            is_candidate = estimate + margin >= threshold
            is_done = (is_candidate.sum(axis=1) == k) | exhausted
            if is_done.any():
                yield query_idx[is_done], vec_idx[is_candidate[is_done].any(axis=0)]
            if not is_done.all():
                pending_groups.append(
                    (query_idx[~is_done], vec_idx[is_candidate[~is_done].any(axis=0)])
                )
        if not pending_groups:
            return
        active_groups = pending_groups


def _read_sorted_lists(
    vectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Scan the sorted lists in rounds, yielding per-component bounds and whether the lists are exhausted."""
    sort_order = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, sort_order, axis=0)
    known = np.zeros_like(vectors)
    seen = np.zeros(vectors.shape, bool)
    size = num_unread = len(vectors)
    depth = 0
    while num_unread:
        num_unread //= _SHRINK_FACTOR
        prev_depth = depth
        depth = (size - num_unread + 1) // 2
        for scan_range in (
            slice(prev_depth, depth),
            slice(size - depth, size - prev_depth),
        ):
            np.put_along_axis(known, sort_order[scan_range], values[scan_range], axis=0)
            np.put_along_axis(seen, sort_order[scan_range], True, axis=0)
        yield np.where(seen, known, values[depth - 1]), np.where(
            seen, known, values[size - depth]
        ), not num_unread


def _search_block(query_block: pa.Table, vec_block: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_block) and len(vec_block):
        k = min(k, len(vec_block))
        query_ids = query_block["vec_id"].to_numpy()
        vec_ids = vec_block["vec_id"].to_numpy()
        queries, vectors = np.split(
            _to_matrix([*query_block["vector"].chunks, *vec_block["vector"].chunks]),
            [len(query_block)],
        )
        for query_idx, vec_idx in prune_candidates(queries, vectors, k):
            scores = _as_int64(queries[query_idx] @ vectors[vec_idx].T)
            top_idx = np.argsort(~scores, axis=1, kind="stable")[:, :k]
            top_scores = np.take_along_axis(scores, top_idx, axis=1).ravel()
            results.append(
                np.stack(
                    [
                        query_ids[query_idx].repeat(k),
                        vec_ids[vec_idx[top_idx]].ravel(),
                        top_scores,
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _to_matrix(chunks: list[pa.ListArray]) -> np.ndarray:
    """Stack the vectors as matrix rows, using the fastest dtype that computes all bounds exactly."""
    vectors = pa.concat_arrays(chunks)
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[list_parent_indices(lengths), concat_ranges(0, lengths)] = values
    max_bound = 4 * matrix.shape[1] * max(int(matrix.max()), -int(matrix.min())) ** 2
    return matrix.astype(
        np.float32 if max_bound < 2**24 else np.float64 if max_bound < 2**53 else object
    )


def _as_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, -(2**63), 2**63 - 1) if scores.dtype == object else scores
    ).astype(np.int64)


def _assign_blocks(
    rows: DataFrame, name: str, block_rows: int
) -> tuple[DataFrame, int]:
    typed_rows = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    valid_rows = typed_rows.filter(forall("vector", lambda x: x.isNotNull()))
    deduplicated = measure(
        valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    num_blocks = max(1, math.ceil(deduplicated.count / block_rows))
    return (
        deduplicated.rows.withColumn(
            name, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
