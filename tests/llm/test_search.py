from math import inf, nan
from random import Random

import numpy as np
import pytest

from tallygraph.llm import jobs, search
from tallygraph.llm.sql import NEAREST_VECTORS_SQL
from tests.comparison import assert_same_table, sorted_rows, run_sql
from tests.support import create_dataframe

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>, block string"


def brute_force_knn(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(vectors.items()):
        neg_scores = [
            (-sum(a * b for a, b in zip(query, candidate, strict=False)), vec_id)
            for vec_id, candidate in vectors.items()
        ]
        top_k = sorted(pair for pair in neg_scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("largest", [2, 10**6, 10**9])
def test_top_k_matches_brute_force_across_blocks(spark, largest):
    rng = Random(largest)
    vectors = {
        n: [rng.randint(-largest, largest) for _ in range(rng.choice([0, 3, 6, 6]))]
        for n in range(90)
    }
    vectors |= {-n: vectors[1] for n in range(1, 45)}
    edge_cases = [(None, [1]), (200, None), (201, [1, None]), (1, vectors[1])]
    vectors_df = create_dataframe(
        spark,
        VECTORS_SCHEMA,
        [(*row, "clash") for row in [*vectors.items(), *edge_cases]],
    )
    assert sorted_rows(
        search.top_k(vectors_df, vectors_df, 5, block_rows=50)
    ) == brute_force_knn(vectors, 5)


def test_top_k_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_dataframe(
        spark, VECTORS_SCHEMA, [(1, [2**62], None), (2, [-4], None), (3, [0], None)]
    )
    result_df = search.top_k(
        vectors_df.filter("vec_id = 1"), vectors_df, 20, skip_own=False, block_rows=1
    )
    assert sorted_rows(result_df) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 3, 0),
        (1, 3, 2, -(2**63)),
    ]


def test_candidate_pruning_terminates_early(monkeypatch):
    vectors = np.random.default_rng(0).integers(-5, 6, (4000, 8)).astype(float)
    vectors[[7, 99]] = 50
    original_read = search._read_sorted_lists
    exhausted_flags = []
    monkeypatch.setattr(
        search,
        "_read_sorted_lists",
        lambda lists: (
            exhausted_flags.append(batch[2]) or batch for batch in original_read(lists)
        ),
    )
    [(_, candidates)] = search.prune_candidates(np.ones((1, 8)), vectors, 2)
    assert (candidates.tolist(), exhausted_flags) == ([7, 99], [False])


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, -0.001, 1 / 64], [], None, [1.0, None], [nan], [-inf]]
    embeddings_df = create_dataframe(
        spark, "id int, embedding array<float>", list(enumerate(embeddings))
    )
    quantized_df = embeddings_df.select("id", search.quantize("embedding", 64)).dropna()
    assert sorted_rows(quantized_df) == [(0, [32, -1, 1]), (1, [])]


def test_nearest_vectors_matches_sql_on_sample_data(spark, sample_dir):
    assert_same_table(
        jobs.nearest_vectors(spark, sample_dir).toArrow(),
        run_sql(sample_dir, NEAREST_VECTORS_SQL),
    )
