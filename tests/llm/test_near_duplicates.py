from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallygraph.llm import near_duplicates
from tallygraph.llm.bag_minhash import Bags, paired_similarities, similarity_matrix
from tallygraph.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    edge_case_rows,
    random_text,
    spaced_words,
    words,
)


def count_shingles(text: str | None, shingle_size: int = 5) -> Counter:
    tokens = spaced_words(text)
    return Counter(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, 1))
        if tokens
    )


def weighted_jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / max((a | b).total(), 1)


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    shingle_counts, cluster_ids = [count_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and weighted_jaccard(shingle_counts[i], shingle_counts[j]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def replace_random_words(rng: Random, original: list[str], num_edits: int) -> str:
    positions = rng.sample(range(len(original)), num_edits)
    return " ".join(
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(original)
    )


@pytest.mark.parametrize(
    "weights",
    [
        ([1] * 40 + [0] * 10, [0] * 10 + [1] * 40),
        ([3, 1, 0], [2, 7, 1]),
        ([1000, 5], [700, 6]),
        ([5], [6]),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(weights):
    def make_texts(counts):
        return pa.array(
            [
                "".join(f"w{trial}x{i} " * count for i, count in enumerate(counts))
                for trial in range(200)
            ]
        )

    left, right = (Bags.of(make_texts(counts), 1).signatures(125) for counts in weights)
    expected = sum(map(min, *weights)) / sum(map(max, *weights))
    assert (left == right).mean() == pytest.approx(expected, abs=0.01)
    assert (left == right).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        expected**5, abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_chunk():
    texts = pa.array([random_text(Random(1), 300), "", "short", "again " * 500])
    individual_signatures = [
        Bags.of(texts[i : i + 1], 5).signatures(125) for i in range(len(texts))
    ]
    assert np.array_equal(
        Bags.of(texts, 5).signatures(125), np.concatenate(individual_signatures)
    )


def test_exact_similarities_count_repeated_shingles():
    rng = Random(2)
    texts = [
        "",
        "a",
        random_text(rng, 3000),
        *(" ".join(rng.choices("ab", k=60)) for _ in range(6)),
    ]
    texts += [texts[2] + " more"]
    expected = np.array(
        [
            [weighted_jaccard(count_shingles(a), count_shingles(b)) for b in texts]
            for a in texts
        ]
    )
    bags = Bags.of(pa.array(texts), 5)
    all_indices = np.arange(len(texts))
    assert np.array_equal(similarity_matrix(bags, all_indices, all_indices), expected)
    assert np.array_equal(
        paired_similarities(bags, Bags.of(pa.array(texts[::-1]), 5)),
        expected[:, ::-1].diagonal(),
    )


def test_clusters_match_brute_force(spark, large_corpus):
    rng = Random(3)
    original, omitted_original, passage, window_words, boundary_words = (
        words(rng, count) for count in (120, 100, 80, 200, 104)
    )
    texts = [
        " ".join(original),
        *(replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(40)),
    ]
    texts += [
        replace_random_words(rng, omitted_original, rng.randint(1, 2))
        for _ in range(40)
    ]
    texts += [" ".join(passage + words(rng, rng.randint(8, 40))) for _ in range(30)]
    texts += [" ".join(window_words[start : start + 100]) for start in range(0, 100, 9)]
    # 100, 80 and 63 shingles give similarities exactly at the threshold (80/100) and just below it (63/80).
    texts += [" ".join(boundary_words[:count]) for count in (104, 84, 67)]
    texts += [
        "echo " * 100,
        "echo " * 90,
        "echo " * 30,
        "Two  words",
        "two\nwords",
        "two",
    ]
    rng.shuffle(texts)

    results = near_duplicate_classes(documents(spark, enumerate(texts))).collect()

    expected = brute_force_clusters(texts)
    cluster_sizes = Counter(expected.values())
    assert {row.doc_id: row.class_id for row in results} == expected
    assert all(row.class_size == cluster_sizes[row.class_id] for row in results)
    assert {row.doc_id for row in results if row.is_representative} == set(
        cluster_sizes
    )


def test_large_cluster_and_shared_passage_skip_tiled_comparison(spark, monkeypatch):
    rng = Random(4)
    original = words(rng, 120)
    passage = words(rng, 70)
    texts = [
        *(replace_random_words(rng, original, 2) for _ in range(400)),
        " ".join(original),
    ]
    texts += [" ".join(passage + words(rng, 30)) for _ in range(400)]
    monkeypatch.delattr(near_duplicates, "_compare_in_tiles")
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert collect_row_counts(clusters_df.select("class_size")) == {
        (401,): 401,
        (1,): 400,
    }


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    rows = edge_case_rows()
    docs_df = documents(spark, [*rows, (50, rows[8][1] + " and a little more")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df.select("doc_id", "text")) == Counter(
        rows[i] for i in (0, 2, 3, 4, 5, 6, 8, 10, 11)
    )
