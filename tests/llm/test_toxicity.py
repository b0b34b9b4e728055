"""Tests for toxicity classification. All abusive text here is synthetic."""

import zlib
from random import Random

import numpy as np
import pytest

from tallygraph.llm import jobs
from tallygraph.llm.label_model import LabelModel
from tallygraph.llm.lexicons import select_discriminative_terms, word_terms
from tallygraph.llm.toxicity import LEXICONS, fit_toxicity
from tallygraph.sources.tables import read_table
from tests import tables
from tests.llm.corpus import documents, edge_case_rows, random_text, words
from tests.support import create_dataframe

LEXICON_WORDS = [word for lexicon in LEXICONS.values() for word in lexicon]
OUT_OF_LEXICON_WORDS = [f"grxq{suffix}" for suffix in ("a", "en", "ung", "ito")]


def random_text_with_insults(rng: Random, insults: list[str]) -> str:
    tokens = words(rng, 60) + insults
    return " ".join(rng.sample(tokens, len(tokens)))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.02, 0.05, 0.01, 0.2]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.01)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T], abs=0.05
    )
    assert model.correlations[4, 5] > 0.9 > 0.1 > abs(model.correlations[0, 1])
    assert model.parents[5] == 4 or model.parents[4] == 5
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 < 0.9 < independent_posterior


def test_learned_lexicon_includes_insults_but_not_benign_words_from_duplicates(spark):
    rng = Random(1)
    examples = [(random_text_with_insults(rng, []), 0) for _ in range(200)] + [
        (random_text_with_insults(rng, ["grxqa"]), 1) for _ in range(20)
    ]
    examples += [("some harmless neighbours around an insult grxqa", 1)] * 100
    learned_terms = set(
        select_discriminative_terms(
            create_dataframe(spark, "text string, label int", examples), 100
        )
    )
    assert word_terms(["grxqa"])[0] in learned_terms
    assert learned_terms.isdisjoint(word_terms(["harmless", "neighbours", "ba"]))


def test_weakly_supervised_classifier_generalizes_beyond_lexicons(spark):
    rng = Random(2)
    texts = [random_text_with_insults(rng, []) for _ in range(300)]
    texts += [
        random_text_with_insults(
            rng, [*rng.sample(LEXICON_WORDS, 3), rng.choice(OUT_OF_LEXICON_WORDS)]
        )
        for _ in range(60)
    ]
    model = fit_toxicity(documents(spark, enumerate(texts)), max_examples=300)
    unseen_df = documents(
        spark,
        enumerate(
            [
                random_text_with_insults(rng, []),
                random_text_with_insults(rng, LEXICON_WORDS[:3]),
                random_text_with_insults(rng, OUT_OF_LEXICON_WORDS),
            ]
        ),
    )
    assert dict(unseen_df.select("doc_id", model.score() >= 0.7).collect()) == {
        0: False,
        1: True,
        2: True,
    }


def test_classifier_learns_new_vocabulary_from_labels_despite_edge_case_rows(spark):
    rng, edge_cases = Random(3), edge_case_rows()
    rows = [
        (
            100 + n,
            random_text_with_insults(
                rng, rng.choices(OUT_OF_LEXICON_WORDS, k=3) if n % 5 == 0 else []
            ),
        )
        for n in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows[:150]] + [
        (6, 0),
        (6, 0),
        (3, None),
        (None, 1),
        (999, 1),
    ]
    toxic_suffix_row = (
        50,
        f"{random_text(rng, 30_000)} {' '.join(OUT_OF_LEXICON_WORDS * 100)}",
    )
    docs_df = documents(spark, [*rows, *edge_cases, toxic_suffix_row])

    model = fit_toxicity(
        docs_df, create_dataframe(spark, "doc_id bigint, label int", labels)
    )

    scored_rows = docs_df.select("doc_id", model.score()).collect()
    assert len(scored_rows) == len(rows + edge_cases) + 1
    assert {doc_id for doc_id, score in scored_rows if score >= 0.7} == {
        50,
        *range(100, 400, 5),
    }


def test_training_labels_exclude_held_out_split(spark, sample_dir):
    expected = [
        row
        for row in tables.read(sample_dir, "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 != 1
    ]
    labels_df = jobs.training_labels(spark, sample_dir, "toxic")
    assert dict(labels_df.collect()) == {
        row["doc_id"]: row["toxic"] for row in expected
    }


def test_held_out_false_positive_rate_and_recall_meet_thresholds(spark, sample_dir):
    scored_df = jobs.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = (
        scored_df.where("held_out").toPandas().groupby("toxic").predicted.mean()
    )
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.7
