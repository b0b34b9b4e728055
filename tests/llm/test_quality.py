from random import Random

import numpy as np
import pytest

from tallygraph.llm import jobs
from tallygraph.llm.learning import sigmoid
from tallygraph.llm.quality import Network, fit_temperature, fit_quality
from tallygraph.llm.random_indexing import DIMENSIONS, WordVectors
from tallygraph.sources.tables import read_table
from tests.llm.corpus import documents, edge_case_rows, random_text, words
from tests.support import create_dataframe


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).uniform(-1, 1, (3000, 2))
    targets = (features.prod(axis=1) > 0).astype(float)
    network = Network.fit(features[:2000], targets[:2000])
    assert ((network.logits(features[2000:]) > 0) == targets[2000:]).mean() > 0.95


@pytest.mark.parametrize("overconfidence", [0.5, 4.0])
def test_temperature_scaling_corrects_miscalibrated_logits(overconfidence):
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(overconfidence * logits, targets) == pytest.approx(
        overconfidence, rel=0.06
    )


def test_words_in_same_context_have_similar_vectors(spark):
    docs_df = documents(
        spark,
        enumerate(
            ["we drink tea daily", "we drink coffee daily", "loud green engines stall"]
        ),
    )
    query_words = (
        create_dataframe(spark, "text string", [("tea",), ("coffee",), ("engines",)])
        .toArrow()["text"]
        .combine_chunks()
    )
    tea, coffee, engines = WordVectors.fit(docs_df).pool(query_words)[:, :DIMENSIONS]
    assert tea @ coffee > tea @ engines + 0.25


def test_fit_and_score_handle_edge_case_documents_and_labels(spark):
    rng, edge_cases = Random(3), edge_case_rows()
    rows = [
        (100 + n, "$$$ ".join(words(rng, 40)) if n % 2 else random_text(rng, 40))
        for n in range(120)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows[:80]] + [
        (6, 1),
        (6, 0),
        (0, 0),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    docs_df = documents(spark, rows + edge_cases)

    model = fit_quality(
        docs_df,
        create_dataframe(spark, "doc_id bigint, label int", labels),
        max_examples=60,
    )
    results = docs_df.select("doc_id", "text", model.score().alias("p")).collect()

    scores = {row.text: row.p for row in results}
    assert len(results) == len(rows + edge_cases) and all(
        0 <= row.p <= 1 for row in results
    )
    assert all((scores[text] >= 0.5) == (doc_id % 2 == 0) for doc_id, text in rows[80:])
    assert all(row.p == pytest.approx(scores[row.text or ""]) for row in results)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = fit_quality(
        docs_df, create_dataframe(spark, "doc_id bigint, label int", [])
    )
    assert [
        score for (score,) in docs_df.select(model.score()).collect()
    ] == pytest.approx([0.5, 0.5])


def test_held_out_predictions_are_accurate_and_calibrated_on_sample_data(
    spark, sample_dir
):
    scored_df = jobs.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02
