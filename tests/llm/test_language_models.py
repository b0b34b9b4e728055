import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallygraph.llm import jobs
from tallygraph.llm.ppm import END, START, PpmModel
from tallygraph.llm.unigrams import unigram_scores
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    spaced_words,
)
from tests.support import create_dataframe


def train_reference_ppm(train_texts: list[str | None], order: int):
    """Train a textbook prediction by partial matching (PPM) model with byte exclusion and return its scoring function."""

    def iter_ngrams(text):
        padded = START * order + (text or "").encode() + END
        return (
            padded[start : start + order + 1] for start in range(len(padded) - order)
        )

    context_counts = defaultdict(Counter)
    for ngram in (ngram for text in train_texts for ngram in iter_ngrams(text)):
        for start in range(order + 1):
            context_counts[ngram[start:-1]][ngram[-1]] += 1

    @cache
    def compute_probability(ngram):
        excluded, escape_prob = set(), 1.0
        for start in range(order + 1):
            symbol_counts = {
                symbol: count
                for symbol, count in context_counts[ngram[start:-1]].items()
                if symbol not in excluded
            }
            denominator = sum(symbol_counts.values()) + len(symbol_counts)
            if ngram[-1] in symbol_counts:
                return escape_prob * symbol_counts[ngram[-1]] / denominator
            escape_prob *= len(symbol_counts) / denominator if symbol_counts else 1
            excluded |= set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        log10(compute_probability(ngram)) for ngram in iter_ngrams(text)
    )


def reference_ngram_scores(train_texts: list[str | None], text: str | None) -> tuple:
    train_counts = Counter(
        token
        for train_text in train_texts
        for token in [*spaced_words(train_text), None]
    )
    token_counts = [train_counts[token] for token in [*spaced_words(text), None]]
    score = sum(log10(count + 1) for count in token_counts) - len(token_counts) * log10(
        train_counts.total() + len(train_counts) + 1
    )
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        train_counts.total(),
        pytest.approx(score),
    )


@pytest.mark.parametrize("order", [0, 4])
def test_ppm_scores_match_reference(spark, large_corpus, order):
    rng = Random(1)
    train_texts = [random_text(rng, 50) for _ in range(20)] + [
        "abracadabra",
        "abracadabra",
        None,
    ]
    texts = [
        *train_texts[-4:],
        "",
        "abracadabrx",
        "UNSEEN \U0001f9fe\x00",
        random_text(rng, 80),
    ]
    model = PpmModel.fit(documents(spark, enumerate(train_texts)), order)
    results = model.score(documents(spark, enumerate(texts))).sort("doc_id").collect()
    reference_scorer = train_reference_ppm(train_texts, order)
    assert [row.score for row in results] == pytest.approx(
        [reference_scorer(text) for text in texts]
    )
    assert [row.n_symbols for row in results] == [
        len((text or "").encode()) + 1 for text in texts
    ]


def test_ppm_probabilities_sum_to_one_per_context(spark):
    model = PpmModel.fit(
        documents(spark, [(1, "abracadabra"), (2, "cabaret")]), order=3
    )
    contexts = [b"abr", b"xbr", b"xyz", START * 3]
    keys = [
        (int.from_bytes(context + bytes([byte]), "little"),)
        for context in contexts
        for byte in range(256)
    ]
    scores_df = model.log_probabilities(create_dataframe(spark, "key bigint", keys))
    totals = (
        scores_df.groupBy(col("key") % 256**3)
        .agg(F.sum(F.pow(10, "score")).alias("total"))
        .collect()
    )
    assert [row.total for row in totals] == pytest.approx([1] * len(contexts))


def test_models_handle_empty_training_data(spark):
    docs_df = documents(spark, [(1, "a b")])
    empty_df = documents(spark, [])
    assert PpmModel.fit(empty_df).score(docs_df).first().score == pytest.approx(
        4 * log10(1 / 256)
    )
    assert tuple(unigram_scores(empty_df, docs_df).first())[2:] == (3, 0, 0, 0.0)


def test_unigram_scores_match_reference(spark, large_corpus):
    rng = Random(2)
    texts = [
        None,
        "",
        "The the THE\u00a0end",
        *(random_text(rng, 60) for _ in range(20)),
    ]
    scores_df = unigram_scores(
        documents(spark, enumerate(texts[:15])), documents(spark, enumerate(texts))
    )
    assert [tuple(row)[2:] for row in scores_df.sort("doc_id").collect()] == [
        reference_ngram_scores(texts[:15], t) for t in texts
    ]


def test_job_holds_out_one_seventh_and_scores_edge_case_rows(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *((n, random_text(Random(n), 20).upper()) for n in range(20, 40)),
    ]
    create_dataframe(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    results = jobs.language_model_scores(spark, str(tmp_path)).collect()

    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    train_texts = [
        lower_ascii(text) for doc_id, text in rows if doc_id not in held_out_ids
    ]
    texts = {
        (doc_id, len((text or "").encode()) + 1): lower_ascii(text)
        for doc_id, text in rows
    }
    reference_scorer = train_reference_ppm(train_texts, 4)
    assert held_out_ids and len(results) == len(rows)
    for row in results:
        text = texts[row.doc_id, row.n_symbols]
        assert tuple(row)[1:7] == (
            row.doc_id in held_out_ids,
            *reference_ngram_scores(train_texts, text),
            pytest.approx(reference_scorer(text)),
        )
