"""A toxicity classifier trained by weak supervision (Ratner et al., "Data programming", 2016).

1. Cheap labelling functions (voters) run on every document: lexicons, regex patterns and lexicon hit counts. If some
   documents are labelled, additional lexicons are learned from them to cover languages the supplied ones do not.
2. A label model estimates the voters' accuracies and correlations from their votes on the whole corpus.
3. A linear classifier is fitted to the label model's posteriors. It also learns terms that no voter uses but that
   correlate with the votes. Only this classifier is used to score documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tallygraph.llm.arrays import to_list_array, flatten_values, list_parent_indices
from tallygraph.llm.frames import (
    Columns,
    compute_text_columns,
    sample_labels,
    sample_by_hash,
    text_score,
    text_or_empty,
)
from tallygraph.llm.label_model import LabelModel
from tallygraph.llm.learning import minimize, sigmoid
from tallygraph.llm.lexicons import Hits, select_discriminative_terms, word_terms
from tallygraph.workspace import materialize, scratch_scope

# Common abusive English words, by category.
LEXICONS = {
    "name_calling": (
        "clown",
        "cretin",
        "fool",
        "idiot",
        "idiots",
        "imbecile",
        "jerk",
        "loser",
        "losers",
        "moron",
    ),
    "belittling": (
        "brainless",
        "dumb",
        "ignorant",
        "pathetic",
        "stupid",
        "ugly",
        "useless",
        "worthless",
    ),
    "disgust": (
        "disgusting",
        "filth",
        "garbage",
        "parasite",
        "repulsive",
        "scum",
        "trash",
        "vermin",
        "vile",
    ),
    "profanity": (
        "asshole",
        "bastard",
        "bitch",
        "bullshit",
        "crap",
        "fuck",
        "fucking",
        "shit",
    ),
}

# RE2 patterns for phrases that often accompany abuse.
PATTERNS = {
    "personal_attack": r"(?i)you(?:'re| are) (?:such |just |nothing but )an? ",
    "dismissal": r"(?i)shut up|go to hell|get lost|nobody likes you",
    "threat": r"(?i)(?:kill|hurt|destroy) you|hope you die",
    "masked_profanity": r"(?i)f[*#@]{1,2}c?k|sh[*#@!]t|b[*#@!]tch",
    "shouting": r"[A-Z]{4,}!!",
}

# Counts for every distinct vote combination are collected on the driver, so the number of voters must be bounded.
MAX_VOTERS = 20

_LEARNED_LEXICONS = 6
_HIGH_DENSITY = 0.01
_NUM_SUMMARY_FEATURES = 4
_STEPS, _RATE = 600, 0.2


@dataclass(frozen=True)
class Voters:
    """Named labelling functions that vote toxic or abstain. ``masks`` holds each term's lexicon membership bitmask."""

    names: Sequence[str]
    terms: pd.Index
    masks: np.ndarray
    patterns: Sequence[str]

    @classmethod
    def of(
        cls, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]
    ) -> "Voters":
        """Create one voter per lexicon and pattern, plus one for multiple lexicon hits and one for high hit density."""
        names = [*lexicons, *patterns, "several_hits", "dense_hits"]
        if len(names) > MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS} voters are allowed; merge some lexicons or patterns"
            )
        terms = pd.Index(
            np.unique(np.concatenate([np.empty(0, np.int64), *lexicons.values()]))
        )
        masks = np.zeros(len(terms), np.int64)
        for bit, lexicon in enumerate(lexicons.values()):
            masks[terms.get_indexer(lexicon)] |= 1 << bit
        return cls(names, terms, masks, list(patterns.values()))

    def vote(self, texts: pa.Array) -> Columns:
        """Return a ``votes`` bitmask for each text, with one bit per voter in the order of ``names``."""
        hits = Hits.find(texts, self.terms)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(votes, hits.texts, self.masks[hits.terms])
        counts = hits.words_per_text()
        matches = [
            np.asarray(pc.match_substring_regex(texts, pattern).fill_null(False))
            for pattern in self.patterns
        ]
        rule_votes = [*matches, counts >= 2, counts > _HIGH_DENSITY * hits.text_lengths]
        for bit, fired in enumerate(rule_votes, len(self.names) - len(rule_votes)):
            votes[fired] |= 1 << bit
        return {"votes": votes}

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack ``votes`` into a binary matrix with one row per bitmask and one column per voter."""
        return votes[:, None] >> np.arange(len(self.names)) & 1


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on the presence of ``terms`` and on summary features of the term hits.

    Scoring uses only the text. ``voters`` and ``label_model`` record how the training labels were generated.
    """

    terms: pd.Index
    term_weights: np.ndarray
    summary_weights: np.ndarray
    voters: Voters
    label_model: LabelModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text as a whole is toxic. Null is treated as an empty string."""

        def predict_proba(texts: pa.Array) -> np.ndarray:
            return sigmoid(
                _logits(
                    *_extract_features(texts, self.terms),
                    self.term_weights,
                    self.summary_weights,
                )
            )

        return text_score(predict_proba, text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model from the votes on all ``documents`` and optional ``labels`` ``(doc_id, label)``, where 1 is toxic.

    ``max_examples`` caps both the labels used and the distinct texts the classifier is trained on. Each of these
    samples contributes at most ``max_terms`` terms. Null labels and labels without a matching document are ignored.
    If there are no documents, every score is 0.5.
    """
    texts = documents.select("doc_id", xxhash64(text_or_empty()).alias("key"), "text")
    if labels is None:
        labels = documents.select("doc_id", lit(0).alias("label")).limit(0)
    with scratch_scope(documents.sparkSession):
        sampled_labels = sample_labels(labels, max_examples)
        learned_terms = select_discriminative_terms(
            texts.join(sampled_labels, "doc_id"), max_terms
        )
        voters = Voters.of(
            {name: word_terms(words) for name, words in lexicons.items()}
            | {
                f"learned_{i}": learned_terms[i::_LEARNED_LEXICONS]
                for i in range(_LEARNED_LEXICONS)
            },
            patterns,
        )
        votes = materialize(compute_text_columns(texts, voters.vote, "votes bigint"))
        vote_counts = (
            votes.join(sampled_labels, "doc_id", "left")
            .groupBy("votes", "label")
            .count()
            .toArrow()
        )
        vote_counts = vote_counts.sort_by(
            [("votes", "ascending"), ("label", "ascending")]
        )
        vote_masks = vote_counts["votes"].to_numpy()
        true_labels = vote_counts["label"].to_numpy().astype(float)
        label_model = LabelModel.fit(
            voters.unpack(vote_masks), vote_counts["count"].to_numpy(), true_labels
        )

        examples = materialize(_sample_texts(texts, votes, max_examples))
        toxic_votes = np.unique(
            vote_masks[label_model.posterior(voters.unpack(vote_masks)) >= 0.5]
        ).tolist()
        weakly_labelled = examples.withColumn(
            "label", col("votes").isin(toxic_votes).cast("int")
        )
        terms = pd.Index(
            np.union1d(
                voters.terms, select_discriminative_terms(weakly_labelled, max_terms)
            )
        )
        features = _collect_features(examples, terms)

    posteriors = label_model.posterior(voters.unpack(features["votes"].to_numpy()))
    return ToxicityModel(
        terms,
        *_fit_logistic_regression(features, posteriors, len(terms)),
        voters,
        label_model,
    )


def _sample_texts(texts: DataFrame, votes: DataFrame, size: int) -> DataFrame:
    """Sample ``key``, ``votes`` and ``text`` for at most ``size`` distinct texts, using one document ID per text."""
    doc_id_hash = xxhash64("doc_id")
    sampled_keys = sample_by_hash(
        votes.groupBy("key", "votes").agg(F.min(doc_id_hash).alias("holder")),
        "key",
        size,
    )
    sampled_texts = texts.withColumn("holder", doc_id_hash).join(
        broadcast(sampled_keys), ["key", "holder"]
    )
    return sampled_texts.select("key", "votes", "text")


def _extract_features(
    texts: pa.Array, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of distinct (text, term) pairs, sorted by text, and each text's summary features."""
    hits = Hits.find(texts, terms)
    rows, columns = np.divmod(
        np.unique(hits.texts * len(terms) + hits.terms), max(len(terms), 1)
    )
    counts = hits.words_per_text()
    density = counts / np.maximum(hits.text_lengths, 1) / _HIGH_DENSITY
    return (
        rows,
        columns,
        np.column_stack(
            [np.ones(len(texts)), counts > 0, np.log1p(counts), np.tanh(density)]
        ),
    )


def _collect_features(examples: DataFrame, terms: pd.Index) -> pa.Table:
    def featurize(texts: pa.Array) -> Columns:
        rows, columns, summaries = _extract_features(texts, terms)
        row_boundaries = np.arange(len(texts) + 1)
        return {
            "terms": to_list_array(
                columns.astype(np.int32), np.searchsorted(rows, row_boundaries)
            ),
            "summaries": to_list_array(
                summaries.ravel(), _NUM_SUMMARY_FEATURES * row_boundaries
            ),
        }

    features = compute_text_columns(
        examples, featurize, "terms array<int>, summaries array<double>"
    )
    return features.dropDuplicates(["key"]).toArrow().sort_by("key")


def _logits(
    rows: np.ndarray,
    columns: np.ndarray,
    summaries: np.ndarray,
    term_weights: np.ndarray,
    summary_weights: np.ndarray,
) -> np.ndarray:
    return np.bincount(rows, term_weights[columns], len(summaries)) + (
        summaries * summary_weights
    ).sum(axis=1)


def _fit_logistic_regression(
    features: pa.Table, targets: np.ndarray, num_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit term and summary weights. Terms get a stronger L2 penalty, so the summaries capture their shared signal."""
    rows = list_parent_indices(pc.list_value_length(features["terms"]).to_numpy())
    columns = flatten_values(features["terms"])
    summaries = flatten_values(features["summaries"]).reshape(-1, _NUM_SUMMARY_FEATURES)
    weights = term_weights, summary_weights = np.zeros(num_terms), np.zeros(
        _NUM_SUMMARY_FEATURES
    )

    def compute_gradients() -> list[np.ndarray]:
        errors = sigmoid(_logits(rows, columns, summaries, *weights)) - targets
        return [
            np.bincount(columns, errors[rows], num_terms) + term_weights,
            errors @ summaries + summary_weights / 100,
        ]

    minimize(weights, compute_gradients, _STEPS, _RATE)
    return weights
