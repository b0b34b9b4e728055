"""A quality classifier: pooled random-indexing word vectors, a two-layer network, and temperature calibration.

The word vectors are learned from the whole corpus and need no labels. The network is trained on a bounded sample of
labelled documents. A fifth of that sample is held out for temperature scaling of the network's logits
(Guo, Pleiss, Sun and Weinberger, 2017), so that scores can be interpreted as probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, first, xxhash64

from tallygraph.llm.arrays import to_list_array, flatten_values
from tallygraph.llm.frames import (
    Columns,
    compute_text_columns,
    sample_labels,
    sample_by_hash,
    text_score,
    text_or_empty,
)
from tallygraph.llm.learning import minimize, sigmoid
from tallygraph.llm.random_indexing import FEATURES, WordVectors
from tallygraph.workspace import scratch_scope

_HIDDEN_UNITS = 32
_STEPS, _BATCH_ROWS, _RATE = 2000, 128, 0.01
_CALIBRATION_MODULUS = 5
_TEMPERATURES = np.geomspace(1 / 8, 32, 161)


@dataclass(frozen=True)
class Network:
    """A network with one ReLU hidden layer and a linear output, applied to centred and scaled features."""

    centre: np.ndarray
    scale: float
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray) -> "Network":
        """Minimize cross entropy with L2 regularization on the weights. With no training rows, all logits are 0."""
        rng, (num_rows, num_features) = np.random.default_rng(0), features.shape
        centre = features.mean(axis=0) if num_rows else np.zeros(num_features)
        scale = max(float((features - centre).std()), 0.01) if num_rows else 1.0
        weights = rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS))
        parameters = (
            weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        network = cls(centre, scale, *parameters)

        def compute_gradients() -> list[np.ndarray]:
            batch_indices = rng.integers(num_rows, size=_BATCH_ROWS)
            inputs, hidden, logits = network._layers(features[batch_indices])
            logit_grads = (sigmoid(logits) - targets[batch_indices]) / _BATCH_ROWS
            hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
            return [
                inputs.T @ hidden_grads + network.hidden_weights / num_rows,
                hidden_grads.sum(axis=0),
                hidden.T @ logit_grads + network.output_weights / num_rows,
                logit_grads.sum(keepdims=True),
            ]

        minimize(parameters, compute_gradients, _STEPS if num_rows else 0, _RATE)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._layers(features)[-1]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document has label 1, using only its text."""

    vectors: WordVectors
    network: Network
    temperature: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null is treated as empty."""
        return text_score(
            lambda texts: sigmoid(
                self.network.logits(self.vectors.pool(texts)) / self.temperature
            ),
            text,
        )


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> QualityModel:
    """Fit word vectors on all ``documents`` and the classifier on at most ``max_examples`` labelled examples.

    ``labels`` has columns ``(doc_id, label)``; null labels and labels without a document are ignored. Identical texts
    are deduplicated and their labels averaged, so duplicates neither get extra weight nor leak between the training
    and calibration sets. With no examples, every score is 0.5.
    """
    vectors = WordVectors.fit(documents)

    def extract_features(texts: pa.Array) -> Columns:
        features = vectors.pool(texts).astype(np.float32)
        return {
            "features": to_list_array(
                features.ravel(), FEATURES * np.arange(len(texts) + 1)
            )
        }

    with scratch_scope(documents.sparkSession):
        labelled = documents.select("doc_id", "text").join(
            sample_labels(labels, max_examples), "doc_id"
        )
        keyed = labelled.select(xxhash64(text_or_empty()).alias("key"), "label", "text")
        featurized = compute_text_columns(
            keyed, extract_features, "features array<float>"
        )
        deduped = featurized.groupBy("key").agg(
            first("features").alias("features"), avg("label").alias("label")
        )
        examples = sample_by_hash(deduped, "key", max_examples).toArrow().sort_by("key")

    features = flatten_values(examples["features"]).reshape(-1, FEATURES)
    targets = examples["label"].to_numpy()
    is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_MODULUS == 0
    network = Network.fit(features[~is_holdout], targets[~is_holdout])
    return QualityModel(
        vectors,
        network,
        fit_temperature(network.logits(features[is_holdout]), targets[is_holdout]),
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes cross entropy. Return 1 if ``logits`` is empty.

    Targets are smoothed toward 0.5 with one pseudocount per label. Otherwise, a perfectly classified sample would
    drive the temperature to zero.
    """
    if not len(targets):
        return 1.0
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + 2)
    losses = [
        (np.logaddexp(0, logits / t) - smoothed_targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
