"""Document quality scoring using pooled word vectors, a two-layer neural network, and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, expr, lit, xxhash64

from patchrank.llm.batches import (
    TEXT,
    with_computed_columns,
    to_list_array,
    unpack_list_array,
)
from patchrank.llm.random_indexing import WordVectors

_CALIBRATION_FRACTION = 0.2
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_SPARSITY = 1e-3


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, one ReLU hidden layer, and a logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_examples: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Train the quality classifier on ``labels``, which has ``doc_id`` and a ``quality`` of 0 or 1.

    Up to ``max_examples`` labelled documents are sampled by id hash. Pooling runs on the executors, so the driver
    collects feature vectors rather than texts. 20% is held out for temperature calibration, split by text hash so that
    duplicates cannot leak between the two sets.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Multiple labels for one id are averaged.
    If there are no labels, every score is 0.5.
    """
    targets = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sample_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    sampled = (
        targets.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    vectors_bc = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool_batch(batch: pa.Array) -> list[pa.Array]:
        pooled = vectors_bc.value.pool(batch)
        return [
            to_list_array(np.arange(len(batch) + 1) * pooled.shape[1], pooled.ravel())
        ]

    pooled = with_computed_columns(
        texts.withColumn("text_hash", xxhash64("text")),
        TEXT,
        "features ARRAY<FLOAT>",
        pool_batch,
    )
    deduplicated = pooled.groupBy("doc_id").agg(
        expr("min(struct(text_hash, target, features)) AS example")
    )
    examples = (
        deduplicated.select("example.*")
        .toArrow()
        .sort_by([("text_hash", "ascending"), ("target", "ascending")])
    )

    features = unpack_list_array(examples["features"].combine_chunks())[1].reshape(
        -1, vectors.pooled_size
    )
    target_values = examples["target"].to_numpy()
    is_holdout = examples["text_hash"].to_numpy() % 100 < 100 * _CALIBRATION_FRACTION
    network = train_network(
        features[~is_holdout], target_values[~is_holdout], seed=seed
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), target_values[is_holdout]
    )
    return QualityModel(vectors, replace(network, temperature=temperature))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of quality 1, using only the full ``text``.

    All rows are preserved, and identical texts get the same score. Null text is treated as empty and pools to a zero
    vector. An existing ``score`` column is overwritten, and empty input produces empty output.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            model_bc.value.network.probabilities(
                model_bc.value.vectors.pool(texts)
            ).round(6)
        ]

    return with_computed_columns(documents, TEXT, "score DOUBLE", score_batch)


def train_network(
    features: np.ndarray,
    targets: np.ndarray,
    hidden_units: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> Network:
    """Minimise L1-regularised cross-entropy using Adam, with random mini-batches and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    first_layer = rng.normal(0, np.sqrt(1 / num_features), (num_features, hidden_units))
    weights = [first_layer, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1)]
    if not len(features):
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    centre = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 1e-3
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(features), size=_BATCH_SIZE)
        inputs = (features[batch_indices] - centre) / scale
        hidden, logits = _forward(weights, inputs)
        logit_grads = (_sigmoid(logits) - targets[batch_indices]) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, weights[2]) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_grads,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient = gradient + _SPARSITY * np.sign(param)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, weights)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises held-out cross-entropy (Guo et al., ICML 2017), or 1 for empty input.

    Targets are smoothed towards 0.5 with one pseudo-count per class, so that a small, perfectly classified sample
    does not push every probability to 0 or 1.
    """
    if not len(logits):
        return 1.0
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + 2)
    candidates = np.geomspace(1 / 8, 8, 241)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - smoothed_targets * logits / t)
        for t in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
