"""A quality classifier: pooled word vectors, a two-layer network and temperature scaling.

Word vectors are fitted on the whole corpus. The network is fitted in a single task on a bounded sample
of labelled documents. Scoring needs no shuffle if the vectors can be broadcast, and falls back to a
join otherwise. A score depends only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from paysieve.functions.arrow import to_matrix
from paysieve.functions.draws import DEFAULT_SEED, random_key
from paysieve.functions.literals import with_sql_columns, to_named_columns
from paysieve.llm.frames import fit_in_one_task, make_text_udf, unique_column_name
from paysieve.llm.learning import (
    Weights,
    fit_temperature,
    init_layer_weights,
    sigmoid,
    train,
)
from paysieve.llm.word_vectors import (
    MAX_BROADCAST_BYTES,
    POOLED_SIZE,
    DistributedWordVectors,
    WordVectorLookup,
    fit_word_vectors,
    pool_word_vectors,
    with_pooled_vectors,
)
from paysieve.runtime import materialize, ship_module_to_executors

ship_module_to_executors(__name__)

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.3

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 2000
_CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A network with standardized inputs, one ReLU hidden layer and a single output logit."""

    centers: np.ndarray | float
    spreads: np.ndarray | float
    weights: Weights

    @classmethod
    def untrained(
        cls, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> TwoLayerNetwork:
        """Initialize a network that standardizes these inputs and predicts the smoothed class prior for every text."""
        scaling = (
            (inputs.mean(axis=0), inputs.std(axis=0) + 1e-3)
            if len(labels)
            else (0.0, 1.0)
        )
        weights = {
            "hidden": init_layer_weights(rng, POOLED_SIZE, _HIDDEN_UNITS),
            "hidden_bias": np.zeros(_HIDDEN_UNITS),
            "output": np.zeros(_HIDDEN_UNITS),
            "output_bias": np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
        }
        return cls(*scaling, weights)

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = (inputs - self.centers) / self.spreads
        hidden = np.maximum(
            scaled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return (
            scaled,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return self._layers(inputs)[-1]

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean log loss."""
        scaled, hidden, logits = self._layers(inputs)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.weights["output"]) * (hidden > 0)
        return {
            "hidden": scaled.T @ hidden_errors,
            "hidden_bias": hidden_errors.sum(axis=0),
            "output": errors @ hidden,
            "output_bias": errors.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its word vectors grow with the vocabulary and are tied to the session that fitted them."""

    word_vectors: WordVectorLookup | DistributedWordVectors
    network: TwoLayerNetwork
    temperature: float


def _predict_probabilities(
    network: TwoLayerNetwork, temperature: float, pooled: np.ndarray
) -> np.ndarray:
    """Return each text's probability of high quality, rounded to hide floating-point noise that varies with batch size."""
    return sigmoid(network.logits(pooled) / temperature).round(10)


def _sample_training_rows(
    docs: DataFrame,
    labels: DataFrame,
    word_vectors: WordVectorLookup | DistributedWordVectors,
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``max_rows`` documents, each with its ``pooled`` vector, ``label`` and random sort key ``turn``."""
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_named_columns(label="double(avg(quality))"))
    )
    matched_labels = with_sql_columns(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi"),
        turn=random_key("doc_id", "training", seed),
    )
    sample = materialize(matched_labels.orderBy("turn").limit(max_rows))
    rows = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    rows = with_pooled_vectors(
        rows,
        word_vectors,
        "pooled",
        lambda pooled: list(pooled.astype(np.float32)),
        "array<float>",
    )
    return rows.groupBy("turn", "label").agg(*to_named_columns(pooled="min(pooled)"))


def _fit_network(batches: list[pa.RecordBatch], seed: int) -> tuple[dict, float]:
    """Fit the network on the training rows and return its fields and calibration temperature."""
    inputs = np.vstack(
        [
            np.zeros((0, POOLED_SIZE), np.float32),
            *(to_matrix(batch["pooled"]) for batch in batches),
        ]
    )
    targets = np.hstack([[], *(batch["label"].to_numpy() for batch in batches)])
    rng = np.random.default_rng(seed)
    network = TwoLayerNetwork.untrained(inputs, targets, rng)
    if len(set(targets)) < 2:
        return vars(network), 1.0
    holdout_mask = np.zeros(len(targets), bool)
    for class_mask in (targets < 0.5, targets >= 0.5):
        holdout_mask[
            np.flatnonzero(class_mask)[_CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY]
        ] = True
    train(
        network,
        inputs[~holdout_mask],
        targets[~holdout_mask],
        rng,
        _TRAINING_STEPS,
        rate=0.005,
        decay=0.001,
    )
    return vars(network), fit_temperature(
        network.logits(inputs[holdout_mask]), targets[holdout_mask]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> QualityModel:
    """Fit a classifier on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Up to ``max_training_rows`` labelled documents are sampled, with a fifth held out for calibration.
    Null, invalid and unmatched labels are ignored, and multiple labels for a document are averaged.
    If several texts share an id, only one is used. Unless both classes are present, every text scores
    the smoothed positive rate, which is 0.5 with no labels. Word vectors larger than
    ``max_broadcast_bytes`` are joined to the texts instead of broadcast, giving the same scores.
    """
    word_vectors = fit_word_vectors(docs, max_broadcast_bytes)
    training_rows = _sample_training_rows(
        docs, labels, word_vectors, max_training_rows, seed
    )
    network_fields, temperature = fit_in_one_task(
        training_rows, "turn", partial(_fit_network, seed=seed)
    )
    return QualityModel(word_vectors, TwoLayerNetwork(**network_fields), temperature)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the calibrated probability that the whole text is high quality. Null text is scored as empty.

    Requires broadcast word vectors; ``with_quality_score`` works with any model.
    """
    word_vectors = model.word_vectors
    predict = partial(_predict_probabilities, model.network, model.temperature)
    if not isinstance(word_vectors, WordVectorLookup):
        raise TypeError(
            "this model's word vectors are too large to broadcast; use with_quality_score"
        )
    return make_text_udf(
        lambda texts: predict(pool_word_vectors(word_vectors, texts)), "double"
    )(text)


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or overwrite ``output_col`` with each text's ``quality_score``. Supports any vocabulary size."""
    predict = partial(_predict_probabilities, model.network, model.temperature)
    return with_pooled_vectors(docs, model.word_vectors, output_col, predict, "double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        with_quality_score(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )
