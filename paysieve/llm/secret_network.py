"""A character-level CNN that scores a candidate secret together with its left and right context."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from paysieve.llm.learning import Weights, init_layer_weights, sigmoid
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 24, 48, 8

_WINDOW_CHARS = BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS
_ALPHABET = 128
_EMBEDDING = 10
_KERNEL = 5
_FILTERS = 32
_HIDDEN_UNITS = 32
_VALUE_END = BEFORE_CHARS + VALUE_CHARS
# Filter outputs are pooled separately over the left context, the start of the value, the value and the right context.
_REGIONS = (
    slice(0, BEFORE_CHARS - _KERNEL + 1),
    slice(BEFORE_CHARS - _KERNEL + 1, BEFORE_CHARS + 1),
    slice(BEFORE_CHARS + 1, _VALUE_END),
    slice(_VALUE_END, None),
)
_WINDOWS_PER_BATCH = 256


def encode_candidate_windows(before: str, value: str, after: str) -> list[bytes]:
    """Encode a candidate as fixed-width ASCII windows, using as many as needed to cover the whole value."""
    left = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
    right = after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
    last_start = max(len(value) - VALUE_CHARS, 0)
    chunks = (
        value[start : start + VALUE_CHARS]
        for start in (*range(0, last_start, VALUE_CHARS), last_start)
    )
    return [
        (left + chunk.ljust(VALUE_CHARS, "\0") + right).encode("ascii", "replace")
        for chunk in chunks
    ]


def encode(candidates: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of character codes with one row per window, and the candidate index of each row."""
    windows_by_candidate = [
        encode_candidate_windows(*candidate) for candidate in candidates
    ]
    matrix = np.frombuffer(
        b"".join(window for windows in windows_by_candidate for window in windows),
        np.uint8,
    ).reshape(-1, _WINDOW_CHARS)
    return matrix, np.repeat(
        np.arange(len(windows_by_candidate)),
        [len(windows) for windows in windows_by_candidate],
    )


@dataclass
class CharacterNetwork:
    """A binary classifier with character embeddings, a ReLU convolution, per-region pooling and one hidden layer."""

    weights: Weights

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharacterNetwork:
        """Create a network with randomly initialized weights."""
        weights = {
            "embedding": rng.normal(0, 0.5, (_ALPHABET, _EMBEDDING)),
            "filters": init_layer_weights(rng, _KERNEL * _EMBEDDING, _FILTERS),
            "filter_bias": np.zeros(_FILTERS),
            "hidden": init_layer_weights(
                rng, (len(_REGIONS) + 1) * _FILTERS, _HIDDEN_UNITS
            ),
            "hidden_bias": np.zeros(_HIDDEN_UNITS),
            "output": rng.normal(0, 0.05, _HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: weight.astype(np.float32) for name, weight in weights.items()}
        )

    def _layers(self, characters: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        embedded = (
            weights["embedding"].take(characters, axis=0).reshape(len(characters), -1)
        )
        patches = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        patches = patches.reshape(-1, _KERNEL * _EMBEDDING)
        activations = np.maximum(
            patches @ weights["filters"] + weights["filter_bias"], 0
        )
        activations = activations.reshape(len(characters), -1, _FILTERS)
        max_pooled = [activations[:, region].max(axis=1) for region in _REGIONS]
        pooled = np.hstack(
            [*max_pooled, activations[:, BEFORE_CHARS:_VALUE_END].mean(axis=1)]
        )
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return (
            patches,
            activations,
            pooled,
            hidden,
            hidden @ weights["output"] + weights["output_bias"],
        )

    def logits(self, candidates: list[tuple[str, str, str]]) -> np.ndarray:
        """Return the log odds that each ``(before, value, after)`` is a secret, as the maximum over its windows."""
        characters, candidate_idx = encode(candidates)
        max_logits = np.full(len(candidates), -np.inf)
        for start in range(0, len(candidate_idx), _WINDOWS_PER_BATCH):
            rows = slice(start, start + _WINDOWS_PER_BATCH)
            np.maximum.at(
                max_logits, candidate_idx[rows], self._layers(characters[rows])[-1]
            )
        return max_logits

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss over a batch of encoded windows."""
        weights = self.weights
        patches, activations, pooled, hidden, logits = self._layers(inputs)
        logit_grads = (sigmoid(logits) - labels.astype(logits.dtype)) / len(labels)
        hidden_grads = np.outer(logit_grads, weights["output"]) * (hidden > 0)
        *max_pool_grads, mean_pool_grads = np.split(
            (hidden_grads @ weights["hidden"].T)[:, None], len(_REGIONS) + 1, axis=2
        )

        activation_grads = np.zeros_like(activations)
        for region, grad in zip(_REGIONS, max_pool_grads):
            np.put_along_axis(
                activation_grads[:, region],
                activations[:, region].argmax(axis=1)[:, None],
                grad,
                axis=1,
            )
        activation_grads[:, BEFORE_CHARS:_VALUE_END] += mean_pool_grads / VALUE_CHARS
        activation_grads = (activation_grads * (activations > 0)).reshape(-1, _FILTERS)

        patch_grads = (activation_grads @ weights["filters"].T).reshape(
            len(inputs), -1, _KERNEL, _EMBEDDING
        )
        embedded_grads = np.zeros((*inputs.shape, _EMBEDDING), activations.dtype)
        for offset in range(_KERNEL):
            embedded_grads[:, offset : offset + activations.shape[1]] += patch_grads[
                :, :, offset
            ]
        columns = embedded_grads.reshape(-1, _EMBEDDING).T
        return {
            "embedding": np.column_stack(
                [np.bincount(inputs.ravel(), column, _ALPHABET) for column in columns]
            ),
            "filters": patches.T @ activation_grads,
            "filter_bias": activation_grads.sum(axis=0),
            "hidden": pooled.T @ hidden_grads,
            "hidden_bias": hidden_grads.sum(axis=0),
            "output": logit_grads @ hidden,
            "output_bias": logit_grads.sum(keepdims=True),
        }
