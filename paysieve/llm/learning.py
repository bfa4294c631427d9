"""Train and calibrate small NumPy networks on a bounded set of labelled rows."""

from __future__ import annotations

from typing import Protocol

import numpy as np

from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

Weights = dict[str, np.ndarray]


class Network(Protocol):
    """A binary classifier that computes the gradient of its mean log loss."""

    weights: Weights

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> Weights: ...


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, fan_out: int
) -> np.ndarray:
    """Return He-initialized weights, which preserve variance through a ReLU."""
    return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out))


def train(
    network: Network,
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    steps: int,
    rate: float,
    decay: float = 0.0,
    batch_rows: int = 64,
) -> None:
    """Fit the weights in place with Adam, an L2 penalty of ``decay`` and a learning rate that decays linearly to 0."""
    first_moments = {
        name: np.zeros_like(weight) for name, weight in network.weights.items()
    }
    second_moments = {
        name: np.zeros_like(weight) for name, weight in network.weights.items()
    }
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=batch_rows)
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(
            inputs[batch_idx], labels[batch_idx]
        ).items():
            gradient = gradient + decay * network.weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            network.weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits, or 1 if there are no rows.

    As in Platt scaling, labels are smoothed according to the sample size, so that a small, perfectly
    classified sample does not make the model overconfident.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)

    def loss(temperature: float) -> float:
        return float(
            np.mean(
                np.logaddexp(0, logits / temperature) - targets * logits / temperature
            )
        )

    return float(min(np.geomspace(0.1, 10, 201), key=loss))
