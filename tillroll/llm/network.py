"""A two-layer neural network for binary classification, small enough to train on a sample in NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillroll.llm.labelled import sigmoid

_TRAINING_STEPS = 3_000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001


class Network(NamedTuple):
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> Network:
        """Compute the gradients of the mean cross-entropy loss by backpropagation."""
        hidden = self.hidden(inputs)
        output_grad = (
            sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        hidden_grad = np.outer(output_grad, self.output_weights) * (hidden > 0)
        return Network(
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad,
            output_grad.sum(keepdims=True),
        )


def train_network(inputs: np.ndarray, labels: np.ndarray, hidden_units: int) -> Network:
    """Train the network with Adam and a fixed seed. With no training rows, it always outputs a logit of 0."""
    rng = np.random.default_rng(0)
    initial_weights = rng.normal(
        0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden_units)
    )
    network = Network(
        initial_weights, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1)
    )
    if not len(labels):
        return network
    mean = inputs.mean(axis=0)
    scale = inputs.std(axis=0) + 1e-3
    standardized = (inputs - mean) / scale
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(
            standardized[batch_indices], labels[batch_indices]
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    # Fold the standardization into the first layer so the trained network accepts unscaled inputs.
    weights = network.hidden_weights / scale[:, None]
    return network._replace(
        hidden_weights=weights, hidden_biases=network.hidden_biases - mean @ weights
    )
