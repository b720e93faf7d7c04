"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 64
TRAINING_STEPS = 2000
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.002

# Every Nth example is held out from training to fit the temperature.
CALIBRATION_STRIDE = 5

_TEMPERATURE_GRID = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    """Hidden layer weights and biases, followed by output layer weights and bias."""
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.scale)[1]


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train and calibrate a network on pre-shuffled examples with 0/1 labels.

    If either class is missing, the model always predicts the smoothed positive rate (0.5 for empty
    input).
    """
    num_features = features.shape[1]
    num_positive = labels.sum()
    if num_positive in (0, len(labels)):
        log_odds = np.log([(num_positive + 1) / (len(labels) - num_positive + 1)])
        constant_params = [
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            log_odds,
        ]
        return Network(np.zeros(num_features), np.ones(num_features), constant_params)

    is_holdout = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 1e-6
    params = _train((features[~is_holdout] - mean) / std, labels[~is_holdout], seed)
    network = Network(mean, std, params)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature with the lowest log loss (Guo, Pleiss, Sun and Weinberger, 2017).

    Targets are smoothed as in Platt (1999) to avoid overconfidence from a few easy examples.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if not num_positive or not num_negative:
        return 1.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    scaled_logits = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train(inputs: np.ndarray, labels: np.ndarray, seed: int) -> list[np.ndarray]:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_features = inputs.shape[1]
    params = [
        rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(
            params, inputs[batch_indices], labels[batch_indices]
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params


def _forward(
    params: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights, biases, output_weights, output_bias = params
    hidden = np.maximum(inputs @ weights + biases, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    weights, _, output_weights, _ = params
    hidden, logits = _forward(params, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
    return [
        inputs.T @ grad_hidden + WEIGHT_DECAY * weights,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + WEIGHT_DECAY * output_weights,
        grad_logits.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
