"""A two-layer softmax classifier in NumPy, for training sets of bounded size."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_TEMPERATURES = np.geomspace(0.1, 10, 81)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Network:
    """MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled softmax."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = (
            features - self.centre
        ) / self.scale @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(_log_softmax(self.logits(features) / self.temperature))

    def calibrated(self, features: np.ndarray, targets: np.ndarray) -> Network:
        """Return the network with the temperature that maximises likelihood on held-out data.

        Label smoothing with the weight of one example keeps a perfect fit from implying certainty.
        """
        if not len(features):
            return self
        logits = self.logits(features)
        smoothed = (targets * len(targets) + 1 / targets.shape[1]) / (len(targets) + 1)
        log_likelihoods = [
            (smoothed * _log_softmax(logits / t)).sum() for t in _TEMPERATURES
        ]
        return replace(
            self, temperature=float(_TEMPERATURES[np.argmax(log_likelihoods)])
        )


def train(
    features: np.ndarray, targets: np.ndarray, hidden: int, steps: int
) -> Network:
    """Train on class probability targets with Adam. Empty input gives uniform predictions."""
    rng = np.random.default_rng(0)
    num_samples, num_features = features.shape
    parameters = [
        rng.normal(0, np.sqrt(2 / num_features), (num_features, hidden)),
        np.zeros(hidden),
        np.zeros((hidden, targets.shape[1])),
        np.zeros(targets.shape[1]),
    ]
    if not num_samples:
        return Network(np.zeros(num_features), np.ones(num_features), *parameters)
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float)
    scale = np.where(std > 1e-6, std, 1)
    inputs = (features - mean) / scale

    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    w1, b1, w2, b2 = parameters
    for step in range(1, steps + 1):
        batch_idx = rng.integers(num_samples, size=_BATCH_SIZE)
        activations = np.maximum(inputs[batch_idx] @ w1 + b1, 0)
        d_logits = (
            np.exp(_log_softmax(activations @ w2 + b2)) - targets[batch_idx]
        ) / _BATCH_SIZE
        d_hidden = (d_logits @ w2.T) * (activations > 0)
        gradients = (
            inputs[batch_idx].T @ d_hidden,
            d_hidden.sum(0),
            activations.T @ d_logits,
            d_logits.sum(0),
        )
        step_size = _LEARNING_RATE * (1 - step / (steps + 1))
        step_size *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * parameter
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
    return Network(mean, scale, *parameters)
