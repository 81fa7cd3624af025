"""A two-layer binary classifier, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_EPOCHS = 60
_MIN_STEPS = 1_500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class MLPClassifier:
    """Multilayer perceptron with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.activations(features)[-1] / self.temperature)

    def activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Return the model with its temperature fitted to held-out data, or unchanged if either class is missing.

        As in Platt scaling, the labels are Laplace-smoothed so that separable data doesn't cause overconfidence.
        """
        positives = labels.sum()
        negatives = (1 - labels).sum()
        if not positives or not negatives:
            return self
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        logits = self.activations(features)[-1] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))


def train(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> MLPClassifier:
    """Train a classifier by minimising cross-entropy with Adam. With no training rows, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    params = [
        rng.normal(0, np.sqrt(2 / n_features), (n_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not len(labels):
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), *params)
    model = MLPClassifier(features.mean(axis=0), features.std(axis=0) + 1e-3, *params)
    moments1, moments2 = ([np.zeros_like(param) for param in params] for _ in range(2))
    n_steps = max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_ROWS)
    for step in range(1, n_steps + 1):
        rows = rng.integers(len(labels), size=_BATCH_ROWS)
        step_size = (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * np.sqrt(1 - _SCALE_MOMENTUM**step)
            / (1 - _MOMENTUM**step)
        )
        for param, m, v, grad in zip(
            params,
            moments1,
            moments2,
            _compute_gradients(model, features[rows], labels[rows]),
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SCALE_MOMENTUM) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def _compute_gradients(
    model: MLPClassifier, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    inputs, hidden, logits = model.activations(features)
    output_grad = (_sigmoid(logits) - labels) / len(labels)
    hidden_grad = np.outer(output_grad, model.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grad + _WEIGHT_DECAY * model.hidden_weights,
        hidden_grad.sum(axis=0),
        hidden.T @ output_grad + _WEIGHT_DECAY * model.output_weights,
        output_grad.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
