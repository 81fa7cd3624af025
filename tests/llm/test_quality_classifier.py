"""Test the quality classifier's network and calibration on synthetic data with known probabilities."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm.kernels.network import train
from aislewise.llm.quality_classifier import fit


def test_network_learns_nonlinear_boundary_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features.prod(axis=1)))
    labels = (rng.random(len(true_probs)) < true_probs).astype(float)
    network = train(features[:6_000], labels[:6_000], hidden_units=16, seed=0)
    overconfident = replace(
        network,
        output_weights=4 * network.output_weights,
        output_bias=4 * network.output_bias,
    )
    calibrated = overconfident.calibrated(features[6_000:], labels[6_000:])
    assert calibrated.temperature == pytest.approx(4, rel=0.25)
    assert np.abs(calibrated.probabilities(features) - true_probs).mean() < 0.05
    assert np.abs(overconfident.probabilities(features) - true_probs).mean() > 0.1
