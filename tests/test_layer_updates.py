"""Tests for bias addition and Adam updates on layers larger than the CPU cache."""

import numpy as np
import pytest

from clickloom.models.neural import network
from clickloom.models.neural.layers import Layers
from clickloom.models.neural.tensor import Tensor
from tests.helpers import measure_peak_memory


@pytest.mark.parametrize("shape", [(4099, 128), (500_001,)])
def test_adam_step_on_large_layer_matches_reference_without_full_size_allocation(shape):
    weights, gradient = np.random.default_rng(0).standard_normal(
        (2, *shape), np.float32
    )
    moments, expected_moments = np.zeros((2, 2, *shape), np.float32)
    expected = weights - network._compute_adam_update(
        expected_moments, gradient, 3, 0.01
    )
    assert (
        measure_peak_memory(
            lambda: network._apply_adam_step(weights, moments, gradient, 3, 0.01)
        )
        < weights.nbytes / 4
    )
    assert np.array_equal(weights, expected) and np.array_equal(
        moments, expected_moments
    )


def test_dense_layer_adds_bias_in_place():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 50, 4))
    kernel = rng.normal(size=(4, 8))
    bias = rng.normal(size=8)
    layers = Layers({"layer.kernel": kernel, "layer.bias": bias})
    expected = x @ kernel + bias
    assert (
        measure_peak_memory(lambda: layers.dense("layer", Tensor(x), 8))
        < 1.5 * expected.nbytes
    )
    np.testing.assert_allclose(
        layers.dense("layer", Tensor(x), 8).value, expected, atol=1e-12
    )
