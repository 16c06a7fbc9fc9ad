"""Tests that behaviour models skip the padding in click histories."""

import numpy as np
import pytest

from clickloom.models.neural import architectures as models
from clickloom.models.neural.layers import Layers
from clickloom.models.neural.tensor import Tensor
from tests.helpers import plain_sigmoid
from tests.test_neural_networks import (
    ATTENTION_PARAMS,
    CLICK_HISTORY_SPEC,
    SESSION_SPEC,
    RandomNetworkSample,
)

CASES = [
    (models.DIEN(**ATTENTION_PARAMS), CLICK_HISTORY_SPEC, "extraction.gates", 0),
    (models.DSIN(**ATTENTION_PARAMS, heads=2), SESSION_SPEC, "session.widen", 6),
]


@pytest.mark.parametrize(("architecture", "spec", "layer", "shared_rows"), CASES)
@pytest.mark.parametrize("rows_with_clicks", [0, 3])
def test_layers_skip_padded_positions(
    architecture, spec, layer, shared_rows, rows_with_clicks
):
    sample = RandomNetworkSample(architecture, spec)
    row_counts = []
    sample.filled[rows_with_clicks:, 3:] = False

    class CountingLayers(Layers):
        def dense(self, name, x, *args, **kwargs):
            row_counts.append(np.prod(x.shape[:-1]) * (name == layer))
            return super().dense(name, x, *args, **kwargs)

    net = CountingLayers(sample.weights, np.random.default_rng(0))
    gradients = sample.network.gradients(
        sample.vectors, sample.filled, sample.values, sample.labels, net
    )
    assert (
        sum(row_counts)
        == sample.filled[:, 3 : 3 + spec.having("history")[0].slots].sum() + shared_rows
    )
    assert all(np.isfinite(gradient).all() for gradient in gradients.layers.values())


def test_gru_skips_masked_steps_in_variable_length_sequences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(30, 5, 3))
    attention = rng.random((30, 5, 1))
    mask = rng.random((30, 5, 1)) < np.linspace(0, 1, 30)[:, None, None]
    net = Layers({}, rng)
    states, final_state = net.gru("g", Tensor(x), mask, Tensor(attention))

    def preactivation(layer, inputs, state):
        kernel, bias, recurrent_kernel = (
            net.weights[f"g.{layer}.{name}"]
            for name in ("kernel", "bias", "state.kernel")
        )
        return inputs @ kernel + bias + state @ recurrent_kernel

    state = np.zeros((30, 3))
    for step in range(5):
        reset, update = np.hsplit(
            plain_sigmoid(preactivation("gates", x[:, step], state)), 2
        )
        carry_gate = np.where(mask[:, step], (1 - attention[:, step]) * update, 1)
        state = carry_gate * state + (1 - carry_gate) * np.tanh(
            preactivation("proposal", x[:, step], reset * state)
        )
        assert states.value[:, step] == pytest.approx(state * mask[:, step], abs=1e-12)
    assert final_state.value == pytest.approx(state, abs=1e-12)
