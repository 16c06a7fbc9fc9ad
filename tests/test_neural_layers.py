import numpy as np
import pytest

from clickloom.models.neural.layers import (
    multi_head_attention,
    attention_excluding_self,
)
from clickloom.models.neural.tensor import Tensor, permuted


@pytest.mark.parametrize("fullest", [0, 1])
def test_attention_excluding_self_matches_masked_attention(fullest):
    rng = np.random.default_rng(0)
    mask = rng.random((60, 6)) < np.linspace(0, fullest, 60)[:, None]
    *qkv, weights = rng.normal(size=(4, 60, 6, 4))
    inputs, reference_inputs = (
        [Tensor(array, tracked=True) for array in qkv] for _ in range(2)
    )
    actual = attention_excluding_self(*inputs, 2, mask)
    expected = (
        multi_head_attention(
            *reference_inputs, 2, mask[:, None, :, None] & ~np.eye(6, dtype=bool)
        )
        * mask[:, :, None]
    )
    for result in (actual, expected):
        (result * weights).mean().backward()
    assert actual.value == pytest.approx(expected.value, abs=1e-12)
    for tensor, reference in zip(inputs, reference_inputs):
        assert tensor.gradient == pytest.approx(reference.gradient, abs=1e-12)


def test_slice_backward_does_not_mutate_shared_gradient():
    x, y = (Tensor(np.zeros(2), tracked=True) for _ in range(2))
    first = x[:1]
    (x + y + first).mean().backward()
    assert x.gradient.tolist() == [1.5, 0.5] and y.gradient.tolist() == [0.5, 0.5]


def test_permutation_is_contiguous_and_propagates_gradients():
    x = Tensor(np.arange(12.0).reshape(2, 3, 2), tracked=True)
    order = np.array([2, 0, 1])
    y = permuted(x, order, 1)
    (y * y).mean().backward()
    assert y.value.flags.c_contiguous and np.array_equal(y.value, x.value[:, order])
    assert x.gradient == pytest.approx(x.value / 6)
