"""Tests for max pooling and pairwise dot products in the feature generation network."""

import tracemalloc

import numpy as np
import pytest

from clickloom.models.neural.layers import gather_field_pairs
from clickloom.models.neural.tensor import (
    Tensor,
    concat,
    max_pool,
    pairwise_dot_products,
)
from tests.helpers import measure_peak_memory


@pytest.mark.parametrize("count", [2, 22, 79])
def test_pairwise_dot_products_match_reference_values_and_gradients(count):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(23, count, 4))
    upstream_grad = rng.normal(size=(23, count * (count - 1) // 2))
    x = Tensor(values, tracked=True)
    x_ref = Tensor(values, tracked=True)
    left, right = gather_field_pairs(x_ref)
    actual = pairwise_dot_products(x)
    expected = (left * right).sum(2)
    for result in (actual, expected):
        (result * upstream_grad).mean().backward()
    np.testing.assert_allclose(actual.value, expected.value, atol=1e-12)
    np.testing.assert_allclose(x.gradient, x_ref.gradient, atol=1e-12)


def test_pairwise_dot_products_do_not_materialize_all_gram_matrices():
    fields = Tensor(np.ones((32, 200, 4)))
    tracemalloc.start()
    try:
        pairwise_dot_products(fields)
        assert tracemalloc.get_traced_memory()[1] < 32 * 200 * 200 * 8
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("width", [1, 2, 3])
def test_max_pool_routes_gradient_to_first_maximum_of_each_full_window(width):
    x = Tensor(
        np.random.default_rng(0).integers(3, size=(4, 7, 5)).astype(float), tracked=True
    )
    end = 7 - 7 % width
    pooled = max_pool(x, width)
    windows = x.value[:, :end].reshape(4, -1, width, 5)
    pooled.reshape(-1).sum(0).backward()
    argmax_mask = windows.argmax(2, keepdims=True) == np.arange(width)[:, None]
    assert np.array_equal(pooled.value, windows.max(2))
    assert (
        np.array_equal(x.gradient[:, :end], argmax_mask.reshape(4, end, 5))
        and not x.gradient[:, end:].any()
    )


@pytest.mark.parametrize("count", [1, 2, 79])
def test_pairwise_dot_products_with_fields_match_explicit_concat(count):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(23, count, 4))
    x = Tensor(values, tracked=True)
    x_ref = Tensor(values, tracked=True)
    actual = pairwise_dot_products(x, with_fields=True)
    expected = concat([x_ref.flat(), pairwise_dot_products(x_ref)])
    upstream_grad = rng.normal(size=expected.shape)
    for result in (actual, expected):
        (result * upstream_grad).mean().backward()
    assert np.array_equal(actual.value, expected.value) and np.array_equal(
        x.gradient, x_ref.gradient
    )


def test_max_pool_does_not_materialize_all_windows():
    x = Tensor(np.random.default_rng(0).normal(size=(2000, 39, 14)), tracked=True)
    pooled = max_pool(x, 2)
    windows = x.value[:, :38].reshape(2000, 19, 2, 14)
    assert measure_peak_memory(lambda: max_pool(x, 2)) < 1.5 * pooled.value.nbytes
    pooled.reshape(-1).sum(0).backward()
    assert np.array_equal(pooled.value, windows.max(2))
    assert np.array_equal(
        x.gradient[:, :38].reshape(windows.shape),
        windows == windows.max(2, keepdims=True),
    )
