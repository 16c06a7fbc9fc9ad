"""Reverse-mode automatic differentiation over NumPy arrays, used to backpropagate mini-batch losses."""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

_creation_counter = itertools.count()
# Elements per chunk, sized to stay in the CPU cache across consecutive operations.
_CHUNK_ELEMENTS = 1 << 15


class _IndexedGradient(NamedTuple):
    """A sparse gradient that is zero outside ``index``."""

    index: object
    values: np.ndarray


class Tensor:
    """A node in the computation graph: a value and a gradient function for each input that requires a gradient."""

    __array_ufunc__ = None

    def __init__(
        self, value: np.ndarray, *inputs: tuple[Tensor, Callable], tracked: bool = False
    ):
        self.value = value
        self.shape = value.shape
        self.inputs = [
            (tensor, grad_fn) for tensor, grad_fn in inputs if tensor.tracked
        ]
        self.tracked = tracked or bool(self.inputs)
        self.gradient = None
        self._owns_gradient = False
        self._birth = next(_creation_counter)

    def backward(self) -> None:
        """Backpropagate from this tensor, setting ``gradient`` on every tracked leaf tensor it depends on."""
        self.gradient = np.ones_like(self.value)
        heap = [(-self._birth, self)]
        while heap:
            _, tensor = heapq.heappop(heap)
            for parent, grad_fn in tensor.inputs:
                if parent.gradient is None:
                    heapq.heappush(heap, (-parent._birth, parent))
                parent._receive(grad_fn(tensor.gradient))
            if tensor.inputs:
                tensor.inputs, tensor.gradient = [], None

    def _receive(self, grad: np.ndarray | _IndexedGradient) -> None:
        """Accumulate a gradient. A sparse one costs only its own size, so slicing a sequence per step stays linear."""
        is_first = self.gradient is None
        if not isinstance(grad, _IndexedGradient):
            self.gradient, self._owns_gradient = (
                grad if is_first else self.gradient + grad
            ), not is_first
        elif is_first:
            self.gradient, self._owns_gradient = (
                np.zeros(self.shape, self.value.dtype),
                True,
            )
            self.gradient[grad.index] = grad.values
        else:
            if not self._owns_gradient:
                self.gradient, self._owns_gradient = self.gradient.copy(), True
            self.gradient[grad.index] += grad.values

    def like(self, other: Tensor | np.ndarray | float) -> Tensor:
        """Convert ``other`` to a tensor, casting constants to this tensor's dtype."""
        return (
            other
            if isinstance(other, Tensor)
            else Tensor(np.asarray(other, self.value.dtype))
        )

    def _fold(self, grad: np.ndarray) -> np.ndarray:
        """Sum a gradient over its broadcast axes to match this tensor's shape."""
        if grad.shape == self.shape:
            return grad
        extra_dims = grad.ndim - len(self.shape)
        output_axes = [
            extra_dims + axis for axis, size in enumerate(self.shape) if size != 1
        ]
        return np.einsum(grad, range(grad.ndim), output_axes).reshape(self.shape)

    def __add__(self, other):
        other = self.like(other)
        return Tensor(
            self.value + other.value, (self, self._fold), (other, other._fold)
        )

    def __sub__(self, other):
        other = self.like(other)
        return Tensor(
            self.value - other.value,
            (self, self._fold),
            (other, lambda g: -other._fold(g)),
        )

    def __mul__(self, other):
        other = self.like(other)
        return Tensor(
            self.value * other.value,
            (self, lambda g: self._fold(g * other.value)),
            (other, lambda g: other._fold(g * self.value)),
        )

    __radd__ = __add__
    __rmul__ = __mul__

    def __rsub__(self, other):
        return self.like(other) - self

    def __rmatmul__(self, other):
        return self.like(other) @ self

    def __matmul__(self, other):
        other = self.like(other)
        if len(self.shape) > 2 and len(other.shape) == 2:
            return (self.reshape(-1, self.shape[-1]) @ other).reshape(
                *self.shape[:-1], other.shape[1]
            )
        return Tensor(
            _product(self.value, other.value),
            (self, lambda g: self._fold(_product(g, other.value.mT))),
            (other, lambda g: other._fold(_product(self.value.mT, g))),
        )

    def __getitem__(self, index):
        """Select by slices or index arrays. Index arrays must not select the same element twice."""
        return Tensor(self.value[index], (self, lambda g: _IndexedGradient(index, g)))

    def reshape(self, *shape: int) -> Tensor:
        return Tensor(
            self.value.reshape(shape), (self, lambda g: g.reshape(self.shape))
        )

    def flat(self) -> Tensor:
        """Flatten all axes except the batch axis."""
        return self.reshape(self.shape[0], -1)

    def swap(self, axis1: int, axis2: int) -> Tensor:
        value = np.ascontiguousarray(self.value.swapaxes(axis1, axis2))
        return Tensor(
            value, (self, lambda g: np.ascontiguousarray(g.swapaxes(axis1, axis2)))
        )

    def sum(self, axis: int, keep: bool = False) -> Tensor:
        total = _sum_keepdims(self.value, axis)
        value = total if keep else total.squeeze(axis)
        return Tensor(
            value, (self, lambda g: np.broadcast_to(g.reshape(total.shape), self.shape))
        )

    def mean(self) -> Tensor:
        return self.reshape(-1).sum(0) * (1 / self.value.size)


def cache_sized_slices(n_rows: int, row_size: int = 1) -> list[slice]:
    """Split rows of ``row_size`` elements into chunks that stay in the CPU cache between operations."""
    chunk_rows = math.ceil(_CHUNK_ELEMENTS / max(1, row_size))
    return [slice(start, start + chunk_rows) for start in range(0, n_rows, chunk_rows)]


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices, avoiding ``matmul`` for outer products, where it is slow."""
    if left.shape[-1] > 1:
        return left @ right
    return (
        left.dot(right)
        if left.ndim == right.ndim == 2
        else np.einsum("...ij,...jk->...ik", left, right)
    )


def _sum_keepdims(values: np.ndarray, axis: int) -> np.ndarray:
    """Sum over ``axis``, keeping the dimension. On short axes ``einsum`` is several times faster than ``sum``."""
    axes = list(range(values.ndim))
    return np.expand_dims(
        np.einsum(values, axes, [other for other in axes if other != axes[axis]]), axis
    )


def fused_op(value: np.ndarray, inputs: Sequence[Tensor], grad_fn: Callable) -> Tensor:
    """Create a tensor whose ``grad_fn`` returns all input gradients in one call, since they share most computation."""
    cached_grads = []

    def get_input_grad(index: int, grad: np.ndarray) -> np.ndarray:
        if not cached_grads:
            cached_grads.extend(grad_fn(grad))
        return cached_grads[index]

    return Tensor(
        value,
        *(
            (tensor, partial(get_input_grad, index))
            for index, tensor in enumerate(inputs)
        ),
    )


def affine(x: Tensor, kernel: Tensor, bias: Tensor) -> Tensor:
    """Compute ``x @ kernel + bias`` in one buffer. The bias is tiled over whole rows, as a short last axis is slow."""
    y = x @ kernel
    rows = y.value.reshape(y.shape[0], math.prod(y.shape[1:]))
    rows += np.tile(bias.value, math.prod(y.shape[1:-1]))
    return Tensor(rows.reshape(y.shape), (y, y._fold), (bias, bias._fold))


def concat(tensors: Sequence[Tensor], axis: int = -1) -> Tensor:
    if len(tensors) == 1:
        return tensors[0]
    leading_axes = (slice(None),) * (axis % len(tensors[0].shape))
    spans = itertools.pairwise(
        [0, *itertools.accumulate(tensor.shape[axis] for tensor in tensors)]
    )
    inputs = [
        (tensor, lambda g, span=span: g[(*leading_axes, slice(*span))])
        for tensor, span in zip(tensors, spans)
    ]
    return Tensor(np.concatenate([tensor.value for tensor in tensors], axis), *inputs)


def permuted(x: Tensor, order: np.ndarray, axis: int) -> Tensor:
    """Permute the elements along ``axis``. Unlike fancy indexing, ``take`` keeps each row contiguous."""
    return Tensor(
        x.value.take(order, axis), (x, lambda g: g.take(np.argsort(order), axis))
    )


def gather_rows(x: Tensor, indices: np.ndarray) -> Tensor:
    """Select the rows of a matrix at ``indices``, which may contain duplicates."""
    return Tensor(
        x.value.take(indices, 0),
        (x, lambda g: scatter_add(Tensor(g), indices, x.shape[0]).value),
    )


def scatter_add(x: Tensor, indices: np.ndarray, n_rows: int) -> Tensor:
    """Sum the rows of ``x`` into a matrix of ``n_rows`` rows, grouped by ``indices``."""
    width = x.shape[1]
    sums = np.zeros(n_rows * width, x.value.dtype)
    np.add.at(
        sums, (indices[:, None] * width + np.arange(width)).ravel(), x.value.ravel()
    )
    return Tensor(sums.reshape(n_rows, width), (x, lambda g: g.take(indices, 0)))


def relu(x: Tensor) -> Tensor:
    return Tensor(np.maximum(x.value, 0), (x, lambda g: g * (x.value > 0)))


def tanh(x: Tensor) -> Tensor:
    y = np.tanh(x.value)

    def grad_fn(grad):
        input_grad = np.empty(y.shape, np.result_type(y, grad))
        for chunk in cache_sized_slices(len(y), math.prod(y.shape[1:])):
            np.multiply(grad[chunk], 1 - np.square(y[chunk]), out=input_grad[chunk])
        return input_grad

    return Tensor(y, (x, grad_fn))


def sigmoid(x: Tensor) -> Tensor:
    y = np.negative(x.value)
    with np.errstate(over="ignore"):
        np.reciprocal(np.add(np.exp(y, out=y), 1, out=y), out=y)
    return Tensor(y, (x, lambda g: (1 - y) * y * g))


def softplus(x: Tensor) -> Tensor:
    value = np.maximum(x.value, 0) + np.log1p(np.exp(-np.abs(x.value)))
    return Tensor(value, (x, lambda g: g * sigmoid(x).value))


def log(x: Tensor) -> Tensor:
    return Tensor(np.log(x.value), (x, lambda g: g / x.value))


def standardized(x: Tensor, epsilon: float) -> tuple[Tensor, np.ndarray, np.ndarray]:
    """Standardise each column to zero mean and unit variance. Also return the original means and variances."""
    n_rows = x.shape[0]
    mean = _sum_keepdims(x.value, 0)[0] / n_rows
    y = x.value - mean
    variance = np.einsum("ij,ij->j", y, y) / n_rows
    scale = 1 / np.sqrt(variance + epsilon)
    y *= scale

    def grad_fn(grad):
        return (
            y * (np.einsum("ij,ij->j", grad, y) / -n_rows)
            + grad
            - _sum_keepdims(grad, 0) / n_rows
        ) * scale

    return Tensor(y, (x, grad_fn)), mean, variance


def placed(x: Tensor, mask: np.ndarray) -> Tensor:
    """Scatter the rows of a matrix to the positions where ``mask`` is true, filling the rest with zeros."""
    y = np.zeros((*mask.shape, x.shape[1]), x.value.dtype)
    y[mask] = x.value
    return Tensor(y, (x, lambda g: g[mask]))


def softmax(x: Tensor, axis: int, mask: np.ndarray | None = None) -> Tensor:
    """Apply softmax along ``axis``. Masked-out positions get zero weight, or uniform weight if all are masked out."""
    if mask is not None:
        x = x * mask - ~mask * 2.0**32
    y = np.exp(x.value - x.value.max(axis, keepdims=True))
    y /= _sum_keepdims(y, axis)
    return Tensor(y, (x, lambda g: y * (g - _sum_keepdims(g * y, axis))))


def segment_softmax(x: Tensor, lengths: np.ndarray) -> Tensor:
    """Apply softmax to each column within each segment of consecutive rows. Segments must be non-empty."""

    def reduce_segments(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values, lengths.cumsum() - lengths).repeat(lengths, 0)

    y = np.exp(x.value - reduce_segments(np.maximum, x.value))
    y /= reduce_segments(np.add, y)
    return Tensor(y, (x, lambda g: y * (g - reduce_segments(np.add, g * y))))


def max_pool(x: Tensor, pool_size: int) -> Tensor:
    """Take the maximum of each complete window in ``(..., length, channels)``. Ties resolve to the first position."""
    *batch_dims, length, channels = x.shape
    values = np.ascontiguousarray(x.value).reshape(-1, length, channels)
    end = length // pool_size * pool_size
    # View each position's channels as one element, so that the short channel axis does not slow strided access.
    packed_dtype = np.dtype((np.void, channels * values.itemsize))
    dtype = values.dtype
    offset_slices = [slice(offset, end, pool_size) for offset in range(pool_size)]
    chunks = cache_sized_slices(len(values), length // pool_size * channels)
    pooled = np.empty((len(values), length // pool_size, channels), dtype)
    max_masks = np.empty((pool_size - 1, *pooled.shape), bool)
    for chunk in chunks:
        pooled.view(packed_dtype)[chunk] = values.view(packed_dtype)[
            chunk, offset_slices[0]
        ]
        for positions, is_new_max in zip(offset_slices[1:], max_masks):
            candidate = values.view(packed_dtype)[chunk, positions].copy().view(dtype)
            np.greater(candidate, pooled[chunk], out=is_new_max[chunk])
            np.maximum(pooled[chunk], candidate, out=pooled[chunk])

    def grad_fn(grad):
        input_grad = np.empty_like(values)
        grad = np.ascontiguousarray(grad, dtype).reshape(pooled.shape)
        input_grad[:, end:] = 0
        for chunk in chunks:
            remaining = grad[chunk]
            for positions, is_new_max in zip(offset_slices[::-1], max_masks[::-1]):
                routed = remaining * is_new_max[chunk]
                input_grad.view(packed_dtype)[chunk, positions], remaining = (
                    routed.view(packed_dtype),
                    remaining - routed,
                )
            input_grad.view(packed_dtype)[chunk, offset_slices[0]] = remaining.view(
                packed_dtype
            )
        return input_grad.reshape(x.shape)

    return Tensor(pooled.reshape(*batch_dims, *pooled.shape[1:]), (x, grad_fn))


def largest(x: Tensor, k: int) -> Tensor:
    """Return the top ``k`` values along the last axis, in descending order."""
    rows = x.value.reshape(-1, x.shape[-1])
    indices = (
        np.argsort(-rows, axis=1)[:, :k]
        + np.arange(0, rows.size, rows.shape[1])[:, None]
    )
    return x.reshape(-1)[indices].reshape(*x.shape[:-1], k)


def pairwise_dot_products(fields: Tensor, with_fields: bool = False) -> Tensor:
    """Compute the dot products of all field pairs i < j in a ``(rows, fields, width)`` tensor, in chunks of rows.

    ``with_fields`` prepends each row's flattened fields to its products, which avoids a separate concatenation.
    """
    (n_rows, n_fields, width), x = fields.shape, fields.value
    (i, j), offset = np.triu_indices(n_fields, 1), n_fields * width * with_fields
    chunks = cache_sized_slices(n_rows, len(i))
    upper_indices = i * n_fields + j
    y = np.empty((n_rows, offset + len(upper_indices)), x.dtype)
    y[:, :offset] = x.reshape(n_rows, n_fields * width)[:, :offset]
    for chunk in chunks:
        gram = x[chunk] @ np.ascontiguousarray(x[chunk].mT)
        # All indices are in range, and wrap mode is twice as fast as bounds checking.
        y[chunk, offset:] = gram.reshape(len(gram), -1).take(
            upper_indices, 1, mode="wrap"
        )

    def grad_fn(grad):
        input_grad = np.zeros(x.shape, x.dtype)
        pair_columns = np.zeros((n_fields, n_fields), np.intp)
        pair_columns[i, j] = pair_columns[j, i] = np.arange(offset, y.shape[1])
        for chunk in chunks if n_fields > 1 else ():
            gram_grad = grad[chunk].take(pair_columns.ravel(), 1, mode="wrap")
            gram_grad[:, :: n_fields + 1] = 0
            np.matmul(
                gram_grad.reshape(-1, n_fields, n_fields),
                x[chunk],
                out=input_grad[chunk],
            )
        return (
            input_grad + grad[:, :offset].reshape(x.shape)
            if with_fields
            else input_grad
        )

    return Tensor(y, (fields, grad_fn))
