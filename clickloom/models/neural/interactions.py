"""A compressed interaction network (CIN) layer, computed in chunks of columns.

The pairwise products of fields and feature maps are far larger than either input, so they are never materialized for
a whole mini-batch.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

from clickloom.models.neural.tensor import Tensor, fused_op

_COLUMNS_PER_CHUNK = 256


def compressed_products(fields: Tensor, maps: Tensor, kernel: Tensor) -> Tensor:
    """Compute kernel-weighted sums of the pairwise products of fields and feature maps.

    The inputs have shapes ``(m, columns)``, ``(h, columns)`` and ``(m, h, out)``; the result is ``(out, columns)``.
    If ``maps`` is ``fields``, each pair is multiplied only once and weighted by the sum of its two kernel entries.
    """
    (n_fields, n_columns), symmetric = fields.shape, maps is fields
    all_pairs = np.ones((n_fields, maps.shape[0]), bool)
    field_idx, map_idx = np.nonzero(np.triu(all_pairs) if symmetric else all_pairs)
    weights = kernel.value[field_idx, map_idx]
    if symmetric:
        weights += kernel.value[map_idx, field_idx] * (field_idx != map_idx)[:, None]
    spans = itertools.pairwise(np.searchsorted(field_idx, range(n_fields + 1)).tolist())
    field_slices = [
        (field, slice(field * symmetric, None), slice(*span))
        for field, span in enumerate(spans)
    ]

    def iter_chunks() -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, n_columns, _COLUMNS_PER_CHUNK):
            chunk = slice(start, start + _COLUMNS_PER_CHUNK)
            left = fields.value[:, chunk].copy()
            right = maps.value[:, chunk].copy()
            products = np.empty((len(field_idx), left.shape[1]), left.dtype)
            for field, map_slice, span in field_slices:
                np.multiply(left[field], right[map_slice], out=products[span])
            yield chunk, left, right, products

    def backward(gradient):
        # Skip output maps that no row activates, since their gradient is zero.
        active_idx = np.flatnonzero(gradient.any(1))
        gradient = gradient[active_idx]
        active_w = weights.take(active_idx, 1)
        d_fields, d_maps, d_kernel, d_active_w = map(
            np.zeros_like, (fields.value, maps.value, kernel.value, active_w)
        )
        for chunk, left, right, products in iter_chunks():
            d_active_w += products @ gradient[:, chunk].T
            d_products = np.matmul(active_w, gradient[:, chunk], out=products)
            d_right = np.zeros_like(right)
            for field, map_slice, span in field_slices:
                d_fields[field, chunk] = np.einsum(
                    "ij,ij->j", d_products[span], right[map_slice]
                )
                d_right[map_slice] += d_products[span] * left[field]
            d_maps[:, chunk] = d_right
        d_weights = np.zeros_like(weights)
        d_weights[:, active_idx] = d_active_w
        d_kernel[field_idx, map_idx] = d_weights
        if symmetric:
            d_kernel[map_idx, field_idx] = d_weights
        return d_fields, d_maps, d_kernel

    return fused_op(
        np.hstack([weights.T @ prods for *_, prods in iter_chunks()]),
        [fields, maps, kernel],
        backward,
    )
