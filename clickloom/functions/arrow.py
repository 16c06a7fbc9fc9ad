"""Conversion of fixed-width array columns between Arrow and NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Convert a column of equally shaped, possibly nested lists to an array of shape ``(num_rows, *shape)``."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    while pa.types.is_nested(values.type):
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(num_rows + 1) * width, pa.int32()), pa.array(matrix.ravel())
    )


def to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to bytes. Spark treats binary as opaque, so it transfers much faster than arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Deserialize a column produced by :func:`to_binary` into a matrix."""
    row_bytes = width * np.dtype(dtype).itemsize
    rows = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.binary(row_bytes))
    return np.frombuffer(
        rows.buffers()[1] or b"", dtype, len(rows) * width, rows.offset * row_bytes
    ).reshape(-1, width)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in first-seen order and each value's index. Hashing is faster than sorting here."""
    encoded = pa.array(values.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
        np.intp
    ).reshape(values.shape)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_rows`` rows, for operations whose memory use grows steeply with batch size."""
    for batch in batches:
        for offset in range(0, len(batch), max_rows):
            yield batch.slice(offset, max_rows)


def buffer_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer batches and yield them unchanged whenever the buffer reaches ``max_bytes`` or the input ends."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer
