"""Lossless compression of keyed vectors and of tables inside tasks."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

_KEY_BYTES = 8


def compress(keys: np.ndarray, values: np.ndarray) -> bytes:
    """64-bit keys and a row of ``values`` for each, in as few bytes as cheaply possible. Rising keys shrink best.

    Whole numbers look random to a compressor, but the bytes at one place within them, such as the exponents, are much
    alike. So each place is compressed by itself.
    """
    codec = pa.Codec("zstd", 1)
    columns = np.diff(keys.astype(np.int64), prepend=0), values.T.ravel()
    planes = (
        plane
        for column in columns
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
    )
    frames = [codec.compress(plane.copy()) for plane in planes]
    return b"".join([np.uint32([len(keys), *map(len, frames)]).tobytes(), *frames])


def decompress(
    packed: bytes | pa.Buffer, width: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The keys and the values that :func:`compress` was given."""
    codec = pa.Codec("zstd")
    itemsize = np.dtype(dtype).itemsize
    header = np.frombuffer(packed, np.uint32, 1 + _KEY_BYTES + itemsize)
    count, *sizes = header.tolist()
    steps = np.empty((count, _KEY_BYTES), np.uint8)
    values = np.empty((width * count, itemsize), np.uint8)
    spans = itertools.pairwise(itertools.accumulate(sizes, initial=header.nbytes))
    for plane, (first, end) in zip([*steps.T, *values.T], spans):
        plane[:] = np.frombuffer(
            codec.decompress(packed[first:end], len(plane)), np.uint8
        )
    return (
        steps.view(np.int64).cumsum(),
        values.view(dtype).reshape(width, count).T.copy(),
    )


def compress_table(rows: pa.Table) -> bytes:
    """Rows of any schema, compressed column by column."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def decompress_table(packed: bytes | pa.Buffer) -> pa.Table:
    """The rows that :func:`compress_table` was given."""
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
