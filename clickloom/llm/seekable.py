"""The seekable Zstandard format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard decoder can read such a file sequentially. The seek table adds random access to individual frames.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Constants and struct layouts from the format specification.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Builds a seekable Zstandard file in memory."""

    def __init__(self, level: int):
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._content = bytearray()
        self._entries: list[bytes] = []

    @property
    def size(self) -> int:
        return len(self._content)

    def add(self, data: bytes) -> int:
        """Compress ``data``, append it as a frame and return the frame index."""
        frame = self._compressor.compress(data)
        self._content += frame
        self._entries.append(_ENTRY.pack(len(frame), len(data), _checksum(data)))
        return len(self._entries) - 1

    def finish(self) -> bytearray:
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._content += (
            _HEADER.pack(_SKIPPABLE_FRAME_MAGIC, len(seek_table)) + seek_table
        )
        return self._content


class FrameReader:
    """Loads the seek table of an open file and reads frames on demand. Raises an error on corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        if (
            magic != _SEEKABLE_MAGIC
            or flags != _CHECKSUM_FLAG
            or num_frames * _ENTRY.size > table_end
        ):
            raise ValueError(
                "the file does not end with a seek table that has checksums"
            )
        seek_table = file.read_at(
            num_frames * _ENTRY.size, table_end - num_frames * _ENTRY.size
        )
        self._entries = (
            np.frombuffer(seek_table, "<u4").reshape(num_frames, 3).astype(np.int64)
        )
        self._starts = self._entries[:, 0].cumsum() - self._entries[:, 0]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index].tolist()
        data = zstandard.decompress(
            self._file.read_at(compressed_size, int(self._starts[index])),
            max_output_size=decompressed_size,
        )
        if len(data) != decompressed_size or _checksum(data) != checksum:
            raise ValueError(f"frame {index} does not match the seek table")
        return data


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
