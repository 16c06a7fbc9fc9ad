"""Tokenize Arrow batches of texts with a ``tokenizers`` file.

Most words in a corpus are repeats. If a tokenizer never merges across a space, texts are split into words, each
worker encodes a word once, and a text's token ids are assembled from that cache. The result is identical to encoding
the whole text, at a small fraction of the cost.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickloom.plans.storage import Location
from clickloom.plans.workers import ship_package

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 4096
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "It's one of the  tests, in part.\nOf the 1 234 cases: ünï çode 漢字 (a b)\n\n end. \tΟΔΟΣ e ́x"


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer file, read once and broadcast. ``version`` combines its name with a prefix of its SHA-256 hash."""

    version: str
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        """Load from a Spark-readable URI or a local file. Relative paths are resolved against ``$TOKENIZER_DIR``."""
        ship_package(spark)
        if "://" not in path:
            path = "file://" + os.path.abspath(
                os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
            )
        content = Location(spark, path).read()
        version = (
            f"{PurePosixPath(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        )
        return cls(version, spark.sparkContext.broadcast(content.decode()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return token ids for ``texts``, which must not contain nulls, without adding special tokens or truncating."""
        return _get_encoder(self.definition.value).encode(texts)


class WordEncoder:
    """Encodes word by word with a cache if a probe shows the tokenizer supports it; otherwise encodes whole texts."""

    def __init__(self, definition: str, remembered_words: int = _WORD_CACHE_SIZE):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        # An added token may span a word boundary or consume adjacent whitespace.
        added_token_probes = (
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = pa.array([_PROBE_TEXT, *added_token_probes]).cast(
            pa.large_binary()
        )
        self.by_words = self._encode_words(probe_texts) == self._encode_each(
            probe_texts
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.large_binary())
        return self._encode_words(texts) if self.by_words else self._encode_each(texts)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _WORDS_PER_CALL].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > self._remembered_words:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            retained = slice(self._remembered_words // 2)
            self._words, self._ids = self._words[retained], self._ids[retained]
        words, word_offsets = _split_words(texts)
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_cache_miss = cache_indices < 0
        new_words = words.filter(is_cache_miss).dictionary_encode()
        cache_indices[is_cache_miss] = new_words.indices.to_numpy() + len(self._words)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(new_words.dictionary)]
        )
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        token_ids = self._ids.take(cache_indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_offsets), token_ids.values
        )


@lru_cache(maxsize=4)
def _get_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _split_words(texts: pa.LargeBinaryArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat, zero-copy array of all words in ``texts``, and each text's offset into that array.

    Texts are split before a single space or newline, and before a comma or period following a lowercase ASCII letter.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    previous = data[:-2]
    current = data[1:-1]
    following = data[2:]
    is_single_space = (
        ((current == ord(" ")) | (current == ord("\n")))
        & (previous > ord(" "))
        & (following > ord(" "))
    )
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_single_space &= following != lead_byte
    is_punctuation = (
        ((current == ord(",")) | (current == ord(".")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : 1 + len(current)] = is_single_space | is_punctuation
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, offsets - offsets[0])
