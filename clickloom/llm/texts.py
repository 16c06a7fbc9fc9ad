"""Executor-side helpers for counting characters, words and repetitions in an Arrow batch of texts."""

from __future__ import annotations

import itertools
import sys
import unicodedata
from collections.abc import Iterator
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.functions.arrow import to_binary
from clickloom.plans.workers import settle_worker

REPEAT_WINDOW = 5


class CharacterClass(IntEnum):
    SPACE = 0
    ASCII_LOWER = 1
    UPPER = 2
    OTHER_LETTER = 3
    COMBINING = 4
    DIGIT = 5
    PUNCTUATION = 6
    MARKUP = 7
    OTHER = 8


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from Unicode code point to :class:`CharacterClass`."""
    class_by_category = {
        **dict.fromkeys(("Lu", "Lt"), CharacterClass.UPPER),
        **dict.fromkeys(("Ll", "Lm", "Lo"), CharacterClass.OTHER_LETTER),
        **dict.fromkeys(("Mn", "Mc", "Me"), CharacterClass.COMBINING),
        **dict.fromkeys(("Nd", "Nl", "No"), CharacterClass.DIGIT),
        **dict.fromkeys(
            ("Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po"), CharacterClass.PUNCTUATION
        ),
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.array(
        bytearray(
            map(
                class_by_category.get,
                categories,
                itertools.repeat(CharacterClass.OTHER),
            )
        )
    )
    classes[ord("a") : ord("z") + 1] = CharacterClass.ASCII_LOWER
    classes[to_code_points(" \t\n\v\f\r")] = CharacterClass.SPACE
    classes[to_code_points("#*$%&|<>")] = CharacterClass.MARKUP
    return classes


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as bytes, since crawled data may contain invalid UTF-8."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each with a total size of at most ``limit`` plus that of its first row."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, limit: int = 1 << 20) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes of text, to bound task memory regardless of the batch size."""
    settle_worker()
    yield from chunk_by_size(pc.binary_length(texts).to_numpy() + 256, limit)
    # Python workers are reused across stages, and Arrow's pool would otherwise retain freed memory until they exit.
    pa.default_memory_pool().release_unused()


class TextBatch:
    """A batch of non-null texts, split into words on ASCII whitespace. Every count has one entry per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        tokens = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_non_empty).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        # For each word in order, its vocabulary index (codes) and the index of the text containing it (owners).
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owners: np.ndarray = (
            pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.texts)

    def count(self, word_selector: np.ndarray | slice) -> np.ndarray:
        return np.bincount(self.owners[word_selector], minlength=len(self))

    @cached_property
    def words(self) -> np.ndarray:
        return self.count(slice(None))

    @cached_property
    def characters(self) -> np.ndarray:
        """Character counts per text, with one column per :class:`CharacterClass`."""
        counts = np.zeros((len(self), len(CharacterClass)), np.int64)
        for row, text in zip(counts, iter_text_bytes(self.texts)):
            classes = character_classes().take(
                to_code_points(text.decode(errors="replace"))
            )
            row[:] = np.bincount(classes, minlength=len(row))
        return counts

    @property
    def word_characters(self) -> np.ndarray:
        return self.characters.sum(axis=1) - self.characters[:, CharacterClass.SPACE]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's number of non-blank lines, and how many of those duplicate an earlier line."""
        counts = np.zeros((len(self), 2), np.int64)
        for row, text in zip(counts, iter_text_bytes(self.texts)):
            lines = [line for line in text.split(b"\n") if line.strip()]
            row[:] = len(lines), len(lines) - len(set(lines))
        return counts[:, 0], counts[:, 1]

    def repeated_words(self) -> np.ndarray:
        """Count the words covered by an n-gram of :data:`REPEAT_WINDOW` words that is repeated within its text."""
        last_offset = REPEAT_WINDOW - 1
        starts = np.flatnonzero(self.owners[:-last_offset] == self.owners[last_offset:])
        ngrams = np.empty((len(starts), REPEAT_WINDOW + 1), np.int32)
        ngrams[:, REPEAT_WINDOW] = self.owners[starts]
        for offset in range(REPEAT_WINDOW):
            ngrams[:, offset] = self.codes[starts + offset]
        ngram_ids = to_binary(ngrams).dictionary_encode().indices.to_numpy()
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(self.codes), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[repeated_starts + offset] = True
        return self.count(is_covered)
