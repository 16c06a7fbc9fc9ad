"""Near-duplicate detection: SimHash fingerprints (Charikar, 2002) grouped into components by Hamming distance.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so even a text that appears in
a third of all rows costs no more than any other.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, expr, isnull, struct
from xxhash import xxh64_intdigest

from clickloom.llm.corpus import text_hash_key, text_or_empty, join_results
from clickloom.llm.pigeonhole import FINGERPRINT_BITS, hamming_components
from clickloom.llm.texts import iter_text_bytes
from clickloom.plans.lookup import lookup_join
from clickloom.plans.storage import materialize
from clickloom.plans.workers import settle_worker, ship_package

_HASH_SEED = 42
# The largest chunk that cannot overflow the uint16 bit counters.
_SHINGLES_PER_CHUNK = 65_535


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, duplicates included.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits; no such pair is missed. Null and
    empty texts have the fingerprint 0 and are matched like any other. Duplicate rows are all returned, and sharing an
    id does not connect rows. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input gives an empty result.
    """
    components_df = _grouped(docs, shingle_words, max_distance)
    return components_df.selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component found by :func:`find_near_duplicates`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and the choice among rows
    with the same id and text is arbitrary.
    """
    duplicate_keys_df = materialize(
        _grouped(docs, shingle_words, max_distance)
        .groupBy("key", expr("key = keeper").alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count")
    )
    deduplicated_df = join_results(docs, _row_sort_key(), duplicate_keys_df).filter(
        "stays IS NULL"
    )
    tied_keys_df = duplicate_keys_df.filter("stays")
    if not tied_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            join_results(docs, _row_sort_key(), tied_keys_df)
            .filter("stays")
            .dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def _row_sort_key() -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", text_hash_key().alias("text")
    )


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its component as ``keeper``."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")
    ship_package(docs.sparkSession)

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        settle_worker()
        values = np.array(
            [compute_simhash(text, shingle_words) for text in iter_text_bytes(texts)],
            np.uint64,
        )
        return pa.array(values.view(np.int64))

    fingerprints_df = materialize(
        docs.select(
            _row_sort_key().alias("key"),
            compute_fingerprints(text_or_empty()).alias("fingerprint"),
        )
    )
    roots_df = hamming_components(fingerprints_df, max_distance).toDF(
        "fingerprint", "root"
    )
    fingerprints_df = lookup_join(
        fingerprints_df, roots_df, ["fingerprint"]
    ).withColumn("root", coalesce("root", "fingerprint"))
    components_df = fingerprints_df.groupBy("root").agg(
        F.min("key").alias("keeper"), count("*").alias("members")
    )
    canonical_keys_df = materialize(components_df.filter("members > 1").drop("members"))
    return lookup_join(fingerprints_df, canonical_keys_df, ["root"]).select(
        "key", "fingerprint", coalesce("keeper", "key").alias("keeper")
    )
