"""Benchmark contamination detection using SimHash over sliding windows of the same length as the benchmark items.

A document window matches an item of the same size if their fingerprints are within a Hamming radius and their
weighted Jaccard similarity reaches a threshold. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every
fingerprint within the radius: the bits are split into blocks, and one block must differ by at most ``radius // blocks``.

Windows start at every word. Shingles absent from the benchmark have the maximum weight, so a window can reach the
threshold only if at least that fraction of its shingles occurs in items of the same size. Other windows are pruned
before fingerprinting, which does not affect the results. Only built-in SQL functions are used, with no UDFs.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.bloom import split_by_bloom_filter
from clickloom.llm.corpus import text_hash_key, unpack_row, text_or_empty, join_results
from clickloom.plans.lookup import broadcast_if_small, fits_broadcast, lookup_join
from clickloom.plans.storage import materialize

_FINGERPRINT_BITS = 64
# Weights are scaled to integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 256


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    Words are lowercased runs of letters, marks and digits. In addition to whole items, individual lines of at least
    ``min_line_words`` words are matched, since a question can leak without its answer. At a similarity of 0.8,
    fingerprints differ in about 10 bits.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5
    min_line_words: int = 13

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and min_similarity above 0 and at most 1"
            )
        if not 2 <= self.blocks <= _FINGERPRINT_BITS or self.radius < 0:
            raise ValueError(
                f"blocks must be from 2 to {_FINGERPRINT_BITS}, and the radius 0 or more"
            )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns by matching each text against ``benchmark`` (``item_id``, ``text``).

    ``leaks`` lists the best window per item, best first, as ``(similarity, item_id, first_word, n_words, distance)``.
    Ties are broken by smaller item id, then earlier window. Items with identical words are reported by the smallest id.

    Null texts, and texts or items shorter than a shingle, never match. A text shorter than an item is treated as one
    window. Matching depends only on the text, so null and duplicate ids are safe. An empty benchmark flags
    nothing, and an empty corpus gives an empty result.
    """
    joined = join_results(docs, text_hash_key(), _find_leaks(docs, benchmark, config))
    return unpack_row(
        joined,
        {"contaminated": isnotnull("leaks"), "leaks": coalesce("leaks", array())},
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that :func:`flag_contamination` would not flag, unchanged."""
    flagged = _find_leaks(docs, benchmark, config).select(
        "key", lit(True).alias("contaminated")
    )
    return (
        join_results(docs, text_hash_key(), flagged)
        .filter("contaminated IS NULL")
        .select("row.*")
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``key`` and ``leaks`` of each contaminated text."""
    passages = materialize(_extract_passages(benchmark, config))
    shingles = passages.withColumn("at", expr("explode(sequence(0, size - 1))"))
    shingles = shingles.withColumn("shingle", _shingle_hash(config))
    num_items = passages.filter("whole").count()
    vocabulary = materialize(
        shingles.groupBy("shingle").agg(
            _idf_weight(
                num_items, count_distinct(when(col("whole"), col("passage")))
            ).alias("weight"),
            collect_set("size").alias("sizes"),
        )
    )
    passage_fingerprints = materialize(
        _compute_fingerprints(
            shingles, ["passage", "item_id", "size"], vocabulary, num_items
        )
    )
    window_shingles = _extract_window_shingles(
        docs, materialize(_find_candidate_windows(docs, vocabulary, config)), config
    )
    candidates = _match_within_radius(
        _compute_fingerprints(
            window_shingles, ["key", "size", "start"], vocabulary, num_items
        ),
        passage_fingerprints,
        config,
    )

    passage_weights = passage_fingerprints.selectExpr(
        "passage", "item_id", "weights AS item_weights", "total AS item_total"
    )
    overlap_expr = "map_zip_with(weights, item_weights, (shingle, own, other) -> least(nvl(own, 0), nvl(other, 0)))"
    verified = (
        lookup_join(candidates, passage_weights, ["passage"], costly_rows=True)
        .withColumn(
            "shared",
            expr(
                f"aggregate(map_values({overlap_expr}), 0L, (sum, weight) -> sum + weight)"
            ),
        )
        .withColumn("similarity", expr("shared / (total + item_total - shared)"))
        .filter(col("similarity") >= config.min_similarity)
    )
    num_words = (col("shingles") + config.shingle_words - 1).cast("int")
    leak = struct(
        "similarity",
        "item_id",
        col("start").alias("first_word"),
        num_words.alias("n_words"),
        "distance",
    )
    ranked = struct((-col("similarity")).alias("rank"), leak.alias("leak"))
    best_matches = verified.groupBy("key", "item_id").agg(F.min(ranked).alias("ranked"))
    return materialize(
        best_matches.groupBy("key").agg(
            sort_array(collect_list("ranked"))["leak"].alias("leaks")
        )
    )


def _words(text: Column) -> Column:
    return F.filter(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")


def _shingle_hash(config: MatchConfig) -> Column:
    """Hash the shingle that starts at index ``at`` of the ``words`` column."""
    return xxhash64(
        *(col("words")[col("at") + offset] for offset in range(config.shingle_words))
    )


def _idf_weight(num_items: int, doc_freq: Column) -> Column:
    """Compute the IDF over benchmark items, which down-weights instructions shared by many items."""
    return F.round(
        _WEIGHT_SCALE * log2(1 + max(num_items, 1) / greatest(doc_freq, lit(1)))
    ).cast("bigint")


def _extract_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the distinct word sequences to match. ``size`` is the shingle count; ``whole`` marks entire items."""
    parts = posexplode(
        array_prepend(split(text_or_empty(), "\n"), text_or_empty())
    ).alias("part", "content")
    return (
        benchmark.select("item_id", parts)
        .select(
            "item_id",
            (col("part") == 0).alias("whole"),
            _words(col("content")).alias("words"),
        )
        .filter(col("whole") | (size("words") >= config.min_line_words))
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"), F.max("whole").alias("whole"))
        .withColumns(
            {
                "passage": xxhash64("words"),
                "size": size("words") - config.shingle_words + 1,
            }
        )
        .filter("size > 0")
    )


def _find_candidate_windows(
    docs: DataFrame, vocabulary: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each text's ``windows`` with enough benchmark shingles, as ``(size, start)``. Omit texts with none."""
    tokenized = docs.select(
        text_hash_key().alias("key"), _words(text_or_empty()).alias("words")
    )
    shingles = (
        tokenized.withColumn("length", size("words") - config.shingle_words + 1)
        .withColumn(
            "at", expr("explode(IF(length > 0, sequence(0, length - 1), NULL))")
        )
        .select("key", "length", "at", _shingle_hash(config).alias("shingle"))
    )
    # A window that starts in one bucket of `size` shingles ends by the end of the next, which bounds the group size.
    buckets = (
        _filter_to_vocabulary(shingles, vocabulary.drop("weight"))
        .withColumn("size", explode("sizes"))
        .withColumn(
            "first", expr("explode(array(at - at % size, at - at % size - size))")
        )
        .withColumn("last", expr("least(first + size - 1, greatest(length - size, 0))"))
        .withColumn(
            "needed", ceil(config.min_similarity * least("size", "length") - 1e-9)
        )
        .filter("first BETWEEN 0 AND last")
        .groupBy(
            "key", "size", "first", "last", col("needed").cast("int").alias("needed")
        )
        .agg(sort_array(collect_set("at")).alias("hits"))
        .filter("size(hits) >= needed")
    )
    # A window has enough hits if it covers both `hits[i]` and `hits[i + needed - 1]` for some `i`.
    return (
        buckets.withColumn("hit", expr("explode(sequence(0, size(hits) - needed))"))
        .withColumn(
            "first",
            expr(
                "greatest(first, hits[hit + needed - 1] - size + 1, get(hits, hit - 1) + 1)"
            ),
        )
        .withColumn("last", expr("least(last, hits[hit])"))
        .filter("first <= last")
        .withColumn("start", expr("explode(sequence(first, last))"))
        .groupBy("key")
        .agg(collect_list(struct("size", "start")).alias("windows"))
    )


def _filter_to_vocabulary(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the shingles that are in the vocabulary, with their ``sizes``.

    If the vocabulary is too large to broadcast, a Bloom filter drops nearly all other shingles before the shuffle.
    """
    if fits_broadcast(vocabulary):
        return shingles.join(broadcast(vocabulary), "shingle")
    candidates, _ = split_by_bloom_filter(shingles, vocabulary, "shingle")
    return lookup_join(candidates, vocabulary, ["shingle"], costly_rows=True).filter(
        "sizes IS NOT NULL"
    )


def _extract_window_shingles(
    docs: DataFrame, candidate_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    candidate_docs = join_results(
        docs.select("text"), text_hash_key(), candidate_windows
    ).filter("windows IS NOT NULL")
    last_index = least(
        col("start") + col("size") - 1, size("words") - config.shingle_words
    )
    return (
        materialize(candidate_docs.dropDuplicates(["key"]))
        .select("key", "windows", _words(col("row.text")).alias("words"))
        .select("key", "words", inline("windows"))
        .withColumn("at", explode(sequence("start", last_index)))
        .select("key", "size", "start", _shingle_hash(config).alias("shingle"))
    )


def _compute_fingerprints(
    shingles: DataFrame, group_cols: list[str], vocabulary: DataFrame, num_items: int
) -> DataFrame:
    """Compute each group's ``shingles`` count, shingle ``weights``, ``total`` weight and weighted SimHash."""
    weighted = (
        lookup_join(
            shingles.select(*group_cols, "shingle"),
            vocabulary.drop("sizes"),
            ["shingle"],
        )
        # Shuffle before aggregating: a group is only item-sized, so its rows are smaller than its 64 partial sums.
        .repartition(*group_cols)
        .groupBy(*group_cols, "shingle")
        .agg(
            F.count("*").alias("copies"),
            F.sum(coalesce("weight", _idf_weight(num_items, lit(0)))).alias("weight"),
        )
    )
    bit_exprs = (
        f"shiftleft(IF(2 * sum(weight * getbit(shingle, {i})) > sum(weight), 1L, 0L), {i})"
        for i in range(_FINGERPRINT_BITS)
    )
    return weighted.groupBy(*group_cols).agg(
        F.sum("copies").alias("shingles"),
        map_from_entries(collect_list(struct("shingle", "weight"))).alias("weights"),
        F.sum("weight").alias("total"),
        expr(" | ".join(bit_exprs)).alias("fingerprint"),
    )


def _match_within_radius(
    windows: DataFrame, passage_fingerprints: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per window and same-size ``passage`` within the Hamming radius, with their ``distance``."""
    block_radius = config.radius // config.blocks
    block_bounds = list(
        itertools.pairwise(
            _FINGERPRINT_BITS * block // config.blocks
            for block in range(config.blocks + 1)
        )
    )

    def blocks_expr(column: str) -> str:
        values = (
            f"shiftrightunsigned({column}, {low}) & {(1 << high - low) - 1}L"
            for low, high in block_bounds
        )
        return f"array({', '.join(values)})"

    def flip_masks_expr(width: int) -> str:
        bit_combinations = itertools.chain(
            *(
                itertools.combinations(range(width), count)
                for count in range(block_radius + 1)
            )
        )
        return f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in bit_combinations)})"

    # Enumerate neighbouring block values on the benchmark side, since it is the smaller side of the join.
    block_masks_expr = f"array({', '.join(flip_masks_expr(high - low) for low, high in block_bounds)})[block]"
    index = (
        passage_fingerprints.selectExpr(
            "passage",
            "size",
            "fingerprint",
            f"posexplode({blocks_expr('fingerprint')}) AS (block, value)",
        )
        .withColumn("flip", explode(expr(block_masks_expr)))
        .selectExpr(
            "size",
            "block",
            "value ^ flip AS value",
            "passage",
            "fingerprint AS item_fingerprint",
        )
    )
    first_matching_block = f"array_position(transform({blocks_expr('differing')}, bits -> bit_count(bits) <= {block_radius}), true)"
    return (
        windows.selectExpr(
            "*", f"posexplode({blocks_expr('fingerprint')}) AS (block, value)"
        )
        .join(broadcast_if_small(index), ["size", "block", "value"])
        .withColumn("differing", expr("fingerprint ^ item_fingerprint"))
        .withColumn("distance", bit_count("differing"))
        .filter(f"distance <= {config.radius} AND block = {first_matching_block} - 1")
        .select(*windows.columns, "passage", "distance")
    )
