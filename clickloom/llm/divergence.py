"""Quality filters that reject texts whose character or common-word distribution diverges from their language's.

The first pass aggregates a reference distribution per language: a histogram of character classes, and a histogram of
the most frequent words with a final bin for all other words. The second pass computes each text's Jensen-Shannon
distance from both, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from clickloom.llm.corpus import MAX_LANGUAGES, text_or_empty
from clickloom.llm.texts import CharacterClass, TextBatch, chunk_texts
from clickloom.plans.workers import ship_package

# Total weight each text distributes across its bins. Integer weights keep sums independent of aggregation order.
_WEIGHT_PER_TEXT = 1 << 24

_RESULT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "base_failed BOOLEAN, kept BOOLEAN, reference_lang STRING, char_distance DOUBLE, word_distance DOUBLE"
)


@dataclass(frozen=True)
class DistanceRule:
    """Rejects a histogram with at least ``min_length`` samples whose distance to the reference exceeds ``max_distance``.

    Small samples diverge by chance, so the squared threshold is raised by ``noise`` times the divergence expected
    from sampling noise.
    """

    max_distance: float
    min_length: int
    noise: float = 1.5

    def rejects(
        self, distances: np.ndarray, lengths: np.ndarray, num_bins: int
    ) -> np.ndarray:
        expected_divergence = (num_bins - 1) / (8 * np.log(2) * np.maximum(lengths, 1))
        return (lengths >= self.min_length) & (
            distances**2 > self.max_distance**2 + self.noise * expected_divergence
        )


@dataclass(frozen=True)
class FilterRules:
    """Thresholds for the base length and repetition rules and for the character and word distribution rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DistanceRule = DistanceRule(max_distance=0.28, min_length=100)
    words: DistanceRule = DistanceRule(max_distance=0.25, min_length=50)


@dataclass(frozen=True)
class ReferenceDistribution:
    """A language's relative frequencies of character classes and of ``words``, with a final bin for all other words."""

    lang: str
    character_shares: np.ndarray
    words: pa.Array
    word_shares: np.ndarray


def fit_reference_distributions(
    docs: DataFrame,
    num_common_words: int = 32,
    min_documents: int = 5,
    max_languages: int = MAX_LANGUAGES,
) -> list[ReferenceDistribution]:
    """Compute the mean histograms for each ``lang``, weighting texts equally regardless of length.

    Texts with no words or a null language are ignored, duplicate rows each count, and ties between words are broken
    lexicographically. Every language with at least ``min_documents`` texts gets a reference. To bound the result when
    ``lang`` has unexpectedly high cardinality, only the ``max_languages`` most frequent values are returned.
    """
    ship_package(docs.sparkSession)
    texts = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    bin_weights = (
        texts.mapInArrow(
            _compute_bin_weights,
            "lang STRING, histogram STRING, bin STRING, weight BIGINT",
        )
        .groupBy("lang", "histogram", "bin")
        .agg(F.sum("weight").alias("weight"))
    )
    # Spark applies the rank filter within each partition first, so no task receives a language's entire vocabulary.
    rank = row_number().over(
        Window.partitionBy("lang", "histogram").orderBy(desc("weight"), "bin")
    )
    histograms = (
        bin_weights.withColumn("rank", rank)
        .filter(col("rank") <= max(num_common_words, len(CharacterClass)))
        .groupBy("lang")
        .agg(
            F.max(when(col("histogram") == "texts", col("weight"))).alias("total"),
            sort_array(
                collect_list(struct("rank", "histogram", "bin", "weight"))
            ).alias("bins"),
        )
        .filter(col("total") >= min_documents * _WEIGHT_PER_TEXT)
    )
    references = []
    for lang, total, bins in (
        histograms.orderBy(desc("total"), "lang").limit(max_languages).collect()
    ):
        class_freqs = {
            row.bin: row.weight / total for row in bins if row.histogram == "characters"
        }
        word_freqs = {
            row.bin: row.weight / total
            for row in bins
            if row.histogram == "words" and row.rank <= num_common_words
        }
        character_shares = np.array(
            [class_freqs[char_class.name] for char_class in CharacterClass]
        )
        word_shares = np.array(
            [*word_freqs.values(), max(0.0, 1 - sum(word_freqs.values()))]
        )
        references.append(
            ReferenceDistribution(
                lang,
                character_shares,
                pa.array(list(word_freqs), pa.string()),
                word_shares,
            )
        )
    return references


def apply_rules(
    docs: DataFrame,
    references: list[ReferenceDistribution],
    rules: FilterRules = FilterRules(),
) -> DataFrame:
    """Add text statistics, distances to the reference distribution, and the ``kept`` flag to each row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in repeated 5-grams. ``base_failed`` is true if the text has too few words or too many repeated words.

    Each text is compared with the reference for its ``lang``. If ``lang`` is null or has no reference, the nearest
    reference is used, with ties going to the first in the list. If there are no references, or the text is null or
    empty, the distances are null and only the base rules apply. Rows are evaluated independently on their full text,
    regardless of id or length. Empty input gives an empty result.
    """
    ship_package(docs.sparkSession)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)

    @arrow_udf(result_schema)
    def evaluate_texts(texts: pa.Array, langs: pa.Array) -> pa.Array:
        chunk_results = [
            _evaluate_rules(TextBatch(texts[chunk]), langs[chunk], references, rules)
            for chunk in chunk_texts(texts)
        ]
        return pa.concat_arrays(chunk_results)

    result = evaluate_texts(text_or_empty(), col("lang").cast("string"))
    return docs.withColumns({name: result[name] for name in result_schema.names})


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 distance from each row of ``counts`` to ``reference``: 0 if identical, 1 if disjoint."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _normalize_words(batch: TextBatch) -> pa.Array:
    """Return the batch's vocabulary, lowercased and stripped of leading and trailing punctuation."""
    return pc.utf8_lower(pc.ascii_trim(batch.vocabulary, string.punctuation)).cast(
        pa.string()
    )


def _compute_bin_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_texts(texts, 4 << 20):
                for histogram, bins, weights in _compute_histograms(
                    TextBatch(texts[chunk])
                ):
                    labels = {
                        "lang": pa.repeat(lang, len(bins)),
                        "histogram": pa.repeat(histogram, len(bins)),
                    }
                    yield pa.record_batch(
                        {**labels, "bin": bins, "weight": np.asarray(weights, np.int64)}
                    )


def _compute_histograms(batch: TextBatch) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    weights = np.where(batch.words > 0, _WEIGHT_PER_TEXT, 0)
    yield "texts", pa.array([""]), weights.sum(keepdims=True)

    lengths = np.maximum(batch.characters.sum(axis=1, keepdims=True), 1)
    class_weights = (batch.characters * weights[:, None] // lengths).sum(axis=0)
    yield "characters", pa.array(
        [char_class.name for char_class in CharacterClass]
    ), class_weights

    normalized_words = _normalize_words(batch).dictionary_encode()
    occurrence_weights = (weights // np.maximum(batch.words, 1))[batch.owners]
    word_weights = np.bincount(
        normalized_words.indices.to_numpy()[batch.codes],
        occurrence_weights,
        len(normalized_words.dictionary),
    )
    is_nonempty = pc.binary_length(normalized_words.dictionary).to_numpy() > 0
    yield "words", normalized_words.dictionary.filter(is_nonempty), word_weights[
        is_nonempty
    ]


def _evaluate_rules(
    batch: TextBatch,
    langs: pa.Array,
    references: list[ReferenceDistribution],
    rules: FilterRules,
) -> pa.StructArray:
    reference_langs = pa.array([reference.lang for reference in references], langs.type)
    lang_indices = pc.index_in(langs, reference_langs).fill_null(-1).to_numpy()
    normalized_words = _normalize_words(batch)
    lengths = batch.characters.sum(axis=1)
    best_indices = np.full(len(batch), -1)
    distances = np.full((2, len(batch)), np.inf)
    diverges = np.zeros(len(batch), bool)
    for index, reference in enumerate(references):
        eligible = ((lang_indices == index) | (lang_indices < 0)) & (batch.words > 0)
        if not eligible.any():
            continue
        num_bins = len(reference.word_shares)
        word_bins = (
            pc.index_in(normalized_words, reference.words)
            .fill_null(num_bins - 1)
            .to_numpy()[batch.codes]
        )
        word_counts = np.bincount(
            batch.owners * num_bins + word_bins, minlength=len(batch) * num_bins
        ).reshape(-1, num_bins)
        char_distances = jensen_shannon_distance(
            batch.characters, reference.character_shares
        )
        word_distances = jensen_shannon_distance(word_counts, reference.word_shares)
        rejected = rules.characters.rejects(
            char_distances, lengths, len(CharacterClass)
        )
        rejected |= rules.words.rejects(word_distances, batch.words, num_bins)
        is_closer = eligible & (char_distances + word_distances < distances.sum(axis=0))
        best_indices[is_closer], diverges[is_closer] = index, rejected[is_closer]
        distances[:, is_closer] = char_distances[is_closer], word_distances[is_closer]

    repeat_counts = batch.repeated_words()
    base_failed = (batch.words < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * batch.words
    )
    columns = {
        "n_words": batch.words,
        "word_chars": batch.word_characters,
        "n_symbols": batch.characters[:, CharacterClass.MARKUP],
        "n_dup_lines": batch.lines()[1],
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & ~diverges,
        "reference_lang": reference_langs.take(
            pa.array(best_indices, mask=best_indices < 0)
        ),
        "char_distance": pa.array(distances[0], mask=best_indices < 0),
        "word_distance": pa.array(distances[1], mask=best_indices < 0),
    }
    return pa.record_batch(columns).to_struct_array()
