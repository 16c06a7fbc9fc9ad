"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over hashed character n-grams.
The Hamming distance between codewords is large enough to tolerate a few bit errors. Loss-weighted decoding (Escalera,
Pujol and Radeva, 2010) selects the codeword with the lowest loss, weighting each bit by its accuracy on that
language's training examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickloom.llm.corpus import MAX_LANGUAGES, text_or_empty
from clickloom.llm.texts import (
    CharacterClass,
    character_classes,
    to_code_points,
    iter_text_bytes,
)
from clickloom.plans.storage import materialize
from clickloom.plans.workers import settle_worker, ship_package
from clickloom.sources.tables import create_local_df

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
# An odd number near 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_EXAMPLES_PER_SHARD = 1024
_STEPS_PER_SHARD = 4096
_LEARNING_RATE = 0.25

_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, runner_up STRING, ambiguous BOOLEAN"


def ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and L2-normalized values of the character n-grams in a text's lowercased words.

    Both arrays are empty if the text contains no letters.
    """
    code_points = to_code_points(f" {text.decode(errors='replace').lower()} ")
    classes = character_classes().take(code_points)
    in_word = (classes >= CharacterClass.ASCII_LOWER) & (
        classes <= CharacterClass.COMBINING
    )
    if not (in_word & (classes != CharacterClass.COMBINING)).any():
        return np.empty(0, np.uint32), np.empty(0, np.float32)
    # Collapse each run of non-word characters into a single space.
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))[
        np.append(True, in_word[1:] | in_word[:-1])
    ]
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    buckets, counts = np.unique(
        np.concatenate(hashes) >> (32 - _BUCKET_BITS), return_counts=True
    )
    return buckets, np.sqrt(counts / counts.sum()).astype(np.float32)


def build_code_matrix(num_languages: int, seed: int = 0) -> np.ndarray:
    """Build a +1/-1 codeword per language: exhaustive for few languages, else the best of several balanced random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2**num_languages // 2, 2))
        return ((splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1).astype(
            np.float32
        )
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.resize(np.float32([1, -1]), num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(32)), key=code_distance
    )


def code_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    num_bits = code.shape[1]
    max_dot_product = max(
        ((code[:row] @ code[row]).max() for row in range(1, len(code))),
        default=-num_bits,
    )
    return int(num_bits - max_dot_product) // 2


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier based on error-correcting output codes.

    ``code`` (the codewords) and ``trust`` (the per-bit accuracies) have one row per language, and ``weights`` has one
    row per hash bucket. All three have one column per bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, examples_per_language: int = 2000, seed: int = 0
    ) -> LanguageIdentifier:
        """Train on the texts that have a non-null ``lang`` and contain at least one letter.

        Texts are deduplicated, and languages with more than ``examples_per_language`` distinct texts are downsampled
        by hash to roughly that many. The sample is partitioned into shards, each shard trains a classifier for every
        bit, and Spark averages the weights. A model trained on no examples predicts ``und`` for every text.
        """
        spark = docs.sparkSession
        ship_package(spark)
        labelled = docs.select(
            col("lang").cast("string"), text_or_empty().alias("text")
        )
        labelled = labelled.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        labelled = labelled.withColumn("draw", xxhash64("text", lit(seed)))
        lang_counts = sorted(
            labelled.groupBy("lang")
            .agg(count_distinct("draw"))
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"lang holds over {MAX_LANGUAGES} values, so it is no column of languages"
            )
        code = build_code_matrix(len(lang_counts), seed)
        weights = np.zeros((1 << _BUCKET_BITS, code.shape[1]), np.float32)
        model = cls(
            tuple(lang for lang, _ in lang_counts), code, np.ones_like(code), weights
        )
        if not lang_counts:
            return model

        lang_rows = [(*row, index) for index, row in enumerate(lang_counts)]
        num_shards = math.ceil(
            sum(min(num_texts, examples_per_language) for _, num_texts in lang_counts)
            / _EXAMPLES_PER_SHARD
        )
        examples = materialize(
            labelled.join(
                broadcast(
                    create_local_df(
                        spark, lang_rows, "lang STRING, texts BIGINT, language INT"
                    )
                ),
                "lang",
            )
            .filter(pmod("draw", "texts") < examples_per_language)
            .dropDuplicates(["language", "draw"])
            .select(
                pmod(xxhash64("draw"), lit(num_shards)).cast("int").alias("shard"),
                "draw",
                "language",
                "text",
            )
            .repartitionById(num_shards, "shard")
        )
        model = replace(
            model, weights=_fit_averaged_weights(examples, code, num_shards)
        )
        return replace(model, trust=model._bit_accuracies(examples))

    def identify(self, docs: DataFrame, min_probability_gap: float = 0.5) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, the ``runner_up`` language, and an ``ambiguous`` flag.

        A prediction is ambiguous if the runner-up's probability is within ``min_probability_gap`` of the score. Ties go
        to the first language in sorted order. Null texts and texts without letters get ``und`` with score 0 and are
        ambiguous. Rows are classified independently from their full text alone, without a shuffle. Empty input gives
        an empty result.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        result_schema = StructType.fromDDL(_RESULT_SCHEMA)

        @arrow_udf(result_schema)
        def predict_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value._choose(texts, min_probability_gap)

        prediction = predict_language(text_or_empty())
        return docs.withColumns(
            {name: prediction[name] for name in result_schema.names}
        )

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit log odds and a mask of the texts that contain a letter."""
        settle_worker()
        margins = np.zeros((len(texts), self.code.shape[1]))
        has_letters = np.zeros(len(texts), bool)
        for row, (buckets, values) in enumerate(
            map(ngram_features, iter_text_bytes(texts))
        ):
            margins[row], has_letters[row] = (
                values @ self.weights.take(buckets, axis=0),
                len(buckets) > 0,
            )
        return margins, has_letters

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities as a softmax over each codeword's negated, accuracy-weighted logistic loss."""
        bit_weights = self.trust / self.trust.sum(axis=1, keepdims=True)
        losses = np.logaddexp(0, -margins) @ (bit_weights * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (bit_weights * (self.code < 0)).T
        # The bits in which two codewords differ carry redundant evidence, so the log odds is their mean, not their sum.
        scale = self.code.shape[1] / max(code_distance(self.code), 1)
        odds = np.exp(
            (losses.min(axis=1, keepdims=True, initial=np.inf) - losses) * scale
        )
        return (odds / odds.sum(axis=1, keepdims=True)).round(9)

    def _choose(self, texts: pa.Array, min_probability_gap: float) -> pa.StructArray:
        margins, has_letters = self.margins(texts)
        # Prepend two zero columns as fallbacks for the prediction ("und") and the runner-up (null). Each is selected
        # only when no remaining language has a positive probability.
        labels = pa.array([UNDETERMINED, None, *self.languages], pa.string())
        probabilities = np.pad(
            self.decode(margins) * has_letters[:, None], ((0, 0), (2, 0))
        )
        rows = np.arange(len(texts))
        best = probabilities.argmax(axis=1)
        score = probabilities[rows, best]
        probabilities[rows, best] = probabilities[:, 0] = -1
        runner_up = probabilities.argmax(axis=1)
        ambiguous = score - probabilities[rows, runner_up] <= min_probability_gap
        columns = [
            labels.take(best),
            pa.array(score),
            labels.take(runner_up),
            pa.array(ambiguous),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "runner_up", "ambiguous"]
        )

    def _bit_accuracies(self, examples: DataFrame) -> np.ndarray:
        broadcast_model = examples.sparkSession.sparkContext.broadcast(self)

        def evaluate_bits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            code = broadcast_model.value.code
            for batch in batches:
                lang_indices = batch["language"].to_numpy()
                is_correct = (
                    broadcast_model.value.margins(batch["text"])[0] * code[lang_indices]
                    > 0
                )
                flat_indices = np.arange(code.size).reshape(code.shape)[lang_indices]
                yield pa.record_batch(
                    {"cell": flat_indices.ravel(), "right": is_correct.ravel()}
                )

        smoothed_accuracy = (count_if("right") + 1) / (count("*") + 2)
        results_by_cell = examples.mapInArrow(
            evaluate_bits, "cell BIGINT, right BOOLEAN"
        ).groupBy("cell")
        return _to_dense_matrix(
            results_by_cell.agg(smoothed_accuracy.alias("value")), self.code.shape
        )


def _fit_averaged_weights(
    sharded_examples: DataFrame, code: np.ndarray, num_shards: int
) -> np.ndarray:
    """Train on each partition with AdaGrad and average the weights, visiting languages round-robin to balance classes."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples_by_language: dict[int, list] = {}
        for batch in batches:
            for language, text in zip(
                batch["language"].to_pylist(), iter_text_bytes(batch["text"])
            ):
                examples_by_language.setdefault(language, []).append(
                    ngram_features(text)
                )
        weights = np.zeros((1 << _BUCKET_BITS, code.shape[1]), np.float32)
        squared_grad_sums = np.full(len(weights), 1e-4, np.float32)
        for iteration in range(
            math.ceil(_STEPS_PER_SHARD / max(len(examples_by_language), 1))
        ):
            for language, examples in examples_by_language.items():
                buckets, values = examples[iteration % len(examples)]
                active_weights = weights.take(buckets, axis=0)
                errors = (code[language] - np.tanh(values @ active_weights / 2)) / 2
                squared_grad_sums[buckets] += values**2 * np.mean(errors**2)
                weights[buckets] = active_weights + np.outer(
                    _LEARNING_RATE * values / np.sqrt(squared_grad_sums[buckets]),
                    errors,
                )
        flat_indices = np.flatnonzero(weights)
        yield pa.record_batch(
            {"cell": flat_indices, "weight": weights.ravel()[flat_indices]}
        )

    shard_weights = sharded_examples.sortWithinPartitions(
        "language", "draw"
    ).mapInArrow(train_partition, "cell BIGINT, weight FLOAT")
    mean_weights = shard_weights.groupBy("cell").agg(
        (F.sum("weight") / num_shards).alias("value")
    )
    return _to_dense_matrix(mean_weights, (1 << _BUCKET_BITS, code.shape[1]))


def _to_dense_matrix(sparse_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    entries = sparse_df.toArrow()
    matrix = np.zeros(shape, np.float32)
    matrix.flat[entries["cell"].to_numpy()] = entries["value"].to_numpy()
    return matrix
