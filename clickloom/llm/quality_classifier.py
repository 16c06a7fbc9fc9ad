"""Document quality classifier: kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to a linear system
whose size is independent of the corpus size. Tasks accumulate the normal equations per fold. Subtracting one fold's
sums gives a model trained without that fold, and the calibration is fitted on the resulting out-of-fold scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    xxhash64,
)

from clickloom.functions.arrow import split_batches, to_list_array, to_matrix
from clickloom.llm.corpus import get_num_partitions, text_or_empty
from clickloom.llm.texts import TextBatch, chunk_texts
from clickloom.plans.lookup import broadcast_if_small
from clickloom.plans.storage import materialize
from clickloom.plans.workers import ship_package

_NUM_FOLDS = 5
_EXAMPLES_PER_TASK = 50_000
_ROWS_PER_MATMUL = 4096
# Ridge scores estimate a label of 0 or 1; they are calibrated in bins of this width.
_SCORE_BIN_WIDTH = 1 / 256
# Floor on the standard deviation, so a statistic that is near-constant in training doesn't make other texts outliers.
_MIN_SPREAD = 0.05
_SHORT_WORD_BYTES = 3


def compute_document_statistics(batch: TextBatch) -> np.ndarray:
    """Return one row of language-agnostic statistics per text: logarithms of sizes and square roots of ratios."""
    word_counts = np.maximum(batch.words, 1)
    line_counts, duplicate_line_counts = batch.lines()
    line_counts = np.maximum(line_counts, 1)
    vocab_size = max(len(batch.vocabulary), 1)
    doc_term_keys, term_counts = np.unique(
        batch.owners * vocab_size + batch.codes, return_counts=True
    )
    max_term_counts = np.zeros(len(batch), np.int64)
    np.maximum.at(max_term_counts, doc_term_keys // vocab_size, term_counts)
    consecutive_repeats = np.flatnonzero(
        (np.diff(batch.codes) == 0) & (np.diff(batch.owners) == 0)
    )
    is_short_word = (
        pc.binary_length(batch.vocabulary).to_numpy() <= _SHORT_WORD_BYTES
    )[batch.codes]
    sizes = [
        batch.words,
        batch.word_characters / word_counts,
        batch.words / line_counts,
    ]
    ratios = [
        batch.characters / np.maximum(batch.characters.sum(axis=1, keepdims=True), 1),
        np.bincount(doc_term_keys // vocab_size, minlength=len(batch)) / word_counts,
        max_term_counts / word_counts,
        batch.count(consecutive_repeats) / word_counts,
        batch.count(is_short_word) / word_counts,
        batch.repeated_words() / word_counts,
        duplicate_line_counts / line_counts,
    ]
    return np.hstack(
        [np.log1p(np.column_stack(sizes)), np.sqrt(np.column_stack(ratios))]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose dot products approximate ``exp(-|(x - y) / scales|^2 / 2)``."""

    frequencies: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, feature_count: int, seed: int) -> FourierFeatures:
        return cls(
            np.random.default_rng(seed).standard_normal(
                (len(scales), feature_count // 2)
            )
            / scales[:, None]
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class Calibration:
    """Monotonic piecewise-linear mapping from ridge scores to probabilities, constant beyond its outer knots."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, bins: np.ndarray) -> Calibration:
        """Run pool adjacent violators (PAVA) on ``(count, score sum, label sum)`` rows in ascending score order."""
        pools: list[np.ndarray] = []
        for pool in bins:
            while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        counts, score_sums, label_sums = np.array(pools).T
        return cls(score_sums / counts, label_sums / counts)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: the feature map, the ridge weights (intercept last) and the score calibration."""

    features: FourierFeatures | None
    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        feature_count: int = 256,
        bandwidth: float = 1.0,
        penalty: float = 0.1,
        max_examples: int = 1_000_000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train only on the texts whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        If there are more than ``max_examples`` labels, about that many are sampled by hash. ``bandwidth`` is the
        kernel width, as a root mean square difference in standard deviations. Labels with a null id or any other
        value are skipped, multiple labels for one id are averaged, and duplicate documents each count as an example.
        With no training examples, every text that contains words scores 0.5.
        """
        ship_package(docs.sparkSession)
        examples_df = materialize(_build_examples(docs, labels, max_examples, seed))
        moments = (
            examples_df.select(posexplode("statistics").alias("place", "value"))
            .groupBy("place")
            .agg(
                F.round(stddev_pop("value"), 6).alias("spread"),
                count("*").alias("examples"),
            )
            .collect()
        )
        if not moments:
            return cls(None, np.zeros(1), Calibration(np.zeros(1), np.full(1, 0.5)))
        stddevs = np.maximum([row.spread for row in sorted(moments)], _MIN_SPREAD)
        features = FourierFeatures.draw(
            stddevs * bandwidth * np.sqrt(len(stddevs)), feature_count, seed
        )
        examples_df = examples_df.coalesce(
            get_num_partitions(
                docs.sparkSession, moments[0].examples, _EXAMPLES_PER_TASK
            )
        )
        equations = _compute_normal_equations(examples_df, features)
        total = equations.sum(axis=0)
        fold_weights = np.array(
            [
                _solve_ridge(total - fold_equations, penalty)
                for fold_equations in equations
            ]
        )
        return cls(
            features,
            _solve_ridge(total, penalty),
            Calibration.fit(_compute_score_bins(examples_df, features, fold_weights)),
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that each full text has quality 1. Texts that are null or have no words get 0.

        Rows are scored independently, from their text only and without a shuffle. Empty input gives an empty result.
        """
        return docs.withColumn(output_col, self._probability(docs))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose :meth:`score` is at least ``threshold``, with their columns unchanged."""
        return docs.filter(self._probability(docs) >= threshold)

    def probabilities(self, batch: TextBatch) -> np.ndarray:
        scores = np.full(len(batch), self.weights[-1])
        if self.features is not None:
            scores += (
                self.features(compute_document_statistics(batch)) @ self.weights[:-1]
            )
        # Floating-point error in the matrix product varies by row, so round to give identical texts identical scores.
        return np.where(batch.words > 0, self.calibration(scores.round(9)), 0.0)

    def _probability(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            chunk_probabilities = [
                self.probabilities(TextBatch(texts[chunk]))
                for chunk in chunk_texts(texts)
            ]
            return pa.array(np.concatenate(chunk_probabilities))

        return predict_probability(text_or_empty())


def _build_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.vstack(
                [
                    compute_document_statistics(TextBatch(texts[chunk]))
                    for chunk in chunk_texts(texts)
                ]
            )
        )

    valid_labels_df = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(avg("quality").alias("label"))
    )
    sampled_df = mean_labels_df.filter(
        pmod(xxhash64("doc_id", lit(seed)), lit(max(mean_labels_df.count(), 1)))
        < max_examples
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_df), "doc_id"
    )
    # Assign folds by text hash so that duplicate texts cannot leak across folds during calibration.
    fold = pmod(xxhash64(text_or_empty()), lit(_NUM_FOLDS))
    return labelled_df.select(
        fold.alias("fold"),
        compute_statistics(text_or_empty()).alias("statistics"),
        "label",
    )


def _build_design_matrix(features: FourierFeatures, statistics: pa.Array) -> np.ndarray:
    feature_matrix = features(to_matrix(statistics, len(features.frequencies)))
    return np.column_stack([feature_matrix, np.ones(len(feature_matrix))])


def _compute_normal_equations(
    examples_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix ``[X^T X, X^T y]`` for each fold, summed within and then across partitions."""
    num_weights = 2 * features.frequencies.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, num_weights, num_weights + 1))
        for batch in split_batches(batches, _ROWS_PER_MATMUL):
            rows = np.column_stack(
                [
                    _build_design_matrix(features, batch["statistics"]),
                    batch["label"].to_numpy(),
                ]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    partial_sums_df = examples_df.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    equations = np.zeros((_NUM_FOLDS, num_weights, num_weights + 1))
    equations.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return equations


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    # A tiny penalty on the intercept keeps the system non-singular when there are no examples.
    penalties = np.append(np.full(len(equations) - 1, penalty), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _compute_score_bins(
    examples_df: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> np.ndarray:
    @arrow_udf("double")
    def predict_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = np.einsum(
            "ij,ij->i",
            _build_design_matrix(features, statistics),
            fold_weights[folds.to_numpy()],
        )
        return pa.array(np.clip(scores, -1, 2))

    bins_df = (
        examples_df.select(
            predict_out_of_fold("statistics", "fold").alias("score"), "label"
        )
        .groupBy(floor(col("score") / _SCORE_BIN_WIDTH))
        .agg(count("*"), F.sum("score"), F.sum("label"))
    )
    return np.array(sorted(bins_df.collect()))[:, 1:]
