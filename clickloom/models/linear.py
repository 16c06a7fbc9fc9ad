"""Linear classifiers: gradient descent for logistic and hinge loss, and naive Bayes.

Examples have a ``label``, a dense ``features`` array and an optional ``indicator`` column. Indicator features come
before the dense features in the feature vector.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clickloom.functions.vectors import vector_sum
from clickloom.models.tuning import FeatureRows, LocalModel, Trial
from clickloom.plans.blocks import BLOCK_COL, BLOCK_ROWS, CELLS_SCHEMA, Blocks
from clickloom.plans.parameters import sum_by_index
from clickloom.plans.storage import Location
from clickloom.sources.output import new_version, require_latest_version

# Maximum number of feature values a task holds in memory at once.
_VALUES_PER_BLOCK = 4_000_000
# Derivative of each loss with respect to the margin w·x, for labels 0 and 1.
_LOSS_DERIVATIVES = {
    "logistic": lambda margin, label: np.exp(-np.logaddexp(0, -margin)) - label,
    "hinge": lambda margin, label: np.where(
        (2 * label - 1) * margin < 1, 1.0 - 2 * label, 0.0
    ),
}


@dataclass(frozen=True)
class LinearClassifier(LocalModel):
    """Predicts the class with the highest ``weights[class]·features + intercepts[class]``; ties go to the lowest class."""

    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def of_margin(cls, weights: np.ndarray, intercept: float = 0.0) -> LinearClassifier:
        """Build a binary classifier that predicts 1 if ``weights·features + intercept`` is positive, else 0."""
        return cls(
            np.stack([np.zeros_like(weights), weights]), np.array([0.0, intercept])
        )

    def predict_rows(self, rows: FeatureRows) -> np.ndarray:
        return np.argmax(rows.times(self.weights) + self.intercepts, axis=1)

    def save(self, folder: Location) -> None:
        payload = {
            "weights": self.weights.tolist(),
            "intercepts": self.intercepts.tolist(),
        }
        with new_version(folder, {}) as version_dir:
            (version_dir / "model.json").create(json.dumps(payload).encode())

    @classmethod
    def load(cls, folder: Location) -> LinearClassifier:
        payload = json.loads(
            (require_latest_version(folder).folder / "model.json").read()
        )
        return cls(np.array(payload["weights"]), np.array(payload["intercepts"]))


class SGDConfig(NamedTuple):
    """Hyperparameters for one SGD run.

    Step t samples a new ``fraction`` of the rows and subtracts ``step_size / √t`` times the sum of their mean
    gradient and ``penalty·w``.
    """

    step_size: float
    penalty: float = 0.01
    fraction: float = 1.0


def run_sgd(
    examples: DataFrame,
    key: str,
    width: int,
    loss: str,
    configs: Sequence[SGDConfig],
    steps: int,
    indicator_means: Sequence[float] = (),
) -> Iterator[np.ndarray]:
    """Yield the weights after each step, one row per config. Weights start at zero and have no intercept.

    Each step updates all configs in a single pass over the examples. ``width`` is the number of dense features.
    Indicator features are mean-centered implicitly, so the centered values are never materialized.
    """
    if loss not in _LOSS_DERIVATIVES:
        raise ValueError(
            f"unknown loss {loss!r}; choose from {list(_LOSS_DERIVATIVES)}"
        )
    step_sizes, penalties, fractions = np.array(configs, dtype=float).T
    means = np.pad(indicator_means, (0, width))
    weights = np.zeros((len(configs), len(means)))
    block_rows = min(BLOCK_ROWS, max(1, _VALUES_PER_BLOCK // width))
    train_df = examples.select(key, "label", *FeatureRows.columns(examples))
    with Blocks(train_df, [key], examples.count(), block_rows) as blocks:
        for step in range(1, steps + 1):
            partial_sums = blocks.map(
                partial(
                    _compute_gradient_sums,
                    loss,
                    weights,
                    -weights @ means,
                    fractions,
                    step,
                ),
                CELLS_SCHEMA,
            )
            totals = blocks.sparse_total(
                partial_sums, (2 + len(means)) * len(configs)
            ).reshape(-1, len(configs))
            counts, margin_grads, grad_sums = np.hsplit(totals.T, [1, 2])
            gradients = (grad_sums - margin_grads * means) / np.maximum(
                counts, 1
            ) + penalties[:, None] * weights
            weights = weights - step_sizes[:, None] / np.sqrt(step) * gradients
            yield weights


def _compute_gradient_sums(
    loss: str,
    weights: np.ndarray,
    intercepts: np.ndarray,
    fractions: np.ndarray,
    step: int,
    block: pa.Table,
) -> pa.Table:
    """Return each config's sampled row count, summed loss derivative and gradient sums for the features present.

    The result is a sparse matrix with one column per config, encoded as (flat index, value) pairs.
    """
    rows = FeatureRows.of(block["indicator"], block["features"])
    sample_mask = (
        np.random.default_rng([step, block[BLOCK_COL][0].as_py()]).random(
            (len(block), 1)
        )
        < fractions
    )
    margin_grads = (
        _LOSS_DERIVATIVES[loss](
            rows.times(weights) + intercepts, block["label"].to_numpy()[:, None]
        )
        * sample_mask
    )
    positions, indicator_grads = sum_by_index(
        rows.positions, margin_grads * rows.values[:, None]
    )
    row_indices = np.concatenate(
        [[0, 1], 2 + positions, np.arange(2 + rows.indicators, 2 + weights.shape[1])]
    )
    values = np.vstack(
        [
            sample_mask.sum(axis=0),
            margin_grads.sum(axis=0),
            indicator_grads,
            rows.dense.T @ margin_grads,
        ]
    )
    flat_indices = row_indices[:, None] * len(weights) + np.arange(len(weights))
    return pa.table({"place": flat_indices.ravel(), "value": values.ravel()})


def fit_sgd_trials(
    examples: DataFrame,
    key: str,
    width: int,
    loss: str,
    trials: Sequence[Mapping],
    means: Sequence[float] = (),
) -> list[Trial]:
    """Jointly fit trials of ``iterations`` and :class:`SGDConfig` parameters, prorating fit time by iteration count."""
    trial_configs = [
        SGDConfig(**{name: trial[name] for name in SGDConfig._fields if name in trial})
        for trial in trials
    ]
    unique_configs = list(dict.fromkeys(trial_configs))
    iteration_counts = [trial["iterations"] for trial in trials]
    start_time, models = time.monotonic(), {}
    for step, step_weights in enumerate(
        run_sgd(
            examples, key, width, loss, unique_configs, max(iteration_counts), means
        ),
        1,
    ):
        for config, weights in (
            zip(unique_configs, step_weights) if step in iteration_counts else ()
        ):
            models[step, config] = LinearClassifier.of_margin(
                weights, -weights[: len(means)] @ means
            )
    seconds_per_step = (time.monotonic() - start_time) / sum(iteration_counts)
    return [
        Trial(trial, models[steps, config], seconds_per_step * steps)
        for trial, steps, config in zip(trials, iteration_counts, trial_configs)
    ]


@dataclass(frozen=True)
class ClassSums:
    """Per-label row counts and feature sums: sufficient statistics for multinomial naive Bayes with any smoothing."""

    labels: Sequence[int]
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        width: int,
        classes: int | None = None,
        indicators: int = 0,
    ) -> ClassSums:
        """Aggregate the labels below ``classes`` (default: observed labels). ``width`` is the dense feature count."""
        agg_exprs = (
            "count(*) AS n",
            f"{vector_sum('features', width)} AS sums",
            "min(array_min(features)) AS lowest",
        )
        stats_by_label = {
            row.label: row
            for row in examples.groupBy("label").agg(*map(expr, agg_exprs)).collect()
        }
        if any(row.lowest < 0 for row in stats_by_label.values()):
            raise ValueError("naive Bayes needs non-negative features")
        labels = sorted(stats_by_label) if classes is None else range(classes)
        counts = [
            stats_by_label[label].n if label in stats_by_label else 0
            for label in labels
        ]
        sums = [
            stats_by_label[label].sums if label in stats_by_label else [0.0] * width
            for label in labels
        ]
        sums = np.pad(np.reshape(sums, (len(labels), width)), ((0, 0), (indicators, 0)))
        if indicators:
            indicator_sums = (
                examples.groupBy("label", "indicator.position")
                .agg(F.sum("indicator.value"))
                .toArrow()
            )
            row_labels, positions, values = (
                column.to_numpy() for column in indicator_sums.columns
            )
            sums[np.searchsorted(labels, row_labels), positions] = values
        return cls(labels, np.array(counts, np.int64), sums)

    def naive_bayes(self, smoothing: float) -> LinearClassifier:
        """Build a classifier with log likelihoods as weights and log priors as intercepts. Classes index ``labels``."""
        sums = self.sums + smoothing
        counts = self.counts + smoothing
        return LinearClassifier(
            np.log(sums / sums.sum(axis=1, keepdims=True)),
            np.log(counts / counts.sum()),
        )


def fit_naive_bayes(
    examples: DataFrame,
    width: int,
    classes: int,
    trials: Sequence[Mapping],
    indicators: int = 0,
) -> list[Trial]:
    """Fit all ``smoothing`` trials from one shared aggregation, splitting the elapsed time evenly between them."""
    start_time = time.monotonic()
    class_sums = ClassSums.of(examples, width, classes, indicators)
    seconds_per_trial = (time.monotonic() - start_time) / len(trials)
    return [
        Trial(trial, class_sums.naive_bayes(trial["smoothing"]), seconds_per_trial)
        for trial in trials
    ]
