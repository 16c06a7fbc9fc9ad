"""Model selection: evaluate fitted candidates on a validation set and pick the best."""

from __future__ import annotations

import itertools
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, get, lit, posexplode

from clickloom.functions.arrow import to_list_array, to_matrix
from clickloom.operators.metrics import accuracy, binary_outcomes, rmse
from clickloom.plans.storage import Location
from clickloom.plans.workers import ship_package
from clickloom.session import BROADCAST_BYTES


class FeatureRows(NamedTuple):
    """A batch of feature vectors: a one-hot block of width ``indicators``, followed by the ``dense`` features."""

    indicators: int
    positions: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    @staticmethod
    def columns(df: DataFrame) -> list[Column]:
        """Return the ``indicator`` and ``features`` columns. A missing ``indicator`` defaults to a zero-width block."""
        empty_indicator = expr(
            "struct(0 AS position, 0D AS value, 0 AS width) AS indicator"
        )
        return [
            col("indicator") if "indicator" in df.columns else empty_indicator,
            col("features"),
        ]

    @classmethod
    def of(
        cls,
        indicator: pa.StructArray | pa.ChunkedArray,
        features: pa.Array | pa.ChunkedArray,
    ) -> FeatureRows:
        positions, values, widths = (field.to_numpy() for field in indicator.flatten())
        return cls(int(widths[0]), positions, values, to_matrix(features, -1))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each feature vector with each row of ``weights``."""
        return (
            weights.T[self.positions] * self.values[:, None]
            + self.dense @ weights[:, self.indicators :].T
        )

    def at(self, row_idx: np.ndarray, feature_idx: np.ndarray) -> np.ndarray:
        indicator_values = np.where(
            self.positions[row_idx] == feature_idx, self.values[row_idx], 0
        )
        return np.where(
            feature_idx < self.indicators,
            indicator_values,
            self.dense[row_idx, np.maximum(feature_idx - self.indicators, 0)],
        )


class Model(ABC):
    """Base class for models that predict from the :class:`FeatureRows` columns."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""

    @abstractmethod
    def save(self, folder: Location) -> None: ...

    @property
    def shared_pass(self) -> Hashable:
        """Grouping key that is equal for models that can predict in a single pass over the data."""
        return id(self)

    def predict_together(self, models: Mapping[int, Model], df: DataFrame) -> DataFrame:
        """Like :func:`predict_all_models`, for models keyed by index that have this model's ``shared_pass``."""
        return self.predict(df).withColumn("model_no", explode(lit(list(models))))


class LocalModel(Model):
    """A model that fits in the memory of a single task."""

    @abstractmethod
    def predict_rows(self, rows: FeatureRows) -> np.ndarray:
        """Return one prediction per row."""

    def predict(self, df: DataFrame) -> DataFrame:
        return _predict_by_broadcast({0: self}, df).drop("model_no")


def predict_all_models(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Return one row per input row and model, with the zero-based model index ``model_no`` and its ``prediction``.

    Local models are scored in a single pass over the data if they all fit in one broadcast.
    """
    local_models = {
        i: model for i, model in enumerate(models) if isinstance(model, LocalModel)
    }
    if len(pickle.dumps(local_models)) > BROADCAST_BYTES.of(df.sparkSession):
        local_models = {}
    model_groups: dict[Hashable, dict[int, Model]] = {}
    for i, model in enumerate(models):
        if i not in local_models:
            model_groups.setdefault(model.shared_pass, {})[i] = model
    prediction_dfs = [_predict_by_broadcast(local_models, df)] if local_models else []
    prediction_dfs += (
        models[min(group)].predict_together(group, df)
        for group in model_groups.values()
    )
    return reduce(DataFrame.unionByName, prediction_dfs).select(
        *df.columns, "model_no", "prediction"
    )


def _predict_by_broadcast(models: Mapping[int, LocalModel], df: DataFrame) -> DataFrame:
    ship_package(df.sparkSession)
    models_broadcast = df.sparkSession.sparkContext.broadcast(list(models.values()))

    @arrow_udf("ARRAY<DOUBLE>")
    def predict_batch(indicator: pa.Array, features: pa.Array) -> pa.Array:
        rows = FeatureRows.of(indicator, features)
        return to_list_array(
            np.column_stack(
                [model.predict_rows(rows) for model in models_broadcast.value]
            ).astype(np.float64)
        )

    return explode_predictions(
        df, predict_batch(*FeatureRows.columns(df)), list(models)
    )


def explode_predictions(
    df: DataFrame, predictions: Column, model_indices: list[int]
) -> DataFrame:
    """Explode an array of predictions, aligned with ``model_indices``, into ``model_no`` and ``prediction`` rows."""
    exploded_df = df.select(
        "*", posexplode(predictions).alias("model_no", "prediction")
    )
    return exploded_df.withColumn("model_no", get(lit(model_indices), "model_no"))


class Trial(NamedTuple):
    """A fitted candidate. Trials with the same ``fit`` number share a fit; ``seconds`` is this trial's share of it."""

    parameters: Mapping
    model: Model
    seconds: float
    fit: int = 1


class Metric(NamedTuple):
    name: str
    measure: Callable[..., DataFrame]
    higher_is_better: bool = True

    def of(self, predictions_df: DataFrame) -> float | None:
        return self.measure(predictions_df).collect()[0][self.name]


HARD_LABEL_AUC = Metric("auc", binary_outcomes)
ACCURACY = Metric("accuracy", accuracy)
RMSE = Metric("rmse", rmse, higher_is_better=False)


@dataclass(frozen=True)
class SearchResult:
    """The leaderboard and best trial of a hyperparameter search.

    The leaderboard has one dict per trial, with its one-based number, parameters, metrics, seconds and ``is_best``.
    """

    leaderboard: list[dict]
    best: Trial


def build_param_grid(**param_values: Sequence) -> list[dict]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(param_values, values))
        for values in itertools.product(*param_values.values())
    ]


def build_param_sweep(base_params: Mapping, **param_values: Sequence) -> list[dict]:
    """Vary one parameter at a time from ``base_params``, recording its name under ``swept``."""
    return [
        {"swept": name, **base_params, name: value}
        for name, values in param_values.items()
        for value in values
    ]


def select(
    trials: Sequence[Trial], validation_df: DataFrame, metric: Metric
) -> SearchResult:
    """Evaluate all trials in one pass and select the best.

    Metrics are compared to nine decimal places. Ties go to the earliest trial, and missing metrics rank last.
    """
    metrics_df = metric.measure(
        predict_all_models([trial.model for trial in trials], validation_df),
        ["model_no"],
    )
    metric_names = metrics_df.columns[1:]
    metrics_by_model = {
        row[0]: dict(zip(metric_names, row[1:])) for row in metrics_df.collect()
    }
    rows = [
        {
            "trial": i + 1,
            **trial.parameters,
            **metrics_by_model.get(i, dict.fromkeys(metric_names)),
        }
        | {"fit": trial.fit, "seconds": trial.seconds}
        for i, trial in enumerate(trials)
    ]

    def sort_key(row: dict) -> tuple[bool, float]:
        value = round(row[metric.name] or 0.0, 9)
        return row[metric.name] is None, -value if metric.higher_is_better else value

    best = min(rows, key=sort_key)
    return SearchResult(
        [{**row, "is_best": row is best} for row in rows], trials[best["trial"] - 1]
    )
