"""Shared model selection steps: split the data, fit the trials, select on validation data and test the best model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from clickloom.models.tuning import Metric, SearchResult, Trial, select
from clickloom.operators.splits import count_rows_per_split, weighted_split
from clickloom.plans.storage import materialize
from clickloom.sources.output import Output

# Hyperparameter search space for decision trees.
IMPURITIES = ("gini", "entropy")
DEPTHS = (3, 5, 10, 15, 20, 25)
BINS = (3, 5, 10, 50, 100, 200)


def split_examples(examples: DataFrame, output: Output) -> DataFrame:
    """Split 8:1:1 into train, validation and test by ``line_id``, materialize, and report ``split_sizes``."""
    examples = materialize(weighted_split(examples, ["line_id"]))
    output.report("split_sizes", [count_rows_per_split(examples)])
    return examples


def tune(
    examples: DataFrame,
    fit: Callable[[DataFrame], Sequence[Trial]],
    metric: Metric,
    output: Output,
    test: bool = True,
) -> SearchResult:
    """Select the best trial on the validation set and report ``trials``. With ``test``, add its ``test_<metric>``."""
    result = select(
        fit(examples.filter("split = 'train'")),
        examples.filter("split = 'validation'"),
        metric,
    )
    if test:
        test_score = metric.of(
            result.best.model.predict(examples.filter("split = 'test'"))
        )
        rows = [
            {**row, f"test_{metric.name}": test_score if row["is_best"] else None}
            for row in result.leaderboard
        ]
        result = replace(result, leaderboard=rows)
    output.report("trials", result.leaderboard)
    return result
