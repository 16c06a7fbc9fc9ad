"""Decision tree tuning on numeric datasets: forest cover classification and hourly bicycle rental regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickloom.jobs.ingest import get_valid_records
from clickloom.jobs.selection import BINS, DEPTHS, IMPURITIES, split_examples, tune
from clickloom.models.trees import fit_trees
from clickloom.models.tuning import ACCURACY, RMSE, Metric, build_param_grid
from clickloom.sources.output import Output
from clickloom.sources.records import parse_plots, parse_rentals

NUM_COVER_CLASSES = 7

# Default hyperparameter grids.
COVER_GRID = build_param_grid(
    impurity=IMPURITIES, max_depth=(20, 25), max_bins=(100, 200)
)
RENTAL_GRID = build_param_grid(max_depth=DEPTHS, max_bins=BINS)


def classify_cover(
    lines: DataFrame, output: Output, param_grid: Sequence[Mapping] = COVER_GRID
) -> DataFrame:
    """Select the most accurate seven-class tree and write its ``predictions`` for all plots."""
    return _predict_with_best_tree(
        get_valid_records(parse_plots(lines), output),
        NUM_COVER_CLASSES,
        param_grid,
        ACCURACY,
        output,
    )


def predict_rentals(
    lines: DataFrame, output: Output, param_grid: Sequence[Mapping] = RENTAL_GRID
) -> DataFrame:
    """Select the regression tree with the lowest RMSE and write its ``predictions`` for all hours."""
    return _predict_with_best_tree(
        get_valid_records(parse_rentals(lines), output), None, param_grid, RMSE, output
    )


def _predict_with_best_tree(
    records: DataFrame,
    num_classes: int | None,
    param_grid: Sequence[Mapping],
    metric: Metric,
    output: Output,
) -> DataFrame:
    examples = split_examples(
        records.selectExpr("line_id", "label", "measures AS features"), output
    )
    best = tune(
        examples,
        lambda train_df: fit_trees(train_df, "line_id", num_classes, param_grid),
        metric,
        output,
    ).best
    best.model.save(output.folder / "model")
    predictions = best.model.predict(examples).select(
        "line_id",
        "split",
        "label",
        col("prediction").cast(examples.schema["label"].dataType),
        *(lit(value).alias(name) for name, value in best.parameters.items()),
    )
    return output.write("predictions", predictions)
