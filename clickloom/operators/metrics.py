"""Evaluation metrics for model predictions.

Every function reads the ``label`` and ``prediction`` columns, which must not contain missing values, and returns
its metrics grouped by ``group_cols``. Groups may be arbitrarily skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from clickloom.functions.literals import double_array_literal, quoted
from clickloom.plans.lookup import lookup_join
from clickloom.plans.ordering import RangeSlices
from clickloom.plans.storage import materialize

_CLIPPED_PREDICTION = "least(greatest(prediction, 1e-7D), 1 - 1e-7D)"
ROW_LOG_LOSS = f"-ln(IF(label = 1, {_CLIPPED_PREDICTION}, 1 - {_CLIPPED_PREDICTION}))"
_CLASS_COUNTS = ("count_if(label = 1) AS positives", "count_if(label = 0) AS negatives")
# Expects one row per distinct prediction. Each positive counts all lower-scored negatives and half of the tied ones.
_AUC_EXPR = "try_divide(sum(positives * (negatives_so_far - negatives / 2)), double(sum(positives)) * sum(negatives))"


def _aggregate(df: DataFrame, group_cols: Sequence[str], *agg_exprs: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def roc_auc(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC: the fraction of correctly ranked positive-negative pairs, with ties counting half.

    The AUC is null unless both classes are present.
    """
    counts_df = _aggregate(df, [*group_cols, "prediction"], *_CLASS_COUNTS)
    cumulative_df = RangeSlices.of(
        counts_df, group_cols, ["prediction"]
    ).running_totals({"negatives_so_far": "negatives"})
    count_exprs = (
        f"coalesce(sum({name}), 0L) AS {name}" for name in ("positives", "negatives")
    )
    return _aggregate(cumulative_df, group_cols, *count_exprs, f"{_AUC_EXPR} AS auc")


def approx_roc_auc(
    df: DataFrame, group_cols: Sequence[str] = (), num_quantiles: int = 1000
) -> DataFrame:
    """Approximate the ROC AUC from one quantile sketch per label, in a single pass and without ranking the rows.

    Each sketch approximates its distribution with an error of at most ``0.6 / num_quantiles``, regardless of the
    scale of the predictions or any ties, so the result is within ``1.2 / num_quantiles`` of the exact AUC.
    """
    quantiles_expr = f"percentile_approx(prediction, {double_array_literal((np.arange(num_quantiles) + 0.5) / num_quantiles)}, {10 * num_quantiles})"
    sketches_df = _aggregate(
        df, [*group_cols, "label"], "count(*) AS n", f"{quantiles_expr} AS quantiles"
    )
    quantiles_df = sketches_df.select(
        *group_cols, "label", "n", explode("quantiles").alias("prediction")
    )
    class_size_exprs = (
        "max(IF(label = 1, n, 0)) AS n_positive",
        "max(IF(label = 0, n, 0)) AS n_negative",
    )
    counts_df = _aggregate(
        quantiles_df, [*group_cols, "prediction"], *_CLASS_COUNTS, *class_size_exprs
    )
    # Each window partition has at most ``2 * num_quantiles`` rows.
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy("prediction")
    )
    metric_exprs = (
        "max(n_positive) AS positives",
        "max(n_negative) AS negatives",
        f"{_AUC_EXPR} AS auc",
    )
    return _aggregate(
        counts_df.withColumn("negatives_so_far", cumulative_negatives),
        group_cols,
        *metric_exprs,
    )


def binary_outcomes(
    df: DataFrame, group_cols: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute binary confusion counts and accuracy, treating predictions above ``threshold`` as positive.

    ``auc`` is computed from these hard labels, so it is the mean of the true positive and true negative rates.
    """
    return _aggregate(
        df.withColumn("_yes", col("prediction") > threshold),
        group_cols,
        "count_if(_yes AND label = 1) AS true_pos",
        "count_if(_yes AND label = 0) AS false_pos",
        "count_if(NOT _yes AND label = 0) AS true_neg",
        "count_if(NOT _yes AND label = 1) AS false_neg",
    ).selectExpr(
        "*",
        "try_divide(true_pos + true_neg, true_pos + true_neg + false_pos + false_neg) AS accuracy",
        "(try_divide(true_pos, true_pos + false_neg) + try_divide(true_neg, true_neg + false_pos)) / 2 AS auc",
    )


def accuracy(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return _aggregate(
        df, group_cols, "count(*) AS n", "avg(double(prediction = label)) AS accuracy"
    )


def rmse(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return _aggregate(
        df, group_cols, "count(*) AS n", "sqrt(avg(pow(prediction - label, 2))) AS rmse"
    )


def log_loss(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the mean log loss, clipping predictions so that it is always finite."""
    return _aggregate(
        df,
        group_cols,
        "count(*) AS n",
        "avg(label) AS positive_rate",
        f"avg({ROW_LOG_LOSS}) AS log_loss",
    )


def confusion_matrix(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count every (true, predicted) pair of the classes observed in each group, including zero counts."""
    classes_df = df.selectExpr(
        *map(quoted, group_cols),
        "int(label) AS true_class",
        "int(prediction) AS predicted_class",
    )
    matrices_df = _aggregate(
        _aggregate(
            classes_df, [*group_cols, "true_class", "predicted_class"], "count(*) AS n"
        ),
        group_cols,
        "array_union(collect_set(true_class), collect_set(predicted_class)) AS classes",
        "map_from_entries(collect_list(struct(array(true_class, predicted_class), n))) AS cells",
        "sum(IF(true_class = predicted_class, n, 0)) / sum(n) AS accuracy",
    )
    return (
        matrices_df.selectExpr("*", "explode(classes) AS true_class")
        .selectExpr("*", "explode(classes) AS predicted_class")
        .withColumn(
            "n",
            expr(
                "coalesce(try_element_at(cells, array(true_class, predicted_class)), 0L)"
            ),
        )
        .select(*group_cols, "true_class", "predicted_class", "n", "accuracy")
    )


def pr_curve(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and coverage (the fraction of rows selected) at each distinct prediction.

    The curve ends at the highest threshold that reaches full recall.
    """
    counts_df = _aggregate(
        df,
        [*group_cols, "prediction"],
        "count_if(label = 1) AS hits",
        "count(*) AS rows",
    )
    cumulative_df = RangeSlices.of(
        counts_df.selectExpr("*", "-prediction AS falling"), group_cols, ["falling"]
    ).running_totals(
        {"hits_selected": "hits", "rows_selected": "rows"},
        {"all_hits": "hits", "all_rows": "rows"},
    )
    return cumulative_df.filter("hits_selected - hits < all_hits").selectExpr(
        *map(quoted, group_cols),
        "prediction AS threshold",
        "hits_selected / rows_selected AS precision",
        "hits_selected / all_hits AS recall",
        "rows_selected / all_rows AS coverage",
    )


def threshold_coverage(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the highest threshold with full recall and the fraction of rows it selects."""
    thresholds_df = materialize(
        _aggregate(df.filter("label = 1"), group_cols, "min(prediction) AS threshold")
    )
    joined_df = lookup_join(df, thresholds_df, group_cols, costly_rows=True).filter(
        "threshold IS NOT NULL"
    )
    return _aggregate(
        joined_df,
        [*group_cols, "threshold"],
        "avg(double(prediction >= threshold)) AS coverage",
    )
