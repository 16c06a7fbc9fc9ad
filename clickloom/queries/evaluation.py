"""Queries that compute evaluation metrics for every model in the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import metrics
from clickloom.sources.tables import read_table

# Filters that select the valid rows for each task type. They must work in both Spark SQL and DuckDB.
_CLASSES = "(0, 1, 2, 3, 4, 5, 6)"
_HAS_PREDICTION = "prediction IS NOT NULL AND NOT isnan(prediction)"
BINARY_FILTER = f"task = 'binary' AND label IN (0, 1) AND {_HAS_PREDICTION}"
MULTICLASS_FILTER = (
    f"task = 'multiclass' AND label IN {_CLASSES} AND prediction IN {_CLASSES}"
)
REGRESSION_FILTER = f"task = 'regression' AND label IS NOT NULL AND NOT isnan(label) AND {_HAS_PREDICTION}"


def _read_valid_scores(spark: SparkSession, sf_dir: str, condition: str) -> DataFrame:
    """Read the scores matching ``condition``. Redelivered rows are exact duplicates, so ``distinct`` removes them."""
    log_df = read_table(spark, sf_dir, "score_log")
    return (
        log_df.filter(condition)
        .select("score_id", "model", "label", "prediction")
        .distinct()
    )


def _valid_scores_sql(condition: str) -> str:
    return f"(SELECT DISTINCT * FROM score_log WHERE {condition})"


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each binary model."""
    return metrics.roc_auc(_read_valid_scores(spark, sf_dir, BINARY_FILTER), ["model"])


ROC_AUC_SQL = f"""
SELECT model, count_if(label = 1)::BIGINT AS positives, count_if(label = 0)::BIGINT AS negatives,
       (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM {_valid_scores_sql(BINARY_FILTER)} WINDOW w AS (PARTITION BY model ORDER BY prediction))
GROUP BY model
"""


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the ROC AUC of each binary model using sketches of bounded size."""
    return metrics.approx_roc_auc(
        _read_valid_scores(spark, sf_dir, BINARY_FILTER), ["model"]
    )


def hard_label_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy and AUC for each binary model after thresholding its scores to hard labels."""
    return metrics.binary_outcomes(
        _read_valid_scores(spark, sf_dir, BINARY_FILTER), ["model"]
    )


BINARY_OUTCOMES_SQL = f"""
SELECT model, count_if(yes AND label = 1)::BIGINT AS true_pos, count_if(yes AND label = 0)::BIGINT AS false_pos,
       count_if(NOT yes AND label = 0)::BIGINT AS true_neg, count_if(NOT yes AND label = 1)::BIGINT AS false_neg,
       avg((yes::INT = label)::INT) AS accuracy,
       (avg(yes::INT) FILTER (label = 1) + 1 - avg(yes::INT) FILTER (label = 0)) / 2 AS auc
FROM (SELECT *, prediction > 0.5 AS yes FROM {_valid_scores_sql(BINARY_FILTER)})
GROUP BY model
"""


def log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean log loss of each binary model."""
    return metrics.log_loss(_read_valid_scores(spark, sf_dir, BINARY_FILTER), ["model"])


ROW_LOSSES_SQL = f"""
SELECT *, -(label * ln(p) + (1 - label) * ln(1 - p)) AS loss
FROM (SELECT *, least(greatest(prediction, 1e-7::DOUBLE), 1 - 1e-7::DOUBLE) AS p FROM {_valid_scores_sql(BINARY_FILTER)})
"""
LOG_LOSS_SQL = f"""
SELECT model, count(*) AS n, avg(label) AS positive_rate, avg(loss) AS log_loss FROM ({ROW_LOSSES_SQL}) GROUP BY model
"""


def pr_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each binary model's precision, recall and coverage at every threshold until full recall is reached."""
    return metrics.pr_curve(_read_valid_scores(spark, sf_dir, BINARY_FILTER), ["model"])


PRECISION_RECALL_SQL = f"""
SELECT DISTINCT model, prediction AS threshold, avg(label) OVER selected AS "precision",
       sum(label) OVER selected / sum(label) OVER whole AS recall,
       count(*) OVER selected / count(*) OVER whole AS coverage
FROM {_valid_scores_sql(BINARY_FILTER)}
WINDOW whole AS (PARTITION BY model), selected AS (PARTITION BY model ORDER BY prediction DESC)
QUALIFY prediction >= min(prediction) FILTER (label = 1) OVER whole
"""


def threshold_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of rows that each binary model must predict as positive to reach full recall."""
    return metrics.threshold_coverage(
        _read_valid_scores(spark, sf_dir, BINARY_FILTER), ["model"]
    )


FULL_RECALL_COVERAGE_SQL = f"""
SELECT model, min(threshold) AS threshold, max(coverage) AS coverage FROM ({PRECISION_RECALL_SQL}) GROUP BY model
"""


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the accuracy of each multiclass model."""
    return metrics.accuracy(
        _read_valid_scores(spark, sf_dir, MULTICLASS_FILTER), ["model"]
    )


ACCURACY_SQL = f"""
SELECT model, count(*) AS n, avg((label = prediction)::INT) AS accuracy FROM {_valid_scores_sql(MULTICLASS_FILTER)} GROUP BY model
"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full confusion matrix and accuracy of each multiclass model."""
    return metrics.confusion_matrix(
        _read_valid_scores(spark, sf_dir, MULTICLASS_FILTER), ["model"]
    )


CONFUSION_MATRIX_SQL = f"""
WITH usable AS {_valid_scores_sql(MULTICLASS_FILTER)},
classes AS (SELECT DISTINCT model, unnest([label, prediction])::INT AS class FROM usable)
SELECT t.model, t.class AS true_class, p.class AS predicted_class,
       (SELECT count(*) FROM usable WHERE model = t.model AND label = t.class AND prediction = p.class) AS n, accuracy
FROM classes AS t JOIN classes AS p USING (model) JOIN ({ACCURACY_SQL}) USING (model)
"""


def rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the root mean squared error of each regression model."""
    return metrics.rmse(_read_valid_scores(spark, sf_dir, REGRESSION_FILTER), ["model"])


RMSE_SQL = f"""
SELECT model, count(*) AS n, sqrt(avg((prediction - label) ** 2)) AS rmse
FROM {_valid_scores_sql(REGRESSION_FILTER)} GROUP BY model
"""
