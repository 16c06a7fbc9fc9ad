"""Exploratory click log jobs: sample extracts, profiling and a logistic regression baseline."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickloom.fields import FeatureSpec
from clickloom.functions.literals import quoted
from clickloom.functions.values import nan_to_null
from clickloom.models.indicators import run_sgd_on_indicators, score_indicators
from clickloom.operators import metrics, profile
from clickloom.operators.scaling import QuantileBinner
from clickloom.operators.splits import filter_first_rows, holdout_split
from clickloom.plans.fitting import meanwhile
from clickloom.plans.storage import materialize
from clickloom.sources.output import Output
from clickloom.sources.text import add_row_numbers, read_csv, write_csv

EXTRACT_ROWS = {"train": 200_000, "test": 40_000}


def export_log_samples(
    logs: Mapping[str, DataFrame],
    output: Output,
    row_limits: Mapping[str, int] = EXTRACT_ROWS,
) -> DataFrame:
    """Write the first rows of each log, ordered by ``line_id``, as CSV files with that log's header.

    Returns the union of the extracts as read back, with ``extract_name`` and each row's ``position`` in its extract.
    """
    extracts = []
    for name, log in logs.items():
        select_exprs = [
            f"{nan_to_null(quoted(column)) if dtype == 'double' else quoted(column)} AS {quoted(column)}"
            for column, dtype in log.dtypes
            if column != "line_id"
        ]
        extract = (
            filter_first_rows(log, "line_id", row_limits[name])
            .orderBy("line_id")
            .selectExpr(*select_exprs)
        )
        reloaded = read_csv(
            output.spark,
            write_csv(output, name, extract),
            extract.schema.toDDL(),
            line_breaks=True,
        )
        extracts.append(
            add_row_numbers(reloaded, "position").select(
                lit(name).alias("extract_name"), "*"
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), extracts
    )


def export_and_profile(log: DataFrame, output: Output) -> DataFrame:
    """Write the ``log`` as CSV files, read them back without a schema, and infer their column types."""
    return profile.infer_column_types(
        read_csv(output.spark, write_csv(output, "log", log), line_breaks=True)
    )


def fit_binned_logistic(
    log: DataFrame, key: str, spec: FeatureSpec, output: Output, epochs: int = 30
) -> DataFrame:
    """Fit logistic regression on one-hot encoded deciles of the dense fields; write ``scores`` and ``learning_curve``."""
    labelled = log.filter("label IS NOT NULL")
    spec.validate(labelled.schema)
    if not (dense_columns := spec.names("dense")):
        raise ValueError("the binned logistic model needs dense fields")

    def report_profiles() -> None:
        output.report("fields", profile.describe_fields(labelled, spec))
        output.report("columns", profile.profile_table(labelled))

    with meanwhile(output.spark, report_profiles):
        indices_expr, num_features = QuantileBinner.fit(
            labelled, dense_columns
        ).indicators()
        examples = holdout_split(labelled, [key], validation=0)
        examples = materialize(
            examples.selectExpr(
                quoted(key), "split", "label", f"{indices_expr} AS positions"
            )
        )
        epoch_weights, losses = zip(
            *run_sgd_on_indicators(
                examples.filter("split = 'train'"), key, num_features, epochs
            )
        )

    # The weight vectors are small, so a single Spark job can compute the test AUC for every epoch.
    test_metrics = metrics.roc_auc(
        score_indicators(
            examples.filter("split = 'test'"), epoch_weights, len(dense_columns)
        ),
        ["model_no"],
    )
    auc_by_epoch = {row.model_no: row.auc for row in test_metrics.collect()}
    learning_curve = [
        {"epoch": i + 1, "train_loss": loss, "test_auc": auc_by_epoch.get(i)}
        for i, loss in enumerate(losses)
    ]
    output.report("learning_curve", learning_curve)
    scores = score_indicators(examples, epoch_weights[-1:], len(dense_columns))
    return output.write(
        "scores",
        scores.selectExpr(quoted(key), "split", "label", "prediction AS score"),
    )
