"""Training, comparison and scoring jobs for neural click models.

A log has a unique row key, a ``label`` column (null for unlabelled rows), and the fields of a :class:`FeatureSpec`.
Examples are labelled rows with a ``split`` column.
"""

from __future__ import annotations

import statistics
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickloom.fields import FeatureSpec
from clickloom.models.neural.architectures import Architecture
from clickloom.models.neural.model import ClickModel
from clickloom.models.neural.training import EpochMetrics, Schedule, Trainer
from clickloom.operators import metrics
from clickloom.operators.profile import with_vocabulary_sizes
from clickloom.operators.splits import chronological_split, holdout_split
from clickloom.plans.fitting import side_by_side
from clickloom.plans.storage import materialize
from clickloom.sources.output import Output, get_latest_version

# Default architectures for model comparison.
COMPARED_ARCHITECTURES = (
    "deepfm",
    "ccpm",
    "fnn",
    "pnn",
    "nfm",
    "afm",
    "dcn",
    "xdeepfm",
    "autoint",
    "fgcnn",
)


def split_labelled_examples(
    log: DataFrame, key: Sequence[str], time: str | None = None
) -> DataFrame:
    """Randomly split the labelled rows into train, validation and test sets in a 64:16:20 ratio.

    With a ``time`` column, rows are treated as events: redelivered rows are deduplicated and the split is chronological.
    """
    labelled = log.filter("label IS NOT NULL")
    return (
        chronological_split(materialize(labelled.distinct()), time, *key)
        if time
        else holdout_split(labelled, key)
    )


def train_and_score(
    examples: DataFrame,
    key: Sequence[str],
    spec: FeatureSpec,
    architecture: Architecture,
    output: Output,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Train and save a ``model``, write ``scores`` for all examples, and report ``losses`` and ``test_quality``."""
    with prepare_trainer(examples, key, spec, [architecture], schedule) as trainer:
        model, epoch_metrics = trainer.fit(architecture)
        report_losses(epoch_metrics, output)
        model.save(output.folder / "model", only=False)
        scores = output.write("scores", trainer.scores(model))
    _report_test_metrics(scores, architecture, output)
    return scores


def model_click_log(
    log: DataFrame,
    key: Sequence[str],
    spec: FeatureSpec,
    architecture: Architecture,
    output: Output,
    schedule: Schedule = Schedule(),
    time: str | None = None,
) -> DataFrame:
    """Report the log's ``fields`` with their roles and vocabulary sizes, then split it and run :func:`train_and_score`."""
    architecture.check(spec)
    spec = with_vocabulary_sizes(log.filter("label IS NOT NULL"), spec)
    output.report(
        "fields",
        (
            {"field": f.name, "role": f.role, "vocabulary": f.vocabulary or 0}
            for f in spec
        ),
    )
    return train_and_score(
        split_labelled_examples(log, key, time),
        key,
        spec,
        architecture,
        output,
        schedule,
    )


def train_resumably(
    log: DataFrame,
    key: Sequence[str],
    spec: FeatureSpec,
    architecture: Architecture,
    output: Output,
    schedule: Schedule = Schedule(),
    time: str | None = None,
) -> list[EpochMetrics]:
    """Train with a checkpoint in ``state`` after each epoch. Rerunning on the same folder resumes from the last one."""
    examples = split_labelled_examples(log, key, time)
    with prepare_trainer(examples, key, spec, [architecture], schedule) as trainer:
        model, epoch_metrics = trainer.fit(
            architecture, state=output.folder / "state", rescore_train=True
        )
    report_losses(epoch_metrics, output)
    model.save(output.folder / "model", only=False)
    return epoch_metrics


def score_unlabelled(
    log: DataFrame,
    key: Sequence[str],
    spec: FeatureSpec,
    architecture: Architecture,
    output: Output,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Write ``scores`` for the whole log using the saved ``model``, assigning unlabelled rows to the ``score`` split.

    If the output folder has no model, one is trained and saved first. An existing model is never overwritten.
    """
    examples = split_labelled_examples(log, key)
    model_path = output.folder / "model"
    if get_latest_version(model_path) is None:
        with prepare_trainer(examples, key, spec, [architecture], schedule) as trainer:
            model, epoch_metrics = trainer.fit(architecture)
        report_losses(epoch_metrics, output)
        model.save(model_path)
    all_rows = examples.unionByName(
        log.filter("label IS NULL").withColumn("split", lit("score"))
    )
    return output.write(
        "scores",
        ClickModel.load(model_path).score(all_rows, key, ["split", "label"]),
        partition_by=["split"],
    )


def compare_models(
    log: DataFrame,
    key: Sequence[str],
    spec: FeatureSpec,
    architectures: Mapping[str, Architecture],
    output: Output,
    schedule: Schedule = Schedule(),
) -> list[dict]:
    """Train the architectures on the same split, write their ``test_scores`` and report the ``comparison``.

    Models train concurrently, so one can use the cores another leaves idle while merging or waiting for straggler
    blocks. Wall-clock time per epoch is attributed to each model in proportion to its total block training time.
    """
    examples = split_labelled_examples(log, key)
    spec = _validate_and_resolve_spec(examples, spec, architectures.values())
    architectures_by_encoding: dict[FeatureSpec, dict[str, Architecture]] = {}
    for name, architecture in architectures.items():
        architectures_by_encoding.setdefault(architecture.stored_fields(spec), {})[
            name
        ] = architecture

    def fit_and_score(name: str) -> tuple[DataFrame, list[EpochMetrics]]:
        model, epochs = trainers[name].fit(architectures[name])
        test_scores = output.within("test_scores").write(
            name, trainers[name].scores(model, "test")
        )
        return (
            test_scores.select(
                lit(name).alias("model"), "label", col("score").alias("prediction")
            ),
            epochs,
        )

    with ExitStack() as stack:
        trainers: dict[str, Trainer] = {}
        for group in architectures_by_encoding.values():
            trainer = stack.enter_context(
                prepare_trainer(examples, key, spec, group.values(), schedule)
            )
            trainers |= dict.fromkeys(group, replace(trainer, fits=len(architectures)))
        scores, learning_curves = zip(
            *side_by_side(output.spark, fit_and_score, architectures)
        )
    epoch_seconds = max(
        statistics.fmean(epoch.seconds for epoch in epochs)
        for epochs in learning_curves
    )
    block_seconds = {
        name: sum(epoch.block_seconds for epoch in epochs)
        for name, epochs in zip(architectures, learning_curves)
    }
    auc_rows = metrics.roc_auc(reduce(DataFrame.union, scores), ["model"]).collect()
    ranked = enumerate(
        sorted(auc_rows, key=lambda row: (row.auc is None, -(row.auc or 0), row.model)),
        1,
    )
    report_rows = (
        {
            "model": row.model,
            "n_train": trainer.n_train,
            "n_test": row.positives + row.negatives,
            "auc": row.auc,
            "rank": rank,
            "seconds_per_epoch": epoch_seconds
            * block_seconds[row.model]
            / sum(block_seconds.values()),
        }
        for rank, row in ranked
    )
    return output.report("comparison", report_rows)


def prepare_trainer(
    examples: DataFrame,
    key: Sequence[str],
    spec: FeatureSpec,
    architectures: Collection[Architecture],
    schedule: Schedule,
) -> AbstractContextManager[Trainer]:
    """Create a trainer for architectures that share a feature encoding, with blocks sized for the widest one."""
    spec = _validate_and_resolve_spec(examples, spec, architectures)
    (stored_spec,) = {
        architecture.stored_fields(spec) for architecture in architectures
    }
    for architecture in architectures:
        schedule = schedule.within_memory(architecture, stored_spec)
    max_width = max(
        sum(architecture.parts(stored_spec).values()) for architecture in architectures
    )
    return Trainer.of(examples, key, stored_spec, schedule, max_width)


def _validate_and_resolve_spec(
    examples: DataFrame, spec: FeatureSpec, architectures: Collection[Architecture]
) -> FeatureSpec:
    """Validate fields and architecture parameters before training, and compute vocabulary sizes if required."""
    spec.validate(examples.schema)
    for architecture in architectures:
        architecture.check(spec)
    needs_vocabulary = any(
        architecture.needs_vocabulary for architecture in architectures
    )
    missing_vocabulary = any(
        field.vocabulary is None for field in spec.having("sparse", "multi")
    )
    return (
        with_vocabulary_sizes(examples, spec)
        if needs_vocabulary and missing_vocabulary
        else spec
    )


def report_losses(epochs: Sequence[EpochMetrics], output: Output) -> None:
    output.report("losses", (epoch._asdict() for epoch in epochs))


def _report_test_metrics(
    scores: DataFrame, architecture: Architecture, output: Output
) -> None:
    metric_fn = metrics.roc_auc if architecture.task == "binary" else metrics.rmse
    output.report(
        "test_quality",
        metric_fn(
            scores.filter("split = 'test'").withColumnRenamed("score", "prediction")
        ),
    )
