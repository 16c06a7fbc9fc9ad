"""Classification of web pages as ephemeral or evergreen.

The jobs read the lines of a labelled file named ``train`` and, for predictions, an unlabelled file named ``score``.
A page's features are its category, one-hot encoded over the labelled file's categories, followed by 22 numeric values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickloom.functions.literals import texts
from clickloom.jobs.ingest import get_valid_records
from clickloom.jobs.selection import BINS, DEPTHS, IMPURITIES, split_examples, tune
from clickloom.models.linear import LinearClassifier, fit_sgd_trials, fit_naive_bayes
from clickloom.models.trees import Tree, fit_trees
from clickloom.models.tuning import (
    HARD_LABEL_AUC,
    Model,
    SearchResult,
    Trial,
    build_param_grid,
    build_param_sweep,
)
from clickloom.operators.encoding import CategoryIndexer
from clickloom.operators.scaling import FeatureMoments
from clickloom.operators.splits import weighted_split
from clickloom.plans.fitting import side_by_side
from clickloom.plans.storage import Location
from clickloom.sources.output import (
    Output,
    get_latest_version,
    new_version,
    require_latest_version,
)
from clickloom.sources.records import PAGE_FEATURE_COLUMNS, clamp_measures, parse_pages

CLASS_NAMES = ("ephemeral", "evergreen")

# Default hyperparameters and search grids.
DEFAULT_TREE_PARAMS = {"impurity": "entropy", "max_depth": 5, "max_bins": 5}
TREE_GRID = build_param_grid(impurity=IMPURITIES, max_depth=DEPTHS, max_bins=BINS)
TREE_SWEEP = build_param_sweep(
    {"impurity": "gini", "max_depth": 10, "max_bins": 10},
    impurity=IMPURITIES,
    max_depth=DEPTHS,
    max_bins=BINS,
)
LOGISTIC_GRID = build_param_grid(
    iterations=(3, 5, 10, 15), step_size=(10.0, 50.0, 100.0), fraction=(0.5, 0.8, 1.0)
)
SVM_GRID = build_param_grid(
    iterations=(1, 3, 5, 15, 25),
    step_size=(10.0, 50.0, 100.0, 200.0),
    penalty=(0.01, 0.1, 1.0),
)
BAYES_GRID = build_param_grid(
    smoothing=(1.0, 3.0, 5.0, 15.0, 25.0, 30.0, 35.0, 40.0, 45.0, 50.0, 60.0)
)
GRIDS = {
    "tree": TREE_GRID,
    "logistic": LOGISTIC_GRID,
    "svm": SVM_GRID,
    "bayes": BAYES_GRID,
}

_LOSSES = {"logistic": "logistic", "svm": "hinge"}


@dataclass(frozen=True)
class PageFeatures:
    """Encodes page records as ``indicator`` and ``features``. If ``moments`` is set, both get unit variance."""

    indicators: CategoryIndexer
    moments: FeatureMoments | None
    centre: bool
    clamp: bool

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        scale: bool = False,
        centre: bool = False,
        clamp: bool = False,
    ) -> PageFeatures:
        prepared = clamp_measures(pages) if clamp else pages
        moments = (
            FeatureMoments.fit(prepared, "measures", len(PAGE_FEATURE_COLUMNS))
            if scale
            else None
        )
        return cls(CategoryIndexer.fit(pages, "category"), moments, centre, clamp)

    def transform(self, pages: DataFrame) -> DataFrame:
        """Encode the pages. Only numeric features are centred here; linear models handle the indicator means."""
        encoded = self.indicators.transform(
            clamp_measures(pages) if self.clamp else pages, self.moments is not None
        )
        features_expr = (
            self.moments.scaled("measures", self.centre) if self.moments else "measures"
        )
        return encoded.selectExpr(
            "line_id", "url", "label", "indicator", f"{features_expr} AS features"
        )


@dataclass(frozen=True)
class PageClassifier:
    """A fitted model with its feature transformer and the number of the ``trial`` that produced it."""

    features: PageFeatures
    model: Model
    trial: int

    def classify(self, pages: DataFrame) -> DataFrame:
        """Predict the class of each page record. Unlabelled records get ``split = 'score'``."""
        return self.model.predict(
            weighted_split(self.features.transform(pages), ["line_id"])
        ).selectExpr(
            "line_id",
            f"{self.trial} AS trial",
            "url",
            "IF(label IS NULL, 'score', split) AS split",
            "label",
            "int(prediction) AS prediction",
            f"{texts(CLASS_NAMES)}[int(prediction)] AS class_name",
        )

    def save(self, model_dir: Location) -> None:
        """Save the classifier as a new version in ``model_dir``, leaving earlier versions unchanged."""
        features = self.features
        moments = self.features.moments
        metadata = {
            "linear": isinstance(self.model, LinearClassifier),
            "trial": self.trial,
            "categories": features.indicators.width,
            "moments": moments
            and [moments.means.tolist(), moments.deviations.tolist()],
            "centre": features.centre,
            "clamp": features.clamp,
        }
        with new_version(model_dir, metadata) as version_dir:
            features.indicators.table.write.parquet((version_dir / "categories").path)
            self.model.save(version_dir / "weights")

    @classmethod
    def load(cls, model_dir: Location) -> PageClassifier:
        version = require_latest_version(model_dir)
        metadata = version.note
        categories = model_dir.spark.read.parquet((version.folder / "categories").path)
        moments = metadata["moments"] and FeatureMoments(*np.array(metadata["moments"]))
        indexer = CategoryIndexer("category", categories, metadata["categories"])
        features = PageFeatures(indexer, moments, metadata["centre"], metadata["clamp"])
        model = (LinearClassifier if metadata["linear"] else Tree).load(
            version.folder / "weights"
        )
        return cls(features, model, metadata["trial"])


def predict_pages(
    lines: DataFrame, output: Output, params: Mapping = DEFAULT_TREE_PARAMS
) -> DataFrame:
    """Fit one decision tree, save it as ``model``, and write predictions for both files to ``verdicts``."""
    pages = get_valid_records(parse_pages(lines), output)
    labelled = pages.filter("file_name = 'train'")
    features = PageFeatures.fit(labelled)
    train_df = split_examples(features.transform(labelled), output).filter(
        "split = 'train'"
    )
    classifier = PageClassifier(
        features, fit_trees(train_df, "line_id", len(CLASS_NAMES), [params])[0].model, 1
    )
    classifier.save(output.folder / "model")
    return output.write("verdicts", classifier.classify(pages).drop("trial"))


def tune_page_classifier(
    lines: DataFrame,
    family: str,
    output: Output,
    param_grid: Sequence[Mapping] | None = None,
    timed_alone: bool = False,
) -> SearchResult:
    """Run a hyperparameter search for one model family in :data:`GRIDS`, and save the best model as ``model``.

    Logistic regression and SVMs use standardised features. Naive Bayes requires non-negative features, so they are
    clamped and not centred. Trees use raw features and are not evaluated on the test set.
    """
    return _run_search(
        _labelled(lines, output),
        family,
        output,
        param_grid or GRIDS[family],
        timed_alone,
    )


def sweep_tree_params(lines: DataFrame, output: Output) -> SearchResult:
    """Vary one tree hyperparameter at a time. Each trial is fitted and timed separately."""
    return tune_page_classifier(lines, "tree", output, TREE_SWEEP, timed_alone=True)


def ensure_best_models(
    lines: DataFrame, output: Output, families: Sequence[str] = tuple(GRIDS)
) -> dict[str, Location]:
    """Return the directory of each family's best model, tuning only the families that have no saved model."""
    model_dirs = {family: output.within(family).folder / "model" for family in families}
    if missing := [
        family
        for family, model_dir in model_dirs.items()
        if get_latest_version(model_dir) is None
    ]:
        pages = _labelled(lines, output)
        side_by_side(
            output.spark,
            lambda family: _run_search(
                pages, family, output.within(family), GRIDS[family]
            ),
            missing,
        )
    return model_dirs


def classify_pages(
    lines: DataFrame, model_dirs: Mapping[str, Location], output: Output
) -> DataFrame:
    """Classify all pages with each saved model and write ``verdicts``, with the model's name in ``family``."""
    pages = get_valid_records(parse_pages(lines), output)
    predictions = (
        PageClassifier.load(model_dir)
        .classify(pages)
        .select(lit(name).alias("family"), "*")
        for name, model_dir in model_dirs.items()
    )
    return output.write("verdicts", reduce(DataFrame.union, predictions))


def _run_search(
    pages: DataFrame,
    family: str,
    output: Output,
    param_grid: Sequence[Mapping],
    timed_alone: bool = False,
) -> SearchResult:
    features = PageFeatures.fit(
        pages, scale=family != "tree", centre=family in _LOSSES, clamp=family == "bayes"
    )
    num_classes = len(CLASS_NAMES)
    num_features = len(PAGE_FEATURE_COLUMNS)

    def fit(train_df: DataFrame) -> list[Trial]:
        if family == "tree":
            return fit_trees(train_df, "line_id", num_classes, param_grid, timed_alone)
        if family == "bayes":
            return fit_naive_bayes(
                train_df,
                num_features,
                num_classes,
                param_grid,
                features.indicators.width,
            )
        return fit_sgd_trials(
            train_df,
            "line_id",
            num_features,
            _LOSSES[family],
            param_grid,
            features.indicators.scaled_means(),
        )

    result = tune(
        split_examples(features.transform(pages), output),
        fit,
        HARD_LABEL_AUC,
        output,
        test=family != "tree",
    )
    (best_trial,) = (row["trial"] for row in result.leaderboard if row["is_best"])
    PageClassifier(features, result.best.model, best_trial).save(
        output.folder / "model"
    )
    return result


def _labelled(lines: DataFrame, output: Output) -> DataFrame:
    return get_valid_records(parse_pages(lines.filter("file_name = 'train'")), output)
