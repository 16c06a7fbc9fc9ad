import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, expr

from clickloom.jobs import tabular
from clickloom.models.splitting import Splitter
from clickloom.models.trees import DistributedTree, Tree, fit_trees
from clickloom.models.tuning import FeatureRows, build_param_grid, predict_all_models
from clickloom.plans.storage import Location
from clickloom.queries import classifiers
from clickloom.session import BROADCAST_BYTES
from clickloom.sources.tables import read_table
from tests.helpers import assert_rows_equal, plain_split, rows_of


def create_synthetic_examples(spark):
    features = "array(sin(id), cos(3 * id), double(id % 5), 1D) AS features"
    return spark.range(600).selectExpr(
        "id", features, "int(abs(sin(id) + cos(3 * id) + sin(id * id))) AS label"
    )


@pytest.mark.parametrize(
    ("classes", "estimator"),
    [(3, DecisionTreeClassifier), (None, DecisionTreeRegressor)],
)
def test_truncated_deep_tree_matches_shallow_mllib_tree(
    spark, output, classes, estimator
):
    examples_df = create_synthetic_examples(spark)
    shallow, deep = fit_trees(
        examples_df, "id", classes, build_param_grid(max_depth=(3, 8), max_bins=(10,))
    )
    vectors_df = examples_df.withColumn("features", array_to_vector(col("features")))
    expected_df = (
        estimator(maxDepth=3, maxBins=10).fit(vectors_df).transform(vectors_df)
    )
    assert shallow.model.nodes is deep.model.nodes
    shallow.model.save(output.folder)
    actual_df = Tree.load(output.folder).predict(examples_df)
    assert_rows_equal(
        actual_df.select("id", "prediction"),
        rows_of(expected_df.select("id", "prediction")),
    )


def test_distributed_tree_predictions_match_in_memory_tree(spark, large, output):
    indicator = expr(
        "struct(int(id * id % 7 + label) % 3 AS position, 1D AS value, 3 AS width)"
    )
    examples_df, large_df = (
        create_synthetic_examples(session).withColumn("indicator", indicator)
        for session in (spark, large)
    )
    trees = [
        trial.model
        for trial in fit_trees(
            examples_df, "id", 3, build_param_grid(max_depth=(1, 3), max_bins=(10,))
        )
    ]
    trees[1].save(output.folder)
    loaded_tree = Tree.load(Location(large, output.folder.path))
    assert isinstance(loaded_tree, DistributedTree)
    expected = rows_of(predict_all_models(trees, examples_df).drop("indicator"))
    assert_rows_equal(
        predict_all_models([trees[0], loaded_tree], large_df).drop("indicator"),
        expected,
    )


def test_category_without_threshold_is_not_a_split_candidate():
    splitter = Splitter("gini", 2, 1, [np.array([np.inf, np.inf, 0.5, 0.5])])
    features = FeatureRows(3, np.array([0, 0, 1, 2]), np.ones(4), np.empty((4, 0)))
    splits = splitter.branch(
        0, splitter.binned(features, np.array([1.0, 1.0, 0.0, 0.0]))
    )
    assert splitter.nodes(splits)["feature"].to_pylist() == [1, -1, -1]


def test_page_predictions(spark, small_tables):
    results = classifiers.page_tree_predict_job(spark, small_tables).toPandas()
    labelled = results[results.label.notna()]
    held_out = results[results.split.isin(["validation", "test"])]
    assert (labelled.split == labelled.line_id.map(plain_split)).all()
    assert set(results.split[results.label.isna()]) == {"score"}
    assert (
        results.class_name == results.prediction.map({0: "ephemeral", 1: "evergreen"})
    ).all()
    assert (held_out.prediction == held_out.label).mean() >= 0.6


def test_page_grid_search(spark, small_tables):
    trials = classifiers.page_tree_tune_job(spark, small_tables).toPandas()
    assert trials.trial.tolist() == list(range(1, 73))
    assert trials.loc[43, ["impurity", "max_depth", "max_bins"]].tolist() == [
        "entropy",
        5,
        5,
    ]
    assert np.allclose(
        trials.auc,
        (trials.true_pos / trials.positives + trials.true_neg / trials.negatives) / 2,
    )
    assert (
        trials.index[trials.is_best].tolist() == [trials.auc.round(9).idxmax()]
        and trials.auc.max() >= 0.65
    )


def test_page_parameter_sweep(spark, small_tables):
    trials = classifiers.page_tree_sweep(spark, small_tables).toPandas()
    assert (
        trials.swept.tolist() == ["impurity"] * 2 + ["max_depth"] * 6 + ["max_bins"] * 6
    )
    assert trials.auc[[0, 4, 10]].nunique() == 1 and trials.auc.mean() >= 0.55


def test_trial_time_is_measured_separately_or_prorated_from_shared_fit(spark):
    param_grid = build_param_grid(max_depth=(1, 5), max_bins=(10,))
    separate, shared = (
        fit_trees(create_synthetic_examples(spark), "id", 3, param_grid, timed)
        for timed in (True, False)
    )
    assert [trial.fit for trial in separate + shared] == [1, 2, 1, 1]
    assert (
        len(separate[0].model.nodes) < len(separate[1].model.nodes)
        and separate[0].seconds != separate[1].seconds
    )
    assert shared[1].seconds == pytest.approx(3 * shared[0].seconds)


def test_forest_cover_classification(spark, small_tables, output):
    results = tabular.classify_cover(
        read_table(spark, small_tables, "cover_lines"), output
    ).toPandas()
    accuracies = (results.prediction == results.label).groupby(results.split).mean()
    best = max(
        output.read_report("trials"), key=lambda trial: round(trial["accuracy"], 9)
    )
    assert accuracies["test"] >= 0.65 and accuracies["validation"] == pytest.approx(
        best["accuracy"]
    )
    assert best["is_best"] and all(
        (results[name] == best[name]).all()
        for name in ("impurity", "max_depth", "max_bins")
    )


def test_bike_rental_regression(spark, small_tables, output):
    results = tabular.predict_rentals(
        read_table(spark, small_tables, "bike_lines"), output
    ).toPandas()
    rmse = ((results.prediction - results.label) ** 2).groupby(
        results.split
    ).mean() ** 0.5
    best = min(output.read_report("trials"), key=lambda trial: round(trial["rmse"], 9))
    assert rmse["test"] < 0.6 * results.label[results.split == "test"].std()
    assert rmse["validation"] == pytest.approx(best["rmse"])
    assert best["is_best"] and all(
        (results[name] == best[name]).all() for name in ("max_depth", "max_bins")
    )


@pytest.mark.parametrize(
    "query",
    [
        classifiers.page_tree_predict_job,
        classifiers.cover_tree_tune_job,
        classifiers.bike_tree_tune_job,
    ],
)
def test_edge_case_predictions_are_within_train_label_range(
    query, result_of, spark, odd_tables
):
    results = result_of(spark, odd_tables).to_pandas()
    train_labels = results.label[results.split == "train"]
    assert (
        results.line_id.is_unique
        and results.prediction.between(train_labels.min(), train_labels.max()).all()
    )
