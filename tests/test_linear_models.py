"""Tests comparing the linear model jobs with in-memory NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from clickloom.jobs import pages
from clickloom.jobs.click_logs import fit_binned_logistic
from clickloom.models.linear import ClassSums, SGDConfig, LinearClassifier, run_sgd
from clickloom.models.tuning import HARD_LABEL_AUC, Trial, select
from clickloom.queries import classifiers, features
from clickloom.queries.ingestion import PARSED_PAGES_SQL
from clickloom.sources.records import PAGE_FEATURE_COLUMNS
from clickloom.sources.tables import DISPLAY_DENSE_COLUMNS, read_table, create_local_df
from tests.helpers import (
    assert_rows_equal,
    reference_auc,
    plain_sigmoid,
    plain_split,
    run_sql,
)

parametrize_tables = pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])


def load_page_matrix(data_dir):
    pages_pdf = run_sql(
        data_dir,
        f"FROM ({PARSED_PAGES_SQL}) WHERE status = 'ok' AND file_name = 'train'",
    ).to_pandas()
    x = np.hstack(
        [
            pd.get_dummies(pages_pdf.category).to_numpy(float),
            pages_pdf[list(PAGE_FEATURE_COLUMNS)],
        ]
    )
    return x, pages_pdf.label.to_numpy(), pages_pdf.line_id.map(plain_split).to_numpy()


def scaled(x, centre, fit_rows=slice(None)):
    has_variance = np.ptp(x[fit_rows], axis=0) > 0
    return (
        (x - centre * x[fit_rows].mean(axis=0))
        * has_variance
        / np.where(has_variance, x[fit_rows].std(axis=0, ddof=1), 1)
    )


def naive_bayes_log_score(x, class_mask, smoothing):
    sums = x[class_mask].sum(axis=0) + smoothing
    return np.log(class_mask.sum() + smoothing) + x @ np.log(sums / sums.sum())


def reference_gradient_descent(x, y, loss_derivative, steps, step_size, l2_penalty):
    w = np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        w = w - step_size / t**0.5 * (
            loss_derivative(x @ w, y) @ x / len(y) + l2_penalty * w
        )
    return w


def log_slope(margin, y):
    return plain_sigmoid(margin) - y


def hinge_slope(margin, y):
    return -(2 * y - 1) * ((2 * y - 1) * margin < 1)


def assert_leaderboard(leaderboard, y, split, predict_fn):
    def expected_auc(predictions, split_name):
        mask = split == split_name
        return (
            pytest.approx(reference_auc(y[mask], predictions[mask]))
            if len(set(y[mask])) == 2
            else None
        )

    best = min(
        leaderboard,
        key=lambda row: (row.auc is None, -round(row.auc or 0, 9), row.trial),
    )
    for row in leaderboard:
        assert row.is_best == (row is best)
        if (predictions := predict_fn(row)) is not None:
            assert row.auc == expected_auc(predictions, "validation")
            assert row.test_auc == (
                expected_auc(predictions, "test") if row.is_best else None
            )


@parametrize_tables
def test_svm_tuning_matches_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    x, y, split = load_page_matrix(data_dir)
    x, is_train = scaled(x, centre=True), split == "train"

    def predict(row):
        return (
            x
            @ reference_gradient_descent(
                x[is_train],
                y[is_train],
                hinge_slope,
                row.iterations,
                row.step_size,
                row.penalty,
            )
            > 0
        )

    leaderboard = classifiers.page_svm_tune_job(spark, data_dir).collect()
    assert [row[:4] for row in leaderboard[:2] + leaderboard[-1:]] == [
        (1, 1, 10, 0.01),
        (2, 1, 10, 0.1),
        (60, 25, 200, 1),
    ]
    assert_leaderboard(leaderboard, y, split, predict)


def test_logistic_regression_tuning_matches_reference(spark, small_tables):
    x, y, split = load_page_matrix(small_tables)
    x, is_train = scaled(x, centre=True), split == "train"

    def predict(row):
        weights = reference_gradient_descent(
            x[is_train], y[is_train], log_slope, row.iterations, row.step_size, 0.01
        )
        return x @ weights > 0 if row.fraction == 1 else None

    leaderboard = classifiers.page_logistic_tune_job(spark, small_tables).collect()
    assert len(leaderboard) == 36 and max(row.auc for row in leaderboard) >= 0.7
    assert [row.auc for row in leaderboard if row.fraction == 0.5] != [
        row.auc for row in leaderboard if row.fraction == 1
    ]
    assert_leaderboard(leaderboard, y, split, predict)


@parametrize_tables
def test_naive_bayes_tuning_matches_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    x, y, split = load_page_matrix(data_dir)
    x = scaled(x.clip(0), centre=False)

    def predict(row):
        neg_score, pos_score = (
            naive_bayes_log_score(x, (split == "train") & (y == label), row.smoothing)
            for label in (0, 1)
        )
        return pos_score > neg_score

    leaderboard = classifiers.page_bayes_tune_job(spark, data_dir).collect()
    assert len(leaderboard) == 11
    assert_leaderboard(leaderboard, y, split, predict)


@parametrize_tables
def test_logistic_weights_match_reference_at_every_step(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    log_pdf = run_sql(
        data_dir, f"FROM ({features.FILLED_LOG_SQL}) WHERE label IS NOT NULL"
    ).to_pandas()
    x = scaled(log_pdf[list(DISPLAY_DENSE_COLUMNS)].to_numpy(), centre=True)
    y = log_pdf.label.to_numpy()
    weights_by_step = {
        step: reference_gradient_descent(x, y, log_slope, step, 10, 0.01)
        for step in range(1, 16)
    }
    expected = [
        (step, *pair)
        for step, weights in weights_by_step.items()
        for pair in zip(DISPLAY_DENSE_COLUMNS, weights)
    ]
    assert_rows_equal(classifiers.logistic_weights(spark, data_dir), expected)


def test_distributed_gradient_aggregation_matches_reference(large):
    examples_df = large.range(50).selectExpr(
        "id", "int(id % 3 = 0) AS label", "array(sin(id), 1D) AS features"
    )
    x = np.column_stack([np.sin(range(50)), np.ones(50)])
    y = np.arange(50) % 3 == 0
    *_, weights = run_sgd(examples_df, "id", 2, "logistic", [SGDConfig(1.0)], steps=2)
    assert weights[0] == pytest.approx(
        reference_gradient_descent(x, y, log_slope, 2, 1.0, 0.01)
    )


def test_binned_logistic_converges_near_optimum(spark, small_tables, output):
    log_df = read_table(spark, small_tables, "display_ads")
    scores = fit_binned_logistic(
        log_df, "line_id", features.DISPLAY_SPEC, output
    ).toPandas()
    scores = scores.merge(run_sql(small_tables, features.DECILE_BINS_SQL).to_pandas())
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    x = pd.get_dummies(train[list(DISPLAY_DENSE_COLUMNS)].astype(str)).to_numpy(float)
    y = train.label.to_numpy()
    weights = np.zeros(x.shape[1])
    for _ in range(10):
        p = plain_sigmoid(x @ weights)
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + 1e-6 * np.eye(len(weights)), (p - y) @ x
        )

    def log_loss(p):
        return -np.log(np.where(y == 1, p, 1 - p)).mean()

    assert len(test) == -(-len(scores) // 5)
    assert log_loss(train.score) < 1.02 * log_loss(plain_sigmoid(x @ weights))
    curve = output.read_report("learning_curve")
    assert len(curve) == 30 and curve[-1]["train_loss"] < curve[0]["train_loss"]
    assert (
        0.65
        <= reference_auc(test.label, test.score)
        == pytest.approx(curve[-1]["test_auc"])
    )


def test_saved_best_models_reproduce_predictions_on_labelled_and_new_pages(
    spark, small_tables, output
):
    lines_df = read_table(spark, small_tables, "page_lines")
    predictions_pdf = pages.classify_pages(
        lines_df, pages.ensure_best_models(lines_df, output), output
    ).toPandas()
    records = run_sql(
        small_tables, f"FROM ({PARSED_PAGES_SQL}) WHERE status = 'ok' ORDER BY line_id"
    ).to_pandas()
    is_labelled = (records.file_name == "train").to_numpy()
    y = records.label.to_numpy()
    is_train = is_labelled & (records.line_id.map(plain_split) == "train").to_numpy()
    one_hot = records.category.to_numpy()[:, None] == np.unique(
        records.category[is_labelled]
    )
    x = np.hstack([one_hot, records[list(PAGE_FEATURE_COLUMNS)]])
    assert not one_hot[~is_labelled].any(axis=1).all()

    actual, best = {}, {}
    for family, family_pdf in predictions_pdf.sort_values("line_id").groupby("family"):
        trials, validation_pdf = (
            output.within(family).read_report("trials"),
            family_pdf[family_pdf.split == "validation"],
        )
        actual[family], best[family] = family_pdf.prediction.tolist(), next(
            trial for trial in trials if trial["is_best"]
        )
        assert (family_pdf.trial == best[family]["trial"]).all() and (
            (family_pdf.split == "score") == ~is_labelled
        ).all()
        assert reference_auc(
            validation_pdf.label, validation_pdf.prediction
        ) == pytest.approx(best[family]["auc"])
        assert all(trial["seconds"] > 0 for trial in trials)
    assert best["tree"]["auc"] >= 0.65 and best["logistic"]["auc"] >= 0.7

    x_scaled = scaled(x, True, is_labelled)
    svm_params = [best["svm"][name] for name in ("iterations", "step_size", "penalty")]
    assert (
        actual["svm"]
        == (
            x_scaled
            @ reference_gradient_descent(
                x_scaled[is_train], y[is_train], hinge_slope, *svm_params
            )
            > 0
        ).tolist()
    )
    x_clipped = scaled(x.clip(0), False, is_labelled)
    smoothing = best["bayes"]["smoothing"]
    neg_score, pos_score = (
        naive_bayes_log_score(x_clipped, is_train & (y == label), smoothing)
        for label in (0, 1)
    )
    assert actual["bayes"] == (pos_score > neg_score).tolist()
    assert [
        model_dir.names()
        for model_dir in pages.ensure_best_models(lines_df, output).values()
    ] == [["v000001"]] * 4


@pytest.mark.parametrize(
    ("family", "trial"),
    [("bayes", {"smoothing": 1.0}), ("svm", {"iterations": 2, "step_size": 10.0})],
)
def test_trains_on_high_cardinality_categories(spark, output, family, trial):
    line_expr = (
        "concat_ws('\t', 'url', id, '{}', id % 70000, array_repeat('1', 22), id % 2)"
    )
    lines_df = spark.range(-1, 140_000).selectExpr(
        "id AS line_id", "'train' AS file_name", f"{line_expr} AS line"
    )
    search = pages.tune_page_classifier(lines_df, family, output, [trial])
    assert (
        search.best.model.weights.shape == (2, 70_022)
        and search.leaderboard[0]["auc"] > 0.85
    )


def test_selects_first_trial_when_validation_set_is_empty(spark):
    trials = [
        Trial({"sign": sign}, LinearClassifier.of_margin(np.array([sign])), 0.0)
        for sign in (-1.0, 1.0)
    ]
    search = select(
        trials,
        create_local_df(spark, [], "label INT, features ARRAY<DOUBLE>"),
        HARD_LABEL_AUC,
    )
    assert [(row["auc"], row["is_best"]) for row in search.leaderboard] == [
        (None, True),
        (None, False),
    ]


def test_naive_bayes_rejects_negative_features(spark):
    with pytest.raises(ValueError, match="non-negative"):
        ClassSums.of(
            create_local_df(spark, [(0, [-1.0])], "label INT, features ARRAY<DOUBLE>"),
            1,
        )
