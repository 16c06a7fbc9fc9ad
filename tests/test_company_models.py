import itertools
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from clickloom.jobs import companies
from clickloom.models.counted import FactorizationMachine, LogisticModels
from clickloom.plans.parameters import BroadcastVectors, JoinedVectors
from clickloom.queries import companies as queries
from clickloom.queries.ingestion import read_company_file
from clickloom.session import EXCHANGE_BYTES, FIT_EXCHANGE_BYTES
from clickloom.sources.tables import read_table, create_local_df
from tests.helpers import (
    reference_auc,
    plain_sigmoid,
    run_sql,
    create_session_with_conf,
)

FEATURES = list("abcde")


def generate_random_rows(count: int) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    x = rng.poisson(0.6, (count, len(FEATURES)))
    x[0] = 0
    y = (rng.random(count) < plain_sigmoid(x @ [2, -2, 1, 0, 0] - 0.5)).astype(int)
    return (
        [(row, y[row], np.repeat(FEATURES, x[row]).tolist()) for row in range(count)],
        x,
        y,
    )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_factorization_machine_matches_numerical_gradient_descent(request, session):
    spark = request.getfixturevalue(session)
    rows, x, y = generate_random_rows(30)
    train_df = create_local_df(spark, rows, "id INT, label INT, features ARRAY<STRING>")
    model = FactorizationMachine.fit(
        train_df, "id", factors=2, steps=2, rate=0.05, penalty=0.1, deviation=0.5
    )

    def predict(params):
        weights = params[1:].reshape(len(FEATURES), 3)
        pairs = itertools.combinations(range(len(FEATURES)), 2)
        return (
            params[0]
            + x @ weights[:, 0]
            + sum(weights[i, 1:] @ weights[j, 1:] * x[:, i] * x[:, j] for i, j in pairs)
        )

    def objective(params):
        return ((predict(params) - y) ** 2).mean() + 0.1 * params[1:] @ params[1:]

    keys = np.array(
        spark.range(1)
        .selectExpr(*(f"xxhash64('{feature}')" for feature in FEATURES))
        .first()
    )
    params = np.append(0.0, model.start(keys))
    for _ in range(2):
        central_diffs = [
            objective(params + delta) - objective(params - delta)
            for delta in np.eye(len(params)) * 1e-6
        ]
        params = params - 0.05 * np.array(central_diffs) / 2e-6
    actual = model.score(train_df, "id").toPandas().sort_values("id").score.to_numpy()
    assert actual == pytest.approx(predict(params), abs=1e-5)


def test_long_fit_does_not_collect_gradients_to_driver(spark):
    session = create_session_with_conf(spark, {FIT_EXCHANGE_BYTES.key: 1200})
    train_df = create_local_df(
        session,
        generate_random_rows(30)[0],
        "id INT, label INT, features ARRAY<STRING>",
    )
    short_fit, long_fit = (
        FactorizationMachine.fit(train_df, "id", steps=steps) for steps in (2, 3)
    )
    assert isinstance(short_fit.vectors, BroadcastVectors) and isinstance(
        long_fit.vectors, JoinedVectors
    )
    assert long_fit.train_errors[:2] == short_fit.train_errors


def newton_probabilities(x, y, train_mask, loss_weight):
    x, penalty = np.column_stack([x, np.ones(len(x))]), np.diag(
        [1.0] * x.shape[1] + [0.0]
    )
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = plain_sigmoid(x[train_mask] @ weights)
        gradient = penalty @ weights + loss_weight * (p - y[train_mask]) @ x[train_mask]
        if np.abs(gradient).max() < 1e-8:
            return plain_sigmoid(x @ weights)
        step = np.linalg.solve(
            penalty + loss_weight * x[train_mask].T * (p * (1 - p)) @ x[train_mask],
            gradient,
        )
        weights -= step / max(1, np.abs(step).max() / 3)
    raise AssertionError("the plain solver has not converged")


@pytest.mark.parametrize(("session", "width"), [("spark", 5), ("large", 1)])
def test_each_fold_model_matches_reference_fit_on_other_folds(request, session, width):
    _, x, y = generate_random_rows(120)
    x = x[:, :width]
    x[1, 0] = 60
    rows = [
        (row, y[row], np.repeat(FEATURES[:width], x[row]).tolist(), row % 2)
        for row in range(len(x))
    ]
    spark = request.getfixturevalue(session)
    train_df = create_local_df(
        spark, rows, "id INT, label INT, features ARRAY<STRING>, fold INT"
    )
    models = LogisticModels.fit(train_df, "id", folds=2)
    actual = np.stack(
        models.probabilities(train_df, "id").toPandas().sort_values("id").probabilities
    )
    for fold in range(2):
        assert actual[:, fold] == pytest.approx(
            newton_probabilities(x, y, np.arange(120) % 2 != fold, 1000), abs=1e-5
        )


def test_tall_skinny_data_avoids_pass_per_hessian_vector_product(spark, monkeypatch):
    monkeypatch.delattr("clickloom.models.counted._Newton._multiply")
    rows, x, y = generate_random_rows(300)
    session = create_session_with_conf(
        spark, {EXCHANGE_BYTES.key: 2000, FIT_EXCHANGE_BYTES.key: 0}
    )
    train_df = create_local_df(
        session, rows, "id INT, label INT, features ARRAY<STRING>"
    )
    actual = (
        LogisticModels.fit(train_df, "id")
        .probabilities(train_df, "id")
        .toPandas()
        .sort_values("id")
    )
    expected = newton_probabilities(x, y, y >= 0, 1000)
    assert np.stack(actual.probabilities)[:, 0] == pytest.approx(expected, abs=1e-5)


def test_fit_raises_when_not_converged(spark):
    train_df = create_local_df(
        spark, generate_random_rows(50)[0], "id INT, label INT, features ARRAY<STRING>"
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        LogisticModels.fit(train_df, "id", most_steps=1)


def test_brand_match_scores_are_close_to_linear_reference_model(
    spark, small_tables, output
):
    lines_df = read_company_file(spark, small_tables, "pairs")
    lexicon_df = read_table(spark, small_tables, "lexicon")
    scores = (
        companies.match_brands(lines_df, lexicon_df, output)
        .toPandas()
        .sort_values("line_id")
    )
    matrix_entries = run_sql(small_tables, queries.DESIGN_MATRIX_SQL).to_pandas()
    x = (
        matrix_entries.pivot(index="line_id", columns="position", values="n")
        .fillna(0)
        .to_numpy()
    )
    train = (scores.split == "train").to_numpy()
    y = scores.label.to_numpy()
    bias, weights = 0.0, np.zeros(x.shape[1])
    for _ in range(50):
        gradients = 2 * (bias + x[train] @ weights - y[train]) / train.sum()
        bias = bias - 0.01 * gradients.sum()
        weights = weights - 0.01 * (gradients @ x[train] + 0.002 * weights)
    assert (np.abs(scores.score - bias - x @ weights) < 0.01).mean() >= 0.99
    assert (
        0.65
        <= reference_auc(y[~train], scores.score[~train])
        == pytest.approx(output.read_report("test_auc")[0]["auc"])
    )
    assert len(output.read_report("train_error")) == 50
    assert output.read("vocabulary").count() == x.shape[1]
    assert (
        output.read_report("coverage")[0]["threshold"]
        == scores.score[~train & (y == 1)].min()
    )


def test_quota_predictions_are_out_of_fold_and_meet_auc_threshold(
    spark, small_tables, output
):
    lines_df = read_company_file(spark, small_tables, "quotas")
    lexicon_df = read_table(spark, small_tables, "lexicon")
    result = companies.cross_validate_quotas(lines_df, lexicon_df, output).toPandas()
    assert result.line_id.is_unique and np.ptp(result.fold.value_counts()) <= 1
    assert (result.prediction == (result.probability > 0.5)).all()
    assert (result.groupby(["fold", "company"]).probability.nunique() == 1).all()
    assert reference_auc(result.label, result.probability) >= 0.75
    filtered_texts = (
        run_sql(small_tables, queries.COMMON_WORDS_SQL)
        .to_pandas()
        .set_index("line_id")
        .kept_text[result.line_id]
    )
    x = (
        pd.DataFrame(
            [Counter(re.findall(r"\w+", text.lower())) for text in filtered_texts]
        )
        .fillna(0)
        .to_numpy()
    )
    for fold in range(3):
        expected = newton_probabilities(
            x, result.label.to_numpy(), (result.fold != fold).to_numpy(), 1000
        )
        assert (result.probability - expected)[result.fold == fold].abs().max() < 1e-4
    train_accuracies = [row["accuracy"] for row in output.read_report("train_accuracy")]
    test_accuracies = [row["accuracy"] for row in output.read_report("fold_outcomes")]
    assert len(train_accuracies) == len(test_accuracies) == 3 and min(
        train_accuracies
    ) > max(test_accuracies)


@pytest.mark.parametrize(
    "query", [queries.brand_match_fm_job, queries.company_quota_cv_job]
)
def test_all_valid_edge_case_records_are_scored(query, result_of, spark, odd_tables):
    result = result_of(spark, odd_tables).to_pandas()
    parsed_sql = (
        queries.PARSED_PAIRS_SQL if "brand" in result else queries.PARSED_QUOTAS_SQL
    )
    valid_ids = run_sql(
        odd_tables, f"SELECT line_id FROM ({parsed_sql}) WHERE status = 'ok'"
    )["line_id"].to_pylist()
    assert sorted(result.line_id) == sorted(valid_ids) and result.notna().all(axis=None)
