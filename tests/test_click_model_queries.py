"""Held-out quality tests for every click model, using its full default architecture and training schedule."""

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickloom.queries import click_models as queries
from clickloom.queries import histories, recommendations
from clickloom.sources.tables import table_path
from tests.helpers import reference_auc, rows_of, run_sql

SCORING_QUERIES = [
    queries.display_ctr_job,
    queries.mobile_ctr_job,
    queries.ctr_nffm,
    queries.ctr_dien_auxiliary,
    queries.ctr_dsin,
    queries.ctr_dien,
    queries.ctr_din,
    queries.ctr_xdeepfm,
    queries.ctr_autoint,
    queries.ctr_wide_deep,
    queries.ctr_fnn,
    queries.ctr_deepfm,
    queries.ctr_nfm,
    queries.ctr_afm,
    queries.ctr_pnn,
    queries.ctr_dcn,
    queries.ctr_ccpm,
    queries.ctr_mlr,
    queries.ctr_hashed_fields,
    queries.ctr_score_unlabelled,
]


@pytest.mark.parametrize("query", SCORING_QUERIES)
def test_models_meet_held_out_auc_threshold(query, result_of, spark, small_tables):
    scores = result_of(spark, small_tables).to_pandas()
    labelled = scores[scores.label.notna()]
    test = scores[scores.split == "test"]
    assert scores.iloc[:, 0].is_unique and scores.score.between(0, 1).all()
    assert len(test) == math.ceil(len(labelled) / 5)
    assert (scores.split == "validation").sum() == math.ceil(
        (len(labelled) - len(test)) / 5
    )
    assert reference_auc(test.label, test.score) >= 0.75


def test_training_curve_beats_baseline_log_loss(spark, small_tables):
    curve = queries.ctr_training_curve(spark, small_tables).toPandas()
    ctr = pd.read_parquet(table_path(small_tables, "display_ads")).label.mean()
    assert (
        curve.epoch.tolist() == list(range(1, 11))
        and curve.train_loss.is_monotonic_decreasing
    )
    assert curve.validation_loss.min() < -(
        ctr * math.log(ctr) + (1 - ctr) * math.log(1 - ctr)
    )


def test_model_comparison_ranks_ten_models_by_auc(spark, small_tables):
    leaderboard = queries.ctr_model_comparison(spark, small_tables).toPandas()
    assert (
        leaderboard["rank"].tolist() == list(range(1, 11))
        and leaderboard.auc.is_monotonic_decreasing
    )
    assert (
        leaderboard.auc.min() >= 0.75
        and leaderboard.n_train.nunique() == leaderboard.n_test.nunique() == 1
    )


def test_rating_regression_beats_mean_baseline(spark, medium_tables):
    test = (
        recommendations.rating_regression_deepfm(spark, medium_tables)
        .where("split = 'test'")
        .toPandas()
    )
    assert ((test.prediction - test.label) ** 2).mean() ** 0.5 < 0.93 * test.label.std()


def read_sorted_impressions(data_dir) -> list[dict]:
    rows = {
        row["impression_id"]: row
        for row in pq.read_table(table_path(data_dir, "shop_impressions")).to_pylist()
    }
    return sorted(
        rows.values(), key=lambda row: (row["shown_at"], row["impression_id"])
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_tags_round_trip_through_text_files_and_split_is_chronological(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    impressions = read_sorted_impressions(data_dir)
    scores = (
        queries.multi_value_ctr_job(spark, data_dir)
        .toPandas()
        .set_index("impression_id", verify_integrity=True)
    )
    scores = scores.loc[[row["impression_id"] for row in impressions]]
    assert list(map(list, scores.tags)) == [
        list(filter(None, row["tag_ids"] or []))[:6] for row in impressions
    ]
    test = scores[scores.split == "test"]
    assert (
        test.equals(scores.iloc[-math.ceil(len(impressions) / 5) :])
        and scores.score.between(0, 1).all()
    )
    assert len(impressions) < 5000 or reference_auc(test.label, test.score) >= 0.65


def test_saved_behaviour_models_rank_new_impressions(spark, small_tables):
    scores = queries.behaviour_score_job(spark, small_tables).toPandas()
    impressions = read_sorted_impressions(small_tables)
    new_ids = [
        row["impression_id"] for row in impressions[-math.ceil(len(impressions) / 5) :]
    ]
    click_lengths = run_sql(
        small_tables,
        f"SELECT impression_id, hist_len FROM ({histories.CLICK_HISTORIES_SQL})",
    )
    length_expr = "len(flatten(sessions))"
    session_lengths = run_sql(
        small_tables,
        f"SELECT impression_id, {length_expr} FROM ({histories.SESSION_HISTORIES_SQL})",
    )
    for model, lengths in (
        ("din", click_lengths),
        ("dien", click_lengths),
        ("dsin", session_lengths),
    ):
        model_scores, lengths = scores[scores.model == model], dict(rows_of(lengths))
        assert sorted(
            zip(model_scores.impression_id, model_scores.n_history)
        ) == sorted((key, lengths[key]) for key in new_ids)
        assert reference_auc(model_scores.label, model_scores.score) >= 0.65
