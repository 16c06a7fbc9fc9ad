import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from clickloom.llm import queries
from clickloom.llm.quality_classifier import (
    Calibration,
    FourierFeatures,
    QualityClassifier,
    compute_document_statistics,
)
from clickloom.llm.texts import TextBatch
from clickloom.sources.tables import create_local_df, table_path
from tests.helpers import assert_rows_equal, reference_auc, get_executed_plan
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
# Every third text is deliberately corrupted to simulate low quality.
ROWS = [
    (
        n,
        (
            generate_text(n, 30 + n)
            if n % 3
            else generate_text(n, 30 + n).upper().replace(" ", "!! ")
        ),
    )
    for n in range(150)
]
QUALITY_LABELS = [(n, int(n % 3 > 0)) for n in range(150)]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_local_df(
        spark,
        [
            *QUALITY_LABELS,
            *QUALITY_LABELS[:9],
            (None, 1),
            (9004, None),
            (9005, 7),
            (777, 0),
        ],
        LABELS_SCHEMA,
    )
    return QualityClassifier.fit(
        create_documents_df(spark, ROWS + EDGE_CASE_ROWS).repartition(5), labels_df
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_calibration_matches_minimax_isotonic_regression():
    scores = np.linspace(0, 1, 60)
    labels = np.random.default_rng(0).random(60) < scores
    expected = [
        max(
            min(labels[start : end + 1].mean() for end in range(i, 60))
            for start in range(i + 1)
        )
        for i in range(60)
    ]
    calibration = Calibration.fit(np.column_stack([np.ones(60), scores, labels]))
    assert (
        calibration.probabilities == pytest.approx(np.unique(expected))
        and (np.diff(calibration(scores)) >= 0).all()
    )


def test_distributed_fit_matches_closed_form_ridge_solution(model):
    features = model.features(
        compute_document_statistics(TextBatch(pa.array([text for _, text in ROWS])))
    )
    labels = np.array([label for _, label in QUALITY_LABELS])
    centred = features - features.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + 0.1 * np.eye(features.shape[1]), centred.T @ labels
    )
    assert model.weights == pytest.approx(
        [*weights, labels.mean() - features.mean(axis=0) @ weights], abs=1e-6
    )


def test_scores_edge_case_rows_without_shuffle(spark, model):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + ROWS[:6])
    scored_df = model.score(docs_df)
    assert scored_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        scored_df
    )
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 6 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [row.score for row in rows if not (row.text or "").strip()] == [0, 0, 0, 0]
    assert [row.score >= 0.5 for row in rows[-6:]] == [False, True, True] * 2
    expected = [(row.doc_id, "theirs") for row in rows if row.score >= 0.5]
    assert_rows_equal(model.keep_good(docs_df).select("doc_id", "score"), expected)
    assert model.score(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_documents_df(spark, ROWS[:4])
    scored_df = QualityClassifier.fit(
        docs_df, create_local_df(spark, labels, LABELS_SCHEMA), feature_count=16
    ).score(docs_df)
    assert_rows_equal(scored_df.select("score"), [(score,)] * 4)


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_tables, tmp_path
):
    labels = pd.read_parquet(table_path(small_tables, "labels"))
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(table_path(small_tables, "documents"))
    scores, scores_after_flip = (
        queries.quality_scores(spark, str(tables_dir)).toPandas()
        for tables_dir in (small_tables, tmp_path)
    )
    assert dict(zip(scores.doc_id, scores.score)) == pytest.approx(
        dict(zip(scores_after_flip.doc_id, scores_after_flip.score))
    )
    test_set = scores[scores.held_out].merge(labels)
    assert (
        len(test_set) == held_out.sum()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    assert (test_set.predicted == test_set.quality).mean() >= 0.95 and reference_auc(
        test_set.quality, test_set.score
    ) >= 0.97
