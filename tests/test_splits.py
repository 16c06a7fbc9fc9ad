import math

import numpy as np
import pytest

from clickloom.operators import splits
from clickloom.queries import features
from tests.helpers import (
    assert_rows_equal,
    plain_split,
    get_executed_plan,
    rows_of,
    create_session_with_conf,
)


@pytest.mark.parametrize("n", [0, 1, 2, 15, 10_001])
def test_holdout_splits_have_exact_sizes(spark, n):
    n_test = math.ceil(n / 5)
    n_validation = math.ceil((n - n_test) / 5)
    sizes = splits.count_rows_per_split(splits.holdout_split(spark.range(n), ["id"]))
    assert sizes == {
        "train": n - n_test - n_validation,
        "validation": n_validation,
        "test": n_test,
    }


def test_holdout_depends_only_on_keys_and_avoids_shuffle(spark):
    df = spark.range(500).selectExpr("string(id) AS key", "id % 7 AS other")
    split_df = splits.holdout_split(df, ["key"])
    reordered_df = splits.holdout_split(
        df.repartition(3).orderBy("other").selectExpr("key", "0 AS other"), ["key"]
    )
    assert "Exchange" not in get_executed_plan(split_df)
    assert_rows_equal(reordered_df.drop("other"), rows_of(split_df.drop("other")))


def test_holdout_proportions_are_consistent_across_subgroups(spark, small_tables):
    assignments = (
        features.holdout_split(spark, small_tables).toPandas().sort_values("request_id")
    )
    for group in (
        assignments[assignments.click == 1],
        assignments[assignments.click == 0],
        assignments[: len(assignments) // 2],
    ):
        fractions = group.split.value_counts(normalize=True).to_dict()
        assert fractions == pytest.approx(
            {"train": 0.64, "validation": 0.16, "test": 0.2},
            abs=2.5 / len(group) ** 0.5,
        )


def test_folds_are_balanced_and_uncorrelated_with_ids(spark, small_tables):
    folds = (
        features.kfold_assign(spark, small_tables)
        .toPandas()
        .sort_values("line_id")
        .fold.to_numpy()
    )
    n = len(folds)
    assert np.bincount(folds).tolist() == [n // 3 + (fold < n % 3) for fold in range(3)]
    assert (folds[1:] == folds[:-1]).mean() == pytest.approx(1 / 3, abs=3 / n**0.5)
    assert np.bincount(folds[: n // 2]) / (n // 2) == pytest.approx(
        1 / 3, abs=3 / n**0.5
    )


def test_chronological_split_breaks_ties_by_key_in_any_time_zone(spark):
    # In this time zone, the daylight saving transition skips 02:00-03:00 on this date.
    berlin_session = create_session_with_conf(
        spark, {"spark.sql.session.timeZone": "Europe/Berlin"}
    )
    time_expr = "IF(id < 5, TIMESTAMP_NTZ '2026-03-29 03:10:00', TIMESTAMP_NTZ '2026-03-29 02:50:00.000001') AS time"
    actual = splits.chronological_split(
        berlin_session.range(10).selectExpr("id", time_expr), "time", "id"
    ).drop("time")
    assert_rows_equal(
        actual,
        enumerate(
            ["train", "validation", "validation", "test", "test", *["train"] * 5]
        ),
    )


def test_weighted_split_supports_composite_keys(spark):
    actual = splits.weighted_split(
        spark.range(50).selectExpr("id", "-id * 1000000007 AS other"), ["id", "other"]
    )
    assert_rows_equal(
        actual.drop("other"), [(n, plain_split(n, -n * 1000000007)) for n in range(50)]
    )
