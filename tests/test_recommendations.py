import numpy as np
import pandas as pd
import pytest

from clickloom.jobs import movies
from clickloom.models.als import FactorModel
from clickloom.queries import recommendations
from clickloom.sources.tables import read_table, table_path
from tests.helpers import (
    assert_rows_equal,
    plain_split,
    rows_of,
    create_session_with_conf,
)


def read_ratings(data_dir) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "movie_ratings")).dropna()


def collect_factors(model: FactorModel, side: str) -> dict[int, np.ndarray]:
    return {entity: np.array(factors) for entity, factors in model.side(side).collect()}


def max_relative_optimality_gap(
    ratings, solved_col, solved_factors, fixed_col, fixed_factors
) -> float:
    """Return the largest relative gap between a solved factor vector's regularised loss and its minimum."""
    gaps = []
    for entity, rows in ratings.groupby(solved_col):
        x, y, penalty = (
            np.array([fixed_factors[key] for key in rows[fixed_col]]),
            rows.rating.to_numpy(),
            0.01 * len(rows),
        )
        optimum = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ y)
        loss, min_loss = (
            ((x @ v - y) ** 2).sum() + penalty * v @ v
            for v in (solved_factors[entity], optimum)
        )
        gaps.append(loss / min_loss - 1)
    return max(gaps)


def test_als_factors_minimise_regularised_least_squares(spark, odd_tables):
    factors = (
        recommendations.als_factors(spark, odd_tables).toPandas().sort_values("dim")
    )
    users, items = (
        factors[factors.side == side].groupby("entity_id").factor.apply(np.array)
        for side in ("user", "movie")
    )
    assert (
        max_relative_optimality_gap(
            read_ratings(odd_tables), "user_id", users, "movie_id", items
        )
        < 0.01
    )


def test_model_is_independent_of_strategy_and_partitioning(spark, large, odd_tables):
    def fit_model(session, pairs_per_share):
        ratings = movies.get_valid_ratings(
            read_table(session, odd_tables, "movie_ratings")
        )
        return FactorModel.fit(
            ratings, rank=3, iterations=2, pairs_per_share=pairs_per_share
        )

    model = fit_model(spark, 1024)
    users = collect_factors(model, "user")
    items = collect_factors(model, "item")
    assert set(users) == set(read_ratings(odd_tables).user_id)
    assert (
        max_relative_optimality_gap(
            read_ratings(odd_tables), "user_id", users, "movie_id", items
        )
        < 1e-9
    )
    for other in (
        fit_model(large, 5),
        fit_model(
            create_session_with_conf(spark, {"spark.sql.shuffle.partitions": 13}), 1024
        ),
    ):
        assert_rows_equal(other.factors, rows_of(model.factors))
        assert_rows_equal(other.recommend_items(5), rows_of(model.recommend_items(5)))


def test_empty_ratings_give_empty_factors(spark, odd_tables):
    assert FactorModel.fit(
        movies.get_valid_ratings(read_table(spark, odd_tables, "movie_ratings")).limit(
            0
        )
    ).factors.isEmpty()


def test_rmse_is_within_bounds_on_medium_tables(spark, medium_tables):
    pairs = (
        recommendations.als_holdout_predictions(spark, medium_tables)
        .toPandas()
        .dropna()
    )
    relative_rmse = ((pairs.prediction - pairs.rating) ** 2).groupby(
        pairs.split
    ).mean() ** 0.5 / pairs.rating.std()
    assert relative_rmse["train"] < 0.6 and relative_rmse["test"] < 0.9


def test_movie_and_user_recommendations_use_same_saved_model(spark, odd_tables, output):
    ratings = read_table(spark, odd_tables, "movie_ratings")
    catalogue = read_table(spark, odd_tables, "movies")
    with pytest.raises(FileNotFoundError):
        FactorModel.load(output.folder / "model")
    movie_recs = movies.recommend_movies(ratings, catalogue, output)
    user_recs = movies.recommend_users(ratings, catalogue, output)
    model = FactorModel.load(output.folder / "model")
    with pytest.raises(FileExistsError):
        model.save(output.folder / "model")
    assert (output.folder / "model").names() == ["v000001"]

    users = collect_factors(model, "user")
    items = collect_factors(model, "item")
    observed = read_ratings(odd_tables)
    titles = dict(catalogue.select("movie_id", "title").collect())
    predicted = [
        users[user] @ items[movie]
        for user, movie in zip(observed.user_id, observed.movie_id)
    ]
    rmse = ((observed.rating - predicted) ** 2).mean() ** 0.5

    def top_five(vector, candidates):
        return enumerate(
            sorted(
                candidates, key=lambda key: (-(vector * candidates[key]).sum(), key)
            )[:5],
            1,
        )

    def score_and_rmse(user, movie):
        return users[user] @ items[movie], rmse

    top_movies = [
        (u, n, m, titles.get(m), *score_and_rmse(u, m))
        for u in users
        for n, m in top_five(users[u], items)
    ]
    assert_rows_equal(movie_recs, top_movies)
    assert_rows_equal(
        user_recs,
        [
            (m, n, titles.get(m), u, *score_and_rmse(u, m))
            for m in items
            for n, u in top_five(items[m], users)
        ],
    )
    assert output.read_report("counts")[0]["n_users"] == len(users)


def test_holdout_predictions_are_null_only_for_cold_start_pairs(
    spark, small_tables, output
):
    pairs = movies.evaluate_on_holdout(
        read_table(spark, small_tables, "movie_ratings"), output
    ).toPandas()
    train = pairs[pairs.split == "train"]
    means = read_ratings(small_tables).groupby(["user_id", "movie_id"]).rating.mean()
    assert pairs.set_index(["user_id", "movie_id"]).rating.to_dict() == pytest.approx(
        means.to_dict()
    )
    assert pairs.split.tolist() == list(map(plain_split, pairs.user_id, pairs.movie_id))
    assert (
        pairs.prediction.notna()
        == pairs.user_id.isin(train.user_id) & pairs.movie_id.isin(train.movie_id)
    ).all()
    assert (
        (train.prediction - train.rating) ** 2
    ).mean() ** 0.5 < 0.6 * train.rating.std()
    assert (
        sum(row["n_unpredictable"] for row in output.read_report("errors"))
        == pairs.prediction.isna().sum()
    )
