"""Factorization model queries: training, rating prediction and top-k recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import movies
from clickloom.models.als import FactorModel
from clickloom.sources.output import Output
from clickloom.sources.tables import VECTOR_DIM, read_table


def _read_ratings_and_movies(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "movie_ratings"), read_table(
        spark, sf_dir, "movies"
    )


def rating_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ratings, the distinct users and movies with a rating, and the movie titles."""
    return movies.count_ratings(*_read_ratings_and_movies(spark, sf_dir))


RATING_COUNTS_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       (SELECT count(title) FROM movies) AS n_titles
FROM movie_ratings WHERE isfinite(rating)
"""


def movie_recommend_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a factor model, then recommend five movies, with titles, for each user."""
    return movies.recommend_movies(
        *_read_ratings_and_movies(spark, sf_dir), Output.fresh(spark, "recommendations")
    )


def movie_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five users with the highest predicted rating for each movie."""
    return movies.recommend_users(
        *_read_ratings_and_movies(spark, sf_dir), Output.fresh(spark, "audiences")
    )


def als_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user and movie latent factors, loaded from the saved ALS model."""
    model = movies.load_or_fit_model(
        read_table(spark, sf_dir, "movie_ratings"), Output.fresh(spark, "factors")
    )
    side_expr = "IF(side = 'item', 'movie', side) AS side"
    return model.factors.selectExpr(
        side_expr, "id AS entity_id", "posexplode(factors) AS (dim, factor)"
    )


def als_holdout_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rated pair's mean rating and its prediction from a model fitted on the training split only."""
    return movies.evaluate_on_holdout(
        read_table(spark, sf_dir, "movie_ratings"), Output.fresh(spark, "holdout")
    )


def rating_regression_deepfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rated pair's mean rating and its prediction from a DeepFM model that also uses genre features."""
    scores_df = movies.regress_ratings(
        *_read_ratings_and_movies(spark, sf_dir),
        Output.fresh(spark, "rating-regression"),
    )
    return scores_df.withColumnRenamed("score", "prediction")


def _load_pretrained_factors(spark: SparkSession, sf_dir: str) -> FactorModel:
    vectors_df = read_table(spark, sf_dir, "field_vectors")
    return FactorModel(
        vectors_df.selectExpr("field AS side", "feature_id AS id", "vec AS factors"),
        VECTOR_DIM,
    )


def _top_five_sql(query_side: str, candidate_side: str) -> str:
    return f"""
    SELECT a.feature_id AS {query_side}_id,
           (row_number() OVER (PARTITION BY a.feature_id ORDER BY score DESC, {candidate_side}_id))::INT AS rank,
           {candidate_side}_id, score
    FROM field_vectors AS a, LATERAL (
        SELECT b.feature_id AS {candidate_side}_id, list_dot_product(a.vec, b.vec) AS score
        FROM field_vectors AS b WHERE b.field = '{candidate_side}' ORDER BY score DESC, b.feature_id LIMIT 5)
    WHERE a.field = '{query_side}'
    """


def top_items_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five items for each user, using pretrained factors."""
    return _load_pretrained_factors(spark, sf_dir).recommend_items(5)


TOP_ITEMS_SQL = _top_five_sql("user", "item")


def top_users_per_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five users for each item, using pretrained factors."""
    return _load_pretrained_factors(spark, sf_dir).recommend_users(5)


TOP_USERS_SQL = _top_five_sql("item", "user")


def predict_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a rating for each distinct user-item pair in the impression log, using pretrained factors."""
    pairs_df = (
        read_table(spark, sf_dir, "shop_impressions")
        .select("user_id", "item_id")
        .filter("user_id IS NOT NULL")
    )
    return (
        _load_pretrained_factors(spark, sf_dir)
        .predict(pairs_df.distinct())
        .select("user_id", "item_id", "prediction")
    )


PAIR_PREDICTIONS_SQL = """
SELECT user_id, item_id, list_dot_product(u.vec, i.vec) AS prediction
FROM (SELECT DISTINCT user_id, item_id FROM shop_impressions WHERE user_id IS NOT NULL)
LEFT JOIN field_vectors AS u ON u.field = 'user' AND u.feature_id = user_id
LEFT JOIN field_vectors AS i ON i.field = 'item' AND i.feature_id = item_id
"""
