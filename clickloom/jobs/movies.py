"""Movie recommendation from star ratings.

Ratings have the columns ``user_id, movie_id, rating``. Rows without a rating are dropped, and repeated ratings are
not deduplicated. The movie catalogue has one row per ``movie_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from clickloom.fields import FeatureSpec, Field
from clickloom.functions.values import nan_to_null
from clickloom.jobs.click_models import train_and_score
from clickloom.models.als import FactorModel
from clickloom.models.neural.architectures import DeepFM
from clickloom.models.neural.training import Schedule
from clickloom.models.tuning import RMSE
from clickloom.operators.splits import holdout_split, weighted_split
from clickloom.plans.lookup import lookup_join
from clickloom.plans.storage import materialize
from clickloom.sources.output import Output, get_latest_version

NUM_GENRES = 19
_RATING_KEY_COLUMNS = ("user_id", "movie_id")


def get_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN rating and return ``user_id, item_id, rating``."""
    return ratings.filter(f"{nan_to_null('rating')} IS NOT NULL").selectExpr(
        "user_id", "movie_id AS item_id", "rating"
    )


def count_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with the counts of valid ratings, their distinct users and movies, and catalogue titles."""
    counts = get_valid_ratings(ratings).selectExpr(
        "count(*) AS n_ratings",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT item_id) AS n_movies",
    )
    return counts.withColumn("n_titles", movies.select(count("title")).scalar())


def load_or_fit_model(ratings: DataFrame, output: Output) -> FactorModel:
    """Load ``model`` from the output folder, fitting and saving it first if missing, so restarts skip training."""
    model_dir = output.folder / "model"
    if get_latest_version(model_dir) is None:
        FactorModel.fit(get_valid_ratings(ratings)).save(model_dir)
    return FactorModel.load(model_dir)


def recommend_movies(
    ratings: DataFrame, movies: DataFrame, output: Output, k: int = 5
) -> DataFrame:
    """Write each user's top ``k`` movies to ``recommendations``, with their titles and the model's training RMSE."""
    output.report("counts", count_ratings(ratings, movies))
    model = load_or_fit_model(ratings, output)
    return output.write(
        "recommendations",
        _format_recommendations(model.recommend_items(k), model, ratings, movies),
    )


def recommend_users(
    ratings: DataFrame, movies: DataFrame, output: Output, k: int = 5
) -> DataFrame:
    """Write each movie's top ``k`` users to ``audiences``."""
    model = load_or_fit_model(ratings, output)
    recs = _format_recommendations(model.recommend_users(k), model, ratings, movies)
    return output.write(
        "audiences",
        recs.select("movie_id", "rank", "title", "user_id", "score", "train_rmse"),
    )


def _format_recommendations(
    recs: DataFrame, model: FactorModel, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    rmse = lit(
        RMSE.of(
            model.predict(get_valid_ratings(ratings)).withColumnRenamed(
                "rating", "label"
            )
        )
    ).cast("double")
    titles = movies.select("movie_id", "title")
    with_titles = lookup_join(
        recs.withColumnRenamed("item_id", "movie_id"),
        titles,
        ["movie_id"],
        costly_rows=True,
    )
    return with_titles.select(
        "user_id", "rank", "movie_id", "title", "score", rmse.alias("train_rmse")
    )


def evaluate_on_holdout(ratings: DataFrame, output: Output) -> DataFrame:
    """Fit on about 80% of the user-movie pairs, write ``predictions`` for all pairs and report ``errors`` per split."""
    ratings = weighted_split(get_valid_ratings(ratings), ["user_id", "item_id"])
    model = FactorModel.fit(ratings.filter("split = 'train'"))
    predictions = model.predict(
        ratings.groupBy("user_id", "item_id", "split").agg(
            avg("rating").alias("rating")
        )
    )
    predictions = predictions.selectExpr(
        "user_id", "item_id AS movie_id", "split", "rating", "prediction"
    )
    predictions = output.write("predictions", predictions)
    metric_exprs = (
        "count(*) AS n_pairs",
        "count_if(prediction IS NULL) AS n_unpredictable",
        "sqrt(avg(pow(prediction - rating, 2))) AS rmse",
    )
    output.report("errors", predictions.groupBy("split").agg(*map(expr, metric_exprs)))
    return predictions


def regress_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    output: Output,
    training_config: Schedule = Schedule(),
) -> DataFrame:
    """Predict the mean rating of each user-movie pair with a DeepFM model over user, movie and genre features."""
    pairs = (
        get_valid_ratings(ratings)
        .groupBy("user_id", col("item_id").alias("movie_id"))
        .agg(avg("rating").alias("label"))
    )
    genres = movies.selectExpr(
        "movie_id",
        "transform(genre_flags, (flag, place) -> flag * (place + 1)) AS genres",
    )
    examples = lookup_join(
        holdout_split(materialize(pairs), _RATING_KEY_COLUMNS), genres, ["movie_id"]
    )
    spec = FeatureSpec.of(_RATING_KEY_COLUMNS).plus(
        Field("genres", "multi", shape=(NUM_GENRES,))
    )
    return train_and_score(
        examples,
        _RATING_KEY_COLUMNS,
        spec,
        DeepFM(task="regression"),
        output,
        training_config,
    )
