"""Queries that build per-user sequence features for model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.vectors import pad_array
from clickloom.operators import sequences
from clickloom.operators.sequences import HISTORY_LENGTH
from clickloom.sources.tables import read_table


def read_impressions(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> DataFrame:
    """Read impressions with any extra columns. Redelivered events are exact duplicates, so ``distinct`` drops them."""
    impressions_df = read_table(spark, sf_dir, "shop_impressions")
    return impressions_df.selectExpr(
        "impression_id", "shown_at", "user_id", "clicked", "item_id", *extra_columns
    ).distinct()


def multi_value_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's last 16 rated movies as a zero-padded array, along with its unpadded length."""
    latest_movies_df = sequences.latest_ids(
        read_table(spark, sf_dir, "movie_ratings"), "user_id", "movie_id", "rated_at"
    )
    return latest_movies_df.toDF("user_id", "movie_ids", "n_kept", "n_movies")


LATEST_MOVIES_SQL = """
SELECT user_id, list_resize(list(movie_id ORDER BY rated_at, movie_id)[-16:], 16, 0) AS movie_ids,
       least(count(*), 16)::INT AS n_kept, count(*) AS n_movies
FROM (SELECT user_id, movie_id, max(rated_at) AS rated_at FROM movie_ratings GROUP BY user_id, movie_id)
GROUP BY user_id
"""


def behaviour_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user's previous 16 clicked items and their categories for each impression."""
    impressions_df = read_impressions(
        spark, sf_dir, "coalesce(category_id, 0) AS category_id"
    )
    return sequences.click_history(
        impressions_df, ["item_id", "category_id"]
    ).selectExpr(
        "impression_id",
        "array_size(history) AS hist_len",
        f"{pad_array('history.item_id', HISTORY_LENGTH)} AS hist_items",
        f"{pad_array('history.category_id', HISTORY_LENGTH)} AS hist_categories",
    )


CLICK_HISTORIES_SQL = """
SELECT impression_id, len(items)::INT AS hist_len, list_resize(items, 16, 0) AS hist_items,
       list_resize(categories, 16, 0) AS hist_categories
FROM (
    SELECT impression_id, coalesce(list(item_id) FILTER (is_click) OVER earlier, [])[-16:] AS items,
           coalesce(list(coalesce(category_id, 0)) FILTER (is_click) OVER earlier, [])[-16:] AS categories
    FROM (SELECT DISTINCT *, clicked = 1 AND user_id IS NOT NULL AS is_click FROM shop_impressions)
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY shown_at, impression_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""


def session_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each impression's session number and the items clicked in the user's previous five sessions."""
    return sequences.session_history(
        read_impressions(spark, sf_dir), ["item_id"]
    ).selectExpr(
        "impression_id",
        "session_no",
        "array_size(sessions) AS n_sessions",
        "transform(sessions, clicks -> clicks.item_id) AS sessions",
    )


SESSION_HISTORIES_SQL = """
WITH gaps AS (
    SELECT *, coalesce(shown_at - lag(shown_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
    FROM (SELECT DISTINCT * FROM shop_impressions) WINDOW w AS (PARTITION BY user_id ORDER BY shown_at, impression_id)),
numbered AS (
    SELECT *, IF(user_id IS NULL, NULL, sum(starts::INT) OVER w)::BIGINT AS session_no
    FROM gaps WINDOW w AS (PARTITION BY user_id ORDER BY shown_at, impression_id)),
clicks AS (
    SELECT user_id, session_no, list(item_id ORDER BY shown_at, impression_id)[-10:] AS items
    FROM numbered WHERE clicked = 1 GROUP BY user_id, session_no)
SELECT impression_id, own.session_no, least(count(items), 5)::INT AS n_sessions,
       coalesce(list(items ORDER BY clicks.session_no) FILTER (items IS NOT NULL), [])[-5:] AS sessions
FROM numbered AS own LEFT JOIN clicks ON clicks.user_id = own.user_id AND clicks.session_no < own.session_no
GROUP BY impression_id, own.session_no
"""


def negative_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a random negative item, one the user never clicked, for each click history entry."""
    impressions_df = read_impressions(spark, sf_dir)
    samples_df = sequences.negative_history(
        sequences.click_history(impressions_df, ["item_id"]),
        impressions_df,
        ["item_id"],
    )
    negative_item_expr = "coalesce(negative.item_id, 0) AS negative_item_id"
    return samples_df.selectExpr(
        "impression_id", "position", "entry.item_id", negative_item_expr
    )
