"""Queries that run the streaming jobs until all available files of a table have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.neural.model import ClickModel
from clickloom.models.neural.supplied import import_field_model, latest_entries
from clickloom.plans.storage import materialize
from clickloom.queries.embeddings import select_model_inputs, load_pretrained_fm
from clickloom.queries.evaluation import BINARY_FILTER, ROW_LOSSES_SQL
from clickloom.queries.features import DISPLAY_SPEC
from clickloom.sources.output import Output
from clickloom.sources.tables import (
    DISPLAY_DENSE_COLUMNS,
    SCHEMAS,
    read_table,
    table_path,
)
from clickloom.streaming import jobs
from clickloom.streaming.arrivals import read_parquet_stream

_DEEPFM_WEIGHT_COLUMNS = ("entry_id", "field", "value", "weight", "vec")


def _read_table_stream(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    # The file stream source rejects a single file path, so use a glob, which matches either a file or a directory.
    return read_parquet_stream(
        spark, table_path(sf_dir, f"{{{table_name}}}"), SCHEMAS[table_name]
    )


def stream_score_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score streaming impressions with the pretrained factorization machine, writing each score exactly once."""
    impressions_df = select_model_inputs(
        _read_table_stream(spark, sf_dir, "shop_impressions")
    )
    return jobs.score_impressions(
        impressions_df, load_pretrained_fm(spark, sf_dir), Output.fresh(spark, "stream")
    ).result()


def stream_score_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload the pretrained DeepFM model, then use it to score the display log stream."""
    output = Output.fresh(spark, "stream")
    embeddings_df = materialize(
        latest_entries(
            read_table(spark, sf_dir, "model_embeddings").select(
                *_DEEPFM_WEIGHT_COLUMNS
            )
        )
    )
    layers_df = read_table(spark, sf_dir, "model_layers")
    import_field_model("deepfm", layers_df, embeddings_df, DISPLAY_SPEC).save(
        output.folder / "model"
    )
    model = ClickModel.load(output.folder / "model")
    return jobs.score_clicks(
        _read_table_stream(spark, sf_dir, "display_ads"), "line_id", model, output
    ).result()


def stream_stats_with_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics and missing counts for the dense fields, merged across micro-batches."""
    log_df = _read_table_stream(spark, sf_dir, "display_ads")
    return jobs.track_summary(
        log_df, DISPLAY_DENSE_COLUMNS, Output.fresh(spark, "stream")
    ).result()


def stream_user_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain and return the serving table of each user's latest 16 clicks."""
    history_df = jobs.track_histories(
        _read_table_stream(spark, sf_dir, "shop_impressions"),
        Output.fresh(spark, "stream"),
    ).result()
    return history_df.selectExpr(
        "user_id",
        "array_size(entries) AS hist_len",
        "entries.item_id AS hist_items",
        "entries.category_id AS hist_categories",
    )


LATEST_CLICKS_SQL = """
SELECT user_id, least(count(*), 16)::INT AS hist_len,
       list(item_id ORDER BY shown_at, impression_id)[-16:] AS hist_items,
       list(coalesce(category_id, 0) ORDER BY shown_at, impression_id)[-16:] AS hist_categories
FROM (SELECT DISTINCT * FROM shop_impressions WHERE clicked = 1 AND user_id IS NOT NULL)
GROUP BY user_id
"""


def stream_daily_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each binary classifier's daily log loss, updated incrementally as outcomes arrive."""
    outcomes_df = _read_table_stream(spark, sf_dir, "score_log").filter(BINARY_FILTER)
    return jobs.track_daily_log_loss(
        outcomes_df, Output.fresh(spark, "stream")
    ).result()


DAILY_LOG_LOSS_SQL = f"""
SELECT model, scored_at::DATE AS day, count(*) AS n, count_if(label = 1)::BIGINT AS positives, avg(loss) AS log_loss
FROM ({ROW_LOSSES_SQL}) GROUP BY ALL
"""
