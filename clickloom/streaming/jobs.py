"""Streaming jobs that incrementally update tables. Results do not depend on batching, arrival order or restarts.

No job sets a watermark, because late data must never be dropped. Each job returns the table and its running query.
Without a ``trigger_interval``, the query stops once all available input is processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, to_date
from pyspark.sql.streaming import StreamingQuery

from clickloom.models.neural.model import ClickModel
from clickloom.operators.embeddings import PretrainedFactorizationMachine
from clickloom.operators.metrics import ROW_LOG_LOSS
from clickloom.operators.profile import SUMMARY_SCHEMA, merge_summaries, summarize
from clickloom.operators.sequences import HISTORY_LENGTH, IS_CLICK, TIME_ORDER
from clickloom.plans.ordering import collect_last_n
from clickloom.sources.output import Output
from clickloom.streaming.arrivals import deduplicate_stream
from clickloom.streaming.sinks import StreamTable


class StreamingJob(NamedTuple):
    table: StreamTable
    query: StreamingQuery

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table contents."""
        self.query.awaitTermination()
        return self.table.read()


def score_impressions(
    impressions_df: DataFrame,
    model: PretrainedFactorizationMachine,
    output: Output,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Deduplicate impressions, score them and append the results to ``scores``."""
    model.spec.validate(impressions_df.schema)
    table = StreamTable(
        output, "scores", "impression_id BIGINT, logit DOUBLE, probability DOUBLE"
    )
    deduped_df = deduplicate_stream(
        impressions_df.select("impression_id", *model.spec.names()), "impression_id"
    )
    query = table.feed(
        deduped_df,
        lambda batch: model.score(batch, "impression_id"),
        every=trigger_interval,
    )
    return StreamingJob(table, query)


def score_clicks(
    log_df: DataFrame,
    key_col: str,
    model: ClickModel,
    output: Output,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Score a click log and append the results to ``scores``. Values of ``key_col`` must be unique.

    Each micro-batch is scored as a static DataFrame, so embeddings that are too large to broadcast are supported.
    """
    model.encoder.spec.validate(log_df.schema)
    table = StreamTable(
        output,
        "scores",
        f"{log_df.select(key_col).schema.toNullable().toDDL()}, score DOUBLE",
    )
    return StreamingJob(
        table,
        table.feed(
            log_df, lambda batch: model.score(batch, [key_col]), every=trigger_interval
        ),
    )


def track_summary(
    stream_df: DataFrame,
    fields: Sequence[str],
    output: Output,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Merge each micro-batch's statistics into the ``summary`` table, accounting for missing values."""
    table = StreamTable(output, "summary", SUMMARY_SCHEMA, ["field"])

    def update_summary(batch: DataFrame) -> DataFrame:
        return merge_summaries(summarize(batch, fields).unionByName(table.read()))

    return StreamingJob(
        table,
        table.feed(stream_df.select(*fields), update_summary, every=trigger_interval),
    )


def track_histories(
    impressions_df: DataFrame,
    output: Output,
    max_length: int = HISTORY_LENGTH,
    trigger_interval: str | None = None,
    num_buckets: int = 32,
) -> StreamingJob:
    """Maintain each user's latest clicks in ``histories``, as ``entries`` of time, impression, item and category.

    The table is the only state. A redelivered click is either still in the history, where it is deduplicated, or too
    old to be included. Each micro-batch reads only its users' buckets, so set ``num_buckets`` in the thousands for a
    large table.
    """
    category_expr = "coalesce(category_id, 0) AS category_id"
    clicks_df = impressions_df.filter(IS_CLICK).selectExpr(
        "user_id", *TIME_ORDER, "item_id", category_expr
    )
    entry_type = clicks_df.drop("user_id").schema.toNullable().simpleString()
    table = StreamTable(
        output,
        "histories",
        f"user_id BIGINT, entries ARRAY<{entry_type}>",
        ["user_id"],
        num_buckets,
    )

    def update_histories(batch: DataFrame) -> DataFrame:
        existing_df = table.read(only=batch).select("user_id", inline("entries"))
        return collect_last_n(
            batch.unionByName(existing_df).distinct(),
            ["user_id"],
            TIME_ORDER,
            max_length,
        )

    return StreamingJob(
        table, table.feed(clicks_df, update_histories, every=trigger_interval)
    )


def track_daily_log_loss(
    outcomes_df: DataFrame, output: Output, trigger_interval: str | None = None
) -> StreamingJob:
    """Maintain ``daily_log_loss`` per model and day from ``score_id, model, scored_at, label, prediction`` rows."""
    schema = "model STRING, day DATE, n BIGINT, positives BIGINT, log_loss DOUBLE"
    table = StreamTable(output, "daily_log_loss", schema, ["model", "day"])
    agg_exprs = (
        "count(*) AS n",
        "count_if(label = 1) AS positives",
        f"avg({ROW_LOG_LOSS}) AS log_loss",
    )
    dated_df = outcomes_df.select(
        "score_id", "model", to_date("scored_at").alias("day"), "label", "prediction"
    )
    grouped = deduplicate_stream(dated_df, "score_id").groupBy("model", "day")
    return StreamingJob(
        table,
        table.feed(
            grouped.agg(*map(expr, agg_exprs)), mode="update", every=trigger_interval
        ),
    )
