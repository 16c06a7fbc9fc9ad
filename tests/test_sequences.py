from datetime import datetime

import numpy as np
import pytest
from clickloom.queries import histories
from clickloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, rows_of, run_sql

SCHEMA = "impression_id BIGINT, shown_at TIMESTAMP_NTZ, user_id BIGINT, item_id BIGINT, clicked INT"
NOON = datetime(2026, 3, 2, 12)


def create_impressions_df(spark, rows):
    """Create impressions from ``(user, item, clicked)`` tuples, all with the same timestamp."""
    return create_local_df(
        spark,
        [(impression_id, NOON, *row) for impression_id, row in enumerate(rows)],
        SCHEMA,
    )


def test_negative_samples_cover_all_history_entries_and_match_across_strategies(
    spark, large, odd_tables
):
    samples = histories.negative_history(spark, odd_tables).toArrow()
    entries_sql = f"""
        SELECT impression_id, unnest(range(1, hist_len + 1)), unnest(hist_items[:hist_len])
        FROM ({histories.CLICK_HISTORIES_SQL})
    """
    assert_rows_equal(
        samples.drop_columns("negative_item_id"),
        rows_of(run_sql(odd_tables, entries_sql)),
    )
    impressions = run_sql(odd_tables, "SELECT * FROM shop_impressions").to_pylist()
    user_by_impression = {row["impression_id"]: row["user_id"] for row in impressions}
    clicks = {(row["user_id"], row["item_id"]) for row in impressions if row["clicked"]}
    for impression_id, _, _, negative_item_id in rows_of(samples):
        candidates = {
            row["item_id"]
            for row in impressions
            if (user_by_impression[impression_id], row["item_id"]) not in clicks
        }
        assert negative_item_id in (candidates or {0})
    assert_rows_equal(histories.negative_history(large, odd_tables), rows_of(samples))
