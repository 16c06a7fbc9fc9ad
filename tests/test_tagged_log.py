"""Test the click model job on a log with multi-valued tag features."""

from clickloom.queries import click_models
from clickloom.sources.tables import read_table


def test_deduplication_is_left_to_job_and_tag_join_does_not_fan_out(
    spark, odd_tables, monkeypatch
):
    input_counts = []

    def fake_model_click_log(log_df, *_, **__):
        input_counts.append(log_df.count())
        return log_df.distinct().selectExpr(
            "impression_id", "'train' AS split", "label", "0.5 AS score"
        )

    monkeypatch.setattr(click_models.jobs, "model_click_log", fake_model_click_log)
    raw_ids = [
        row.impression_id
        for row in read_table(spark, odd_tables, "shop_impressions").collect()
    ]
    scored_ids = [
        row.impression_id
        for row in click_models.multi_value_ctr_job(spark, odd_tables).collect()
    ]
    assert (
        sorted(scored_ids) == sorted(set(raw_ids))
        and input_counts == [len(raw_ids)]
        and len(scored_ids) < len(raw_ids)
    )
