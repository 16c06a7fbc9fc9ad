"""Compare streaming and batch results given out-of-order input, a restart and a replayed micro-batch."""

import itertools
import random
from pathlib import Path

import pytest

from clickloom.queries import embeddings, evaluation, features, streams
from clickloom.sources.tables import DISPLAY_DENSE_COLUMNS, SCHEMAS, create_local_df
from clickloom.streaming import jobs, sinks
from clickloom.streaming.arrivals import read_parquet_stream
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    create_session_with_conf,
)
from tests.odd_tables import generate_edge_case_rows, write_rows


@pytest.fixture
def interrupted(spark, tmp_path, output):
    """Return a runner that processes two files, deletes the last checkpoint commit and restarts with a third file."""

    def run(table_name: str, job):
        rows = generate_edge_case_rows()[table_name]
        input_dir = tmp_path / "arrivals"
        random.Random(0).shuffle(rows)
        input_dir.mkdir()
        session = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": 2})
        stream_df = read_parquet_stream(
            session, str(input_dir), SCHEMAS[table_name], files_per_batch=1
        )
        for part in range(2):
            write_rows(str(input_dir / f"{part}.parquet"), table_name, rows[part::3])
        job(stream_df).result()
        (commits_dir,) = Path(output.folder.path).glob("*_checkpoint/commits")
        (commits_dir / "1").unlink()
        (commits_dir / ".1.crc").unlink(missing_ok=True)
        write_rows(str(input_dir / "2.parquet"), table_name, rows[2::3])
        return job(stream_df).result()

    return run


def test_impressions_are_scored_exactly_once(spark, interrupted, odd_tables, output):
    model = embeddings.load_pretrained_fm(spark, odd_tables)
    scores_df = interrupted(
        "shop_impressions",
        lambda df: jobs.score_impressions(
            embeddings.select_model_inputs(df), model, output
        ),
    )
    assert_matches_sql(scores_df, odd_tables, embeddings.FM_SCORES_SQL)


def test_summary_counts_each_row_exactly_once(interrupted, odd_tables, output):
    summary_df = interrupted(
        "display_ads", lambda df: jobs.track_summary(df, DISPLAY_DENSE_COLUMNS, output)
    )
    assert_matches_sql(summary_df, odd_tables, features.DENSE_SUMMARY_SQL)


def test_histories_handle_late_and_duplicate_clicks(interrupted, odd_tables, output):
    histories_df = interrupted(
        "shop_impressions", lambda df: jobs.track_histories(df, output)
    )
    arrays_df = histories_df.selectExpr(
        "user_id", "array_size(entries)", "entries.item_id", "entries.category_id"
    )
    renamed_df = arrays_df.toDF("user_id", "hist_len", "hist_items", "hist_categories")
    assert_matches_sql(renamed_df, odd_tables, streams.LATEST_CLICKS_SQL)


def test_late_outcomes_are_aggregated_by_event_date(interrupted, odd_tables, output):
    daily_df = interrupted(
        "score_log",
        lambda df: jobs.track_daily_log_loss(
            df.filter(evaluation.BINARY_FILTER), output
        ),
    )
    assert_matches_sql(daily_df, odd_tables, streams.DAILY_LOG_LOSS_SQL)


def test_compaction_limits_files_read(spark, output, monkeypatch):
    monkeypatch.setattr(sinks, "_PARTS_PER_MERGE", 3)
    schema = "key INT, value INT"
    upsert_table = sinks.StreamTable(output, "latest", schema, ["key"])
    append_table = sinks.StreamTable(output, "all", schema)
    rows = [(key, batch_id) for batch_id, key in enumerate([9, 1, 2, 1, 2])]
    for row, table in itertools.product(rows, (upsert_table, append_table)):
        table.apply(create_local_df(spark, [row], schema), row[1], lambda batch: batch)
    assert_rows_equal(upsert_table.read(), [(9, 0), (1, 3), (2, 4)])
    assert_rows_equal(append_table.read(), rows)
    for table in (upsert_table, append_table):
        assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
            "v000004",
            "v000005",
        }
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        upsert_table.apply(create_local_df(spark, [], schema), 0, lambda batch: batch)


def test_single_key_batch_reads_and_writes_one_bucket(spark, output):
    table = sinks.StreamTable(
        output, "latest", "key BIGINT, value BIGINT", ["key"], buckets=8
    )
    table.apply(
        spark.range(100).selectExpr("id AS key", "id AS value"), 0, lambda batch: batch
    )
    single_key_df = create_local_df(spark, [(7,)], "key INT")
    assert (
        len(table.read().inputFiles()) == 8
        and len(table.read(only=single_key_df).inputFiles()) == 1
    )
    table.apply(
        single_key_df,
        1,
        lambda batch: table.read(only=batch).selectExpr("key", "-value AS value"),
    )
    assert len(table.read().inputFiles()) == 9
    assert_rows_equal(
        table.read(), [(key, -7 if key == 7 else key) for key in range(100)]
    )
