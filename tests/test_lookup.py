import pytest
from pyspark.sql.functions import spark_partition_id

from clickloom.plans.lookup import lookup_join, lookup_columns, measure_size_bytes
from clickloom.session import BROADCAST_BYTES, HOT_ENTRY_BYTES
from clickloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, get_executed_plan, create_session_with_conf

NUM_ROWS = 3000


def get_join_key(row_id: int) -> int | None:
    """Return a skewed join key: 1/3 of rows share a matched key, 1/6 share an unmatched key, and 1/6 are null."""
    return [4, 4, 5, None, row_id, row_id][row_id % 6]


def create_fact_df(spark):
    return create_local_df(
        spark,
        [(row_id, get_join_key(row_id)) for row_id in range(NUM_ROWS)],
        "row BIGINT, key BIGINT",
    )


def create_even_key_lookup_df(spark):
    return spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "-id AS value")


def get_expected_value(key: int | None) -> int | None:
    return None if key is None or key % 2 else -key


def test_small_lookup_table_is_broadcast_without_shuffle(spark):
    joined_df = lookup_join(
        create_fact_df(spark), create_even_key_lookup_df(spark), ["key"]
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        joined_df
    ) and "hashpartitioning" not in get_executed_plan(joined_df)
    assert_rows_equal(
        joined_df.select("row", "value"),
        [
            (row_id, get_expected_value(get_join_key(row_id)))
            for row_id in range(NUM_ROWS)
        ],
    )


def test_hot_keys_do_not_skew_partitions_with_large_lookup_table(large):
    joined_df = lookup_join(
        create_fact_df(large), create_even_key_lookup_df(large), ["key"]
    )
    assert_rows_equal(
        joined_df.select("row", "value"),
        [
            (row_id, get_expected_value(get_join_key(row_id)))
            for row_id in range(NUM_ROWS)
        ],
    )
    partition_ids = joined_df.withColumn("task", spark_partition_id()).toPandas().task
    assert partition_ids.value_counts().max() < NUM_ROWS / 8


def test_hot_entries_too_large_to_broadcast_are_replicated(spark):
    conf = {
        BROADCAST_BYTES.key: 0,
        HOT_ENTRY_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = create_session_with_conf(
        spark, conf | {"spark.sql.adaptive.enabled": False}
    )
    joined_df = lookup_join(
        create_fact_df(session).repartition(40, "row"),
        create_even_key_lookup_df(session),
        ["key"],
    )
    assert_rows_equal(
        joined_df.select("row", "value"),
        [
            (row_id, get_expected_value(get_join_key(row_id)))
            for row_id in range(NUM_ROWS)
        ],
    )
    partitions_per_key = (
        joined_df.withColumn("task", spark_partition_id())
        .toPandas()
        .fillna(-1)
        .groupby("key")
        .task.nunique()
    )
    assert (
        "Union" not in get_executed_plan(joined_df)
        and partitions_per_key[[4, 5, -1]].min() >= 3
    )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_looks_up_multiple_keys_per_row(request, session):
    spark = request.getfixturevalue(session)
    actual_df = lookup_columns(
        create_fact_df(spark),
        "row",
        ["key", "IF(row < 9, row, NULL)"],
        create_even_key_lookup_df(spark),
        ["a", "b"],
    )
    expected = [
        (
            row_id,
            get_join_key(row_id),
            get_expected_value(get_join_key(row_id)),
            get_expected_value(row_id if row_id < 9 else None),
        )
        for row_id in range(NUM_ROWS)
    ]
    assert_rows_equal(actual_df, expected)


def test_measured_size_scales_with_value_size(spark):
    def measure_size(expr: str) -> int:
        return measure_size_bytes(spark.range(10).selectExpr(f"{expr} AS value"))

    assert measure_size("id") < 1000
    assert measure_size("repeat('x', 1000)") > 10_000
    assert measure_size("struct(array_repeat(1D, 1000) AS vector)") > 80_000
    assert measure_size("array_repeat('text', 1000)") > 40_000
