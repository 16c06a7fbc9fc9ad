"""Query plan tests: scans, shuffle counts and disallowed operators."""

import re

import pytest

from clickloom.operators import splits
from clickloom.queries import companies, embeddings, evaluation, features, histories
from clickloom.session import BROADCAST_BYTES
from clickloom.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    get_executed_plan,
    create_session_with_conf,
)


def count_shuffles(plan: str) -> int:
    """Count the required shuffles in a plan, excluding those that only repartition a small test file across cores."""
    return plan.count("ENSURE_REQUIREMENTS") + plan.count(
        "shufflepartitionidpassthrough"
    )


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (features.hash_encode, 0),
        (features.min_max_scale, 0),
        (features.quantile_bin, 0),
        (features.kfold_assign, 0),
        (companies.name_tokens, 0),
        (companies.bag_of_words, 0),
        (features.stats_with_missing, 1),
        (features.label_encode, 0),
        (features.one_hot_encode, 0),
        (embeddings.second_order_features, 1),
        (histories.behaviour_history, 4),
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_extra_shuffles(
    spark, tiny_tables, query, most
):
    plan = get_executed_plan(query(spark, tiny_tables))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)
    assert count_shuffles(plan) <= most


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_tables):
    scan = next(
        line
        for line in get_executed_plan(evaluation.rmse(spark, tiny_tables)).splitlines()
        if "FileScan" in line
    )
    assert "PushedFilters: [IsNotNull(task)" in scan and "scored_at" not in scan


def test_filter_first_rows_is_pushed_down_to_scan(spark, tiny_tables):
    plan = get_executed_plan(
        splits.filter_first_rows(
            read_table(spark, tiny_tables, "display_ads"), "line_id", 10
        )
    )
    assert "LessThan(line_id" in plan and "Exchange" not in plan


def test_head_rows_uses_single_scan(spark, tiny_tables):
    plan = get_executed_plan(features.head_rows(spark, tiny_tables))
    assert (
        plan.startswith("TakeOrderedAndProject")
        and plan.count("FileScan") == 1
        and "Exchange" not in plan
    )


def test_only_fields_with_large_dictionaries_are_regrouped(spark, tiny_tables):
    encoded_df = features.label_encode(
        create_session_with_conf(spark, {BROADCAST_BYTES.key: 20_000}), tiny_tables
    )
    logical_plan = encoded_df._jdf.queryExecution().analyzed().toString()
    assert 3 < logical_plan.count("max(if") < 23
    assert_matches_sql(encoded_df, tiny_tables, features.LABEL_ENCODED_LOG_SQL)


def test_embedding_lookups_reuse_one_broadcast(spark, tiny_tables):
    vectors_df = embeddings.embed_fields(spark, tiny_tables)
    vectors_df.collect()
    final_plan = get_executed_plan(vectors_df).split("== Initial Plan ==")[0]
    assert (
        final_plan.count("BroadcastHashJoin") == 11
        and final_plan.count("ReusedExchange") == 10
    )
