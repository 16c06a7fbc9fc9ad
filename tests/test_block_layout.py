"""Tests for the columns included in the shuffle that partitions rows into blocks."""

from clickloom.plans.blocks import Blocks
from tests.helpers import get_executed_plan


def test_order_column_is_computed_after_shuffle(spark):
    post_shuffle, pre_shuffle = get_executed_plan(
        Blocks(spark.range(100), ["id"], 100).rows
    ).split("Exchange")
    assert "_order" in post_shuffle and "_order" not in pre_shuffle
