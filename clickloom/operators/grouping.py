"""List the members of each group in input order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct

from clickloom.plans.ordering import add_row_numbers


def list_members(
    df: DataFrame, group_col: str, member_col: str, order_col: str
) -> DataFrame:
    """Return ``(group, position, member, n_members)``, keeping duplicates.

    The output has one row per member, so groups can be arbitrarily large.
    """
    numbered_df = add_row_numbers(
        df.select(group_col, member_col, order_col),
        [order_col],
        "position",
        [group_col],
        start=1,
        size="n_members",
    )
    return numbered_df.select(group_col, "position", member_col, "n_members")


def distinct_members(
    df: DataFrame, group_col: str, member_col: str, order_col: str
) -> DataFrame:
    """Return ``(group, members, n_members)`` with distinct members in order of first occurrence.

    Members are deduplicated before the shuffle.
    """
    first_seen_df = df.groupBy(group_col, member_col).agg(
        F.min(order_col).alias(order_col)
    )
    members = sort_array(collect_list(struct(order_col, member_col)))[member_col]
    return first_seen_df.groupBy(group_col).agg(
        members.alias("members"), count("*").alias("n_members")
    )
