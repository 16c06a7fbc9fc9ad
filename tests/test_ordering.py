import itertools
import random

import pytest
from pyspark.sql.functions import desc

from clickloom.plans.ordering import (
    SLICE_COL,
    RangeSlices,
    bucketize_by_rank,
    collect_last_n,
    add_row_numbers,
)
from clickloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, get_executed_plan, create_session_with_conf


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return ``(owner, time, amount)`` rows skewed towards one owner, with a long run of null amounts."""
    rng = random.Random(1)
    owners = rng.choices(["hot", "a", "z", None], [12, 1, 1, 3], k=300)
    return [
        (
            owner,
            time,
            None if 60 < time < 220 or rng.random() < 0.6 else rng.randrange(-5, 50),
        )
        for time, owner in enumerate(owners)
    ] + [("single", 0, 1)]


@pytest.fixture(scope="module")
def table(spark, events):
    conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return create_local_df(
        create_session_with_conf(spark, conf),
        events[::-1],
        "owner STRING, time INT, amount INT",
    )


@pytest.fixture(scope="module")
def slices(table) -> RangeSlices:
    return RangeSlices.of(table, ["owner"], ["time"])


def amounts(events, owner, before=float("inf")) -> list[int]:
    return [
        amount
        for key, time, amount in events
        if key == owner and time < before and amount is not None
    ]


def test_skewed_group_is_split_into_small_slices(slices, events):
    sizes = (
        slices.rows.where("owner = 'hot'")
        .groupBy(SLICE_COL)
        .count()
        .toPandas()["count"]
    )
    assert len(sizes) > 8 and sizes.max() < len(events) / 8


def test_running_totals_carry_across_slices(slices, events):
    actual = slices.running_totals({"so_far": "amount"}, {"whole": "amount"}).select(
        "owner", "time", "so_far", "whole"
    )
    assert_rows_equal(
        actual,
        [
            (o, t, sum(amounts(events, o, t + 1)), sum(amounts(events, o)))
            for o, t, _ in events
        ],
    )


@pytest.mark.parametrize("keep", [1, 3, 40])
def test_look_back_spans_all_null_slices(slices, events, keep):
    actual = slices.look_back("amount", keep, "recent").select(
        "owner", "time", "recent"
    )
    assert_rows_equal(
        actual,
        [
            (owner, time, amounts(events, owner, time)[-keep:])
            for owner, time, _ in events
        ],
    )


def test_rows_are_numbered_within_groups(table, events):
    actual = add_row_numbers(
        table, [desc("time")], "place", ["owner"], start=1, size="size"
    )
    times = {
        owner: [time for key, time, _ in events if key == owner]
        for owner, _, _ in events
    }
    expected = [
        (o, t, a, sum(other >= t for other in times[o]), len(times[o]))
        for o, t, a in events
    ]
    assert_rows_equal(actual, expected)


def test_collect_last_n_limits_groups_before_shuffle(table, events):
    actual = collect_last_n(table, ["owner"], ["time"], 2)
    assert "Partial" in next(
        line
        for line in get_executed_plan(actual).splitlines()[::-1]
        if "WindowGroupLimit" in line
    )
    owners = {owner for owner, _, _ in events}
    assert_rows_equal(
        actual.select("owner", "entries.time"),
        [(o, [t for p, t, _ in events if p == o][-2:]) for o in owners],
    )


@pytest.mark.parametrize(
    "lead",
    [
        "xxhash64(id)",
        "id * id - 5000",
        "IF(id % 3 = 0, id, 77)",
        "IF(id = 9, 9223372036854775807, id DIV 2)",
    ],
    ids=["uniform", "uneven", "mostly tied", "one outlier"],
)
def test_bucketize_by_rank_splits_at_exact_ranks(spark, lead):
    df = spark.range(20_000).selectExpr(f"{lead} AS lead", "id")
    bucket_col = bucketize_by_rank(df, ["lead", "id"], lambda n: [7, 0, n // 2])
    buckets = (
        df.withColumn("part", bucket_col).toPandas().sort_values(["lead", "id"]).part
    )
    assert [(key, len(list(run))) for key, run in itertools.groupby(buckets)] == [
        (0, 7),
        (2, 10_000),
        (3, 9_993),
    ]


def test_bucketize_by_rank_rejects_heavily_duplicated_key(spark):
    with pytest.raises(ValueError, match="unique"):
        bucketize_by_rank(
            spark.range(5000).selectExpr("1 AS key"), ["key"], lambda n: [10]
        )


def test_empty_input_gives_empty_output(table):
    empty_df = table.where("time < 0")
    assert add_row_numbers(empty_df, ["time"], "place").isEmpty()
    assert (
        RangeSlices.of(empty_df, ["owner"], ["time"])
        .look_back("amount", 2, "recent")
        .isEmpty()
    )
    assert empty_df.select(
        bucketize_by_rank(empty_df, ["time"], lambda n: [1])
    ).isEmpty()
