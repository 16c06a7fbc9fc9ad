"""Ranks, running totals and look-backs within groups of any size.

A window partitioned by a group sends the whole group to one task. To avoid that skew, rows are first range-partitioned
on ``(group, order)`` into slices of about equal size. Windows then run within each slice, and only a small summary of
each slice is propagated to the later ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from clickloom.functions.literals import quoted
from clickloom.plans.storage import materialize

SLICE_COL = "_slice"

# Selection narrows the key range by this many bits per pass, until few enough keys remain to sort on the driver.
_HISTOGRAM_BITS = 10
_MAX_KEYS_TO_SORT = 4096

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RangeSlices:
    """Range-partitioned rows whose ``_slice`` column increases with ``(group, order)``. The order must have no ties."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        num_slices: int | None = None,
    ) -> RangeSlices:
        """Range-partition into ``num_slices`` slices, or let Spark choose the number from the data size."""
        sliced = (
            df.repartitionByRange(num_slices, *group, *order)
            if num_slices
            else df.repartitionByRange(*group, *order)
        )
        # Range bounds are sampled, so checkpoint to give every downstream reader the same ones.
        sliced = materialize(sliced.withColumn(SLICE_COL, spark_partition_id()))
        return cls(
            sliced, group, order, num_slices or max(sliced.rdd.getNumPartitions(), 1)
        )

    def holding(self, df: DataFrame, *tiebreakers: str) -> RangeSlices:
        """Return the same slices over ``df``, which is derived from these rows, with extra order columns to break ties."""
        return replace(self, rows=df, order=(*self.order, *tiebreakers))

    def running_totals(
        self, running: Mapping[str, str], totals: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add column sums: ``running`` up to and including the current row, and ``totals`` over its whole group.

        Both map an output column name to the column to sum.
        """
        totals = totals or {}
        value_cols = sorted({*running.values(), *totals.values()})
        partial_sums = self.rows.groupBy(*self.group, SLICE_COL).agg(
            *(F.sum(column).alias(column) for column in value_cols)
        )
        # A group has at most one partial sum per slice, so this window stays small.
        group_window = (
            Window.partitionBy(*self.group)
            .orderBy(SLICE_COL)
            .rowsBetween(*_UNBOUNDED_FRAME)
        )
        cross_slice_sums = partial_sums.select(
            _group_slice_key(self.group),
            F.count("*").over(group_window).alias("_parts"),
            *(
                F.sum(column)
                .over(group_window.rowsBetween(*_PRECEDING_FRAME))
                .alias(name)
                for name, column in running.items()
            ),
            *(
                F.sum(column).over(group_window).alias(name)
                for name, column in totals.items()
            ),
        )
        # Only the first and last group of a slice can span other slices, so at most two rows per slice remain.
        cross_slice_sums = broadcast(
            cross_slice_sums.filter("_parts > 1").drop("_parts")
        )
        joined = (
            self._by_slice(self.rows)
            .select("*", _group_slice_key(self.group))
            .join(cross_slice_sums, "_part", "left")
            .drop("_part")
        )

        def sum_within_slice(column: str, frame: tuple[int, int]) -> Column:
            return zeroifnull(
                F.sum(column).over(self._within_slice().rowsBetween(*frame))
            )

        running_cols = {
            name: zeroifnull(name) + sum_within_slice(column, _CUMULATIVE_FRAME)
            for name, column in running.items()
        }
        total_cols = {
            name: coalesce(name, sum_within_slice(column, _UNBOUNDED_FRAME))
            for name, column in totals.items()
        }
        return joined.withColumns(running_cols | total_cols)

    def look_back(self, value_col: str, keep: int, output_col: str) -> DataFrame:
        """Add the group's last ``keep`` non-null values of ``value_col`` strictly before each row, oldest first."""
        if keep < 1:
            raise ValueError(f"keep must be positive, not {keep}")
        df = self.rows.withColumn("_filled", col(value_col).isNotNull())
        df = df.withColumn("_own", lit(True)).unionByName(
            self._handed_on(df, keep), allowMissingColumns=True
        )
        trailing_window = self._within_slice("_filled").rowsBetween(1 - keep, 0)
        latest_values = (
            array(value_col)
            if keep == 1
            else collect_list(value_col).over(trailing_window)
        )
        previous_values = last("_latest", ignorenulls=True).over(
            self._within_slice().rowsBetween(*_PRECEDING_FRAME)
        )
        return (
            self._by_slice(df)
            .withColumn("_latest", when(col("_filled"), latest_values))
            .withColumn(output_col, coalesce(previous_values, array()))
            .filter("_own")
            .drop("_own", "_filled", "_latest")
        )

    def _within_slice(self, *extra_partition_cols: str) -> WindowSpec:
        return Window.partitionBy(
            SLICE_COL, *self.group, *extra_partition_cols
        ).orderBy(*self.order)

    def _by_slice(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per slice. Hash partitioning would combine some slices and leave other tasks idle."""
        return df.repartitionById(self.count, SLICE_COL)

    def _handed_on(self, df: DataFrame, keep: int) -> DataFrame:
        """Replicate each slice's last non-null rows to the later slices whose look-back window can include them."""
        descending_window = Window.partitionBy(SLICE_COL, "_filled").orderBy(
            *map(desc, [*self.group, *self.order])
        )
        # Rows with a null value stay in the tails to determine which slices a group spans.
        tails = df.withColumn("_from_end", row_number().over(descending_window)).filter(
            f"_from_end <= {keep}"
        )
        eviction_slice = lead(SLICE_COL, keep).over(
            Window.partitionBy(*self.group, "_filled").orderBy(*self.order)
        )
        group_end_slice = F.max(SLICE_COL).over(Window.partitionBy(*self.group)) + 1
        return (
            tails.withColumn("_until", coalesce(eviction_slice, group_end_slice))
            .filter(f"_filled AND _until > {SLICE_COL}")
            .withColumn(SLICE_COL, expr(f"explode(sequence({SLICE_COL} + 1, _until))"))
            .drop("_from_end", "_until")
        )


def _group_slice_key(group: Sequence[str]) -> Column:
    """Build the join key for one group within one slice. Using a struct makes the join null-safe."""
    return struct(*group, SLICE_COL).alias("_part")


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    output_col: str,
    group: Sequence[str] = (),
    start: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows consecutively by ``order``. If ``size`` is given, add the group's row count under that name."""
    sorted_df = df.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    with_ids = materialize(
        sorted_df.withColumns(
            {SLICE_COL: spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    slice_stats = with_ids.groupBy(*group, SLICE_COL).agg(
        F.count("*").alias("_rows"), F.min(output_col).alias("_first")
    )
    # A group has at most one summary row per slice, so this window stays small.
    group_window = Window.partitionBy(*group)
    preceding_rows = F.sum("_rows").over(group_window.orderBy(SLICE_COL)) - col("_rows")
    offsets = slice_stats.select(
        _group_slice_key(group),
        (preceding_rows - col("_first") + start).alias("_shift"),
        *([F.sum("_rows").over(group_window).alias(size)] if size else []),
    )
    # Without groups there is only one offset per slice, which is small enough to broadcast.
    offsets = offsets if group else broadcast(offsets)
    joined = with_ids.select("*", _group_slice_key(group)).join(offsets, "_part")
    return joined.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_part", "_shift", SLICE_COL
    )


def collect_last_n(
    df: DataFrame, group: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return one row per group with ``entries``: structs of the non-group columns of its last ``n`` rows, oldest first.

    Spark applies the rank filter within each input partition first, so a hot group shrinks before the shuffle.
    """
    descending_window = Window.partitionBy(*group).orderBy(*map(desc, order))
    value_cols = [column for column in df.columns if column not in (*group, *order)]
    return (
        df.withColumn("_from_end", row_number().over(descending_window))
        .filter(col("_from_end") <= n)
        .groupBy(*group)
        .agg(sort_array(collect_list(struct(*order, *value_cols))).alias("entries"))
    )


def find_boundary_keys(
    df: DataFrame, order: Sequence[str], bucket_sizes: Callable[[int], Sequence[int]]
) -> list[tuple]:
    """Split the ordered rows into buckets of exact sizes and return the first key after each boundary, where one exists.

    ``bucket_sizes`` maps the row count to the sizes of all buckets but the last. ``order`` holds SQL expressions that
    are non-null and jointly unique. They must be integers, although later ones may be of any type if the earlier ones
    leave few ties. Keys are found by iteratively refining histograms, so the table is neither sorted nor shuffled.
    """
    keys = df.selectExpr(
        *(f"{expression} AS k{i}" for i, expression in enumerate(order))
    )
    bins = _compute_histogram(keys, "k0", 64)
    total_rows = sum(row_count for _, _, row_count in bins)
    ranks = [
        rank
        for rank in itertools.accumulate(bucket_sizes(total_rows))
        if rank < total_rows
    ]
    return [_find_key_at_rank(keys, bins, rank) for rank in ranks]


def bucketize_by_rank(
    df: DataFrame, order: Sequence[str], bucket_sizes: Callable[[int], Sequence[int]]
) -> Column:
    """Return a zero-based bucket index column by comparing each row's key with those from :func:`find_boundary_keys`."""
    row_key = struct(
        *(expr(expression).alias(f"k{i}") for i, expression in enumerate(order))
    )
    key_type = df.select(row_key).schema[0].dataType
    boundaries = (
        struct(*map(lit, key)).cast(key_type)
        for key in find_boundary_keys(df, order, bucket_sizes)
    )
    return sum(((row_key >= boundary).cast("int") for boundary in boundaries), lit(0))


def _compute_histogram(
    keys: DataFrame, column: str, span_bits: int
) -> list[tuple[int, int, int]]:
    """Return ``(min, max, count)`` for each non-empty bin in ascending order, for values spanning ``span_bits`` bits."""
    bin_id = expr(
        f"shiftright(CAST({quoted(column)} AS BIGINT), {max(0, span_bits - _HISTOGRAM_BITS)})"
    )
    return sorted(
        row[1:]
        for row in keys.groupBy(bin_id)
        .agg(F.min(column), F.max(column), F.count("*"))
        .collect()
    )


def _find_key_at_rank(
    keys: DataFrame, bins: list[tuple[int, int, int]], rank: int
) -> tuple:
    columns = iter(keys.columns)
    column = next(columns)
    while True:
        for bin_min, bin_max, row_count in bins:
            if rank < row_count:
                break
            rank -= row_count
        keys = keys.filter(col(column).between(bin_min, bin_max))
        if row_count <= _MAX_KEYS_TO_SORT:
            return sorted(keys.collect())[rank]
        if bin_min == bin_max:
            column = next(columns, None)
            if column is None:
                raise ValueError(
                    f"row keys must be unique, but {row_count} rows share one"
                )
        bins = _compute_histogram(keys, column, (bin_max - bin_min).bit_length() or 64)
