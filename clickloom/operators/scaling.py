"""Scaling and binning of numeric features.

Fitting stores a few statistics per field, so each transform is a simple projection.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from clickloom.functions.literals import (
    array_literal,
    double_literal,
    double_array_literal,
    quoted,
    texts,
)
from clickloom.functions.values import missing_to_zero
from clickloom.functions.vectors import elements
from clickloom.plans.ordering import RangeSlices


def filled_array_expr(fields: Sequence[str]) -> str:
    """Return a SQL expression that combines the fields into an array, filling missing values with 0."""
    return array_literal(missing_to_zero(quoted(field)) for field in fields)


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales each field's fitted range to [0, 1]. Missing values are treated as 0, and constant fields map to 0."""

    ranges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, fields: Sequence[str]) -> MinMaxScaler:
        if not fields:
            return cls({})
        value_exprs = (missing_to_zero(quoted(field)) for field in fields)
        ranges_expr = array_literal(
            f"array(coalesce(min({expr}), 0D), coalesce(max({expr}), 0D))"
            for expr in value_exprs
        )
        return cls(
            dict(
                zip(
                    fields,
                    df.selectExpr(f"{ranges_expr} AS ranges").collect()[0].ranges,
                )
            )
        )

    def scaled(self, field: str) -> str:
        low, high = self.ranges[field]
        return (
            f"(({missing_to_zero(quoted(field))} - {double_literal(low)}) / {double_literal(high - low)})"
            if high > low
            else "0D"
        )

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        return df.selectExpr(
            *map(quoted, keep_cols),
            *(f"{self.scaled(field)} AS {quoted(field)}" for field in self.ranges),
        )


@dataclass(frozen=True)
class FeatureMoments:
    """Element-wise mean and sample standard deviation of an array column. Constant features have deviation 0."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, vector_expr: str, num_features: int) -> FeatureMoments:
        values_df = df.selectExpr(f"posexplode({elements(vector_expr)}) AS (place, x)")
        # Rounding error can produce a tiny nonzero standard deviation even when all values are equal.
        rows = (
            values_df.groupBy("place")
            .agg(avg("x"), F.expr("IF(min(x) < max(x), stddev_samp(x), 0D)"))
            .collect()
        )
        means, stddevs = np.zeros((2, num_features))
        for i, mean, stddev in rows:
            means[i], stddevs[i] = mean, stddev
        return cls(means, stddevs)

    def scaled(self, vector_expr: str, centre: bool) -> str:
        """Return a SQL expression that scales the array to unit variance. Constant features map to 0.

        If ``centre`` is set, the means are subtracted first.
        """
        numerator_expr = (
            f"(_x - {double_array_literal(self.means)}[_i])" if centre else "_x"
        )
        return f"transform({vector_expr}, (_x, _i) -> coalesce(try_divide({numerator_expr}, {double_array_literal(self.deviations)}[_i]), 0D))"


@dataclass(frozen=True)
class QuantileBinner:
    """Assigns values to right-closed bins at exact, linearly interpolated quantiles.

    Duplicate edges are merged, and missing values are treated as 0.
    """

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, fields: Sequence[str], num_bins: int = 10
    ) -> QuantileBinner:
        """Fit the bin edges, ranking only distinct values and collecting only those adjacent to a quantile."""
        values_df = df.selectExpr(
            f"posexplode({filled_array_expr(fields)}) AS (field_no, value)"
        )
        counts_df = values_df.groupBy("field_no", "value").agg(
            count("*").alias("copies")
        )
        cumulative_df = RangeSlices.of(
            counts_df, ["field_no"], ["value"]
        ).running_totals({"stop": "copies"}, {"n": "copies"})
        rank_exprs = (f"({k} * (n - 1)) DIV {num_bins}" for k in range(num_bins + 1))
        is_near_quantile = " OR ".join(
            f"{rank_expr} BETWEEN stop - copies - 1 AND stop - 1"
            for rank_expr in rank_exprs
        )
        rows = sorted(
            cumulative_df.filter(is_near_quantile).collect(), key=lambda row: row.stop
        )
        rows_by_field = (
            [row for row in rows if row.field_no == i] for i in range(len(fields))
        )
        return cls(
            {
                field: _compute_inner_edges(field_rows, num_bins) if field_rows else []
                for field, field_rows in zip(fields, rows_by_field)
            }
        )

    def bin(self, field: str) -> str:
        """Return a SQL expression for the field's bin index: the number of edges below its value."""
        value_expr = missing_to_zero(quoted(field))
        edges = self.edges[field]
        when_clauses = " ".join(
            f"WHEN {value_expr} <= {double_literal(edge)} THEN {i}"
            for i, edge in enumerate(edges)
        )
        return f"(CASE {when_clauses} ELSE {len(edges)} END)" if edges else "0"

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        return df.selectExpr(
            *map(quoted, keep_cols),
            *(f"{self.bin(field)} AS {quoted(field)}" for field in self.edges),
        )

    def indicators(self) -> tuple[str, int]:
        """Return a SQL expression for the one-hot positions of a row's bins, and the total one-hot width."""
        offsets = np.cumsum([0, *(len(edges) + 1 for edges in self.edges.values())])
        return array_literal(
            f"{offset} + {self.bin(field)}"
            for offset, field in zip(offsets, self.edges)
        ), int(offsets[-1])


def _compute_inner_edges(rows: Sequence, num_bins: int) -> list[float]:
    """Interpolate the inner bin edges with exact fractions, so rounding error never makes equal edges distinct."""

    def value_at(rank: int) -> Fraction:
        return Fraction(next(row.value for row in rows if rank < row.stop))

    edges = set()
    for k in range(num_bins + 1):
        rank = Fraction(k * (rows[0].n - 1), num_bins)
        lower = value_at(math.floor(rank))
        upper = value_at(math.ceil(rank))
        edges.add(lower + (upper - lower) * (rank % 1))
    # Round down: a double exceeds an edge if and only if it exceeds the largest double at or below that edge.
    return [
        float(edge) if float(edge) <= edge else math.nextafter(edge, -math.inf)
        for edge in sorted(edges)[1:-1]
    ]


def approx_quantile_edges(
    df: DataFrame, fields: Sequence[str], num_bins: int = 10, accuracy: int = 4000
) -> DataFrame:
    """Return ``(field, k, edge)`` for the inner quantiles, sketched in one pass with rank error ``1 / accuracy``."""
    values_df = df.selectExpr(
        f"posexplode({filled_array_expr(fields)}) AS (field_no, value)"
    )
    quantiles_expr = f"percentile_approx(value, {double_array_literal(np.arange(1, num_bins) / num_bins)}, {accuracy}) AS edges"
    edges_df = (
        values_df.groupBy("field_no")
        .agg(F.expr(quantiles_expr))
        .selectExpr("field_no", "posexplode(edges) AS (place, edge)")
    )
    return edges_df.selectExpr(
        f"{texts(fields)}[field_no] AS field", "place + 1 AS k", "edge"
    )
