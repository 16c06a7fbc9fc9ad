"""Label, one-hot and hash encoding of categorical features.

All fields of a table are unpivoted to one row per cell and processed together, so the number of Spark jobs does
not grow with the number of fields. Category dictionaries remain DataFrames regardless of their size.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length
from pyspark.sql.types import IntegralType

from clickloom.functions.literals import array_literal, quoted, texts
from clickloom.functions.values import (
    MISSING_CATEGORY,
    category,
    hash_bucket,
    missing_to_zero,
)
from clickloom.plans.lookup import lookup_join
from clickloom.plans.ordering import add_row_numbers
from clickloom.plans.storage import materialize
from clickloom.session import BROADCAST_BYTES

# Memory overhead per dictionary entry, excluding the category string.
_CODE_ROW_BYTES = 64


def fill_missing(
    df: DataFrame, sparse_cols: Sequence[str] = (), dense_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill missing categories with -1, cast to the column's type, and null or NaN numeric values with 0."""
    dtypes = dict(df.dtypes)
    fill_exprs = {
        name: f"coalesce({quoted(name)}, CAST('{MISSING_CATEGORY}' AS {dtypes[name]}))"
        for name in sparse_cols
    }
    fill_exprs |= {name: missing_to_zero(quoted(name)) for name in dense_cols}
    return df.selectExpr(
        *(
            f"{fill_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def cells(
    df: DataFrame, fields: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and field: ``keep_cols``, a 0-based ``field_no`` and the ``category`` value."""
    categories_expr = array_literal(category(quoted(field)) for field in fields)
    return df.selectExpr(
        *map(quoted, keep_cols),
        f"posexplode({categories_expr}) AS (field_no, category)",
    )


def _distinct_categories_with_sort_keys(
    df: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return each field's distinct categories and their sort keys: integers sort numerically, strings by code point."""
    is_integral = array_literal(
        str(isinstance(df.schema[field].dataType, IntegralType)) for field in fields
    )
    numeric_key_expr = (
        f"IF({is_integral}[field_no], CAST(category AS BIGINT), 0L) AS _number"
    )
    return cells(df, fields).distinct().selectExpr("*", numeric_key_expr), [
        "_number",
        "category",
    ]


def build_category_dictionary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``(field, category, code)``, numbering each field's distinct values from 0 in ascending order."""
    categories_df, sort_cols = _distinct_categories_with_sort_keys(df, fields)
    numbered_df = add_row_numbers(categories_df, sort_cols, "code", group=["field_no"])
    return numbered_df.selectExpr(
        f"{texts(fields)}[field_no] AS field", "category", "code"
    )


def build_one_hot_vocabulary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Like :func:`build_category_dictionary`, but number the codes consecutively across all fields."""
    categories_df, sort_cols = _distinct_categories_with_sort_keys(df, fields)
    numbered_df = add_row_numbers(categories_df, ["field_no", *sort_cols], "code")
    return numbered_df.selectExpr(
        f"{texts(fields)}[field_no] AS field", "category", "code"
    )


def label_encode(
    df: DataFrame, key: str, fields: Sequence[str], dictionary_df: DataFrame
) -> DataFrame:
    """Return the unique ``key`` and each field's code. Values missing from the dictionary are encoded as null.

    The fields with the smallest dictionaries, as many as fit in one broadcast, are encoded with broadcast joins.
    Only the remaining fields are unpivoted, encoded with a shuffle join and pivoted back.
    """
    field_no_expr = (
        f"CAST(array_position({texts(fields)}, field) - 1 AS INT) AS field_no"
    )
    codes_df = materialize(dictionary_df.selectExpr(field_no_expr, "category", "code"))
    field_bytes = dict(
        codes_df.groupBy("field_no")
        .agg(F.sum(octet_length("category") + _CODE_ROW_BYTES))
        .collect()
    )
    indices_by_size = sorted(range(len(fields)), key=lambda i: field_bytes.get(i, 0))
    cumulative_bytes = itertools.accumulate(
        field_bytes.get(i, 0) for i in indices_by_size
    )
    num_broadcast = sum(
        total <= BROADCAST_BYTES.of(df.sparkSession) for total in cumulative_bytes
    )
    broadcast_indices = indices_by_size[:num_broadcast]
    shuffle_indices = indices_by_size[num_broadcast:]

    def join_key_expr(index: int) -> str:
        return f"named_struct('field_no', {index}, 'category', {category(quoted(fields[index]))})"

    def select_codes(indices: Sequence[int]) -> DataFrame:
        return codes_df.filter(col("field_no").isin(indices)).selectExpr(
            "struct(field_no, category) AS _cell", "code"
        )

    encoded_df = df.selectExpr(
        quoted(key), *(quoted(fields[i]) for i in broadcast_indices)
    )
    lookup_df = select_codes(broadcast_indices)
    for i in broadcast_indices:
        broadcast_df = broadcast(lookup_df.toDF("_cell", f"_code{i}"))
        encoded_df = encoded_df.join(
            broadcast_df, expr(f"{join_key_expr(i)} = _cell"), "left"
        ).drop("_cell")
    if shuffle_indices:
        unpivoted_df = df.selectExpr(
            quoted(key),
            f"explode({array_literal(map(join_key_expr, shuffle_indices))}) AS _cell",
        )
        pivot_exprs = (
            expr(f"max(IF(_cell.field_no = {i}, code, NULL)) AS _code{i}")
            for i in shuffle_indices
        )
        pivoted_df = (
            lookup_join(unpivoted_df, select_codes(shuffle_indices), ["_cell"])
            .groupBy(key)
            .agg(*pivot_exprs)
        )
        encoded_df = (
            encoded_df.join(pivoted_df, key) if broadcast_indices else pivoted_df
        )
    return encoded_df.selectExpr(
        quoted(key), *(f"_code{i} AS {quoted(field)}" for i, field in enumerate(fields))
    )


def one_hot_encode(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    vocabulary_df: DataFrame,
    ignore_unseen: bool = True,
) -> DataFrame:
    """Encode each row as a sparse one-hot vector, given by its active ``positions`` and total ``width``.

    Out-of-vocabulary values are skipped, or fail the job if ``ignore_unseen`` is false.
    """
    positions_expr = f"array_compact({array_literal(map(quoted, fields))})"
    if not ignore_unseen:
        error_expr = f"raise_error(concat('unseen category in row ', {quoted(key)}))"
        positions_expr = f"IF(array_size({positions_expr}) < {len(fields)}, {error_expr}, {positions_expr})"
    encoded_df = label_encode(df, key, fields, vocabulary_df)
    return encoded_df.selectExpr(
        quoted(key),
        f"{positions_expr} AS positions",
        f"{vocabulary_df.count()}L AS width",
    )


def hash_encode(
    df: DataFrame, key: str, fields: Sequence[str], num_buckets: int
) -> DataFrame:
    """Hash each value to a ``bucket`` without a shuffle. ``masked_bucket`` reserves bucket 0 for padding."""
    return cells(df, fields, [key]).selectExpr(
        quoted(key),
        f"{texts(fields)}[field_no] AS field",
        "category",
        f"{hash_bucket('category', num_buckets)} AS bucket",
        f"{hash_bucket('category', num_buckets, mask_zero=True)} AS masked_bucket",
    )


@dataclass(frozen=True)
class CategoryIndexer:
    """Sparse one-hot encoder for a string column of any cardinality. Each row stores only its active indicator.

    ``table`` maps each ``category`` to its ``position`` and to its indicator's ``mean`` and sample standard
    ``deviation``.
    """

    column: str
    table: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> CategoryIndexer:
        counts_df = add_row_numbers(
            df.groupBy(expr(category(quoted(column))).alias("category")).count(),
            ["category"],
            "at",
        )
        width, num_rows = counts_df.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).collect()[0]
        variance_expr = f"coalesce(try_divide(count / {num_rows}D * ({num_rows}L - count), {num_rows - 1}D), 0D)"
        moment_exprs = (
            f"count / {num_rows}D AS mean",
            f"sqrt({variance_expr}) AS deviation",
        )
        return cls(
            column,
            materialize(
                counts_df.selectExpr("category", "int(at) AS position", *moment_exprs)
            ),
            width,
        )

    def transform(self, df: DataFrame, with_std: bool = False) -> DataFrame:
        """Add an ``indicator`` struct with the category's ``position``, its ``value`` and the vector ``width``.

        The value is 1, divided by the standard deviation if ``with_std`` is set. It is 0 for unseen categories
        and, when scaling, for zero-variance indicators.
        """
        value_expr = "coalesce(try_divide(1D, deviation), 0D)" if with_std else "1D"
        lookup_df = self.table.selectExpr(
            "category AS _category", "position AS _position", f"{value_expr} AS _value"
        )
        joined_df = lookup_join(
            df.withColumn("_category", expr(category(quoted(self.column)))),
            lookup_df,
            ["_category"],
        )
        indicator_expr = f"struct(nvl(_position, 0) AS position, nvl(_value, 0D) AS value, {self.width} AS width)"
        return joined_df.selectExpr(
            *map(quoted, df.columns), f"{indicator_expr} AS indicator"
        )

    def scaled_means(self) -> np.ndarray:
        """Return the mean of each scaled indicator, by position, for a linear model to absorb into its intercept."""
        means = self.table.selectExpr(
            "position", "coalesce(try_divide(mean, deviation), 0D)"
        ).toArrow()
        return means.sort_by("position")[1].to_numpy()
