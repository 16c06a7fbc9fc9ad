"""Deterministic dataset splits. Each adds a column derived from the row's key without shuffling the table."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get

from clickloom.functions.literals import quoted, text, texts
from clickloom.functions.values import key_hash, portable_key_hash
from clickloom.plans.ordering import bucketize_by_rank, find_boundary_keys

SEED = 42
SPLIT_NAMES = ("train", "validation", "test")


def weighted_split(
    df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, int] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a hash-based ``split`` column, roughly 8:1:1 by default.

    A row's assignment does not change when other rows are added or removed.
    """
    weights = weights or dict(zip(SPLIT_NAMES, (8, 1, 1)))
    bucket_expr = f"{portable_key_hash(keys, seed)} % {sum(weights.values())}"
    upper_bounds = zip(weights, itertools.accumulate(weights.values()))
    when_clauses = " ".join(
        f"WHEN split < {bound} THEN {text(name)}" for name, bound in upper_bounds
    )
    return df.withColumn("split", expr(bucket_expr)).withColumn(
        "split", expr(f"CASE {when_clauses} END")
    )


def holdout_split(
    df: DataFrame,
    keys: Sequence[str],
    test: float = 0.2,
    validation: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``split`` column with exact split sizes.

    ``test`` is a fraction of all rows and ``validation`` a fraction of the remainder. Both sizes are rounded up.
    """
    return _assign_splits(df, _random_order_exprs(keys, seed), test, validation)


def chronological_split(
    df: DataFrame, time_col: str, key: str, test: float = 0.2, validation: float = 0.2
) -> DataFrame:
    """Like :func:`holdout_split`, but assign the latest rows to test and the preceding rows to validation."""
    since_epoch_expr = f"{quoted(time_col)} - CAST('1970-01-01' AS {df.schema[time_col].dataType.simpleString()})"
    epoch_micros_expr = (
        f"CAST(CAST({since_epoch_expr} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
    )
    return _assign_splits(df, [epoch_micros_expr, quoted(key)], test, validation)


def assign_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Add a random 0-based ``fold`` column. Fold sizes differ by at most one, with the larger folds first."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    fold = bucketize_by_rank(
        df,
        _random_order_exprs(keys, seed),
        lambda n: [n // num_folds + (i < n % num_folds) for i in range(num_folds - 1)],
    )
    return df.withColumn("fold", fold)


def filter_first_rows(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` rows with the smallest values of a unique integer key.

    Unlike a sort and limit, the filter is pushed down to the scan and keeps the rows distributed.
    """
    boundary_keys = find_boundary_keys(df, [quoted(key)], lambda n: [num_rows])
    return df.filter(col(quoted(key)) < boundary_keys[0][0]) if boundary_keys else df


def count_rows_per_split(df: DataFrame) -> dict[str, int]:
    return dict.fromkeys(SPLIT_NAMES, 0) | dict(df.groupBy("split").count().collect())


def _random_order_exprs(keys: Sequence[str], seed: int) -> list[str]:
    return [key_hash(keys, f"shuffle {seed}"), *map(quoted, keys)]


def _assign_splits(
    df: DataFrame, order_exprs: Sequence[str], test: float, validation: float
) -> DataFrame:
    if not (0 <= test <= 1 and 0 <= validation <= 1):
        raise ValueError("shares must lie between 0 and 1")

    def compute_split_sizes(n: int) -> list[int]:
        num_remaining = n - math.ceil(n * Fraction(str(test)))
        num_validation = math.ceil(num_remaining * Fraction(str(validation)))
        return [num_remaining - num_validation, num_validation]

    return df.withColumn(
        "split",
        get(
            expr(texts(SPLIT_NAMES)),
            bucketize_by_rank(df, order_exprs, compute_split_sizes),
        ),
    )
