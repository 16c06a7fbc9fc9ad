"""Data profiling with one output row per column.

Each profile is a single aggregation over all columns, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from clickloom.fields import FeatureSpec, default_embedding_dim
from clickloom.functions.literals import array_literal, quoted, text
from clickloom.functions.values import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    category,
    full_match,
    nan_to_null,
)
from clickloom.functions.vectors import strip_padding
from clickloom.sources.tables import create_local_df

SUMMARY_SCHEMA = "field STRING, n BIGINT, n_missing BIGINT, mean DOUBLE, stddev DOUBLE, min_value DOUBLE, max_value DOUBLE"


def _aggregate_per_column(
    df: DataFrame, select_lists: Iterable[str], *global_exprs: str
) -> DataFrame:
    """Run one list of aggregates per column in a single pass. ``global_exprs`` can read all results as ``rows``."""
    rows_expr = array_literal(f"struct({select_list})" for select_list in select_lists)
    return df.selectExpr(f"{rows_expr} AS rows").selectExpr(
        "inline(rows)", *global_exprs
    )


def summarize(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute summary statistics for each field, counting null and NaN values separately as missing.

    ``stddev`` is the population standard deviation.
    """
    numeric_df = df.selectExpr(
        *(f"{nan_to_null(quoted(field))} AS x{i}" for i, field in enumerate(fields))
    )
    return _aggregate_per_column(
        numeric_df,
        (
            f"{text(field)} AS field, count(x{i}) AS n, count(*) - count(x{i}) AS n_missing, avg(x{i}) AS mean, "
            f"stddev_pop(x{i}) AS stddev, min(x{i}) AS min_value, max(x{i}) AS max_value"
            for i, field in enumerate(fields)
        ),
    )


def merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge the :func:`summarize` results of separate batches into the summary of their union.

    Variances are combined around the pooled mean, which is numerically stable even when the mean is much larger
    than the standard deviation.
    """
    field_window = Window.partitionBy("field")
    pooled_mean = try_divide(
        F.sum(expr("n * mean")).over(field_window), F.sum("n").over(field_window)
    )
    sum_squares_expr = (
        "n * (stddev * stddev + (mean - common_mean) * (mean - common_mean))"
    )
    return (
        summaries_df.withColumn("common_mean", pooled_mean)
        .groupBy("field")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_missing").alias("n_missing"),
            F.max("common_mean").alias("mean"),
            expr(f"sqrt(try_divide(sum({sum_squares_expr}), sum(n)))").alias("stddev"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type, row count and count of non-null, non-NaN values."""
    return _aggregate_per_column(
        df,
        (
            f"{text(name)} AS column_name, {position} AS position, {text(dtype)} AS data_type, count(*) AS n_rows, "
            f"count({nan_to_null(quoted(name)) if dtype in ('float', 'double') else quoted(name)}) AS n_present"
            for position, (name, dtype) in enumerate(df.dtypes, 1)
        ),
    )


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest ``kind`` that fits each string column's non-missing values: empty, integer, number or text.

    Spark's schema inference would read long IDs as doubles and tokens such as ``12345e67`` or ``1234567d`` as numbers.
    """
    type_rank_expr = f"CASE WHEN {full_match('x', INTEGER_PATTERN)} THEN 1 WHEN {full_match('x', NUMBER_PATTERN)} THEN 2 WHEN x != '' THEN 3 END"
    return _aggregate_per_column(
        raw_df.selectExpr(
            f"transform({array_literal(map(quoted, raw_df.columns))}, x -> {type_rank_expr}) AS levels"
        ),
        (
            f"{text(name)} AS column_name, {i + 1} AS position, "
            f"array('empty', 'integer', 'number', 'text')[coalesce(max(levels[{i}]), 0)] AS kind, "
            f"count(*) AS n_rows, count(levels[{i}]) AS n_present"
            for i, name in enumerate(raw_df.columns)
        ),
    )


def with_vocabulary_sizes(df: DataFrame, spec: FeatureSpec) -> FeatureSpec:
    """Return a copy of the spec with the exact vocabulary size of each sparse and multi-valued field.

    A missing category is treated as -1. The vocabulary size of a hashed field is its number of buckets.
    """
    spec.validate(df.schema)
    unhashed_fields = [
        field for field in spec.having("sparse", "multi") if not field.buckets
    ]
    vocab_sizes = {
        field.name: field.buckets or 0 for field in spec.having("sparse", "multi")
    }
    if unhashed_fields:
        if any(field.role == "multi" for field in unhashed_fields):
            arrays_expr = array_literal(
                (
                    f"CAST({strip_padding(quoted(field.name), field.slots)} AS ARRAY<STRING>)"
                    if field.role == "multi"
                    else f"array({category(quoted(field.name))})"
                )
                for field in unhashed_fields
            )
            values_df = df.selectExpr(f"posexplode({arrays_expr})").selectExpr(
                "pos", "explode(col)"
            )
        else:
            values_df = df.selectExpr(
                f"posexplode({array_literal(category(quoted(field.name)) for field in unhashed_fields)})"
            )
        vocab_sizes |= {
            unhashed_fields[i].name: size
            for i, size in values_df.distinct().groupBy("pos").count().collect()
        }
    return FeatureSpec(
        [replace(field, vocabulary=vocab_sizes.get(field.name)) for field in spec]
    )


def describe_fields(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return each field's role, vocabulary size (0 if dense), default embedding dimension and the total one-hot width."""
    vocab_sizes = {
        field: field.vocabulary or 0 for field in with_vocabulary_sizes(df, spec)
    }
    rows = [
        (
            field.name,
            field.role,
            size,
            default_embedding_dim(size),
            sum(vocab_sizes.values()),
        )
        for field, size in vocab_sizes.items()
    ]
    schema = "field STRING, role STRING, dimension BIGINT, auto_width INT, one_hot_width BIGINT"
    return create_local_df(df.sparkSession, rows, schema)


def approx_cardinalities(
    df: DataFrame, fields: Sequence[str], lg_config_k: int = 14
) -> DataFrame:
    """Estimate vocabulary sizes with HyperLogLog sketches, without shuffling the values.

    ``lg_config_k`` is the base-2 logarithm of the number of registers. The default gives an error below 1%.
    """
    return _aggregate_per_column(
        df,
        (
            f"{text(field)} AS field, count_if({quoted(field)} IS NULL) AS n_missing, "
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({category(quoted(field))}), {lg_config_k})) AS estimate"
            for field in fields
        ),
        "aggregate(rows.estimate, 0L, (total, estimate) -> total + estimate) AS one_hot_width",
    )
