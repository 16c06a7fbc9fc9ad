"""Table assertions and single-process reference implementations of the library's Spark operations."""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.sources.tables import LINES_SCHEMA, create_local_df


def create_session_with_conf(spark: SparkSession, conf: dict) -> SparkSession:
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Call ``func`` and return its peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL with in-process DuckDB against views of the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{table_path.stem}\b", sql):
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
                )
        return pa.table(connection.sql(sql))


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return (int(value is None),)
    return 2, value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            actual != actual and expected != expected
        )
    return actual == expected


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = rows_of(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(data_dir, sql)
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(actual, rows_of(expected))


def create_lines_df(spark: SparkSession, **files: Sequence[str]) -> DataFrame:
    rows = [(name, line) for name, lines in files.items() for line in lines]
    return create_local_df(
        spark, [(line_id, *row) for line_id, row in enumerate(rows, 1)], LINES_SCHEMA
    )


def reference_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_pos = is_positive.sum()
    return (
        (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2)
        / num_pos
        / (len(is_positive) - num_pos)
    )


def plain_split(*key) -> str:
    bucket = (
        int(hashlib.md5(":".join(map(str, (42, *key))).encode()).hexdigest()[:8], 16)
        % 10
    )
    return {8: "validation", 9: "test"}.get(bucket, "train")


def plain_sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
