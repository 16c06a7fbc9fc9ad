"""Text file I/O: lines in file order, and delimited logs with or without a header."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickloom.fields import Field
from clickloom.functions.literals import quoted, text
from clickloom.functions.vectors import strip_padding
from clickloom.plans.lookup import broadcast_if_small
from clickloom.plans.ordering import RangeSlices
from clickloom.plans.storage import materialize
from clickloom.sources.output import Output, new_version

# Standard CSV: quotes are escaped by doubling, whitespace is preserved, and an empty field is null.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}


class ListColumn(NamedTuple):
    """A string column of delimited integer IDs. Models pool the first ``length`` non-empty, non-zero IDs."""

    name: str
    length: int
    combiner: str = "mean"
    separator: str = "|"

    @property
    def field(self) -> Field:
        return Field(self.name, "multi", shape=(self.length,), combiner=self.combiner)

    @property
    def ids(self) -> str:
        """SQL expression that parses the column into an array of the IDs to pool."""
        split_expr = f"split({quoted(self.name)}, {text(re.escape(self.separator))})"
        return strip_padding(
            f"CAST(array_remove({split_expr}, '') AS ARRAY<BIGINT>)", self.length
        )


def add_row_numbers(scan_df: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file path and then by position in the file.

    Rows are numbered locally within each input split. Only the per-split row counts are sorted to compute the
    global offsets.
    """
    split_cols = ["_path", "_offset"]
    rows_df = materialize(
        scan_df.selectExpr(
            f"monotonically_increasing_id() AS {quoted(id_col)}",
            "*",
            "_metadata.file_path AS _path",
            "_metadata.file_block_start AS _offset",
        )
    )
    counts_df = rows_df.groupBy(*split_cols).agg(
        count("*").alias("_rows"), F.max(id_col).alias("_last")
    )
    cumulative_df = RangeSlices.of(counts_df, [], split_cols).running_totals(
        {"_end": "_rows"}
    )
    offsets_df = materialize(
        cumulative_df.selectExpr(*split_cols, "_end - _last AS _shift")
    )
    joined_df = rows_df.join(broadcast_if_small(offsets_df), split_cols)
    return joined_df.withColumn(id_col, col(id_col) + col("_shift")).drop(
        "_shift", *split_cols
    )


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read text files as ``(line_id, file_name, line)`` rows, where ``file_name`` is the full path."""
    line_expr = (
        "value"
        if encoding.upper() == "UTF-8"
        else f"decode(CAST(value AS BINARY), {text(encoding)})"
    )
    return add_row_numbers(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name", f"{line_expr} AS line"
        )
    )


def read_named_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read several inputs in order with :func:`read_lines`, using each key of ``paths`` as the ``file_name``."""
    lines_df = None
    for name, path in paths.items():
        df = read_lines(spark, path).withColumn("file_name", lit(name))
        lines_df = (
            df
            if lines_df is None
            else lines_df.union(
                df.withColumn("line_id", col("line_id") + lines_df.count())
            )
        )
    return lines_df


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, line_breaks: bool = False
) -> DataFrame:
    """Read CSV files with a header. Without a schema, column names come from the header and all types are string.

    Set ``line_breaks`` for files written by :func:`write_csv` that may contain multiline values. Such files are not
    splittable, so each is read by a single task.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    if line_breaks:
        reader = reader.options(**_MULTILINE_OPTIONS)
    return reader.csv(path, schema=schema)


def read_click_log(
    spark: SparkSession,
    path: str,
    label: str,
    dense: str,
    key_col: str | None = None,
    lists: Sequence[ListColumn] = (),
    time_col: str | None = None,
) -> DataFrame:
    """Read a CSV click log with a header.

    The ``label`` column is cast to an integer and renamed to ``label``; it is null if the file has no such column.
    Columns whose names fully match the ``dense`` regex are cast to doubles, ``lists`` to arrays and ``time_col`` to a
    timestamp. All others remain unmodified strings. Without a ``key_col``, row numbers are added as ``line_id``.
    """
    df = read_csv(spark, path)
    cast_exprs = {
        name: f"CAST({quoted(name)} AS DOUBLE)"
        for name in df.columns
        if re.fullmatch(dense, name)
    }
    cast_exprs |= {column.name: column.ids for column in lists}
    cast_exprs |= (
        {time_col: f"CAST({quoted(time_col)} AS TIMESTAMP_NTZ)"} if time_col else {}
    )
    if missing_cols := [name for name in cast_exprs if name not in df.columns]:
        raise ValueError(f"the log has no columns {missing_cols}")
    select_exprs = [
        f"{cast_exprs.get(name, quoted(name))} AS {quoted(name)}"
        for name in df.columns
        if name != label
    ]
    df = df.selectExpr(
        *select_exprs,
        f"CAST({quoted(label) if label in df.columns else 'NULL'} AS INT) AS label",
    )
    return (
        df.select(*map(quoted, [key_col, *df.drop(key_col).columns]))
        if key_col
        else add_row_numbers(df)
    )


def write_csv(output: Output, name: str, df: DataFrame) -> str:
    """Write CSV files, each with a header, and return their directory. File name order preserves row order."""
    metadata = {
        "schema": df.schema.jsonValue(),
        "format": "csv",
        "options": _CSV_OPTIONS | _MULTILINE_OPTIONS,
    }
    with new_version(output.folder / name, metadata) as target:
        df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(target.path)
    return target.path
