"""Parsers that convert ``(line_id, file_name, line)`` rows to typed records.

Each parser retains all input lines and adds a ``status`` column: ``ok`` for a valid record, ``header`` for a line
matching the first line of its file, and ``bad`` for anything else. Typed columns are null unless the status is ``ok``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, split
from pyspark.sql.types import StructType

from clickloom.functions.literals import quoted
from clickloom.functions.values import (
    NUMBER_PATTERN,
    NUMBER_OR_MISSING_PATTERN,
    full_match,
    clip_at_zero,
    parse_number,
)
from clickloom.plans.lookup import lookup_join
from clickloom.plans.storage import materialize

PAGE_FEATURE_COLUMNS = tuple(f"f{number}" for number in range(1, 23))
PLOT_FEATURE_COLUMNS = tuple(f"f{number}" for number in range(1, 55))
RENTAL_FEATURE_COLUMNS = (
    "season",
    "mnth",
    "hr",
    "holiday",
    "weekday",
    "workingday",
    "weathersit",
    "temp",
    "atemp",
    "hum",
    "windspeed",
)

_LINE_COLUMNS = ("line_id", "file_name", "line")
_TRIMMED_LINE_EXPR = r"btrim(line, ' \t\r')"


def parse_pages(lines: DataFrame) -> DataFrame:
    """Parse web page lines into ``url, category, measures, label``. Only the ``train`` file has labels.

    Quotes are removed before the line is split, so a tab inside quotes is still treated as a delimiter.
    """
    unlabelled_pattern = rf"[^\t]*+(?:\t[^\t]*+){{3}}(?:\t{NUMBER_OR_MISSING_PATTERN}){{{len(PAGE_FEATURE_COLUMNS)}}}"
    labelled_pattern = rf"{unlabelled_pattern}\t[01]"
    is_valid_expr = f"IF(file_name = 'train', {full_match('body', labelled_pattern)}, {full_match('body', unlabelled_pattern)})"
    column_exprs = [
        "fields[0] AS url",
        "fields[3] AS category",
        _measures_expr(f"slice(fields, 5, {len(PAGE_FEATURE_COLUMNS)})"),
        f"CAST(get(fields, {4 + len(PAGE_FEATURE_COLUMNS)}) AS INT) AS label",
    ]
    return _parse_lines(
        lines,
        """replace(line, '"', '')""",
        r"\t",
        is_valid_expr,
        column_exprs,
        headers=True,
    )


def parse_plots(lines: DataFrame) -> DataFrame:
    """Forest plots as non-negative ``measures`` and a ``label`` from 0 to 6."""
    is_valid_expr = full_match(
        "body", f"(?:{NUMBER_OR_MISSING_PATTERN},){{{len(PLOT_FEATURE_COLUMNS)}}}[1-7]"
    )
    column_exprs = [
        _measures_expr(f"slice(fields, 1, {len(PLOT_FEATURE_COLUMNS)})"),
        f"CAST(fields[{len(PLOT_FEATURE_COLUMNS)}] AS INT) - 1 AS label",
    ]
    return clamp_measures(_parse_lines(lines, "line", ",", is_valid_expr, column_exprs))


def parse_rentals(lines: DataFrame) -> DataFrame:
    """Parse hourly bike rental lines into ``measures``, with the rental count as ``label``.

    Row number, date and year are dropped. So are the two partial counts, which sum to the label and would leak it.
    """
    any_field = "[^,]*+"
    field_patterns = [
        any_field,
        any_field,
        NUMBER_OR_MISSING_PATTERN,
        any_field,
        *[NUMBER_OR_MISSING_PATTERN] * 10,
        any_field,
        any_field,
        NUMBER_PATTERN,
    ]
    column_exprs = [
        _measures_expr("concat(slice(fields, 3, 1), slice(fields, 5, 10))"),
        "CAST(fields[16] AS DOUBLE) AS label",
    ]
    return _parse_lines(
        lines,
        "line",
        ",",
        full_match("body", ",".join(field_patterns)),
        column_exprs,
        headers=True,
    )


def parse_quotas(lines: DataFrame) -> DataFrame:
    """Parse lines into ``company, flag, quota``. The quota is optional; any value, even 0, sets the flag."""
    column_exprs = [
        "fields[0] AS company",
        "CAST(array_size(fields) > 1 AS INT) AS flag",
        "IF(array_size(fields) = 1, 0D, CAST(get(fields, 1) AS DOUBLE)) AS quota",
    ]
    return _parse_lines(
        lines,
        _TRIMMED_LINE_EXPR,
        " ",
        full_match("body", f"(?s)[^ ]++(?: {NUMBER_PATTERN}(?: .*)?)?"),
        column_exprs,
    )


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse lines into ``brand, company, label``, where label 1 means the company carries the brand."""
    column_exprs = [
        "fields[0] AS brand",
        "fields[1] AS company",
        "CAST(fields[2] AS INT) AS label",
    ]
    return _parse_lines(
        lines,
        _TRIMMED_LINE_EXPR,
        " ",
        full_match("body", "(?s)[^ ]++ [^ ]++ [01](?: .*)?"),
        column_exprs,
    )


def parse_delimited(
    lines: DataFrame, schema: str, separator: str, more_fields: bool = False
) -> DataFrame:
    """Parse delimited lines with no header or quote handling into the columns of ``schema``. Empty fields are null.

    A line is marked ``bad`` if it has too few fields, has too many (unless ``more_fields`` is set), has a field that
    cannot be cast to its type, or has an empty field that the schema declares ``NOT NULL``.
    """
    struct = StructType.fromDDL(schema)
    raw_exprs = [f"nullif(get(fields, {index}), '')" for index in range(len(struct))]
    cast_exprs = [
        f"try_cast({raw_expr} AS {field.dataType.simpleString()})"
        for raw_expr, field in zip(raw_exprs, struct)
    ]
    field_checks = (
        f"({cast_expr} IS NOT NULL OR {field.nullable} AND {raw_expr} IS NULL)"
        for raw_expr, cast_expr, field in zip(raw_exprs, cast_exprs, struct)
    )
    is_valid_expr = " AND ".join(
        [f"size(fields) {'>=' if more_fields else '='} {len(struct)}", *field_checks]
    )
    column_exprs = (
        f"IF(status = 'ok', {cast_expr}, NULL) AS {quoted(field.name)}"
        for cast_expr, field in zip(cast_exprs, struct)
    )
    return (
        lines.select(
            *_LINE_COLUMNS, split("line", re.escape(separator)).alias("fields")
        )
        .selectExpr("*", f"IF({is_valid_expr}, 'ok', 'bad') AS status")
        .selectExpr(*_LINE_COLUMNS, "status", *column_exprs)
    )


def records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records, dropping the status and raw line columns."""
    return parsed_df.filter("status = 'ok'").drop("status", "line")


def clamp_measures(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "measures", F.expr(f"transform(measures, x -> {clip_at_zero('x')})")
    )


def expand_measures(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand the ``measures`` array, if present, into one named column per element."""
    measure_exprs = [f"measures[{index}] AS {name}" for index, name in enumerate(names)]
    return df.selectExpr(
        *(
            expr
            for column in df.columns
            for expr in (measure_exprs if column == "measures" else [column])
        )
    )


def _measures_expr(fields_expr: str) -> str:
    return f"transform({fields_expr}, field -> {parse_number('field')}) AS measures"


def _parse_lines(
    lines: DataFrame,
    body_expr: str,
    separator: str,
    is_valid_expr: str,
    column_exprs: Sequence[str],
    headers: bool = False,
) -> DataFrame:
    status_expr = f"IF({is_valid_expr}, 'ok', 'bad')"
    if headers:
        headers_df = lines.groupBy("file_name").agg(
            min_by("line", "line_id").alias("header")
        )
        lines = lookup_join(lines, materialize(headers_df), ["file_name"])
        status_expr = f"IF(line = header, 'header', {status_expr})"
    return (
        lines.selectExpr("*", f"{body_expr} AS body")
        .selectExpr(*_LINE_COLUMNS, "body", f"{status_expr} AS status")
        .selectExpr(
            *_LINE_COLUMNS,
            "status",
            f"IF(status = 'ok', split(body, '{separator}', -1), NULL) AS fields",
        )
        .selectExpr(*_LINE_COLUMNS, "status", *column_exprs)
    )
