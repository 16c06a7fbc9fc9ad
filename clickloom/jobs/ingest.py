"""Ingestion of parsed text lines: keep valid records, quarantine invalid lines and report counts by status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from clickloom.plans.storage import materialize
from clickloom.sources.output import Output
from clickloom.sources.records import expand_measures, records


def quarantine_invalid_lines(parsed: DataFrame, output: Output) -> DataFrame:
    """Materialize the lines, write ``quarantine`` and report ``line_counts``. Only invalid lines keep their text."""
    parsed = materialize(
        parsed.withColumn("line", when(col("status") == "bad", col("line")))
    )
    output.write(
        "quarantine",
        parsed.filter("status = 'bad'").select("line_id", "file_name", "line"),
    )
    count_exprs = (
        f"count_if(status = '{status}') AS {status}"
        for status in ("ok", "header", "bad")
    )
    output.report("line_counts", parsed.selectExpr(*count_exprs))
    return parsed


def get_valid_records(parsed: DataFrame, output: Output) -> DataFrame:
    """Run :func:`quarantine_invalid_lines` and return the valid records."""
    return records(quarantine_invalid_lines(parsed, output))


def ingest(
    parsed: DataFrame, output: Output, measure_columns: Sequence[str] = ()
) -> DataFrame:
    """Quarantine invalid lines, write ``records`` with a typed column per measure, and return all lines with status."""
    typed_df = expand_measures(
        quarantine_invalid_lines(parsed, output), measure_columns
    )
    output.write("records", records(typed_df))
    return typed_df.drop("line")
