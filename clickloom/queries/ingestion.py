"""Text file ingestion and CSV export queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.click_logs import (
    EXTRACT_ROWS,
    export_and_profile,
    export_log_samples,
)
from clickloom.jobs.ingest import ingest
from clickloom.plans.storage import spread
from clickloom.sources import records
from clickloom.sources.output import Output
from clickloom.sources.records import (
    PAGE_FEATURE_COLUMNS,
    PLOT_FEATURE_COLUMNS,
    RENTAL_FEATURE_COLUMNS,
)
from clickloom.sources.tables import (
    DISPLAY_DENSE_COLUMNS,
    DISPLAY_SPARSE_COLUMNS,
    MOBILE_SPARSE_COLUMNS,
    read_table,
)

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?"
_IS_HEADER = "line = arg_min(line, line_id) OVER (PARTITION BY file_name)"


def _all_numeric_or_missing_sql(fields_expr: str) -> str:
    return f"list_bool_and([x = '?' OR regexp_full_match(x, '{_NUMBER_PATTERN}') FOR x IN {fields_expr}])"


def _numeric_columns_sql(names: Sequence[str], positions: Sequence[int]) -> str:
    return ", ".join(
        f"IF(status = 'ok', coalesce(try_cast(f[{position}] AS DOUBLE), 0), NULL) AS {name}"
        for name, position in zip(names, positions)
    )


def page_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line of the quoted page files into a status and typed fields; write valid and malformed records."""
    parsed_df = records.parse_pages(spread(read_table(spark, sf_dir, "page_lines")))
    return ingest(parsed_df, Output.fresh(spark, "pages"), PAGE_FEATURE_COLUMNS)


PARSED_PAGES_SQL = f"""
SELECT line_id, file_name, status, IF(status = 'ok', f[1], NULL) AS url, IF(status = 'ok', f[4], NULL) AS category,
       {_numeric_columns_sql(PAGE_FEATURE_COLUMNS, range(5, 27))}, IF(status = 'ok', try_cast(f[27] AS INT), NULL) AS label
FROM (
    SELECT *, CASE WHEN {_IS_HEADER} THEN 'header'
                   WHEN IF(file_name = 'train', len(f) = 27 AND f[27] IN ('0', '1'), len(f) = 26)
                        AND {_all_numeric_or_missing_sql("f[5:26]")} THEN 'ok'
                   ELSE 'bad' END AS status
    FROM (SELECT *, string_split(replace(line, '"', ''), chr(9)) AS f FROM page_lines))
"""


def cover_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every forest plot line with its status, non-negative features and zero-based label."""
    parsed_df = records.parse_plots(spread(read_table(spark, sf_dir, "cover_lines")))
    return ingest(parsed_df, Output.fresh(spark, "plots"), PLOT_FEATURE_COLUMNS).drop(
        "file_name"
    )


PARSED_PLOTS_SQL = f"""
SELECT line_id, status, {", ".join(f"IF({name} < 0, 0, {name}) AS {name}" for name in PLOT_FEATURE_COLUMNS)}, label
FROM (
    SELECT line_id, status, {_numeric_columns_sql(PLOT_FEATURE_COLUMNS, range(1, 55))},
           IF(status = 'ok', try_cast(f[55] AS INT) - 1, NULL) AS label
    FROM (
        SELECT *, IF(len(f) = 55 AND regexp_full_match(f[55], '[1-7]') AND {_all_numeric_or_missing_sql("f[1:54]")}, 'ok', 'bad')
                  AS status
        FROM (SELECT *, string_split(line, ',') AS f FROM cover_lines)))
"""


def bike_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line of the bike rental files into a status, features and the rental count as the label."""
    parsed_df = records.parse_rentals(spread(read_table(spark, sf_dir, "bike_lines")))
    return ingest(parsed_df, Output.fresh(spark, "rentals"), RENTAL_FEATURE_COLUMNS)


PARSED_RENTALS_SQL = f"""
SELECT line_id, file_name, status, {_numeric_columns_sql(RENTAL_FEATURE_COLUMNS, [3, *range(5, 15)])},
       IF(status = 'ok', try_cast(f[17] AS DOUBLE), NULL) AS label
FROM (
    SELECT *, CASE WHEN {_IS_HEADER} THEN 'header'
                   WHEN len(f) = 17 AND regexp_full_match(f[17], '{_NUMBER_PATTERN}')
                        AND {_all_numeric_or_missing_sql("list_concat(f[3:3], f[5:14])")} THEN 'ok'
                   ELSE 'bad' END AS status
    FROM (SELECT *, string_split(line, ',') AS f FROM bike_lines))
"""

_COMPANY_FIELDS_SQL = "SELECT *, string_split(trim(line, ' ' || chr(9) || chr(13)), ' ') AS f FROM company_lines"


def read_company_file(spark: SparkSession, sf_dir: str, file_name: str) -> DataFrame:
    """Read the lines of the ``pairs`` or ``quotas`` file."""
    return spread(
        read_table(spark, sf_dir, "company_lines").filter(f"file_name = '{file_name}'")
    )


def quota_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line of the quota file, whose field count varies, into a status, company, quota flag and quota."""
    parsed_df = records.parse_quotas(read_company_file(spark, sf_dir, "quotas"))
    return ingest(parsed_df, Output.fresh(spark, "quotas")).drop("file_name")


PARSED_QUOTAS_SQL = f"""
SELECT line_id, IF(ok, 'ok', 'bad') AS status, IF(ok, f[1], NULL) AS company, IF(ok, (len(f) > 1)::INT, NULL) AS flag,
       IF(ok, coalesce(try_cast(f[2] AS DOUBLE), 0), NULL) AS quota
FROM (SELECT *, f[1] != '' AND (len(f) = 1 OR regexp_full_match(f[2], '{_NUMBER_PATTERN}')) AS ok FROM ({_COMPANY_FIELDS_SQL}))
WHERE file_name = 'quotas'
"""


def pair_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line of the brand-company pair file into a status and typed fields."""
    parsed_df = records.parse_pairs(read_company_file(spark, sf_dir, "pairs"))
    return ingest(parsed_df, Output.fresh(spark, "pairs")).drop("file_name")


PARSED_PAIRS_SQL = f"""
SELECT line_id, IF(ok, 'ok', 'bad') AS status, IF(ok, f[1], NULL) AS brand, IF(ok, f[2], NULL) AS company,
       IF(ok, try_cast(f[3] AS INT), NULL) AS label
FROM (SELECT *, f[1] != '' AND f[2] != '' AND f[3] IN ('0', '1') AS ok FROM ({_COMPANY_FIELDS_SQL}))
WHERE file_name = 'pairs'
"""


def display_extract_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the first labelled and unlabelled rows of the display log as CSV extracts and read them back."""
    log_df = read_table(spark, sf_dir, "display_ads")
    logs_by_split = {
        "train": log_df.filter("label IS NOT NULL"),
        "test": log_df.filter("label IS NULL").drop("label"),
    }
    return export_log_samples(logs_by_split, Output.fresh(spark, "extracts"))


LOG_EXTRACTS_SQL = f"""
SELECT IF(label IS NULL, 'test', 'train') AS extract_name,
       row_number() OVER (PARTITION BY label IS NULL ORDER BY line_id) AS position, label,
       {", ".join(f"IF(isnan({name}), NULL, {name}) AS {name}" for name in DISPLAY_DENSE_COLUMNS)},
       {", ".join(f"nullif({name}, '') AS {name}" for name in DISPLAY_SPARSE_COLUMNS)}
FROM display_ads
QUALIFY position <= IF(label IS NULL, {EXTRACT_ROWS["test"]}, {EXTRACT_ROWS["train"]})
"""


def click_csv_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the mobile log to CSV and return each column's inferred type and non-missing count."""
    return export_and_profile(
        spread(read_table(spark, sf_dir, "mobile_ads")), Output.fresh(spark, "export")
    )


COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position,
           CASE WHEN count(x) = 0 THEN 'empty' WHEN bool_and(regexp_full_match(x, '-?[0-9]+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(x, '{_NUMBER_PATTERN}')) THEN 'number' ELSE 'text' END AS kind,
           count(*) AS n_rows, count(x) AS n_present
    FROM (SELECT nullif({name}::VARCHAR, '') AS x FROM mobile_ads)
    """
    for position, name in enumerate(("request_id", "click", *MOBILE_SPARSE_COLUMNS), 1)
)
