"""Profiling, feature encoding and dataset splitting queries for the display and mobile click logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.fields import FeatureSpec
from clickloom.operators import encoding, profile, splits
from clickloom.operators.scaling import (
    MinMaxScaler,
    QuantileBinner,
    approx_quantile_edges,
)
from clickloom.plans.storage import spread
from clickloom.sources.output import Output
from clickloom.sources.tables import (
    DISPLAY_DENSE_COLUMNS,
    DISPLAY_SPARSE_COLUMNS,
    MOBILE_SPARSE_COLUMNS,
    read_table,
)

DISPLAY_SPEC = FeatureSpec.of(DISPLAY_SPARSE_COLUMNS, DISPLAY_DENSE_COLUMNS)
MOBILE_SPEC = FeatureSpec.of(MOBILE_SPARSE_COLUMNS)
HASH_BUCKETS = 100_000


def stats_with_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max per dense field, counting null and NaN as missing."""
    return profile.summarize(
        read_table(spark, sf_dir, "display_ads"), DISPLAY_DENSE_COLUMNS
    )


DENSE_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean,
           stddev_pop(x) AS stddev, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT IF(isnan({name}), NULL, {name}) AS x FROM display_ads)
    """ for name in DISPLAY_DENSE_COLUMNS)


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data type and non-missing count of each column in the display log."""
    return profile.profile_table(read_table(spark, sf_dir, "display_ads"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type, count(*) AS n_rows,
           count({f"IF(isnan({name}), NULL, {name})" if data_type == "double" else name}) AS n_present
    FROM display_ads
    """
    for position, (name, data_type) in enumerate(
        (
            {"line_id": "bigint", "label": "int"}
            | dict.fromkeys(DISPLAY_DENSE_COLUMNS, "double")
            | dict.fromkeys(DISPLAY_SPARSE_COLUMNS, "string")
        ).items(),
        1,
    )
)


def feature_spec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each field's role, vocabulary size and embedding dimension, plus the one-hot width, for both logs."""
    display_df, mobile_df = (
        profile.describe_fields(read_table(spark, sf_dir, source), spec).select(
            lit(source).alias("source"), "*"
        )
        for source, spec in (("display_ads", DISPLAY_SPEC), ("mobile_ads", MOBILE_SPEC))
    )
    return display_df.union(mobile_df)


_FIELD_CARDINALITIES_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, '{field.name}' AS field, '{field.role}' AS role, "
    f"count(DISTINCT coalesce({field.name}::VARCHAR, '-1')) * {int(field.role == 'sparse')} AS dimension FROM {source}"
    for source, spec in (("display_ads", DISPLAY_SPEC), ("mobile_ads", MOBILE_SPEC))
    for field in spec
)
FIELD_DESCRIPTIONS_SQL = f"""
SELECT *, 6 * floor(sqrt(sqrt(dimension)))::INT AS auto_width,
       (sum(dimension) OVER (PARTITION BY source))::BIGINT AS one_hot_width
FROM ({_FIELD_CARDINALITIES_SQL})
"""


def approx_field_cardinalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each sparse field, for sizing embedding tables and hash spaces."""
    return profile.approx_cardinalities(
        read_table(spark, sf_dir, "display_ads"), DISPLAY_SPARSE_COLUMNS
    )


def approx_decile_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate decile edges of the dense fields, for logs too large to rank exactly."""
    edges_df = approx_quantile_edges(
        read_table(spark, sf_dir, "display_ads"), DISPLAY_DENSE_COLUMNS
    )
    return edges_df.withColumnRenamed("k", "decile")


def fill_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing values in the display log with -1 for categorical fields and 0 for numeric fields."""
    return encoding.fill_missing(
        read_table(spark, sf_dir, "display_ads"),
        DISPLAY_SPARSE_COLUMNS,
        DISPLAY_DENSE_COLUMNS,
    )


FILLED_LOG_SQL = f"""
SELECT line_id, label, {", ".join(f"IF(isfinite({name}), {name}, 0) AS {name}" for name in DISPLAY_DENSE_COLUMNS)},
       {", ".join(f"coalesce({name}, '-1') AS {name}" for name in DISPLAY_SPARSE_COLUMNS)}
FROM display_ads
"""


def category_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the category-to-code mapping for each mobile log field and write it as a table for later runs."""
    dictionary_df = encoding.build_category_dictionary(
        read_table(spark, sf_dir, "mobile_ads"), MOBILE_SPARSE_COLUMNS
    )
    return Output.fresh(spark, "encoding").write("dictionary", dictionary_df)


CATEGORY_CODES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, x::VARCHAR AS category, row_number() OVER (ORDER BY x) - 1 AS code
    FROM (SELECT DISTINCT coalesce({name}, '-1') AS x FROM mobile_ads)
    """ for name in MOBILE_SPARSE_COLUMNS)


def _read_sparse_display_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "display_ads").drop(*DISPLAY_DENSE_COLUMNS))


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode the sparse fields of the display log as contiguous integer codes."""
    log_df = _read_sparse_display_log(spark, sf_dir)
    return encoding.label_encode(
        log_df,
        "line_id",
        DISPLAY_SPARSE_COLUMNS,
        encoding.build_category_dictionary(log_df, DISPLAY_SPARSE_COLUMNS),
    )


LABEL_ENCODED_LOG_SQL = f"""
SELECT line_id, {", ".join(f"dense_rank() OVER (ORDER BY filled.{name}) - 1 AS {name}" for name in DISPLAY_SPARSE_COLUMNS)}
FROM ({FILLED_LOG_SQL}) AS filled
"""


def one_hot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's one-hot indices, using a vocabulary built from the labelled rows."""
    log_df = _read_sparse_display_log(spark, sf_dir)
    vocabulary_df = encoding.build_one_hot_vocabulary(
        log_df.filter("label IS NOT NULL"), DISPLAY_SPARSE_COLUMNS
    )
    return encoding.one_hot_encode(
        log_df, "line_id", DISPLAY_SPARSE_COLUMNS, vocabulary_df
    )


ONE_HOT_POSITIONS_SQL = f"""
WITH cells AS (
    SELECT line_id, label, unnest(range({len(DISPLAY_SPARSE_COLUMNS)})) AS field, unnest([{", ".join(DISPLAY_SPARSE_COLUMNS)}]) AS x
    FROM ({FILLED_LOG_SQL})),
vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY field, x) - 1 AS code
    FROM (SELECT DISTINCT field, x FROM cells WHERE label IS NOT NULL))
SELECT line_id, coalesce(list(code ORDER BY code) FILTER (code IS NOT NULL), []) AS positions,
       (SELECT count(*) FROM vocabulary) AS width
FROM cells LEFT JOIN vocabulary USING (field, x)
GROUP BY line_id
"""


def hash_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash each feature value in the mobile log into one of 100,000 buckets, with and without a padding bucket."""
    log_df = spread(read_table(spark, sf_dir, "mobile_ads"))
    return encoding.hash_encode(
        log_df, "request_id", MOBILE_SPARSE_COLUMNS, HASH_BUCKETS
    )


def min_max_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing values in the dense fields and min-max scale them to [0, 1]."""
    log_df = read_table(spark, sf_dir, "display_ads")
    return MinMaxScaler.fit(log_df, DISPLAY_DENSE_COLUMNS).transform(
        log_df, ["line_id"]
    )


_SCALED_FIELDS = ", ".join(
    f"coalesce((f.{name} - min(f.{name}) OVER ()) / nullif(max(f.{name}) OVER () - min(f.{name}) OVER (), 0), 0) "
    f"AS {name}"
    for name in DISPLAY_DENSE_COLUMNS
)
SCALED_LOG_SQL = f"SELECT line_id, {_SCALED_FIELDS} FROM ({FILLED_LOG_SQL}) AS f"


def quantile_bin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discretize the dense fields into exact decile bins."""
    log_df = read_table(spark, sf_dir, "display_ads")
    return QuantileBinner.fit(log_df, DISPLAY_DENSE_COLUMNS).transform(
        log_df, ["line_id"]
    )


# Bin edges are scaled by 10, which keeps the interpolation exact for the integer values in a click log.
DECILE_BINS_SQL = f"""
WITH cells AS (
    SELECT line_id, unnest({list(DISPLAY_DENSE_COLUMNS)}) AS field, unnest([{", ".join(DISPLAY_DENSE_COLUMNS)}]) AS x
    FROM ({FILLED_LOG_SQL})),
sorted AS (SELECT field, list(x ORDER BY x) AS xs, count(*) - 1 AS last FROM cells GROUP BY field),
edges AS (
    SELECT field, list_sort(list_distinct([
        (10 - k * last % 10) * xs[k * last // 10 + 1] + k * last % 10 * coalesce(xs[k * last // 10 + 2], 0)
        FOR k IN range(11)]))[2:-2] AS inner_edges
    FROM sorted),
bins AS (
    SELECT line_id, field, len([e FOR e IN inner_edges IF e < 10 * x])::INT AS bin FROM cells JOIN edges USING (field))
SELECT line_id, {", ".join(f"max(bin) FILTER (field = '{name}') AS {name}" for name in DISPLAY_DENSE_COLUMNS)}
FROM bins GROUP BY line_id
"""


def head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten rows of the display log as a preview."""
    return read_table(spark, sf_dir, "display_ads").orderBy("line_id").limit(10)


FIRST_ROWS_SQL = "SELECT * FROM display_ads ORDER BY line_id LIMIT 10"


def weighted_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split labelled rows 8:1:1 deterministically, write them partitioned by split, and add each split's row count."""
    labelled_df = read_table(spark, sf_dir, "display_ads").filter("label IS NOT NULL")
    splits_df = Output.fresh(spark, "split").write(
        "sets", splits.weighted_split(labelled_df, ["line_id"]), ["split"]
    )
    split_counts_sql = ", ".join(
        f"'{name}', {row_count}L"
        for name, row_count in splits.count_rows_per_split(splits_df).items()
    )
    return splits_df.selectExpr(
        "line_id", "split", f"map({split_counts_sql})[split] AS split_rows"
    )


def split_assignment_sql(key: str) -> str:
    """Return the DuckDB expression that assigns a row key to a split."""
    return f"(['train', 'validation', 'test'])[greatest(('0x' || md5('42:' || {key})[1:8])::BIGINT % 10 - 6, 1)]"


WEIGHTED_SPLIT_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY split) AS split_rows
FROM (SELECT line_id, {split_assignment_sql("line_id")} AS split FROM display_ads WHERE label IS NOT NULL)
"""


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the mobile log into an exact 64:16:20 split and write it partitioned by split."""
    splits_df = splits.holdout_split(
        read_table(spark, sf_dir, "mobile_ads"), ["request_id"]
    )
    return (
        Output.fresh(spark, "split")
        .write("sets", splits_df, ["split"])
        .select("request_id", "click", "split")
    )


def kfold_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each labelled row to one of three shuffled, equal-sized folds."""
    labelled_df = read_table(spark, sf_dir, "display_ads").filter("label IS NOT NULL")
    return splits.assign_folds(labelled_df.select("line_id", "label"), ["line_id"])
