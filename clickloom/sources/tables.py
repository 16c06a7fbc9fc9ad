"""Schemas and readers for the Parquet tables used by the queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DISPLAY_DENSE_COLUMNS = tuple(f"i{number}" for number in range(1, 14))
DISPLAY_SPARSE_COLUMNS = tuple(f"c{number}" for number in range(1, 27))

_MOBILE_STRING_COLUMNS = (
    "site_id",
    "site_domain",
    "site_category",
    "app_id",
    "app_domain",
    "app_category",
    "device_id",
    "device_ip",
    "device_model",
)
MOBILE_SPARSE_COLUMNS = (
    "hour_code",
    "c1",
    "banner_pos",
    *_MOBILE_STRING_COLUMNS,
    "device_type",
    "device_conn_type",
    *(f"c{number}" for number in range(14, 22)),
)

DISPLAY_FIELDS_SCHEMA = ", ".join(
    [
        *(f"{name} DOUBLE" for name in DISPLAY_DENSE_COLUMNS),
        *(f"{name} STRING" for name in DISPLAY_SPARSE_COLUMNS),
    ]
)
_MOBILE_FIELDS_SCHEMA = ", ".join(
    f"{name} {'STRING' if name in _MOBILE_STRING_COLUMNS else 'INT'}"
    for name in MOBILE_SPARSE_COLUMNS
)
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
VECTOR_DIM = 8

SCHEMAS = {
    "display_ads": f"line_id BIGINT, label INT, {DISPLAY_FIELDS_SCHEMA}",
    "mobile_ads": f"request_id STRING, click INT, {_MOBILE_FIELDS_SCHEMA}",
    "movie_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT",
    "movies": "movie_id BIGINT, title STRING, release_date STRING, url STRING, genre_flags ARRAY<INT>",
    "page_lines": LINES_SCHEMA,
    "cover_lines": LINES_SCHEMA,
    "bike_lines": LINES_SCHEMA,
    "company_lines": LINES_SCHEMA,
    "lexicon": "word STRING, word_class STRING",
    "shop_impressions": (
        "impression_id BIGINT, shown_at TIMESTAMP_NTZ, user_id BIGINT, item_id BIGINT, category_id BIGINT, "
        "brand_id BIGINT, slot_id BIGINT, tag_ids ARRAY<BIGINT>, discount DOUBLE, clicked INT"
    ),
    "field_vectors": "feature_id BIGINT, field STRING, weight DOUBLE, vec ARRAY<DOUBLE>",
    "score_log": "score_id BIGINT, model STRING, task STRING, scored_at TIMESTAMP_NTZ, label DOUBLE, prediction DOUBLE",
    "model_embeddings": (
        "entry_id BIGINT, field STRING, value STRING, weight DOUBLE, vec ARRAY<DOUBLE>, gen_vec ARRAY<DOUBLE>, "
        "region_vec ARRAY<DOUBLE>, pair_vec ARRAY<DOUBLE>, cross_vec ARRAY<DOUBLE>"
    ),
    "model_layers": "layer_row_id BIGINT, model STRING, tensor STRING, row_no INT, weights ARRAY<DOUBLE>",
    "documents": "doc_id BIGINT, text STRING",
}


def table_path(base_dir: str, table_name: str) -> str:
    return f"{base_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(base_dir, table_name)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts or tuples. It is a local relation, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
