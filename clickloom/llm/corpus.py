"""Shared helpers for corpus operators: reading tables, selecting the holdout fold and joining results back to rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    struct,
    xxhash64,
)

from clickloom.llm.bloom import MAX_EFFECTIVE_KEYS, split_by_bloom_filter
from clickloom.plans.lookup import fits_broadcast, lookup_join
from clickloom.plans.storage import Location
from clickloom.session import TEXT_BATCH_BYTES
from clickloom.sources.tables import table_path

# Exceeds the number of ISO 639-3 codes. Bounds the size of models that store per-language data.
MAX_LANGUAGES = 8192

_SMALL_TABLE_BYTES = 64 << 20
# If a larger fraction of the rows has results, Bloom filtering saves too little of the shuffle.
_SPARSE_RESULTS_THRESHOLD = 0.25


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table. A small table with few files is repartitioned across all cores to avoid a single task."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and Location(spark, path).size() < _SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism, df[0])
    return df


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size for this session.

    By default a batch of texts grows to 64 MiB, and each task holds several off-heap copies of it, in the JVM
    and in its Python worker. A text that exceeds the limit is still transferred without being split.
    """
    spark.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH_BYTES.of(spark)
    )


def held_out() -> Column:
    """Return whether a row is in the third of the ids held out from all training. False for null ids."""
    return expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 <=> 1")


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_hash_key() -> Column:
    """Return a 96-bit hash of the text, used as a join key so that results need neither the text nor a unique id."""
    return struct(
        xxhash64(text_or_empty()).alias("hash"),
        crc32(text_or_empty().cast("binary")).alias("check"),
    )


def join_results(docs: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join it to the materialized ``results`` on ``join_key``.

    The struct prevents name collisions between caller and operator columns. The join handles skewed keys. If results
    are sparse but too large to broadcast, a Bloom filter lets rows that cannot match skip the join and its shuffle.
    """
    keyed = docs.select(struct("*").alias("row"), join_key.alias("key"))
    if fits_broadcast(results):
        return keyed.join(broadcast(results), "key", "left")
    if results.count() > min(
        MAX_EFFECTIVE_KEYS, _SPARSE_RESULTS_THRESHOLD * docs.count()
    ):
        return lookup_join(keyed, results, ["key"])
    candidates, unmatched = split_by_bloom_filter(keyed, results, "xxhash64(key)")
    return lookup_join(candidates, results, ["key"], costly_rows=True).unionByName(
        unmatched, allowMissingColumns=True
    )


def unpack_row(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing any input columns of the same name."""
    input_columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            input_columns
            | {name: column.alias(name) for name, column in result_columns.items()}
        ).values()
    )


def get_num_partitions(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return a partition count that bounds the rows per task and uses all cores."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_task)
    )
