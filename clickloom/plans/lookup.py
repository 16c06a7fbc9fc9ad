"""Skew-resistant joins between a fact table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from clickloom.functions.literals import array_literal, quoted
from clickloom.plans.storage import materialize
from clickloom.session import BROADCAST_BYTES, HOT_ENTRY_BYTES, get_max_parallelism

# A key is hot if it accounts for more than this fraction of sampled rows, so there are fewer than 1 / fraction hot keys.
_HOT_KEY_FRACTION = 1e-5
_SAMPLE_ROWS = 2_000_000
# Salted copies are hash-partitioned, so several per task are needed to balance the load.
_COPIES_PER_TASK = 4


def measure_size_bytes(df: DataFrame) -> int:
    """Return the in-memory size of a DataFrame, computed from its values rather than estimated from the plan."""
    row_size_expr = " + ".join(
        _value_size_expr(quoted(field.name), field.dataType) for field in df.schema
    )
    return df.selectExpr(f"coalesce(sum(16L + {row_size_expr}), 0L)").collect()[0][0]


def _value_size_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(16L + octet_length({value}), 8L)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"coalesce(24L + 8L * array_size({value}), 8L)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_expr(f"{value}.{quoted(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, AtomicType):
        return "8L"
    return f"coalesce(8L * octet_length(to_json({value})), 8L)"


def fits_broadcast(df: DataFrame) -> bool:
    return measure_size_bytes(df) <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows. Intended for joins without key skew."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], costly_rows: bool = False
) -> DataFrame:
    """Left-join ``lookup_df``, which has at most one row per join key, without skew from hot keys.

    A small lookup table is broadcast. For a large one, only the hot keys' entries are broadcast, or salted if even they
    are too large; the remaining rows are evenly distributed and use a shuffle join. This reads both inputs more than
    once, so ``lookup_df`` should be materialized. Set ``costly_rows`` to checkpoint ``df`` first.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), "left")
    return _skew_join(materialize(df) if costly_rows else df, lookup_df, list(on))


def _skew_join(df: DataFrame, lookup_df: DataFrame, on: list[str]) -> DataFrame:
    # Struct comparison is null-safe, so a frequent null is handled like any other hot key.
    keyed = df.withColumn("_key", struct(*on))
    # Sampling only selects the join strategy for each key; every row is joined either way.
    row_count = df.count()
    fraction = min(1.0, _SAMPLE_ROWS / max(row_count, 1))
    key_counts = keyed.sample(fraction, seed=0).groupBy("_key").count()
    key_counts = key_counts.filter(
        col("count") > max(1.0, row_count * fraction * _HOT_KEY_FRACTION)
    )
    num_salts = ceil(
        col("count")
        * _COPIES_PER_TASK
        * get_max_parallelism(df.sparkSession)
        / max(row_count * fraction, 1)
    )
    hot_entries = materialize(
        key_counts.select("_key", "_key.*", num_salts.alias("_copies"))
        .join(lookup_df, on, "left")
        .drop(*on)
    )
    if measure_size_bytes(hot_entries) > HOT_ENTRY_BYTES.of(df.sparkSession):
        # Safe to broadcast: there are few hot keys, and their hashes have a fixed size however long the keys are.
        salt_counts = hot_entries.groupBy(xxhash64("_key").alias("_hash")).agg(
            F.max("_copies").alias("_copies")
        )
        return _salted_join(df, lookup_df, on, broadcast(salt_counts))
    hot_rows = keyed.join(broadcast(hot_entries.drop("_copies")), "_key")
    other_rows = keyed.join(
        broadcast(hot_entries.select("_key")), "_key", "left_anti"
    ).join(lookup_df, on, "left")
    return other_rows.unionByName(hot_rows).drop("_key")


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], salt_counts: DataFrame
) -> DataFrame:
    """Left-join after replicating hot lookup entries per ``salt_counts`` and salting ``df`` by input partition id."""
    key_hash = xxhash64(
        struct(*on).cast(df.select(struct(*on)).schema.toNullable()[0].dataType)
    )
    df, lookup_df = (
        side.withColumn("_hash", key_hash).join(salt_counts, "_hash", "left")
        for side in (df, lookup_df)
    )
    num_salts = coalesce("_copies", lit(1))
    df = df.withColumn("_copy", spark_partition_id() % num_salts).drop(
        "_hash", "_copies"
    )
    lookup_df = lookup_df.withColumn(
        "_copy", explode(sequence(lit(0), num_salts - 1))
    ).drop("_hash", "_copies")
    return df.join(lookup_df, [*on, "_copy"], "left").drop("_copy")


def lookup_columns(
    df: DataFrame,
    row_key: str,
    id_exprs: Sequence[str],
    lookup_df: DataFrame,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add one column per id expression with its value from the two-column ``(id, value)`` lookup table, or null.

    A small lookup table is broadcast once and probed for each id within one stage. A large one is joined once to all
    ids in long format, and the values are joined back on the unique ``row_key``.
    """
    lookup_df = lookup_df.toDF("_id", "_value")
    if fits_broadcast(lookup_df):
        for id_expr, name in zip(id_exprs, output_cols, strict=True):
            joined = df.join(
                broadcast(lookup_df.toDF("_id", name)), expr(f"{id_expr} = _id"), "left"
            )
            df = joined.drop("_id")
        return df
    df = materialize(df)
    exploded_ids = df.selectExpr(
        quoted(row_key), f"posexplode({array_literal(id_exprs)}) AS (_place, _id)"
    ).filter("_id IS NOT NULL")
    values = (
        _skew_join(exploded_ids, lookup_df, ["_id"])
        .groupBy(row_key)
        .agg(expr("map_from_entries(collect_list(struct(_place, _value))) AS _values"))
    )
    value_exprs = [
        f"try_element_at(_values, {position}) AS {quoted(name)}"
        for position, name in enumerate(output_cols)
    ]
    return df.join(values, row_key, "left").selectExpr(
        *map(quoted, df.columns), *value_exprs
    )
