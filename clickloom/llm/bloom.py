"""A Bloom filter, stored as a fixed-size broadcast table, that keeps unmatched rows out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, zeroifnull

from clickloom.plans.storage import materialize

# Each cell is a 64-bit word. With ten million keys, the false positive rate is about 1%.
_NUM_FILTER_CELLS = 1 << 21
# With this many keys, the false positive rate is about 25%.
MAX_EFFECTIVE_KEYS = 40_000_000


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key_hash_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key is definitely not.

    ``key_hash_expr`` is a SQL expression for a 64-bit hash of the join key, and must be valid on both DataFrames.
    """
    cell_index = expr(f"pmod({key_hash_expr}, {_NUM_FILTER_CELLS})").alias("_cell")
    bit_exprs = (
        f"shiftleft(1L, int(shiftrightunsigned({key_hash_expr}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bitmask = expr(" | ".join(bit_exprs))
    bloom_filter = materialize(
        lookup_df.groupBy(cell_index).agg(bit_or(bitmask).alias("_marked"))
    )
    joined = df.select("*", cell_index).join(broadcast(bloom_filter), "_cell", "left")
    might_contain = zeroifnull("_marked").bitwiseAND(bitmask) == bitmask
    return joined.filter(might_contain).select(df.columns), joined.filter(
        ~might_contain
    ).select(df.columns)
