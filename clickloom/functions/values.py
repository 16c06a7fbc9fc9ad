"""SQL expressions for parsing, imputing and hashing scalar values."""

from __future__ import annotations

from collections.abc import Sequence

from clickloom.functions.literals import quoted, text

# Patterns for required and nullable numeric fields in the text formats.
INTEGER_PATTERN = r"-?[0-9]++"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?(?:[eE][-+]?[0-9]{1,2})?"
NUMBER_OR_MISSING_PATTERN = rf"(?:{NUMBER_PATTERN}|\?)"

# Sentinel category for missing values.
MISSING_CATEGORY = "-1"


def full_match(value: str, pattern: str) -> str:
    """Check whether the pattern matches the entire value. Unlike ``$``, this does not allow a trailing newline."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {text(anchored_pattern)})"


def parse_number(field: str) -> str:
    """Cast a string field to double, mapping the missing-value marker ``?`` to 0."""
    return f"IF({field} = '?', 0D, CAST({field} AS DOUBLE))"


def clip_at_zero(value: str) -> str:
    return f"IF({value} <= 0, 0D, {value})"


def nan_to_null(value: str) -> str:
    """Cast to double and replace NaN with null, so aggregates skip both kinds of missing value."""
    return f"nanvl(CAST({value} AS DOUBLE), NULL)"


def missing_to_zero(value: str) -> str:
    return f"coalesce({nan_to_null(value)}, 0D)"


def category(value: str) -> str:
    """Cast to a string category. Null maps to the same category as an actual -1."""
    return f"coalesce(CAST({value} AS STRING), {text(MISSING_CATEGORY)})"


def sigmoid(value: str) -> str:
    return f"(1D / (1D + exp(-({value}))))"


def hash_bucket(value: str, num_buckets: int, mask_zero: bool = False) -> str:
    """Hash a string to a bucket in ``[0, num_buckets)``. With ``mask_zero``, bucket 0 is reserved for padding."""
    if num_buckets < 1 + mask_zero:
        raise ValueError(f"too few buckets: {num_buckets}")
    if mask_zero:
        return f"IF({value} IN ('0', '0.0'), 0L, 1L + {hash_bucket(value, num_buckets - 1)})"
    return f"pmod(xxhash64({value}), {num_buckets}L)"


def key_hash(keys: Sequence[str], salt: str) -> str:
    """Hash the key columns and salt to a 64-bit pseudorandom value that is deterministic across task retries."""
    return f"xxhash64({text(salt)}, {', '.join(map(quoted, keys))})"


def portable_key_hash(keys: Sequence[str], seed: int) -> str:
    """Compute a 32-bit hash reproducible in any SQL engine: the first 8 hex digits of the MD5 of ``seed:key:...``."""
    key_exprs = ", ".join(f"CAST({quoted(key)} AS STRING)" for key in keys)
    return f"CAST(conv(substr(md5(concat_ws(':', '{seed}', {key_exprs})), 1, 8), 16, 10) AS BIGINT)"


def hash_to_uniform(hash_expr: str) -> str:
    """Map a 64-bit hash to a uniform value in ``[0, 1)``."""
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"
