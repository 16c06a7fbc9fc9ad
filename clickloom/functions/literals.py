"""Rendering of Python names and values as Spark SQL identifiers and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
from numpy.typing import ArrayLike


def quoted(column: str) -> str:
    """Escape and backtick-quote a column name for safe use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def array_literal(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def texts(values: Iterable[str]) -> str:
    return f"CAST({array_literal(map(text, values))} AS ARRAY<STRING>)"


def double_array_literal(values: ArrayLike) -> str:
    """Build a constant array of doubles with any nesting depth.

    The expression is constant-folded to one literal that generated code references as an object, so plans that differ
    only in these values (such as gradient descent iterations) reuse the same compiled code.
    """
    values = np.asarray(values, dtype=np.float64)
    return f"from_json('{json.dumps(values.tolist())}', '{'ARRAY<' * values.ndim}DOUBLE{'>' * values.ndim}')"
