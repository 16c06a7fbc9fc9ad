"""Vector arithmetic on array columns.

Short sums are unrolled so that Spark can generate code for them. Longer ones use a higher-order function, because the
JVM does not JIT-compile oversized generated methods, and interpreting those is even slower.
"""

from __future__ import annotations

from collections.abc import Iterable

from clickloom.functions.literals import array_literal

_MAX_UNROLLED_WIDTH = 24


def total(terms: Iterable[str]) -> str:
    """Sum the terms as a balanced tree to keep the expression depth logarithmic."""
    terms = list(terms)
    if len(terms) < 2:
        return f"({terms[0]})" if terms else "0D"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def build_vector(width: int, element_expr: str) -> str:
    """Build a vector by evaluating ``element_expr`` at each index, which it can reference as ``dim``."""
    return f"transform(sequence(0, {width - 1}), dim -> {element_expr})"


def dot(left: str, right: str, width: int) -> str:
    """Compute the dot product of the first ``width`` elements."""
    if width > _MAX_UNROLLED_WIDTH:
        return f"aggregate(sequence(0, {width - 1}), 0D, (_sum, _place) -> _sum + {left}[_place] * {right}[_place])"
    return total(f"{left}[{i}] * {right}[{i}]" for i in range(width))


def vector_sum(vector: str, width: int, weight: str | None = None) -> str:
    """Sum a group's vectors elementwise, optionally scaled by ``weight``, with partial aggregation before the shuffle."""
    scale = f"{weight} * " if weight else ""
    return array_literal(f"sum({scale}{vector}[{i}])" for i in range(width))


def elements(array_expr: str) -> str:
    """Wrap an array column for use as the input of ``explode``.

    Without the wrapper, the optimizer would infer a filter that evaluates the array two more times.
    """
    return f"nullif({array_expr}, array())"


def pad_array(array_expr: str, length: int, fill_value: str = "0L") -> str:
    """Truncate the array to ``length`` elements, or right-pad it to that length with ``fill_value``."""
    return f"slice(concat(coalesce({array_expr}, array()), array_repeat({fill_value}, {length})), 1, {length})"


def strip_padding(ids: str, length: int) -> str:
    """Drop nulls and the padding id 0, then keep the first ``length`` ids. A null array is treated as empty."""
    return (
        f"slice(array_remove(array_compact(coalesce({ids}, array())), 0), 1, {length})"
    )
