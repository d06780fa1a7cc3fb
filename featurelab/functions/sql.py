"""Helpers for rendering Python values as Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

# Longer arrays are built with a loop instead of being unrolled. Loops are interpreted, but their code size is constant.
MAX_UNROLLED = 32


def double(value: float) -> str:
    """Format ``value`` as a double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"


def array(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"


def constant_array(values: Iterable[float], sql_type: str) -> str:
    """Return SQL for a constant numeric array.

    The values are encoded as one string that Catalyst constant-folds, which parses much faster than a list of literals.
    """
    text = ",".join(map(str, values))
    items = f"split('{text}', ',')" if text else "array()"
    return f"CAST({items} AS ARRAY<{sql_type}>)"


def transform_indices(
    indices: Sequence[int], element_fn: Callable[[int | str], str]
) -> str:
    """Return SQL for an array built by applying ``element_fn`` to each of ``indices``."""
    if len(indices) > MAX_UNROLLED:
        return f"transform({constant_array(indices, 'INT')}, index -> {element_fn('index')})"
    return array(map(element_fn, indices))


def is_in(value: str, options: Iterable[object]) -> str:
    """Return an ``IN`` predicate, or ``false`` if ``options`` is empty, since SQL rejects an empty list."""
    in_list = ", ".join(map(str, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def regex_full_match(text: str, pattern: str) -> str:
    """Return a predicate that checks whether all of ``text`` matches a regular expression."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"
