"""SQL expressions for parsing and formatting numbers in the text formats.

A valid number has an optional sign, ASCII digits with at most one decimal point, and an optional exponent, and must be
finite as a double. Spark's cast is more permissive (``NaN``, ``1d``, hexadecimal), so text is validated before casting.
"""

from __future__ import annotations

import math

from featurelab.functions.sql import double, regex_full_match

# The pattern is unambiguous, so matching takes linear time even on very long fields.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

LARGEST_EXACT_INTEGER = 2**53


def to_number(text: str) -> str:
    """Parse ``text`` as a double, ignoring surrounding spaces. Invalid numbers become null."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({regex_full_match(text, f' *+{NUMBER_PATTERN} *+')} AND abs({value}) < {double(math.inf)}, {value}, NULL)"


def all_finite(numbers: str) -> str:
    """Return a predicate that checks that an array is non-null and contains no nulls or infinities."""
    # Without a match, array_contains returns null rather than false if the array contains a null.
    has_infinity = " OR ".join(
        f"array_contains({numbers}, {double(limit)})" for limit in (math.inf, -math.inf)
    )
    return f"(({has_infinity}) <=> false)"


def normalise_negative_zero(value: str) -> str:
    """Convert -0.0 to 0.0, so that equal numbers hash and print identically."""
    return f"({value} + 0D)"


def format_double(value: str) -> str:
    """Format a double so that it round-trips exactly, omitting the decimal point for integers."""
    is_integer = f"{value} = rint({value}) AND abs({value}) < {LARGEST_EXACT_INTEGER}"
    return f"IF({is_integer}, STRING(BIGINT({value})), STRING({value}))"
