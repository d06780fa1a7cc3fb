"""SQL expressions for computing entropy from counts.

The entropy of ``N`` rows split into groups of ``n`` rows is ``(N log N - sum of n log n) / N``. The ``n log n`` terms
can be aggregated in any order and in multiple stages, with the division applied last.
"""

from __future__ import annotations

SCORE_DECIMALS = 9


def n_log_n(count: str) -> str:
    """Return SQL for ``count * log2(count)``, which is 0 for an empty group."""
    return f"({count}) * log2(greatest({count}, 1))"


def round_score(score: str) -> str:
    """Round a score to nine decimals, so that floating-point summation order cannot break a tie."""
    return f"round({score}, {SCORE_DECIMALS})"
