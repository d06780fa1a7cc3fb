"""SQL expressions for cross-validation folds and time-based splits."""

from __future__ import annotations

from datetime import date

N_FOLDS = 5


def fold_index(n_folds: int = N_FOLDS) -> str:
    """Return SQL for a row's 0-based fold. It is derived from the line number, so a redelivered line keeps its fold."""
    return f"INT(pmod(line_no, {n_folds}))"


# Fold 0 is the holdout set for a single train/test split.
IS_TEST_ROW = f"({fold_index()} = 0)"


def timestamp_ntz_literal(timestamp: date) -> str:
    """Format a date or naive datetime as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a ``timestamp_ntz`` to the hour. Unlike ``date_trunc``, this never uses the session time zone."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(DATE({timestamp}) AS TIMESTAMP_NTZ))"
