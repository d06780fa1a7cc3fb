"""Collect row counts as observed metrics during a write, avoiding a second pass."""

from __future__ import annotations

from collections.abc import Hashable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from featurelab.functions.sql import array


class RowCounter:
    """Count the rows matching each of the given SQL conditions. Duplicate conditions are evaluated once.

    Attach the counter in the write stage, where Spark counts each partition once even if its task is retried.
    """

    def __init__(self, conditions: Mapping[Hashable, str]) -> None:
        self._conditions = dict(conditions)
        self._distinct = sorted(set(conditions.values()))
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        counts_expr = array(f"count_if({condition})" for condition in self._distinct)
        return df.observe(self._observation, expr(f"{counts_expr} AS counts"))

    def counts(self) -> dict:
        """Return the row count for each condition key. Blocks until the write completes."""
        counts_by_condition = dict(
            zip(self._distinct, self._observation.get["counts"], strict=True)
        )
        return {
            key: counts_by_condition[condition]
            for key, condition in self._conditions.items()
        }
