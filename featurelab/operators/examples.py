"""Validate parsed rows for training and compute the summary statistics needed before fitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from featurelab.errors import InputError, NoExamplesError
from featurelab.models.recipe import TrainingConfig
from featurelab.operators.labels import MAX_LABELS
from featurelab.operators.scoring import HAS_NEGATIVE_FEATURE, NEGATIVE_FEATURE
from featurelab.sources import tabbed
from featurelab.sources.lines import IS_VALID

TRAINING_COLUMNS = ("reason", "label", "weight", "features")

WEIGHT_NOT_POSITIVE = "weight_not_positive"
REASONS = (*tabbed.INVALID_REASONS, NEGATIVE_FEATURE, WEIGHT_NOT_POSITIVE)


def mark_unusable(parsed_df: DataFrame, recipe: TrainingConfig) -> DataFrame:
    """Set a rejection ``reason`` on otherwise valid rows that cannot be used with the given training config."""
    if recipe.kind.name == "naive_bayes":
        reason = f"IF({HAS_NEGATIVE_FEATURE}, '{NEGATIVE_FEATURE}', NULL)"
    elif recipe.is_weighted:
        reason = f"IF(weight <= 0, '{WEIGHT_NOT_POSITIVE}', NULL)"
    else:
        return parsed_df
    return parsed_df.withColumn("reason", expr(f"coalesce(reason, {reason})"))


def get_feature_count(df: DataFrame) -> int:
    """Return the number of features, which is the same for all valid rows."""
    first_row = df.where(IS_VALID).selectExpr("size(features)").first()
    if first_row is None:
        raise NoExamplesError("no line is left to train on")
    return first_row[0]


@dataclass(frozen=True)
class DatasetSummary:
    """Summary statistics of the valid rows, per label or overall, and counts of rejected rows by reason."""

    groups: list[Row]
    left_out: dict[str, int]

    @classmethod
    def take(
        cls, df: DataFrame, *extra_aggregations: Column, by_label: bool
    ) -> DatasetSummary:
        """Compute the summary in a single pass."""
        label = expr(f"IF({IS_VALID} AND {by_label}, label, NULL) AS label")
        summary = df.groupBy("reason", label).agg(
            expr("count(*) AS n_lines"),
            expr("max(size(features)) AS n_features"),
            expr("IF(min(label) = max(label), min(label), NULL) AS only_label"),
            *extra_aggregations,
        )
        groups = summary.take(len(REASONS) + MAX_LABELS + 1)
        rejected_counts = {
            group.reason: group.n_lines for group in groups if group.reason
        }
        if len(groups) - len(rejected_counts) > MAX_LABELS:
            raise InputError(f"found more than {MAX_LABELS:,} labels")
        if len(rejected_counts) == len(groups):
            raise NoExamplesError(
                f"no line is left to train on; left out: {rejected_counts}"
            )
        return cls([group for group in groups if not group.reason], rejected_counts)

    @property
    def n_lines(self) -> int:
        return sum(group.n_lines for group in self.groups)

    @property
    def n_features(self) -> int:
        return self.groups[0].n_features

    @property
    def label_counts(self) -> dict[float, int]:
        return {
            group.label: group.n_lines
            for group in self.groups
            if group.label is not None
        }

    @property
    def only_label(self) -> float | None:
        """The label shared by all valid rows, or ``None`` if the labels differ."""
        return self.groups[0].only_label if len(self.groups) == 1 else None
