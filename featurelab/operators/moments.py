"""Compute means, standard deviations and label covariances of sparse features in one pass over their entries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from featurelab.frames import aggregate, collect_bounded
from featurelab.functions.sparse_vectors import ROW_COUNT_FEATURE, explode_entries
from featurelab.functions.sql import double
from featurelab.operators.labels import MAX_LABELS
from featurelab.sources.storage import checkpoint


class Moments(NamedTuple):
    """Per-feature statistics and the row count for each label."""

    by_feature: DataFrame
    label_counts: dict[float, int]


def feature_moments(examples: DataFrame) -> Moments:
    """Compute each feature's ``mean``, sample standard ``deviation`` and label ``covariance``, including zeros.

    ``entry_penalty`` is the L1 penalty below which the feature would enter an intercept-only model.
    """
    entry_stats_df = aggregate(
        explode_entries(examples, "label").selectExpr(
            "*", f"IF(feature = {ROW_COUNT_FEATURE}, label, NULL) AS counted_label"
        ),
        ["feature", "counted_label"],
        n="count(*)",
        mean="avg(value)",
        variance="IF(min(value) = max(value), 0D, var_pop(value))",
        label_mean="avg(label)",
        covariance="covar_pop(value, label)",
    )
    entry_stats_df = checkpoint(entry_stats_df)
    label_counts_df = entry_stats_df.where(f"feature = {ROW_COUNT_FEATURE}").select(
        "counted_label", "n"
    )
    label_counts = dict(sorted(collect_bounded(label_counts_df, MAX_LABELS, "labels")))
    n_rows = max(sum(label_counts.values()), 1)
    label_mean = sum(label * n for label, n in label_counts.items()) / n_rows

    # Treat stored entries and implicit zeros as two groups, and add the between-group and within-group variances.
    density_expr = f"(n / {double(n_rows)})"
    variance_expr = f"{density_expr} * (variance + (1 - {density_expr}) * mean * mean)"
    moments_df = entry_stats_df.where(f"feature != {ROW_COUNT_FEATURE}").selectExpr(
        "feature",
        f"{density_expr} * mean AS mean",
        f"sqrt({variance_expr} * {double(n_rows / max(n_rows - 1, 1))}) AS deviation",
        f"{density_expr} * (covariance + mean * (label_mean - {double(label_mean)})) AS covariance",
    )
    entry_penalty_expr = (
        "coalesce(try_divide(abs(covariance), deviation), 0D) AS entry_penalty"
    )
    return Moments(moments_df.selectExpr("*", entry_penalty_expr), label_counts)
