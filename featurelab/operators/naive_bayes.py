"""Train naive Bayes from per-label sums.

The sums are additive across partitions and batches, so training needs one pass and no caching.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from featurelab.errors import InputError, NoExamplesError
from featurelab.frames import aggregate
from featurelab.functions.sparse_vectors import ROW_COUNT_FEATURE, explode_entries
from featurelab.models.model import Model, safe_log
from featurelab.models.recipe import TrainingConfig
from featurelab.operators.labels import order_labels_by_class_index

MAX_WEIGHTS = 20_000_000


def _is_bernoulli(config: TrainingConfig) -> bool:
    return config.settings["modelType"] == "bernoulli"


def sum_features(config: TrainingConfig, features: Column) -> Column:
    """Aggregate dense features into a vector of sums, or of non-zero counts for the Bernoulli model."""
    vectors = array_to_vector(features)
    return (
        Summarizer.numNonZeros(vectors)
        if _is_bernoulli(config)
        else Summarizer.sum(vectors)
    )


def build_model_from_totals(
    config: TrainingConfig,
    label_counts: Mapping[float, int],
    totals: Mapping[float, Sequence[float]],
) -> Model:
    """Build a smoothed model from each label's row count and feature totals."""
    labels = order_labels_by_class_index(label_counts)
    smoothing = config.settings["smoothing"]
    class_counts = np.array([label_counts[label] for label in labels], dtype=float)
    smoothed_totals = (
        np.array([totals[label] for label in labels], dtype=float) + smoothing
    )
    denominators = (
        class_counts + 2 * smoothing
        if _is_bernoulli(config)
        else smoothed_totals.sum(axis=1)
    )[:, None]
    likelihoods = np.divide(
        smoothed_totals,
        denominators,
        out=np.zeros_like(smoothed_totals),
        where=denominators > 0,
    )
    log_priors = np.log((class_counts + smoothing) / (class_counts + smoothing).sum())
    return Model(
        config.kind.name,
        smoothed_totals.shape[1],
        labels,
        intercepts=log_priors.tolist(),
        weights=safe_log(likelihoods).tolist(),
        params=config.settings,
    )


def sum_sparse_features(
    examples: DataFrame, config: TrainingConfig, *group_cols: str
) -> DataFrame:
    """Sum sparse examples into a ``total`` per ``label`` and ``feature``. ``ROW_COUNT_FEATURE`` holds the row count."""
    value_expr = "1D" if _is_bernoulli(config) else "value"
    return aggregate(
        explode_entries(examples, *group_cols, "label"),
        [*group_cols, "label", "feature"],
        total=f"sum({value_expr})",
    )


def build_model_from_sparse_totals(
    totals_df: DataFrame, config: TrainingConfig
) -> Model:
    """Build a model from the materialised output of ``sum_sparse_features``, checking its size before collecting it."""
    n_labels, max_feature = totals_df.agg(
        count_if(col("feature") == ROW_COUNT_FEATURE), F.max("feature")
    ).first()
    if not n_labels:
        raise NoExamplesError("no valid line is left to train on")
    if n_labels * (max_feature + 1) > MAX_WEIGHTS:
        raise InputError(
            f"{n_labels:,} labels by {max_feature + 1:,} features are too many weights for one model"
        )
    table = totals_df.toArrow()
    labels, label_indices = np.unique(table["label"], return_inverse=True)
    matrix = np.zeros((n_labels, max_feature + 2))
    matrix[label_indices, table["feature"].to_numpy() - ROW_COUNT_FEATURE] = table[
        "total"
    ]
    totals_by_label = dict(zip(labels.tolist(), matrix, strict=True))
    label_counts = {label: int(row[0]) for label, row in totals_by_label.items()}
    return build_model_from_totals(
        config, label_counts, {label: row[1:] for label, row in totals_by_label.items()}
    )
