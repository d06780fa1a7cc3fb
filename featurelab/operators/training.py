"""Train any of the eight model types on parsed tab-separated lines.

Naive Bayes and ridge regression are solved from sufficient statistics. All other fits use ``pyspark.ml`` estimators.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext, suppress
from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Model as FittedModel
from pyspark.ml import classification, regression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from featurelab.errors import InputError, NoExamplesError, RequestError
from featurelab.frames import cached, run_concurrently
from featurelab.functions.sql import constant_array, transform_indices
from featurelab.models.model import Model, Node, Tree
from featurelab.models.recipe import TrainingConfig
from featurelab.operators import naive_bayes, ridge
from featurelab.operators.examples import (
    DatasetSummary,
    mark_unusable,
    get_feature_count,
)
from featurelab.operators.labels import order_labels_by_class_index
from featurelab.sources import storage
from featurelab.sources.lines import IS_VALID
from featurelab.sources.mllib_trees import read_trees

LINEAR_ESTIMATORS = {
    "logistic": classification.LogisticRegression,
    "linear": regression.LinearRegression,
}
TREE_ESTIMATORS = {
    "tree_classifier": classification.DecisionTreeClassifier,
    "forest_classifier": classification.RandomForestClassifier,
    "tree_regressor": regression.DecisionTreeRegressor,
    "forest_regressor": regression.RandomForestRegressor,
    "boosted_regressor": regression.GBTRegressor,
}

# Possible values of ``TrainingResult.solver``.
FROM_SUMS, BY_ESTIMATOR = "sums", "pyspark.ml"


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its training row counts (per label for classifiers) and excluded row counts."""

    model: Model
    n_lines: int
    label_counts: dict[float, int]
    left_out: dict[str, int]
    solver: str = FROM_SUMS


def fit(
    parsed_df: DataFrame,
    recipe: TrainingConfig,
    model_id: int = 0,
    *,
    cache: bool = True,
) -> TrainingResult:
    """Fit a model on the ``TRAINING_COLUMNS`` returned by ``parse_tabbed``.

    Excludes invalid rows, rows with a negative feature (naive Bayes only) and rows with a non-positive weight
    (weighted fits only). Classifiers accept arbitrary labels and store them by class index. Multi-pass fits persist
    the input during training; pass ``cache=False`` if it is already cached.
    """
    df = mark_unusable(parsed_df, recipe)
    if recipe.kind.name == "naive_bayes":
        result = _fit_naive_bayes(df, recipe)
    elif (
        ridge.is_ridge(recipe)
        and (n_features := get_feature_count(df)) <= ridge.MAX_FEATURES
    ):
        moments = ridge.FoldMoments.of(df, n_features, is_weighted=recipe.is_weighted)
        result = TrainingResult(
            moments.model(recipe), moments.n_lines, {}, moments.left_out
        )
    else:
        # Persist to disk only, since the estimators cache their own copy of the data in memory.
        with cached(parsed_df, StorageLevel.DISK_ONLY) if cache else nullcontext():
            result = _fit_estimator(df, recipe)
    return replace(result, model=replace(result.model, model_id=model_id))


def fit_models(
    parsed_df: DataFrame, recipes: Sequence[TrainingConfig]
) -> list[TrainingResult]:
    """Fit several models concurrently on the same cached input.

    Each model's id is its index in ``recipes``. Configs with no usable training rows are skipped.
    """

    def try_fit(model_id: int) -> TrainingResult | None:
        with suppress(NoExamplesError):
            return fit(parsed_df, recipes[model_id], model_id)
        return None

    with cached(parsed_df):
        return [
            result
            for result in run_concurrently(
                parsed_df.sparkSession, try_fit, range(len(recipes))
            )
            if result
        ]


def _fit_naive_bayes(df: DataFrame, recipe: TrainingConfig) -> TrainingResult:
    # Excluded rows are only counted, but need a placeholder because the vector sum does not accept nulls.
    feature_sums = naive_bayes.sum_features(
        recipe, expr(f"IF({IS_VALID}, features, array(0D))")
    )
    summary = DatasetSummary.take(df, feature_sums.alias("totals"), by_label=True)
    sums_by_label = {group.label: group.totals.toArray() for group in summary.groups}
    model = naive_bayes.build_model_from_totals(
        recipe, summary.label_counts, sums_by_label
    )
    return TrainingResult(
        model, summary.n_lines, summary.label_counts, summary.left_out
    )


def _fit_estimator(df: DataFrame, recipe: TrainingConfig) -> TrainingResult:
    is_tree_model = recipe.kind.name in TREE_ESTIMATORS
    if is_tree_model:
        # Trees are read back from the saved model, so fail fast if the cluster has no shared directory.
        storage.shared_folder(df.sparkSession)
    summary = DatasetSummary.take(
        df,
        *([] if is_tree_model else _build_spread_aggregates(recipe)),
        by_label=recipe.kind.is_classifier,
    )
    unfitted_model = Model(
        recipe.kind.name,
        summary.n_features,
        order_labels_by_class_index(summary.label_counts),
        params=recipe.settings,
    )
    if summary.only_label is not None:
        model = _fit_constant_model(unfitted_model, summary.only_label)
    elif is_tree_model:
        model = _fit_tree_model(unfitted_model, df.where(IS_VALID))
    else:
        model = _fit_linear_model(unfitted_model, df.where(IS_VALID), _means(summary))
    return TrainingResult(
        model, summary.n_lines, summary.label_counts, summary.left_out, BY_ESTIMATOR
    )


def _build_spread_aggregates(recipe: TrainingConfig) -> list[Column]:
    """Build the aggregates required by ``_means``. Excluded rows get zero placeholders and are grouped separately."""
    features_and_label = array_to_vector(
        expr(f"IF({IS_VALID}, concat(features, array(label)), array(0D))")
    )
    weight = expr(f"IF({IS_VALID} AND {recipe.is_weighted}, weight, 1D)")
    stats = Summarizer.metrics("min", "max", "mean").summary(features_and_label, weight)
    return [stats.alias("spread"), F.sum(weight).alias("weight")]


def _means(summary: DatasetSummary) -> np.ndarray:
    """Return the weighted means of the features, followed by the label's. Means of constant columns are exact."""
    group_stats = [
        [stat.toArray() for stat in group.spread] for group in summary.groups
    ]
    mins, maxes, means = np.stack(group_stats, axis=1)
    overall_means = np.average(
        means, axis=0, weights=[group.weight for group in summary.groups]
    )
    return overall_means.clip(mins.min(axis=0), maxes.max(axis=0))


def _run_estimator(unfitted_model: Model, train_df: DataFrame) -> FittedModel:
    """Fit the estimator, raising ``RequestError`` for invalid parameters. Other errors may be retryable and propagate."""
    try:
        return (LINEAR_ESTIMATORS | TREE_ESTIMATORS)[unfitted_model.name](
            **unfitted_model.params
        ).fit(train_df)
    except IllegalArgumentException as error:
        raise RequestError(
            f"{unfitted_model.name} cannot be fitted as requested: {error}"
        ) from error


def _fit_constant_model(unfitted_model: Model, label: float) -> Model:
    """Return a model that always predicts ``label``."""
    if (
        unfitted_model.name == "logistic"
        and unfitted_model.params.get("family") != "multinomial"
    ):
        raise InputError(
            f"a logistic model needs two labels, but all lines have the label {label:g}"
        )
    if unfitted_model.name in TREE_ESTIMATORS:
        return replace(
            unfitted_model,
            trees=(
                Tree((Node.of_leaf([1.0 if unfitted_model.is_classifier else label]),)),
            ),
        )
    return replace(
        unfitted_model,
        intercepts=[0.0 if unfitted_model.is_classifier else label],
        weights=[[0.0] * unfitted_model.n_features],
    )


def _fit_tree_model(unfitted_model: Model, examples_df: DataFrame) -> Model:
    train_df = examples_df.select(
        _build_target_column(unfitted_model.labels),
        "weight",
        array_to_vector("features").alias("features"),
    )
    return replace(
        unfitted_model,
        trees=read_trees(
            examples_df.sparkSession,
            _run_estimator(unfitted_model, train_df),
            len(unfitted_model.labels),
        ),
    )


def _fit_linear_model(
    unfitted_model: Model, examples_df: DataFrame, means: np.ndarray
) -> Model:
    """Fit on mean-centred features, which gives an equivalent model and avoids precision loss from large offsets."""
    feature_means = means[:-1]
    if unfitted_model.name == "linear" and unfitted_model.params["maxIter"] == 0:
        return _fit_constant_model(unfitted_model, float(means[-1]))
    means_sql = constant_array(feature_means.tolist(), "DOUBLE")
    centred_sql = transform_indices(
        range(len(feature_means)),
        lambda index: f"get(features, {index}) - get({means_sql}, {index})",
    )
    train_df = examples_df.select(
        _build_target_column(unfitted_model.labels),
        "weight",
        array_to_vector(expr(centred_sql)).alias("features"),
    )
    fitted_model = _run_estimator(unfitted_model, train_df)
    if unfitted_model.is_classifier:
        intercepts = fitted_model.interceptVector.toArray()
        weights = fitted_model.coefficientMatrix.toArray()
    else:
        intercepts = np.array([fitted_model.intercept])
        weights = np.array([fitted_model.coefficients.toArray()])
    return replace(
        unfitted_model,
        intercepts=(intercepts - weights @ feature_means).tolist(),
        weights=weights.tolist(),
    )


def _build_target_column(labels: tuple[float, ...]) -> Column:
    """Return the regression label or class index column. Class count metadata saves the estimator a pass over the data."""
    if not labels:
        return col("label")
    class_index = expr(
        f"DOUBLE(array_position({constant_array(labels, 'DOUBLE')}, label) - 1)"
    )
    return class_index.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
    )
