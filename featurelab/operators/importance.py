"""Feature importance by ablation: the increase in model error when a feature is replaced with its mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from featurelab.frames import aggregate
from featurelab.functions.formulas import can_express
from featurelab.models.model import Model
from featurelab.operators.binning import explode_features
from featurelab.operators.evaluation import error_metric
from featurelab.operators.scoring import (
    BASELINE_VARIANT,
    explode_variants,
    score_all_models,
)


def feature_importance(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Rank each model's features by the increase in error when the feature is replaced with its mean over ``examples``.

    Returns ``model_id``, ``feature``, ``n_lines``, ``base_error``, ``replaced_error``, ``importance`` and ``rank``,
    breaking ties by lowest feature index. One pass computes the means and another scores all variants; only partial
    aggregates are shuffled.
    """
    mean = "IF(min(value) = max(value), min(value), avg(value))"
    means = [
        value
        for _, value in sorted(
            aggregate(explode_features(examples), ["feature"], mean=mean).collect()
        )
    ]
    inputs = examples.select("label", "features")
    if all(map(can_express, models)):
        # Models expressible in SQL run in the JVM and share the variants. Other models receive only the original rows.
        scored = score_all_models(explode_variants(inputs, means), models)
    else:
        scored = score_all_models(inputs, models, stand_ins=means)
    keys = ["model_id", "feature"]
    errors = aggregate(scored, keys, n_lines="count(*)", error=error_metric(models))
    baseline = f"max(IF(feature = {BASELINE_VARIANT}, error, NULL)) OVER (PARTITION BY model_id) AS base_error"
    ablations = errors.selectExpr(
        *keys, "n_lines", baseline, "error AS replaced_error"
    ).where(f"feature != {BASELINE_VARIANT}")
    importances = ablations.selectExpr(
        "*", "round(replaced_error - base_error, 9) AS importance"
    )
    return importances.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS rank",
    )
