"""Evaluate models on labelled examples. Each function takes multiple models and scores them in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from featurelab.frames import aggregate, create_local_dataframe
from featurelab.functions.formulas import POSITIVE_PROBABILITY
from featurelab.functions.sql import array, constant_array, double, is_in
from featurelab.models.model import Model
from featurelab.operators.scoring import build_prediction_column, score_all_models

# SQL aggregate expressions over scored examples: accuracy and root mean squared error.
ACCURACY = "avg(DOUBLE(prediction = label))"
RMSE = "sqrt(avg((prediction - label) * (prediction - label)))"


def error_metric(models: Sequence[Model]) -> str:
    """Build the error aggregate per ``model_id``: misclassification rate for classifiers, ``RMSE`` for regressors."""
    is_classifier = is_in(
        "model_id", (model.model_id for model in models if model.is_classifier)
    )
    return f"IF({is_classifier}, avg(DOUBLE(prediction != label)), {RMSE})"


def compute_errors(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return the scored row count (``n_lines``) and ``error`` (see ``error_metric``) per ``model_id``."""
    return aggregate(
        score_all_models(examples, models),
        ["model_id"],
        n_lines="count(*)",
        error=error_metric(models),
    )


def accuracy(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return the scored row count (``n_lines``) and ``accuracy`` per ``model_id``."""
    return aggregate(
        score_all_models(examples, models),
        ["model_id"],
        n_lines="count(*)",
        accuracy=ACCURACY,
    )


def log_loss(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return ``n_lines`` and ``log_loss`` (mean negative log-likelihood) for each binary logistic model."""
    loss = "greatest(IF(is_positive, -margin, margin), 0D) + log1p(exp(-abs(margin)))"
    return aggregate(
        _compute_margins(examples, models),
        ["model_id"],
        n_lines="count(*)",
        log_loss=f"avg({loss})",
    )


def confusion_counts(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return each model's confusion matrix as ``n_lines`` per observed ``label`` and ``prediction`` pair."""
    return aggregate(
        score_all_models(examples, models),
        ["model_id", "label", "prediction"],
        n_lines="count(*)",
    )


def regression_errors(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return ``n_lines``, ``rmse``, ``mae`` and ``r2`` per ``model_id``. ``r2`` is null if the label is constant."""
    return aggregate(
        score_all_models(examples, models).selectExpr(
            "model_id", "label", "prediction - label AS error"
        ),
        ["model_id"],
        n_lines="count(*)",
        rmse="sqrt(avg(error * error))",
        mae="avg(abs(error))",
        r2="IF(min(label) < max(label), 1 - try_divide(avg(error * error), var_pop(label)), NULL)",
    )


def area_under_roc(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return the exact ``auc``, ``n_positive`` and ``n_negative`` for binary logistic models. Ties count as 0.5.

    To avoid moving all of a model's scores to one task, rows are aggregated by score and then range-partitioned. Each
    partition counts its own concordant pairs, and cross-partition pairs are derived from one summary row per partition.
    """
    score_counts = aggregate(
        _compute_margins(examples, models),
        ["model_id", "margin"],
        n_positive="count_if(is_positive)",
        n_negative="count_if(NOT is_positive)",
    )
    partitioned = score_counts.repartitionByRange("model_id", "margin").selectExpr(
        "*",
        "0.5D * n_positive * n_negative AS wins",
        "spark_partition_id() AS score_range",
    )
    partition_totals = _merge_auc_partials(
        partitioned, ["model_id", "score_range"], "margin"
    )
    zero_counts = _model_ids(examples, models).selectExpr(
        "model_id", "-1", "0L", "0L", "0D"
    )
    totals = _merge_auc_partials(
        partition_totals.union(zero_counts), ["model_id"], "score_range"
    )
    return totals.selectExpr(
        "* EXCEPT (wins)", "try_divide(wins, DOUBLE(n_positive) * n_negative) AS auc"
    )


def _merge_auc_partials(
    partials: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge partial AUC counts over disjoint score ranges. Each positive outranks all negatives in lower ranges."""
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return aggregate(
        partials.selectExpr(
            "*",
            f"DOUBLE(sum(n_negative) OVER ({window_spec}) - n_negative) AS negatives_below",
        ),
        keys,
        n_positive="sum(n_positive)",
        n_negative="sum(n_negative)",
        wins="sum(wins + n_positive * negatives_below)",
    )


def threshold_sweep(
    examples: DataFrame, models: Sequence[Model], percents: Sequence[int]
) -> DataFrame:
    """Return confusion counts for binary logistic models, predicting positive above each ``threshold_percent``.

    Each row is counted once, under the highest threshold it exceeds; only those counts are exploded per threshold.
    """
    cases = (
        f"WHEN chance > {double(percent / 100)} THEN {percent}"
        for percent in sorted(percents, reverse=True)
    )
    scored = _compute_margins(examples, models).selectExpr(
        "model_id",
        "is_positive",
        f"{POSITIVE_PROBABILITY} AS chance",
        f"CASE {' '.join(cases)} ELSE -1 END AS passed",
    )
    counts = aggregate(
        scored, ["model_id", "is_positive", "passed"], n_lines="count(*)"
    )
    zero_counts = _model_ids(examples, models).selectExpr(
        "model_id", "true", "-1", "0L"
    )
    return aggregate(
        counts.union(zero_counts).selectExpr(
            "*", f"explode({array(percents)}) AS threshold_percent"
        ),
        ["model_id", "threshold_percent"],
        true_positives="sum(IF(passed >= threshold_percent AND is_positive, n_lines, 0))",
        false_positives="sum(IF(passed >= threshold_percent AND NOT is_positive, n_lines, 0))",
        false_negatives="sum(IF(passed < threshold_percent AND is_positive, n_lines, 0))",
        true_negatives="sum(IF(passed < threshold_percent AND NOT is_positive, n_lines, 0))",
    )


def calibration(
    examples: DataFrame, models: Sequence[Model], n_bands: int
) -> DataFrame:
    """Return the mean probability and positive rate per equal-width probability bin for binary logistic models."""
    binned = _compute_margins(examples, models).selectExpr(
        "*",
        f"{POSITIVE_PROBABILITY} AS chance",
        f"least(INT(chance * {n_bands}), {n_bands - 1}) AS band",
    )
    return aggregate(
        binned,
        ["model_id", "band"],
        n_lines="count(*)",
        mean_probability="avg(chance)",
        positive_share="avg(DOUBLE(is_positive))",
    )


def prediction_changes(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Cross-tabulate the predictions of each pair of classifiers of the same type, with counts in ``n_lines``.

    Each model's prediction is a column on the same row, which avoids a self-join. Model pairs are expanded after
    aggregation.
    """
    sorted_models = sorted(models, key=lambda model: model.model_id)
    pairs = [
        (a.model_id, b.model_id)
        for a, b in combinations(sorted_models, 2)
        if a.name == b.name
    ]
    if not pairs:
        schema = "model_a bigint, model_b bigint, prediction_a double, prediction_b double, n_lines bigint"
        return create_local_dataframe(df.sparkSession, [], schema)

    paired_models = [
        model
        for model in sorted_models
        if any(model.model_id in pair for pair in pairs)
    ]
    aliases = {
        model.model_id: f"prediction_{i}" for i, model in enumerate(paired_models)
    }
    scored = df.select(
        *(
            build_prediction_column(model).alias(aliases[model.model_id])
            for model in paired_models
        )
    )
    pair_structs = array(
        f"struct({a}L AS model_a, {b}L AS model_b, {aliases[a]} AS prediction_a, {aliases[b]} AS prediction_b)"
        for a, b in pairs
    )
    counts = aggregate(scored, scored.columns, n_lines="count(*)").selectExpr(
        f"inline({pair_structs})", "n_lines"
    )
    non_null_counts = counts.where(
        "prediction_a IS NOT NULL AND prediction_b IS NOT NULL"
    )
    return aggregate(
        non_null_counts,
        ["model_a", "model_b", "prediction_a", "prediction_b"],
        n_lines="sum(n_lines)",
    )


def _compute_margins(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return ``margin`` and ``is_positive`` per model and example. The positive label is the one at class index 1."""
    model_ids = constant_array((model.model_id for model in models), "BIGINT")
    positive_labels = constant_array((model.labels[1] for model in models), "DOUBLE")
    is_positive = f"label = map_from_arrays({model_ids}, {positive_labels})[model_id]"
    return score_all_models(examples, models).selectExpr(
        "model_id", "margin", f"{is_positive} AS is_positive"
    )


def _model_ids(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    return create_local_dataframe(
        examples.sparkSession,
        [(model.model_id,) for model in models],
        "model_id bigint",
    )
