"""Training job: fit a named model to labelled text and save it with its label file."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from featurelab.functions.sparse_vectors import ROW_COUNT_FEATURE
from featurelab.models.recipe import TrainingConfig
from featurelab.operators import naive_bayes
from featurelab.operators.examples import TRAINING_COLUMNS
from featurelab.operators.scoring import NEGATIVE_FEATURE
from featurelab.operators.training import TrainingResult, fit
from featurelab.sources.lines import IS_VALID, read_lines
from featurelab.sources.model_store import save_model
from featurelab.sources.sparse import BINARY_LABELS, parse_sparse
from featurelab.sources.storage import checkpoint
from featurelab.sources.tabbed import TabbedLayout, infer_layout, parse_tabbed

log = logging.getLogger(__name__)


def train(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    model_name: str,
    labels_path: str | None = None,
    params: str = "{}",
    *,
    layout: TabbedLayout | None = None,
    labels: Sequence[float] | None = None,
    multinomial: bool = False,
    strict: bool = False,
) -> TrainingResult:
    """Fit ``model_name`` to TSV lines (features, label, weight) and save it, overwriting any existing model.

    ``data_path`` points to text files or a table of lines. ``params`` is a JSON object of overrides, validated before
    any data is read; it may also include the estimator's memory, checkpoint and solver settings. Unknown keys log a
    warning, or raise an error if ``strict``.

    Unusable lines are skipped and counted, as are lines whose label is not in ``labels``, if given. If ``layout`` is
    omitted, the most common line width is used. A classifier's labels are written to ``labels_path``, most frequent
    first. Logistic models are multinomial if there are three or more labels or ``multinomial`` is set.
    """
    config = _parse_request(model_name, params, strict)
    lines = read_lines(spark, data_path)
    layout = layout or infer_layout(lines)
    parsed = parse_tabbed(
        lines, replace(layout, labels=tuple(labels)) if labels else layout
    ).select(*TRAINING_COLUMNS)
    result = fit(parsed, config.multinomial() if multinomial else config)
    save_training(spark, result, model_path, labels_path)
    return result


def save_training(
    spark: SparkSession,
    result: TrainingResult,
    model_path: str,
    labels_path: str | None,
) -> None:
    """Save a trained model and log how many lines were used and skipped."""
    save_model(spark, result.model, model_path, labels_path)
    model_name = result.model.name
    skipped_counts = result.left_out or "none"
    log.info(
        "trained %s on %d lines and saved it to %s; left out: %s",
        model_name,
        result.n_lines,
        model_path,
        skipped_counts,
    )


def train_sparse_naive_bayes(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    labels_path: str | None = None,
    params: str = "{}",
    *,
    labels: Sequence[float] | None = BINARY_LABELS,
) -> tuple[TrainingResult, DataFrame]:
    """Like ``train`` for ``naive_bayes``, but for sparse text with too many features to store as dense columns.

    Also returns the ``total`` per ``label`` and ``feature`` used to build the model. The Bernoulli model treats a
    negative value as a present feature; the multinomial model skips lines with negative values.
    """
    config = _parse_request("naive_bayes", params)
    result, totals = fit_sparse_naive_bayes(
        parse_sparse(read_lines(spark, data_path), labels), config
    )
    save_training(spark, result, model_path, labels_path)
    return result, totals


def fit_sparse_naive_bayes(
    parsed: DataFrame, config: TrainingConfig
) -> tuple[TrainingResult, DataFrame]:
    """Fit naive Bayes in one pass over ``parse_sparse`` output, counting skipped lines as rows with no features."""
    is_negative = f"{config.settings['modelType'] == 'multinomial'} AND array_min(feature_values) < 0"
    flagged = parsed.selectExpr(
        "*", f"coalesce(reason, IF({is_negative}, '{NEGATIVE_FEATURE}', NULL)) AS fault"
    )
    rows = flagged.selectExpr(
        "fault AS reason",
        "IF(fault IS NULL, label, NULL) AS label",
        *(
            f"IF(fault IS NULL, {name}, array()) AS {name}"
            for name in ("features", "feature_values")
        ),
    )
    aggregated = checkpoint(naive_bayes.sum_sparse_features(rows, config, "reason"))
    totals = aggregated.where(IS_VALID).drop("reason")
    model = naive_bayes.build_model_from_sparse_totals(totals, config)
    line_counts = aggregated.where(f"feature = {ROW_COUNT_FEATURE}").collect()
    label_counts = {row.label: int(row.total) for row in line_counts if not row.reason}
    skipped_counts = {row.reason: int(row.total) for row in line_counts if row.reason}
    return (
        TrainingResult(model, sum(label_counts.values()), label_counts, skipped_counts),
        totals,
    )


def _parse_request(
    model_name: str, params: str, strict: bool = False
) -> TrainingConfig:
    config = TrainingConfig.parse(model_name, params, strict=strict, with_unlisted=True)
    if config.ignored:
        log.warning(
            "%s has no parameter named %s",
            model_name,
            ", ".join(map(repr, config.ignored)),
        )
    return config
