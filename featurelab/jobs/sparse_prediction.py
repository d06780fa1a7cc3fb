"""Score unlabelled sparse text using models saved with their feature lists."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from featurelab.errors import RequestError
from featurelab.functions.batch_scoring import (
    score_dense_features,
    score_sparse_features,
)
from featurelab.functions.sparse_vectors import dense_values
from featurelab.jobs.prediction import get_line_key_columns
from featurelab.jobs.selection import read_report
from featurelab.jobs.tally import RowCounter
from featurelab.models.model import Model
from featurelab.sources import storage
from featurelab.sources.lines import IS_INVALID, IS_VALID, read_lines
from featurelab.sources.model_store import ModelFolder, load_models
from featurelab.sources.sparse import parse_unlabelled_sparse

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = (
    "model_name string, line_id bigint, prediction double, probability array<double>"
)


@dataclass(frozen=True)
class SparseScoringSummary:
    """Scored row counts by model name, and the number of invalid lines."""

    n_scored: dict[str, int]
    n_invalid: int


def predict_sparse(
    spark: SparkSession,
    data_path: str,
    model_folders: Sequence[ModelFolder],
    predictions_path: str,
) -> SparseScoringSummary:
    """Score sparse lines (e.g. ``7:1 52:3``) from text files or a table in one scan, with at most one model per kind.

    Output is JSON Lines partitioned by ``model_name`` and overwrites any existing output. Each model ignores features
    that are not in its feature list. Invalid lines are skipped and counted.
    """
    models_with_features = [
        _load_model_and_features(spark, folder) for folder in model_folders
    ]
    model_names = [model.name for model, _ in models_with_features]
    if not model_names or len(set(model_names)) < len(model_names):
        raise RequestError(
            f"sparse lines are scored with one or more models of different kinds, not with {model_names}"
        )

    counter = RowCounter({"valid": IS_VALID, "invalid": IS_INVALID})
    key_columns = get_line_key_columns(spark, data_path)
    parsed = parse_unlabelled_sparse(read_lines(spark, data_path)).select(
        *key_columns, "reason", "features", "feature_values"
    )
    records = (
        counter.watch(parsed)
        .where(IS_VALID)
        .select(
            *key_columns,
            inline(
                array(*(_prediction_struct(*pair) for pair in models_with_features))
            ),
        )
    )
    storage.write_folder(records, predictions_path, "json", "model_name")

    counts = counter.counts()
    log.info(
        "scored %d rows with each of %s; left out %d invalid lines",
        counts["valid"],
        model_names,
        counts["invalid"],
    )
    return SparseScoringSummary(
        dict.fromkeys(model_names, counts["valid"]), counts["invalid"]
    )


def _load_model_and_features(
    spark: SparkSession, folder: ModelFolder
) -> tuple[Model, list[int]]:
    (model,) = load_models(spark, folder.model_path, labels_path=folder.labels_path)
    (features,) = read_report(spark, folder.features_path).values()
    if max(len(features), 1) != max(model.n_features, 1):
        raise RequestError(
            f"{folder.path} must hold a model and a list of just its features"
        )
    return model, features


def _prediction_struct(model: Model, features: list[int]) -> Column:
    if model.trees:
        result = score_dense_features(
            [model], lit(1), expr(dense_values(features or [0]))
        )
    else:
        result = score_sparse_features(model, features)
    fields = (result[name].alias(name) for name in ("prediction", "probability"))
    return struct(lit(model.name).alias("model_name"), *fields)
