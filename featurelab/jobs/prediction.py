"""Prediction job: score TSV input with saved models and write the results as JSON Lines."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featurelab.errors import InputError, RequestError
from featurelab.jobs.tally import RowCounter
from featurelab.models.catalogue import get_model_kind
from featurelab.models.model import Model
from featurelab.operators.scoring import (
    HAS_NEGATIVE_FEATURE,
    INVALID_LINE,
    NEGATIVE_FEATURE,
    SCORED,
    UNSCORED,
    can_score_sql,
    score_with_requested_model,
    score_all_models,
)
from featurelab.sources import storage
from featurelab.sources.lines import fixed_file_splits, is_parquet, read_lines
from featurelab.sources.model_store import (
    DEFAULT_N_FEATURES,
    load_in_groups,
    read_model_table,
)
from featurelab.sources.predictions import route_predictions
from featurelab.sources.tabbed import TabbedLayout, parse_tabbed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringSummary:
    """Scored row counts by model id, and skipped line counts by status."""

    n_scored: dict[int, int]
    left_out: dict[str, int]


def predict(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    model_name: str,
    labels_path: str | None,
    predictions_path: str,
    *,
    missing_ok: bool = False,
    relabel: bool = False,
    numbered: bool = False,
) -> ScoringSummary:
    """Score every line of ``data_path`` with each model named ``model_name`` at ``model_path``; see ``score_all``.

    Classifiers predict the labels they were saved with. If ``model_path`` contains a single classifier, a conflicting
    label file at ``labels_path`` is rejected unless ``relabel`` is set to override the saved labels. An unknown model
    name is always an error; a path with no models of that kind is an error unless ``missing_ok`` is set. Scoring takes
    multiple passes if the models are too numerous or too large for one.
    """
    model_groups = load_in_groups(
        spark,
        model_path,
        get_model_kind(model_name).name,
        labels_path=labels_path,
        relabel=relabel,
    )
    first_group = next(model_groups, [])
    if not first_group and not missing_ok:
        kinds = (
            read_model_table(spark, model_path)
            .select("model_name")
            .distinct()
            .collect()
        )
        available_names = ", ".join(sorted(name for (name,) in kinds))
        raise RequestError(
            f"{model_path} holds no {model_name} model, only: {available_names or 'nothing'}"
        )
    return _score_groups(
        spark, data_path, chain([first_group], model_groups), predictions_path, numbered
    )


def score_all(
    spark: SparkSession,
    data_path: str,
    models: Sequence[Model],
    predictions_path: str,
    *,
    numbered: bool = False,
) -> ScoringSummary:
    """Score text files or a table of lines with all ``models`` in one scan, overwriting any existing output.

    Output is JSON Lines partitioned by ``model_id``, with ``line_id``, ``prediction`` and, for classifiers,
    ``probability``. Text files have no ids of their own, so their lines are also identified by ``file_name`` and
    ``block`` (see ``read_lines``). If ``numbered``, ``line_no`` replaces ``block`` at the cost of a second scan. Lines
    that cannot be scored are skipped and counted.
    """
    return _score_groups(spark, data_path, [models], predictions_path, numbered)


def get_line_key_columns(
    spark: SparkSession, data_path: str, numbered: bool = False
) -> list[str]:
    """Return the key columns that link a prediction to its input line."""
    return (
        ["line_id"]
        if is_parquet(spark, data_path)
        else ["line_id", "file_name", "line_no" if numbered else "block"]
    )


def _score_groups(
    spark: SparkSession,
    data_path: str,
    model_groups: Iterable[Sequence[Model]],
    predictions_path: str,
    numbered: bool,
) -> ScoringSummary:
    key_columns = get_line_key_columns(spark, data_path, numbered)
    n_scored = {}
    skipped_counts = {}
    with fixed_file_splits(spark):
        lines = read_lines(spark, data_path, numbered=numbered)
        for models in model_groups:
            # Count lines before the per-model fan-out, so the cost of counting does not grow with the number of models.
            skip_conditions = {INVALID_LINE: "features IS NULL"}
            if any(model.takes_counts for model in models):
                skip_conditions[NEGATIVE_FEATURE] = HAS_NEGATIVE_FEATURE
            counter = RowCounter(
                skip_conditions
                | {model.model_id: can_score_sql(model) for model in models}
            )
            scored = score_all_models(
                counter.watch(
                    parse_scoring_lines(models, lines).select(*key_columns, "features")
                ),
                models,
            )
            records = scored.select(
                "model_id", *key_columns, "prediction", "probability"
            )
            _write_json(records, predictions_path, "model_id", is_first=not n_scored)

            counts = counter.counts()
            skipped_counts |= {
                reason: counts[reason] for reason in skip_conditions if counts[reason]
            }
            for model in models:
                n_scored[model.model_id] = counts[model.model_id]
                log.info(
                    "scored %d rows with %s model %d",
                    counts[model.model_id],
                    model.name,
                    model.model_id,
                )
    log.info("left out: %s", skipped_counts or "none")
    return ScoringSummary(n_scored, skipped_counts)


def _write_json(
    records: DataFrame, path: str, partition_by: str, *, is_first: bool
) -> None:
    """Write partitioned JSON, overwriting on a job's first pass and appending on later passes."""
    if is_first:
        storage.write_folder(records, path, "json", partition_by)
    else:
        records.write.mode("append").partitionBy(partition_by).json(path)


def score_by_model_id(
    spark: SparkSession,
    data_path: str,
    model_groups: Iterable[Sequence[Model]],
    output_path: str,
) -> dict[str, int]:
    """Score each line of a table with the model specified by its ``model_id``, and return line counts by status.

    Each line is written once as JSON: to ``folder=model_<id>`` if scored, otherwise to ``folder=quarantine``. Existing
    output is overwritten. ``model_groups`` must be in ascending id order, as returned by ``load_in_groups``. Each group
    takes one pass that parses only the lines in its id range; the last pass also handles all remaining lines.
    """
    lines, counts, model_groups = (
        read_lines(spark, data_path),
        dict.fromkeys((SCORED, *UNSCORED), 0),
        iter(model_groups),
    )
    for group_index, (models, next_group) in enumerate(
        pairwise(chain([next(model_groups, [])], model_groups, [None]))
    ):
        in_id_range = (
            col("model_id") < next_group[0].model_id if next_group else lit(True)
        )
        counter = RowCounter({status: f"status = '{status}'" for status in counts})
        records = counter.watch(
            route_predictions(
                score_with_requested_model(
                    parse_scoring_lines(models, lines.where(in_id_range)), models
                )
            )
        )
        _write_json(records, output_path, "folder", is_first=group_index == 0)
        counts = {
            status: counts[status] + n_lines
            for status, n_lines in counter.counts().items()
        }
        lines = lines.where(~in_id_range.eqNullSafe(True))
    log.info("lines by status: %s", counts)
    return counts


def parse_scoring_lines(models: Sequence[Model], lines: DataFrame) -> DataFrame:
    """Parse batch or streaming scoring lines using the feature count that ``models`` expect."""
    widths = {model.n_features for model in models} or {DEFAULT_N_FEATURES}
    if len(widths) > 1:
        raise InputError(
            f"models that take {sorted(widths)} features cannot score the same lines"
        )
    return parse_tabbed(lines, TabbedLayout(widths.pop(), labelled=False))
