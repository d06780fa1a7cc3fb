"""Score a backlog incrementally by day, so an interrupted run loses only the days being written."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from featurelab.frames import collect_bounded, run_concurrently
from featurelab.functions.splits import timestamp_ntz_literal
from featurelab.functions.sql import is_in
from featurelab.jobs.prediction import parse_scoring_lines
from featurelab.jobs.tally import RowCounter
from featurelab.models.model import Model
from featurelab.operators.scoring import can_score_sql, score_all_models
from featurelab.sources import storage
from featurelab.sources.predictions import read_predictions

log = logging.getLogger(__name__)

COMPLETION_MARKER_DIR = "_finished"
MAX_DAYS = 100_000


def get_arrival_days(lines: DataFrame) -> list[date]:
    """Return the distinct UTC arrival dates in ascending order."""
    days = lines.selectExpr("DATE(arrived_at)").distinct()
    return sorted(day for (day,) in collect_bounded(days, MAX_DAYS, "days"))


def get_completed_days(spark: SparkSession, output_path: str) -> set[date]:
    marker_names = storage.list_names(
        spark, storage.join(output_path, COMPLETION_MARKER_DIR)
    )
    return {date.fromisoformat(name.removesuffix(".json")) for name in marker_names}


def score_backlog(
    lines: DataFrame,
    models: Sequence[Model],
    output_path: str,
    days: Sequence[date] | None = None,
    *,
    days_per_write: int = 7,
) -> list[date]:
    """Score the pending dates in ``days`` (default: all arrival dates) and return them.

    Output is JSON Lines, partitioned as ``model_id=.../arrival_day=...``. A day is complete once its marker,
    ``_finished/<day>.json``, records the row count per model. Completed days are never rewritten, and partial output
    from incomplete days is overwritten. A larger ``days_per_write`` means fewer scans but more work lost on failure.
    """
    spark = lines.sparkSession
    storage.make_folder(spark, output_path)
    pending_days = sorted(
        set(get_arrival_days(lines) if days is None else days)
        - get_completed_days(spark, output_path)
    )
    if not models:
        return []
    for batch in batched(pending_days, days_per_write):
        _score_days(lines, models, output_path, batch)
    return pending_days


def read_backlog(
    spark: SparkSession, output_path: str, *, is_classifier: bool
) -> DataFrame:
    """Read the predictions for completed days, including the ``arrival_day`` column."""
    predictions = read_predictions(
        spark, output_path, is_classifier=is_classifier, keys=["arrival_day date"]
    )
    return predictions.where(
        _arrival_day_filter(get_completed_days(spark, output_path))
    )


def _arrival_day_filter(days: Iterable[date]) -> str:
    return is_in("arrival_day", (f"DATE '{day}'" for day in days))


def _score_days(
    lines: DataFrame, models: Sequence[Model], output_path: str, days: Sequence[date]
) -> None:
    # A timestamp range can be pushed down to skip Parquet row groups; a list of dates cannot.
    lines_in_range = lines.where(
        f"arrived_at >= {timestamp_ntz_literal(days[0])} AND arrived_at < {timestamp_ntz_literal(days[-1] + timedelta(days=1))}"
    )
    batch_lines = lines_in_range.selectExpr(
        "*", "DATE(arrived_at) AS arrival_day"
    ).where(_arrival_day_filter(days))
    parsed = parse_scoring_lines(models, batch_lines).select(
        "arrival_day", "line_id", "features"
    )

    counter = RowCounter(
        {
            (
                day,
                model.model_id,
            ): f"{_arrival_day_filter([day])} AND {can_score_sql(model)}"
            for day in days
            for model in models
        }
    )
    scored = score_all_models(counter.watch(parsed), models)
    records = scored.select(
        "model_id", "arrival_day", "line_id", "prediction", "probability"
    )
    writer = records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("model_id", "arrival_day").json(output_path)
    counts = counter.counts()

    def write_completion_marker(day: date) -> None:
        n_scored = {model.model_id: counts[day, model.model_id] for model in models}
        marker_json = json.dumps({"arrival_day": day.isoformat(), "n_scored": n_scored})
        storage.write_text(
            lines.sparkSession,
            storage.join(output_path, COMPLETION_MARKER_DIR, f"{day}.json"),
            marker_json + "\n",
        )
        log.info("finished %s; rows by model: %s", day, n_scored)

    run_concurrently(lines.sparkSession, write_completion_marker, days)
