"""Streaming jobs that score incoming lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featurelab.frames import aggregate
from featurelab.functions.splits import truncate_to_hour
from featurelab.jobs.prediction import parse_scoring_lines
from featurelab.models.model import Model
from featurelab.operators.scoring import score_all_models_with_status, score_all_models
from featurelab.sources import storage
from featurelab.sources.predictions import read_routed_predictions, route_predictions
from featurelab.sources.versions import KeyedTable, VersionStore
from featurelab.streaming.inbox import start

HOURLY_SCHEMA = (
    "model_id bigint, hour_start timestamp_ntz, prediction double, n_lines bigint"
)


def append_predictions(
    lines_df: DataFrame,
    models: Sequence[Model],
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each model's predictions as JSON lines and quarantine invalid lines; see ``read_appended_predictions``.

    Both outputs share one file sink, so each line is parsed once and each batch is committed atomically, exactly once.
    """
    routed_df = route_predictions(
        score_all_models_with_status(parse_scoring_lines(models, lines_df), models)
    )
    writer = (
        routed_df.writeStream.format("json")
        .partitionBy("folder")
        .option("path", storage.join(output_path, "lines"))
    )
    return start(writer, output_path, interval)


def read_appended_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the committed output of ``append_predictions``. ``folder`` is ``model_<id>`` or ``quarantine``."""
    return read_routed_predictions(spark, storage.join(output_path, "lines"))


def count_predictions_by_hour(
    lines_df: DataFrame,
    models: Sequence[Model],
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly prediction counts by event time, falling back to arrival time; see ``get_hourly_counts_table``.

    There is no watermark because late data must not be dropped; the state is only a count per model, hour and label.
    Each micro-batch upserts its changed counts into the stored table.
    """
    scored_df = score_all_models(parse_scoring_lines(models, lines_df), models)
    with_hour_df = scored_df.selectExpr(
        "*", f"{truncate_to_hour('coalesce(written_at, arrived_at)')} AS hour_start"
    )
    counts_df = aggregate(
        with_hour_df, ["model_id", "hour_start", "prediction"], n_lines="count(*)"
    )
    writer = counts_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: get_hourly_counts_table(
            updates_df.sparkSession, output_path
        ).merge(updates_df)
    )
    return start(writer, output_path, interval)


def get_hourly_counts_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the hourly counts table. Counts only increase, so keeping the highest makes batch retries idempotent."""
    return KeyedTable(
        VersionStore(spark, storage.join(output_path, "counts")),
        HOURLY_SCHEMA,
        keys=["model_id", "hour_start", "prediction"],
        order=["n_lines"],
        sort_key="STRING(struct(hour_start, model_id, prediction))",
    )
