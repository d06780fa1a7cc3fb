"""Incremental naive Bayes training on a stream of labelled lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from featurelab.frames import collect_bounded
from featurelab.models.recipe import TrainingConfig
from featurelab.operators.labels import MAX_LABELS
from featurelab.operators.naive_bayes import sum_features, build_model_from_totals
from featurelab.operators.scoring import HAS_NEGATIVE_FEATURE
from featurelab.sources import storage
from featurelab.sources.lines import IS_VALID
from featurelab.sources.model_store import ModelFolder, save_model
from featurelab.sources.tabbed import TabbedLayout, parse_tabbed
from featurelab.sources.versions import VersionStore
from featurelab.streaming.inbox import start


def track_naive_bayes(
    lines_df: DataFrame,
    layout: TabbedLayout,
    output_path: str,
    params: str = "{}",
    interval: str | None = None,
) -> StreamingQuery:
    """Save a model trained on all lines so far after each micro-batch; see ``get_latest_model_folder``.

    The state is a count and a vector of feature sums per label. New lines can change the label order, so a model and
    its label file are published in the same snapshot.
    """
    config = TrainingConfig.parse("naive_bayes", params)

    def publish_model(state_df: DataFrame, _: int) -> None:
        spark = state_df.sparkSession
        label_rows = collect_bounded(state_df.orderBy("label"), MAX_LABELS, "labels")
        if not label_rows:
            return
        label_counts = {row.label: row.n_lines for row in label_rows}
        model = build_model_from_totals(
            config,
            label_counts,
            {row.label: row.totals.toArray() for row in label_rows},
        )
        with _get_version_store(spark, output_path).snapshot() as path:
            save_model(spark, model, *ModelFolder(path).paths)

    examples_df = parse_tabbed(lines_df, layout).where(
        f"{IS_VALID} AND NOT {HAS_NEGATIVE_FEATURE}"
    )
    totals = sum_features(config, col("features"))
    state_df = examples_df.groupBy("label").agg(
        count("*").alias("n_lines"), totals.alias("totals")
    )
    return start(
        state_df.writeStream.outputMode("complete").foreachBatch(publish_model),
        output_path,
        interval,
    )


def get_latest_model_folder(
    spark: SparkSession, output_path: str
) -> ModelFolder | None:
    """Return the folder with the latest model and label file for the prediction job, or ``None`` if there is none."""
    path = _get_version_store(spark, output_path).latest_snapshot()
    return ModelFolder(path) if path else None


def _get_version_store(spark: SparkSession, output_path: str) -> VersionStore:
    return VersionStore(spark, storage.join(output_path, "models"))
