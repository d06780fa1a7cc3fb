"""Plans that replay stored tables through the streaming jobs in batches, restarting the job after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featurelab.frames import create_local_dataframe
from featurelab.operators.model_tables import naive_bayes_weights
from featurelab.plans.tables import LAYOUTS, Workspace
from featurelab.sources.model_store import MODEL_SCHEMA, read_model_table
from featurelab.sources.predictions import QUARANTINE
from featurelab.streaming.inbox import StreamingJob, replay
from featurelab.streaming.naive_bayes import get_latest_model_folder, track_naive_bayes
from featurelab.streaming.predictions import (
    append_predictions,
    count_predictions_by_hour,
    get_hourly_counts_table,
    read_appended_predictions,
)
from featurelab.streaming.relevance import read_latest_relevance, track_relevance


def stream_predict_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming lines with the saved decision trees and return all appended predictions."""
    workspace = Workspace(spark, data_dir, output_dir)
    models = workspace.models("tree_classifier")
    output_path = workspace.output()
    _replay(
        workspace,
        "score_lines",
        lambda lines: append_predictions(lines, models, output_path),
    )
    predictions = read_appended_predictions(spark, output_path).where(
        col("folder") != QUARANTINE
    )
    return predictions.select("model_id", "line_id", "prediction", "probability")


def stream_prediction_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the saved logistic models' predictions by hour and label. A shift in the distribution suggests drift."""
    workspace = Workspace(spark, data_dir, output_dir)
    models = workspace.models("logistic")
    output_path = workspace.output()
    _replay(
        workspace,
        "score_lines",
        lambda lines: count_predictions_by_hour(lines, models, output_path),
    )
    return get_hourly_counts_table(spark, output_path).read()


def stream_feature_relevance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update sparse feature relevance as lines arrive and return the latest published scores."""
    workspace = Workspace(spark, data_dir, output_dir)
    _replay(
        workspace,
        "sparse_lines",
        lambda lines: track_relevance(lines, workspace.output()),
    )
    return read_latest_relevance(spark, workspace.output())


def stream_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally train naive Bayes as labelled lines arrive and return the weights of the latest saved model."""
    workspace = Workspace(spark, data_dir, output_dir)
    layout = LAYOUTS["class_lines"]
    output_path = workspace.output()
    _replay(
        workspace,
        "class_lines",
        lambda lines: track_naive_bayes(lines, layout, output_path),
    )
    folder = get_latest_model_folder(spark, output_path)
    model_df = (
        read_model_table(spark, folder.model_path)
        if folder
        else create_local_dataframe(spark, [], MODEL_SCHEMA)
    )
    return naive_bayes_weights(model_df)


def _replay(workspace: Workspace, table: str, job: StreamingJob) -> None:
    replay(workspace.lines(table), workspace.output("inbox"), job)
