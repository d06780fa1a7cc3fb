"""Score unlabelled rows with the saved models. Plans that write output read their results back from those files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.frames import aggregate
from featurelab.functions.formulas import POSITIVE_PROBABILITY
from featurelab.jobs import current_predictions
from featurelab.jobs.backlog import get_arrival_days, read_backlog, score_backlog
from featurelab.jobs.prediction import predict, score_by_model_id
from featurelab.models.catalogue import MODEL_KINDS
from featurelab.operators.feeds import prediction_quantiles, top_lines
from featurelab.operators.scoring import score_all_models
from featurelab.plans.tables import Workspace
from featurelab.sources.lines import build_arrival_period_filters
from featurelab.sources.predictions import read_predictions, read_routed_predictions

N_TOP_LINES = 20
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
N_UPSERT_BATCHES = 3


def predict_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a label and both class probabilities for every valid row with each saved logistic model."""
    return _predict(Workspace(spark, data_dir, output_dir), "logistic")


def predict_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a value for every valid row with each saved linear model."""
    return _predict(Workspace(spark, data_dir, output_dir), "linear")


def predict_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict labels and probabilities for valid rows without negative features, using each saved naive Bayes model."""
    return _predict(Workspace(spark, data_dir, output_dir), "naive_bayes")


def predict_tree_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid rows with each saved decision tree, returning the leaf's majority label and class probabilities."""
    return _predict(Workspace(spark, data_dir, output_dir), "tree_classifier")


def predict_forest_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid rows with each saved random forest, returning a label and probabilities averaged across trees."""
    return _predict(Workspace(spark, data_dir, output_dir), "forest_classifier")


def predict_tree_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid rows with each saved regression tree, returning the leaf value."""
    return _predict(Workspace(spark, data_dir, output_dir), "tree_regressor")


def predict_forest_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid rows with each saved regression forest, returning the mean leaf value across trees."""
    return _predict(Workspace(spark, data_dir, output_dir), "forest_regressor")


def predict_boosted_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid rows with each saved gradient-boosted model, returning the weighted sum of leaf values."""
    return _predict(Workspace(spark, data_dir, output_dir), "boosted_regressor")


def predict_requested_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each row with the model specified by its ``model_id``. Every input row is returned with a ``status``."""
    workspace = Workspace(spark, data_dir, output_dir)
    score_by_model_id(
        spark,
        workspace.path("score_lines"),
        workspace.model_groups(*MODEL_KINDS),
        workspace.output("lines"),
    )
    return read_routed_predictions(spark, workspace.output("lines")).select(
        "line_id", "model_id", "status", "prediction", "probability"
    )


def top_scored_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows by positive-class probability for each feed and saved logistic model."""
    workspace = Workspace(spark, data_dir)
    examples_df = workspace.examples("score_lines")
    top_df = workspace.report_on(
        lambda models: top_lines(score_all_models(examples_df, models), N_TOP_LINES),
        "logistic",
    )
    return top_df.selectExpr(
        "model_id",
        "feed_id",
        "rank",
        "line_id",
        f"{POSITIVE_PROBABILITY} AS probability",
    )


def approx_prediction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 5th, 50th and 95th prediction percentiles for each feed and saved linear model."""
    workspace = Workspace(spark, data_dir)
    examples_df = workspace.examples("score_lines")
    return workspace.report_on(
        lambda models: prediction_quantiles(
            score_all_models(examples_df, models), QUANTILES
        ),
        "linear",
    )


def upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert linear model predictions in batches by arrival period, keeping the latest predictions for each file."""
    workspace = Workspace(spark, data_dir, output_dir)
    lines_df = workspace.lines("score_lines")
    models = workspace.models("linear")
    table = current_predictions.open_table(
        spark, workspace.output("current_predictions")
    )
    for period_filter in build_arrival_period_filters(lines_df, N_UPSERT_BATCHES):
        current_predictions.apply_batch(table, lines_df.where(period_filter), models)
    return table.read().drop("arrived_at")


def resume_daily_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the backlog with the saved regression trees in two runs and aggregate the output by model and day.

    The first run processes the earlier half of the days. The second receives all days and skips the completed ones.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    lines_df = workspace.lines("score_lines")
    models = workspace.models("tree_regressor")
    output_path = workspace.output("daily_predictions")
    days = get_arrival_days(lines_df)
    score_backlog(lines_df, models, output_path, days[: len(days) // 2])
    score_backlog(lines_df, models, output_path, days)
    predictions_df = read_backlog(spark, output_path, is_classifier=False)
    return aggregate(
        predictions_df,
        ["model_id", "arrival_day"],
        n_scored="count(*)",
        mean_prediction="avg(prediction)",
    )


def _predict(workspace: Workspace, model_name: str) -> DataFrame:
    output_path = workspace.output("predictions")
    predict(
        workspace.spark,
        workspace.path("score_lines"),
        workspace.path("saved_models"),
        model_name,
        None,
        output_path,
        missing_ok=True,
    )
    return read_predictions(
        workspace.spark,
        output_path,
        is_classifier=MODEL_KINDS[model_name].is_classifier,
    )
