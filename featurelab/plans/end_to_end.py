"""End-to-end training and prediction. The two stages share state only through saved files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from featurelab import cli
from featurelab.errors import NoExamplesError
from featurelab.frames import aggregate, run_concurrently
from featurelab.jobs.prediction import score_all
from featurelab.jobs.training import save_training
from featurelab.models.catalogue import CLASSIFIERS, MODEL_KINDS, REGRESSORS
from featurelab.models.model import Model
from featurelab.models.recipe import TrainingConfig
from featurelab.operators.examples import TRAINING_COLUMNS
from featurelab.operators.training import TrainingResult, fit_models
from featurelab.plans.tables import N_FEATURES, Workspace
from featurelab.sources import storage
from featurelab.sources.lines import write_lines
from featurelab.sources.model_store import ModelFolder, load_models
from featurelab.sources.predictions import read_predictions


def train_then_predict_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the naive Bayes ``train`` and ``predict`` commands on text files and aggregate the JSON Lines output.

    Returns the row count and mean class probabilities for each predicted label.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    training_path, scoring_path, predictions_path = map(
        workspace.output, ("training_text", "scoring_text", "predictions")
    )
    write_lines(workspace.lines("class_lines"), training_path)
    write_lines(workspace.lines("score_lines"), scoring_path)

    folder = workspace.model_folder()
    model_args = [folder.model_path, "naive_bayes", folder.labels_path]
    try:
        cli.execute(
            spark,
            cli.parse(
                ["train", training_path, *model_args, "{}", f"--features={N_FEATURES}"]
            ),
        )
    except NoExamplesError:
        storage.make_folder(spark, predictions_path)
    else:
        cli.execute(
            spark, cli.parse(["predict", scoring_path, *model_args, predictions_path])
        )

    predictions_df = read_predictions(spark, predictions_path, is_classifier=True)
    probabilities_df = predictions_df.selectExpr(
        "prediction", "posexplode(probability) AS (place, share)"
    )
    class_means_df = aggregate(
        probabilities_df, ["prediction", "place"], n_rows="count(*)", mean="avg(share)"
    )
    means_sql = "sort_array(collect_list(struct(place, mean))).mean"
    return aggregate(
        class_means_df, ["prediction"], n_rows="max(n_rows)", mean_probability=means_sql
    )


def train_then_predict_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the four classifiers, then reload them and score the unlabelled rows with each."""
    return _train_then_predict(
        Workspace(spark, data_dir, output_dir), "class_lines", CLASSIFIERS
    )


def train_then_predict_regressors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the four regressors, then reload them and score the unlabelled rows with each."""
    return _train_then_predict(
        Workspace(spark, data_dir, output_dir), "regress_lines", REGRESSORS
    )


def _train_then_predict(
    workspace: Workspace, table: str, model_names: Sequence[str]
) -> DataFrame:
    def load_model(folder: ModelFolder) -> Model:
        return load_models(
            workspace.spark, folder.model_path, model_names, folder.labels_path
        )[0]

    models = run_concurrently(
        workspace.spark, load_model, _train_and_save(workspace, table, model_names)
    )
    score_all(
        workspace.spark,
        workspace.path("score_lines"),
        models,
        workspace.output("predictions"),
    )
    predictions_df = read_predictions(
        workspace.spark,
        workspace.output("predictions"),
        is_classifier=MODEL_KINDS[model_names[0]].is_classifier,
    )
    model_name_col = get(lit(list(model_names)), col("model_id").cast("int"))
    return predictions_df.select(model_name_col.alias("model_name"), "*").drop(
        "model_id"
    )


def _train_and_save(
    workspace: Workspace, table: str, model_names: Sequence[str]
) -> list[ModelFolder]:
    def save_model(training_result: TrainingResult) -> ModelFolder:
        folder = workspace.model_folder(training_result.model.name)
        save_training(workspace.spark, training_result, *folder.paths)
        return folder

    configs = [TrainingConfig.parse(name).multinomial() for name in model_names]
    return run_concurrently(
        workspace.spark,
        save_model,
        fit_models(workspace.parsed(table).select(*TRAINING_COLUMNS), configs),
    )
