"""Evaluate saved models on newly labelled data and newly trained models on held-out data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from featurelab.frames import run_concurrently, create_local_dataframe
from featurelab.functions.splits import IS_TEST_ROW
from featurelab.jobs.training import save_training
from featurelab.models.catalogue import CLASSIFIERS, REGRESSORS
from featurelab.models.model import Model
from featurelab.models.recipe import TrainingConfig
from featurelab.operators import evaluation
from featurelab.operators.drift import input_drift
from featurelab.operators.examples import TRAINING_COLUMNS
from featurelab.operators.importance import feature_importance
from featurelab.operators.scoring import HAS_NEGATIVE_FEATURE, can_score_sql
from featurelab.operators.training import TrainingResult, fit_models
from featurelab.operators.tuning import tune_forest, tune_ridge
from featurelab.plans.tables import Workspace, get_labelled_table

THRESHOLD_PERCENTS = range(5, 100, 5)
N_PROBABILITY_BANDS = 10
N_DRIFT_BINS = 10
RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
FOREST_DEPTHS = (3, 5, 7)
FOREST_SIZES = (5, 10, 20)

IMPORTANCE_SCHEMA = """
    model_id bigint, feature int, n_lines bigint, base_error double, replaced_error double, importance double, rank int
"""


def evaluate_classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts for each saved classifier on the labelled table for its model type."""
    workspace = Workspace(spark, data_dir)

    def compute_confusion_counts(table: str) -> DataFrame:
        model_names = [
            name for name in CLASSIFIERS if get_labelled_table(name) == table
        ]
        return workspace.report_on(
            partial(evaluation.confusion_counts, workspace.examples(table)),
            *model_names,
        )

    return compute_confusion_counts("binary_lines").union(
        compute_confusion_counts("class_lines")
    )


def evaluate_regressor_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each saved regressor."""
    workspace = Workspace(spark, data_dir)
    return workspace.report_on(
        partial(evaluation.regression_errors, workspace.examples("regress_lines")),
        *REGRESSORS,
    )


def evaluate_logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each saved logistic model."""
    workspace = Workspace(spark, data_dir)
    return workspace.report_on(
        partial(evaluation.area_under_roc, workspace.examples("binary_lines")),
        "logistic",
    )


def logistic_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved logistic model's confusion counts at candidate decision thresholds from 5% to 95%."""
    workspace = Workspace(spark, data_dir)
    sweep_thresholds = partial(
        evaluation.threshold_sweep,
        workspace.examples("binary_lines"),
        percents=THRESHOLD_PERCENTS,
    )
    return workspace.report_on(sweep_thresholds, "logistic")


def evaluate_logistic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved logistic model's calibration in ten bins. Regularisation makes models underconfident."""
    workspace = Workspace(spark, data_dir)
    compute_calibration = partial(
        evaluation.calibration,
        workspace.examples("binary_lines"),
        n_bands=N_PROBABILITY_BANDS,
    )
    return workspace.report_on(compute_calibration, "logistic")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the predicted labels for each pair of saved classifiers of the same type."""
    workspace = Workspace(spark, data_dir)
    return evaluation.prediction_changes(
        workspace.examples("score_lines"), workspace.models(*CLASSIFIERS)
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by the increase in error when a feature is replaced by its mean."""
    workspace = Workspace(spark, data_dir)
    return workspace.report_on(
        partial(_compute_importances, workspace), *CLASSIFIERS, *REGRESSORS
    )


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure scoring input drift per feed and feature, relative to the multi-class training set."""
    workspace = Workspace(spark, data_dir)
    return input_drift(
        workspace.examples("class_lines"),
        workspace.examples("score_lines"),
        N_DRIFT_BINS,
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy of the four classifiers on the same rows, excluding any with a negative feature."""
    examples_df = (
        Workspace(spark, data_dir)
        .examples("class_lines")
        .where(f"NOT {HAS_NEGATIVE_FEATURE}")
    )
    return _compare_models(examples_df, CLASSIFIERS, evaluation.accuracy, "accuracy")


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test RMSE of the four regressors, trained on the same rows."""
    examples_df = Workspace(spark, data_dir).examples("regress_lines")
    return _compare_models(
        examples_df, REGRESSORS, evaluation.regression_errors, "rmse"
    )


def tune_linear_penalty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate five ridge penalties, then train and save the best model. Ties go to the stronger penalty."""
    workspace = Workspace(spark, data_dir, output_dir)
    training_result, rmse_by_penalty = tune_ridge(
        workspace.examples("regress_lines"), RIDGE_PENALTIES
    )
    _save_best_model(workspace, training_result)
    best_penalty = training_result.model.params["regParam"]
    rows = [
        (penalty, training_result.n_lines, rmse, penalty == best_penalty)
        for penalty, rmse in rmse_by_penalty.items()
    ]
    return create_local_dataframe(
        spark, rows, "penalty double, n_lines bigint, rmse double, is_best boolean"
    )


def tune_forest_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate depths and tree counts, then train and save the best model. Ties go to the smallest forest."""
    workspace = Workspace(spark, data_dir, output_dir)
    training_result, accuracies = tune_forest(
        workspace.examples("class_lines"), FOREST_DEPTHS, FOREST_SIZES
    )
    _save_best_model(workspace, training_result)
    best_params = (
        training_result.model.params["maxDepth"],
        training_result.model.params["numTrees"],
    )
    rows = [
        (*params, training_result.n_lines, accuracy, params == best_params)
        for params, accuracy in accuracies.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "max_depth int, num_trees int, n_lines bigint, accuracy double, is_best boolean",
    )


def _compute_importances(workspace: Workspace, models: Sequence[Model]) -> DataFrame:
    spark, models_by_dataset = workspace.spark, {}
    for model in models:
        # Group by table and filter so feature means cover only the rows a model can score.
        models_by_dataset.setdefault(
            (get_labelled_table(model.name), can_score_sql(model)), []
        ).append(model)

    def compute_group_importance(dataset_key: tuple[str, str]) -> DataFrame:
        table, filter_sql = dataset_key
        return feature_importance(
            workspace.examples(table).where(filter_sql), models_by_dataset[dataset_key]
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, compute_group_importance, models_by_dataset),
        create_local_dataframe(spark, [], IMPORTANCE_SCHEMA),
    )


def _compare_models(
    examples_df: DataFrame,
    model_names: Sequence[str],
    evaluate: Callable[[DataFrame, Sequence[Model]], DataFrame],
    metric: str,
) -> DataFrame:
    """Train the named models on four folds and evaluate on the fifth. Each line is parsed once, in its own split."""
    train_df = examples_df.where(f"NOT {IS_TEST_ROW}").select(*TRAINING_COLUMNS)
    training_results = fit_models(
        train_df, [TrainingConfig.parse(name).multinomial() for name in model_names]
    )
    test_df = examples_df.where(IS_TEST_ROW)
    metric_rows = evaluate(
        test_df, [result.model for result in training_results]
    ).collect()
    n_train = training_results[0].n_lines if training_results else 0
    n_test = metric_rows[0].n_lines if metric_rows else test_df.count()
    metric_by_model_id = {row.model_id: row[metric] for row in metric_rows}
    rows = [
        (name, n_train, n_test, metric_by_model_id.get(model_id))
        for model_id, name in enumerate(model_names)
    ]
    schema = f"model_name string, n_train bigint, n_test bigint, {metric} double"
    return create_local_dataframe(examples_df.sparkSession, rows, schema)


def _save_best_model(workspace: Workspace, training_result: TrainingResult) -> None:
    save_training(workspace.spark, training_result, *workspace.model_folder().paths)
