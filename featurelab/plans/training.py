"""Plans that each train a model through the training job. All results are computed from the saved model."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from featurelab.errors import NoExamplesError
from featurelab.frames import aggregate, run_concurrently, create_local_dataframe
from featurelab.functions.sql import constant_array
from featurelab.jobs.refresh import refresh_models
from featurelab.jobs.requests import train_requests
from featurelab.jobs.training import train, train_sparse_naive_bayes
from featurelab.models.catalogue import MODEL_KINDS
from featurelab.models.model import Model
from featurelab.models.recipe import APPLIED, IGNORED
from featurelab.operators.bindings import bind_requests
from featurelab.operators.evaluation import compute_errors
from featurelab.operators.model_tables import linear_coefficients, naive_bayes_weights
from featurelab.operators.scoring import score_all_models
from featurelab.operators.training import TrainingResult
from featurelab.plans.tables import LAYOUTS, Workspace, get_labelled_table
from featurelab.sources.model_store import load_models, read_model_table
from featurelab.sources.versions import VersionStore

WEIGHTED_PARAMS = '{"weightCol": "weight"}'
ELASTIC_NET_PARAMS = (
    '{"regParam": 0.5, "elasticNetParam": 0.5, "maxIter": 1000, "tol": 1e-10}'
)
BERNOULLI_PARAMS = '{"modelType": "bernoulli", "smoothing": 1.0}'
DEEP_ENTROPY_TREE_PARAMS = (
    '{"impurity": "entropy", "maxDepth": 8, "maxBins": 64, "minInstancesPerNode": 20}'
)
ABSOLUTE_LOSS_PARAMS = '{"lossType": "absolute", "stepSize": 0.5}'
UNLISTED_OVERRIDES = {
    "linear": {"solver": "normal", "maxMemoryInMB": 512},
    "forest_regressor": {"maxDepth": 10, "maxMemoryInMB": 512, "solver": "normal"},
    "boosted_regressor": {"checkpointInterval": 5, "maxMemoryInMB": 128},
}

REGRESSION_SCHEMA = "line_id bigint, label double, prediction double"
REGRESSION_WITH_LEAF_SCHEMA = (
    "line_id bigint, label double, leaf int, prediction double"
)
CLASSIFICATION_SCHEMA = f"{REGRESSION_SCHEMA}, probability array<double>"
CLASSIFICATION_WITH_LEAF_SCHEMA = (
    f"{REGRESSION_WITH_LEAF_SCHEMA}, probability array<double>"
)
COEFFICIENTS_SCHEMA = "feature int, coefficient double"
CLASS_WEIGHTS_SCHEMA = (
    "label double, feature int, n_lines bigint, log_prior double, log_weight double"
)
BERNOULLI_WEIGHTS_SCHEMA = (
    "label double, feature int, n_present bigint, log_prior double, log_weight double"
)


def train_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train binary logistic regression with the default L2 penalty and score the training set."""
    return _train_and_score(
        Workspace(spark, data_dir, output_dir),
        "binary_lines",
        "logistic",
        CLASSIFICATION_SCHEMA,
    )


def train_logistic_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``train_logistic``, using the last field as the sample weight. Excludes rows without a positive weight."""
    return _train_and_score(
        Workspace(spark, data_dir, output_dir),
        "binary_lines",
        "logistic",
        CLASSIFICATION_SCHEMA,
        WEIGHTED_PARAMS,
    )


def train_logistic_multiclass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train multinomial logistic regression on arbitrary labels and score the training set."""
    return _train_and_score(
        Workspace(spark, data_dir, output_dir),
        "class_lines",
        "logistic",
        CLASSIFICATION_SCHEMA,
    )


def train_tree_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a decision tree (Gini, max depth 5) and return each training row's leaf and class probabilities."""
    return _train_and_score(
        Workspace(spark, data_dir, output_dir),
        "class_lines",
        "tree_classifier",
        CLASSIFICATION_WITH_LEAF_SCHEMA,
    )


def train_tree_entropy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``train_tree_classifier``, with entropy impurity, max depth 8 and at least 20 rows per leaf."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _train_and_score(
        workspace,
        "class_lines",
        "tree_classifier",
        CLASSIFICATION_WITH_LEAF_SCHEMA,
        DEEP_ENTROPY_TREE_PARAMS,
    )


def train_forest_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest classifier with 20 trees and score the training set."""
    return _train_and_score(
        Workspace(spark, data_dir, output_dir),
        "class_lines",
        "forest_classifier",
        CLASSIFICATION_SCHEMA,
    )


def train_tree_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a regression tree (max depth 5) and return each training row's leaf and that leaf's mean label."""
    return _train_and_score(
        Workspace(spark, data_dir, output_dir),
        "regress_lines",
        "tree_regressor",
        REGRESSION_WITH_LEAF_SCHEMA,
    )


def train_forest_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest regressor with 20 trees and score the training set."""
    return _train_and_score(
        Workspace(spark, data_dir, output_dir),
        "regress_lines",
        "forest_regressor",
        REGRESSION_SCHEMA,
    )


def train_boosted_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a gradient-boosted regressor (20 trees, squared loss) and score the training set."""
    return _train_and_score(
        Workspace(spark, data_dir, output_dir),
        "regress_lines",
        "boosted_regressor",
        REGRESSION_SCHEMA,
    )


def train_boosted_absolute_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``train_boosted_regressor``, with absolute loss for robustness to outliers."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _train_and_score(
        workspace,
        "regress_lines",
        "boosted_regressor",
        REGRESSION_SCHEMA,
        ABSOLUTE_LOSS_PARAMS,
    )


def train_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train ridge regression with the default penalty and return its coefficients. Feature -1 is the intercept."""
    return _train_and_get_coefficients(Workspace(spark, data_dir, output_dir))


def train_linear_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``train_linear``, using the last field as the sample weight. Excludes rows without a positive weight."""
    return _train_and_get_coefficients(
        Workspace(spark, data_dir, output_dir), WEIGHTED_PARAMS
    )


def train_linear_elastic_net(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``train_linear``, with elastic net (L1 ratio 0.5), which zeroes uninformative features' coefficients."""
    return _train_and_get_coefficients(
        Workspace(spark, data_dir, output_dir), ELASTIC_NET_PARAMS
    )


def train_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train multinomial naive Bayes on rows with no negative features and return its priors and weights."""
    workspace = Workspace(spark, data_dir, output_dir)

    def build_output(result: TrainingResult) -> DataFrame:
        class_counts_sql = constant_array(
            (result.label_counts[label] for label in result.model.labels), "BIGINT"
        )
        return naive_bayes_weights(_read_saved_model_table(workspace)).selectExpr(
            "*", f"get({class_counts_sql}, class_index) AS n_lines"
        )

    return _train(
        workspace,
        "class_lines",
        "naive_bayes",
        "{}",
        build_output,
        CLASS_WEIGHTS_SCHEMA,
    )


def train_naive_bayes_bernoulli(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train Bernoulli naive Bayes on binarised sparse features and return the weights of the observed features."""
    workspace = Workspace(spark, data_dir, output_dir)
    folder = workspace.model_folder()
    try:
        _, totals_df = train_sparse_naive_bayes(
            spark, workspace.path("sparse_lines"), *folder.paths, BERNOULLI_PARAMS
        )
    except NoExamplesError:
        return create_local_dataframe(spark, [], BERNOULLI_WEIGHTS_SCHEMA)
    presence_counts_df = aggregate(
        totals_df,
        ["feature"],
        by_label="map_from_entries(collect_list(struct(label, total)))",
    )
    weights_df = naive_bayes_weights(_read_saved_model_table(workspace)).join(
        presence_counts_df, "feature"
    )
    n_present_sql = "BIGINT(coalesce(by_label[label], 0))"
    return weights_df.selectExpr(
        "label", "feature", f"{n_present_sql} AS n_present", "log_prior", "log_weight"
    )


def bind_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each parameter override in each training request would be applied, ignored or invalid."""
    return bind_requests(Workspace(spark, data_dir).requests())


def train_requested_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model for each submitted request, or reject it. Rerun with the same ``output_dir`` to resume."""
    workspace = Workspace(spark, data_dir, output_dir)
    training_sets = {
        name: workspace.parsed(get_labelled_table(name)) for name in MODEL_KINDS
    }
    return train_requests(workspace.requests(), training_sets, workspace.output()).drop(
        "reason"
    )


def train_with_unlisted_overrides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train three regressors with memory, checkpoint and solver overrides and report which overrides were saved."""
    workspace = Workspace(spark, data_dir, output_dir)
    model_names = list(UNLISTED_OVERRIDES)
    schema = "model_name string, param string, outcome string, value string, n_lines bigint, rmse double"

    def train_and_load(name: str) -> Model:
        path = workspace.model_folder(name).model_path
        params = json.dumps(UNLISTED_OVERRIDES[name])
        train(
            spark,
            workspace.path("regress_lines"),
            path,
            name,
            params=params,
            layout=LAYOUTS["regress_lines"],
        )
        return replace(load_models(spark, path)[0], model_id=model_names.index(name))

    try:
        models = run_concurrently(spark, train_and_load, model_names)
    except NoExamplesError:
        return create_local_dataframe(spark, [], schema)
    rows = []
    for model_id, n_lines, rmse in compute_errors(
        workspace.examples("regress_lines"), models
    ).collect():
        name, saved_params = model_names[model_id], models[model_id].params
        for param in UNLISTED_OVERRIDES[name]:
            outcome = (
                (APPLIED, str(saved_params[param]))
                if param in saved_params
                else (IGNORED, None)
            )
            rows.append((name, param, *outcome, n_lines, rmse))
    return create_local_dataframe(spark, rows, schema)


def refresh_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain every saved model on current data and publish the new version only if its holdout error is lower."""
    workspace = Workspace(spark, data_dir, output_dir)
    models_by_dataset = {
        workspace.examples(table): models
        for table, models in workspace.models_by_table().items()
    }
    refresh_results = refresh_models(
        models_by_dataset, VersionStore(spark, workspace.output("models"))
    )
    schema = "model_id bigint, n_train bigint, n_test bigint, old_error double, new_error double, replaced boolean"
    return create_local_dataframe(spark, refresh_results, schema)


def _train(
    workspace: Workspace,
    table: str,
    model_name: str,
    params: str,
    build_output: Callable[[TrainingResult], DataFrame],
    schema: str,
) -> DataFrame:
    """Run the training job and pass its result to ``build_output``.

    If there are no training examples, return an empty DataFrame, or re-raise if the layout has a fixed label set.
    """
    folder = workspace.model_folder()
    layout = LAYOUTS[table]
    empty_df = create_local_dataframe(workspace.spark, [], schema)
    try:
        result = train(
            workspace.spark,
            workspace.path(table),
            folder.model_path,
            model_name,
            folder.labels_path,
            params,
            layout=layout,
            multinomial=layout.labels is None,
        )
    except NoExamplesError:
        if layout.labels is not None:
            raise
        return empty_df
    return build_output(result).select(*empty_df.columns)


def _train_and_score(
    workspace: Workspace, table: str, model_name: str, schema: str, params: str = "{}"
) -> DataFrame:
    def build_output(_: TrainingResult) -> DataFrame:
        folder = workspace.model_folder()
        (model,) = load_models(
            workspace.spark, folder.model_path, [model_name], folder.labels_path
        )
        examples_df = workspace.examples(table)
        return score_all_models(
            (
                examples_df.where("weight > 0")
                if "weightCol" in model.params
                else examples_df
            ),
            [model],
        )

    return _train(workspace, table, model_name, params, build_output, schema)


def _train_and_get_coefficients(workspace: Workspace, params: str = "{}") -> DataFrame:
    def build_output(_: TrainingResult) -> DataFrame:
        return linear_coefficients(_read_saved_model_table(workspace))

    return _train(
        workspace, "regress_lines", "linear", params, build_output, COEFFICIENTS_SCHEMA
    )


def _read_saved_model_table(workspace: Workspace) -> DataFrame:
    return read_model_table(workspace.spark, workspace.model_folder().model_path)
