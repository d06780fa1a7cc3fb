"""Feature selection plans: the end-to-end job, individual methods, and evaluation of the selected features."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.frames import cached, run_concurrently, create_local_dataframe
from featurelab.functions.sparse_vectors import (
    ROW_COUNT_FEATURE,
    SPARSE_COLUMNS,
    dense_values,
)
from featurelab.functions.splits import IS_TEST_ROW
from featurelab.functions.sql import constant_array
from featurelab.jobs.exports import export_as_training
from featurelab.jobs.selection import METHODS, select_features, write_report
from featurelab.jobs.sparse_prediction import PREDICTION_SCHEMA, predict_sparse
from featurelab.jobs.training import fit_sparse_naive_bayes, save_training
from featurelab.models.model import Model
from featurelab.models.recipe import TrainingConfig
from featurelab.operators.binning import equal_width_bins, apply_rank_bins, rank_bins
from featurelab.operators.evaluation import log_loss
from featurelab.operators.greedy import CRITERIA, MIM, select_by_information
from featurelab.operators.lasso import LassoSolver
from featurelab.operators.penalty_search import PenaltySearch, select_by_lasso
from featurelab.operators.relevance import compute_rank_stability
from featurelab.operators.training import TrainingResult, fit
from featurelab.plans.tables import Workspace
from featurelab.plans.training import BERNOULLI_PARAMS
from featurelab.sources import storage
from featurelab.sources.model_store import ModelFolder

N_PICKS = 10
N_BINS, N_BINNED_PICKS = 16, 8
N_STABLE_FEATURES = 30
MODEL_SIZES = (2, 5, 10, 20)
TREE_CLASSIFIERS = ("tree_classifier", "forest_classifier")
SINGLE_FIT_PENALTY = 0.02
PATH_PENALTIES = (0.1, 0.05, 0.02, 0.01, 0.005)

SELECTED_FEATURES_SCHEMA = "rank int, feature int, score double"


def select_features_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the selection job with all seven methods, save the lasso search trace, and return the parsed report."""
    workspace = Workspace(spark, data_dir, output_dir)
    report_path = workspace.output("selected_features.tsv")
    selection = select_features(
        spark, workspace.path("sparse_lines"), N_PICKS, report_path, METHODS
    )
    storage.write_folder(
        _build_search_trace(spark, selection.lasso),
        workspace.output("lasso_fits"),
        "json",
    )

    def parse_report_line(position: int, line: str) -> tuple:
        method, *features = line.split()
        return position, method, list(map(int, features)), line

    lines = enumerate(storage.read_text(spark, report_path).splitlines(), start=1)
    schema = "position int, method string, features array<int>, line string"
    return create_local_dataframe(
        spark, [parse_report_line(position, line) for position, line in lines], schema
    )


def select_mim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten features with the highest mutual information with the label, ignoring redundancy."""
    return _run_feature_selection(spark, data_dir, "mim")


def select_mifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten features by relevance minus total redundancy with those already selected, favouring independence."""
    return _run_feature_selection(spark, data_dir, "mifs")


def select_jmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten features by joint mutual information, rewarding features that complement those already selected."""
    return _run_feature_selection(spark, data_dir, "jmi")


def select_mrmr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten features by relevance minus mean redundancy with those already selected."""
    return _run_feature_selection(spark, data_dir, "mrmr")


def select_icap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten features by interaction capping, which penalises redundancy but does not reward synergy."""
    return _run_feature_selection(spark, data_dir, "icap")


def select_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten features by informative fragments, scoring each by its minimum gain over any one already selected."""
    return _run_feature_selection(spark, data_dir, "if")


def select_binned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight dense features from the multi-class dataset by joint mutual information over 16 equal-width bins."""
    with cached(
        Workspace(spark, data_dir).examples("class_lines").select("label", "features")
    ) as examples:
        picks = select_by_information(
            equal_width_bins(examples, N_BINS), ["jmi"], N_BINNED_PICKS
        )
    return create_local_dataframe(spark, picks["jmi"], SELECTED_FEATURES_SCHEMA)


def select_quantile_binned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``select_binned_features``, but with 16 equal-frequency bins, which handle skewed values better."""
    with cached(
        Workspace(spark, data_dir).examples("class_lines").select("label", "features")
    ) as examples:
        bins = rank_bins(examples, N_BINS)
        picks = select_by_information(
            apply_rank_bins(examples, bins), ["jmi"], N_BINNED_PICKS
        )["jmi"]
    rows = [
        (rank, feature, sum(map(bool, bins[feature].sizes)), score)
        for rank, feature, score in picks
    ]
    return create_local_dataframe(
        spark, rows, "rank int, feature int, n_bins int, score double"
    )


def selection_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six criteria and return, for each selected feature, the criteria that selected it and its best rank."""
    with _cached_vectors(_read_sparse_examples(spark, data_dir)) as examples:
        picks_by_method = select_by_information(examples, CRITERIA, N_PICKS)
    ranks_by_feature: dict[int, dict[str, int]] = {}
    for method, picks in picks_by_method.items():
        for pick in picks:
            ranks_by_feature.setdefault(pick.feature, {})[method] = pick.rank
    rows = [
        (feature, list(ranks), min(ranks.values()))
        for feature, ranks in ranks_by_feature.items()
    ]
    return create_local_dataframe(
        spark, rows, "feature int, methods array<string>, best_rank int"
    )


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each feature ranks in the top 30 by relevance across five leave-one-fold-out runs."""
    return compute_rank_stability(
        _read_sparse_examples(spark, data_dir), N_STABLE_FEATURES
    )


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all coefficients, including zeros, of an L1 logistic fit at penalty 0.02. Feature -1 is the intercept."""
    with LassoSolver.on(_read_sparse_examples(spark, data_dir)) as solver:
        result = solver.fit(SINGLE_FIT_PENALTY)
    features = constant_array(result.coefficients, "INT")
    values = constant_array(result.coefficients.values(), "DOUBLE")
    coefficients = solver.moments.selectExpr(
        "feature", f"coalesce(map_from_arrays({features}, {values})[feature], 0D)"
    )
    return create_local_dataframe(
        spark,
        [(ROW_COUNT_FEATURE, result.intercept)],
        "feature int, coefficient double",
    ).union(coefficients)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and non-zero coefficients at five decreasing penalties, showing feature entry order."""
    with LassoSolver.on(_read_sparse_examples(spark, data_dir)) as solver:
        path_fits = [solver.fit(penalty) for penalty in PATH_PENALTIES]
    terms = {
        result.penalty: {ROW_COUNT_FEATURE: result.intercept} | result.coefficients
        for result in path_fits
    }
    rows = [
        (penalty, *term)
        for penalty in PATH_PENALTIES
        for term in terms[penalty].items()
    ]
    return create_local_dataframe(
        spark, rows, "penalty double, feature int, coefficient double"
    )


def lasso_search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fit in the search for a penalty that selects about ten features."""
    return _build_search_trace(spark, _search(spark, data_dir))


def select_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten features with the largest coefficients in the fit chosen by the penalty search."""
    search = _search(spark, data_dir)
    rows = [
        (rank, *pick, search.chosen.penalty)
        for rank, pick in enumerate(search.picks, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "rank int, feature int, coefficient double, penalty double"
    )


def export_selected_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the top ten mRMR features of each sparse line as training text, with a report identifying the columns."""
    workspace = Workspace(spark, data_dir, output_dir)
    with cached(
        workspace.examples("sparse_lines").select("line_id", *SPARSE_COLUMNS)
    ) as examples:
        features = _select_mrmr_features(examples, N_PICKS)
        dense = export_as_training(
            examples, features, workspace.output("training_text")
        )
    write_report(spark, workspace.output("selected_features.tsv"), [("mrmr", features)])
    return dense


def select_then_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the test log-loss of logistic models on the top 2 to 20 mRMR features, to help choose a feature count.

    The test set is excluded from selection and training. Each model is saved with its feature list and label file.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    picks, results = _select_and_train(workspace, MODEL_SIZES)
    models = [
        _pad_model_weights(result.model, results[-1].model.n_features)
        for result in results
    ]
    losses = log_loss(
        _project_features(workspace.examples("sparse_lines").where(IS_TEST_ROW), picks),
        models,
    ).collect()
    test_metrics = {k: (n_test, loss) for k, n_test, loss in losses}
    rows = [
        (k, picks[:k], results[0].n_lines, *test_metrics.get(k, (0, None)))
        for k in MODEL_SIZES
    ]
    return create_local_dataframe(
        spark,
        rows,
        "k int, features array<int>, n_train bigint, n_test bigint, log_loss double",
    )


def predict_sparse_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train two models on the sparse lines, then score the unlabelled sparse lines using only the saved artifacts.

    Uses the ``select_then_train`` logistic model on the top 20 features and Bernoulli naive Bayes on all features.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    k = max(MODEL_SIZES)
    folders = [_get_top_k_folder(workspace, k), workspace.model_folder("all_features")]
    _select_and_train(workspace, [k])
    _train_bernoulli_naive_bayes(workspace, folders[1])
    return _score_sparse_lines(workspace, folders)


def predict_sparse_with_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a decision tree and a random forest on the top 20 mRMR features, then score the unlabelled sparse lines.

    Scoring uses the saved artifacts. Unlike those in ``predict_sparse_lines``, these models can learn feature
    interactions.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with _cached_vectors(workspace.examples("sparse_lines")) as examples:
        picks = _select_mrmr_features(examples, max(MODEL_SIZES))
        with cached(_project_features(examples, picks)) as dense:
            results = run_concurrently(
                spark,
                partial(fit, dense, cache=False),
                map(TrainingConfig.parse, TREE_CLASSIFIERS),
            )
    folders = [workspace.model_folder(name) for name in TREE_CLASSIFIERS]
    for result, folder in zip(results, folders):
        _save_with_selected_features(workspace, result, folder, picks)
    return _score_sparse_lines(workspace, folders)


def _score_sparse_lines(
    workspace: Workspace, folders: Sequence[ModelFolder]
) -> DataFrame:
    predict_sparse(
        workspace.spark,
        workspace.path("sparse_score_lines"),
        folders,
        workspace.output("predictions"),
    )
    predictions = workspace.spark.read.schema(PREDICTION_SCHEMA).json(
        workspace.output("predictions")
    )
    return predictions.select("model_name", "line_id", "prediction", "probability")


def _select_and_train(
    workspace: Workspace, model_sizes: Sequence[int]
) -> tuple[list[int], list[TrainingResult]]:
    """Select mRMR features on the training split, then fit and save a top-k logistic model for each model size."""
    with _cached_vectors(
        workspace.examples("sparse_lines").where(f"NOT {IS_TEST_ROW}")
    ) as train_examples:
        picks = _select_mrmr_features(train_examples, max(model_sizes))
        with cached(_project_features(train_examples, picks)) as dense:
            return picks, run_concurrently(
                workspace.spark,
                partial(_train_on_top_k, workspace, dense, picks),
                model_sizes,
            )


def _train_bernoulli_naive_bayes(workspace: Workspace, folder: ModelFolder) -> None:
    """Train and save a Bernoulli naive Bayes model, keeping only the features observed in the data.

    Otherwise, the absence of an unobserved feature would count as evidence for the majority class.
    """
    result, totals = fit_sparse_naive_bayes(
        workspace.parsed("sparse_lines"),
        TrainingConfig.parse("naive_bayes", BERNOULLI_PARAMS),
    )
    observed_features = sorted(
        set(totals.select("feature").toArrow()["feature"].to_pylist())
        - {ROW_COUNT_FEATURE}
    )
    weights = [
        [row[feature] for feature in observed_features] for row in result.model.weights
    ]
    model = replace(result.model, n_features=len(observed_features), weights=weights)
    save_training(workspace.spark, replace(result, model=model), *folder.paths)
    write_report(
        workspace.spark, folder.features_path, [("present", observed_features)]
    )


def _get_top_k_folder(workspace: Workspace, k: int) -> ModelFolder:
    return workspace.model_folder(f"first_{k}")


def _read_sparse_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).examples("sparse_lines")


def _cached_vectors(examples: DataFrame) -> AbstractContextManager[DataFrame]:
    return cached(examples.select(*SPARSE_COLUMNS))


def _search(spark: SparkSession, data_dir: str) -> PenaltySearch:
    return select_by_lasso(_read_sparse_examples(spark, data_dir), N_PICKS)


def _run_feature_selection(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    examples = _read_sparse_examples(spark, data_dir)
    with (
        nullcontext(examples) if method == MIM else _cached_vectors(examples)
    ) as vectors:
        return create_local_dataframe(
            spark,
            select_by_information(vectors, [method], N_PICKS)[method],
            SELECTED_FEATURES_SCHEMA,
        )


def _select_mrmr_features(examples: DataFrame, k: int) -> list[int]:
    return [
        pick.feature for pick in select_by_information(examples, ["mrmr"], k)["mrmr"]
    ]


def _project_features(examples: DataFrame, features: list[int]) -> DataFrame:
    """Convert sparse examples to dense training rows containing only ``features``."""
    # Fall back to feature 0 if none were selected. It is then 0 in every training line, so it has no effect.
    features_expr = f"{dense_values(features or [0])} AS features"
    return examples.selectExpr(
        "STRING(NULL) AS reason", "label", "1D AS weight", features_expr
    )


def _train_on_top_k(
    workspace: Workspace, dense: DataFrame, picks: list[int], k: int
) -> TrainingResult:
    top_k_df = dense.withColumn("features", F.slice("features", 1, k))
    result = fit(top_k_df, TrainingConfig.parse("logistic"), model_id=k, cache=False)
    _save_with_selected_features(
        workspace, result, _get_top_k_folder(workspace, k), picks[:k]
    )
    return result


def _save_with_selected_features(
    workspace: Workspace, result: TrainingResult, folder: ModelFolder, picks: list[int]
) -> None:
    save_training(workspace.spark, result, *folder.paths)
    write_report(workspace.spark, folder.features_path, [("mrmr", picks)])


def _pad_model_weights(model: Model, n_features: int) -> Model:
    """Zero-pad a linear model's weights to ``n_features`` so that models of different sizes can score the same rows."""
    padding = [0.0] * (n_features - model.n_features)
    return replace(
        model, n_features=n_features, weights=[row + padding for row in model.weights]
    )


def _build_search_trace(spark: SparkSession, search: PenaltySearch) -> DataFrame:
    rows = [
        (step, phase, result.penalty, result.n_nonzero)
        for step, (phase, result) in enumerate(search.trials, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "step int, phase string, penalty double, n_nonzero int"
    )
