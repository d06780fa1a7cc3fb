"""Tests for fitting, saving and loading models."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from featurelab import blocks
from featurelab.errors import InputError, NoExamplesError, RequestError
from featurelab.models.catalogue import MODEL_KINDS, REGRESSORS
from featurelab.models.recipe import TrainingConfig
from featurelab.operators import examples, ridge
from featurelab.operators.evaluation import accuracy
from featurelab.operators.scoring import score_all_models
from featurelab.operators.training import (
    LINEAR_ESTIMATORS,
    TREE_ESTIMATORS,
    fit,
    fit_models,
)
from featurelab.operators.tuning import tune_forest, tune_ridge
from featurelab.sources import mllib_trees, storage
from featurelab.sources.model_store import load_models, save_model
from tests import brute_force
from tests.made_up import make_training_df

ESTIMATORS = LINEAR_ESTIMATORS | TREE_ESTIMATORS | {"naive_bayes": NaiveBayes}

# The labels equal their class indices, so Spark's estimators can use them without label indexing.
LABELS = np.repeat([0, 1, 2], [60, 40, 20])
FEATURES = np.random.default_rng(0).poisson(1 + np.outer(LABELS, [2, 0, 1, 0.5]))


def with_vectors(df):
    return df.withColumn("features", array_to_vector("features"))


def collect_column(df, name):
    return np.array(
        [value for (value,) in df.orderBy("line_id").select(name).collect()]
    )


@pytest.mark.parametrize("name", MODEL_KINDS)
def test_saved_model_predictions_match_spark_ml(spark, tmp_path, name):
    train_df = make_training_df(spark, FEATURES, LABELS).coalesce(1)
    config = TrainingConfig.parse(
        name, '{"maxIter": 3}' if name == "boosted_regressor" else '{"numTrees": 3}'
    )
    paths = str(tmp_path / "model"), str(tmp_path / "labels.txt")
    model = fit(train_df, config).model
    save_model(spark, model, *paths)
    assert load_models(spark, paths[0], labels_path=paths[1]) == [model]

    expected_df = (
        ESTIMATORS[name](**config.settings)
        .fit(with_vectors(train_df))
        .transform(with_vectors(train_df))
    )
    output_col = "probability" if model.is_classifier else "prediction"
    np.testing.assert_allclose(
        collect_column(score_all_models(train_df, [model]), output_col),
        collect_column(expected_df, output_col),
        atol=1e-6,
    )


def test_bernoulli_weights_match_spark_ml(spark):
    config = TrainingConfig.parse(
        "naive_bayes", '{"modelType": "bernoulli", "smoothing": 0.5}'
    )
    model = fit(make_training_df(spark, FEATURES, LABELS), config).model
    spark_model = NaiveBayes(**config.settings).fit(
        with_vectors(make_training_df(spark, np.sign(FEATURES), LABELS))
    )
    np.testing.assert_allclose(model.weights, spark_model.theta.toArray())
    np.testing.assert_allclose(model.intercepts, spark_model.pi.toArray())


@pytest.mark.parametrize("max_features", [1_000, 2])
def test_weighted_ridge_matches_spark_ml_with_both_solvers(
    spark, monkeypatch, max_features
):
    monkeypatch.setattr(ridge, "MAX_FEATURES", max_features)
    train_df = make_training_df(spark, FEATURES, LABELS, weights=np.arange(120) % 4 - 1)
    result = fit(train_df, TrainingConfig.parse("linear", '{"weightCol": "weight"}'))
    spark_model = LinearRegression(regParam=0.1, weightCol="weight").fit(
        with_vectors(train_df.where("weight > 0"))
    )
    assert (result.n_lines, result.left_out) == (60, {"weight_not_positive": 60})
    assert result.model.intercepts + result.model.weights[0] == pytest.approx(
        [spark_model.intercept, *spark_model.coefficients]
    )


@pytest.mark.parametrize("name", LINEAR_ESTIMATORS)
def test_large_offset_and_constant_feature_do_not_affect_weights(spark, name):
    baseline_model = fit(
        make_training_df(spark, FEATURES, LABELS), TrainingConfig.parse(name)
    ).model
    shifted = np.column_stack([FEATURES + 1e9, np.full(120, 0.1)])
    weights = np.array(
        fit(
            make_training_df(spark, shifted, LABELS), TrainingConfig.parse(name)
        ).model.weights
    )
    np.testing.assert_allclose(weights[:, :-1], baseline_model.weights, rtol=1e-6)
    assert not weights[:, -1].any()


def test_labels_are_indexed_by_frequency_without_truncation(spark, tmp_path):
    train_df = make_training_df(
        spark, [[1], [1], [1], [1], [-1], ["x"]], [10, 0.5, 9, 0.5, 9, 9]
    )
    result = fit(train_df, TrainingConfig.parse("naive_bayes"))
    save_model(
        spark, result.model, str(tmp_path / "model"), str(tmp_path / "labels.txt")
    )
    assert (tmp_path / "labels.txt").read_text() == "0.5\n9\n10\n"
    assert (result.n_lines, result.left_out) == (
        4,
        {"negative_feature": 1, "number": 1},
    )


def test_single_label_training_data_yields_constant_predictions(spark):
    train_df = make_training_df(spark, FEATURES[:5], [0.1] * 5)
    models = [
        result.model
        for result in fit_models(
            train_df, [TrainingConfig.parse(name).multinomial() for name in MODEL_KINDS]
        )
    ]
    assert collect_column(
        score_all_models(train_df, models), "prediction"
    ).tolist() == [0.1] * 5 * len(MODEL_KINDS)
    with pytest.raises(InputError, match="two labels"):
        fit(train_df, TrainingConfig.parse("logistic"))


def test_regressors_predict_mean_label_when_all_features_are_constant(spark):
    train_df = make_training_df(spark, [[3, 0.1]] * 4, [1, 2, 2, 3])
    configs = [
        TrainingConfig.parse(name, '{"maxIter": 2}')
        for name in REGRESSORS
        if name != "forest_regressor"
    ]
    models = [result.model for result in fit_models(train_df, configs)]
    np.testing.assert_allclose(
        collect_column(score_all_models(train_df, models), "prediction"), [2.0] * 12
    )


@pytest.mark.parametrize("name", ["naive_bayes", "linear", "tree_regressor"])
def test_fit_raises_without_valid_rows(spark, name):
    with pytest.raises(NoExamplesError):
        fit(make_training_df(spark, [["x"]], [1]), TrainingConfig.parse(name))


def test_forest_grid_search_accuracies_match_individual_fits(spark):
    df = make_training_df(spark, FEATURES, LABELS).coalesce(1)
    _, accuracies = tune_forest(df, [2, 6], [2, 4], n_folds=2)
    assert len(accuracies) == 4
    for params, cv_accuracy in accuracies.items():
        config = params.applied_to(TrainingConfig.parse("forest_classifier"))
        folds = [df.where(f"line_no % 2 = {fold}") for fold in (0, 1)]
        fold_accuracies = [
            accuracy(test_df, [fit(train_df, config).model]).first().accuracy
            for test_df, train_df in (folds, folds[::-1])
        ]
        assert cv_accuracy == pytest.approx(np.mean(fold_accuracies))


@pytest.mark.parametrize("step", [1, -1])
def test_ridge_is_stable_with_low_weight_outliers_in_either_row_order(
    spark, monkeypatch, step
):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    x = np.append(np.full(101, 1e7), np.random.default_rng(0).normal(size=2000))[::step]
    labels = np.where(x == 1e7, 0, 3 * x)
    weights = np.where(x == 1e7, 1e-18, 1)
    train_df = make_training_df(spark, x[:, None], labels, weights)
    model = fit(
        train_df, TrainingConfig.parse("linear", '{"weightCol": "weight"}')
    ).model
    assert model.intercepts + model.weights[0] == pytest.approx(
        brute_force.fit_linear(x[:, None], labels, weights=weights)
    )


def test_ridge_tuning_falls_back_to_spark_ml_above_max_features(spark, monkeypatch):
    train_df = make_training_df(spark, FEATURES, LABELS).coalesce(1)
    sums_result, expected = tune_ridge(train_df, [0.1, 5.0], n_folds=2)
    monkeypatch.setattr(ridge, "MAX_FEATURES", 2)
    fallback_result, errors = tune_ridge(train_df, [0.1, 5.0], n_folds=2)
    assert errors == pytest.approx(expected) and (
        sums_result.solver,
        fallback_result.solver,
    ) == ("sums", "pyspark.ml")


@pytest.mark.parametrize("name", MODEL_KINDS)
def test_training_succeeds_with_minimum_hyperparameter_values(spark, name):
    min_params = dict.fromkeys(
        ["regParam", "tol", "elasticNetParam", "threshold", "smoothing", "minInfoGain"],
        0,
    )
    min_params |= {
        "maxIter": int(name == "boosted_regressor"),
        "maxBins": 2,
        "minInstancesPerNode": 1,
        "numTrees": 1,
    }
    override_sets = [
        {"maxDepth": 0},
        {
            "subsamplingRate": 1e-9,
            "stepSize": 1e-9,
            "regParam": 0.1,
            "elasticNetParam": 0.5,
        },
    ]
    train_df = make_training_df(spark, FEATURES, LABELS).coalesce(1)
    results = fit_models(
        train_df,
        [
            TrainingConfig.parse(name, json.dumps(min_params | overrides))
            for overrides in override_sets
        ],
    )
    predictions = collect_column(
        score_all_models(train_df, [result.model for result in results]), "prediction"
    )
    assert len(predictions) == 240 and np.isfinite(predictions).all()


def test_tree_training_checks_shared_folder_before_fit_and_size_before_collect(
    spark, monkeypatch
):
    def raise_no_shared_folder(_):
        raise RequestError("no shared folder")

    train_df = make_training_df(spark, FEATURES, LABELS)
    monkeypatch.setattr(mllib_trees, "MAX_SIZE", 10)
    with pytest.raises(RequestError, match="too large"):
        fit(train_df, TrainingConfig.parse("tree_regressor"))
    monkeypatch.setattr(storage, "shared_folder", raise_no_shared_folder)
    with pytest.raises(RequestError, match="no shared folder"):
        fit(
            train_df.where("raise_error('the lines were read') IS NULL"),
            TrainingConfig.parse("tree_regressor"),
            cache=False,
        )


def test_rejection_reasons_do_not_count_towards_label_limit(spark, monkeypatch):
    monkeypatch.setattr(examples, "MAX_LABELS", 2)
    assert (
        fit(
            make_training_df(spark, [[1], [1], [-1], ["x"]], [1, 2, 3, 4]),
            TrainingConfig.parse("naive_bayes"),
        ).n_lines
        == 2
    )
    with pytest.raises(InputError, match="more than 2 labels"):
        fit(
            make_training_df(spark, [[1], [1], [1]], [1, 2, 3]),
            TrainingConfig.parse("naive_bayes"),
        )


def test_cross_validation_requires_two_non_empty_folds(spark):
    with pytest.raises(InputError, match="two folds"):
        tune_ridge(
            make_training_df(spark, FEATURES, LABELS).where("line_no % 5 = 3"), [0.1]
        )
