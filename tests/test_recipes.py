"""Tests for validating model names and JSON parameter overrides."""

import pytest
from hypothesis import given, settings, strategies

from featurelab.errors import RequestError
from featurelab.frames import create_local_dataframe
from featurelab.models.catalogue import MODEL_KINDS
from featurelab.models.recipe import TrainingConfig, bind_params
from featurelab.operators.bindings import bind_requests
from featurelab.operators.training import LINEAR_ESTIMATORS, TREE_ESTIMATORS
from featurelab.plans.tables import REQUEST_SCHEMA


@pytest.mark.parametrize(
    "model_name, param, text, outcome, value",
    [
        ("linear", "regParam", "1", "applied", 1.0),
        ("linear", "regParam", "-0.1", "unusable", None),
        ("linear", "regParam", '"0.1"', "unusable", None),
        ("linear", "regParam", "null", "unusable", None),
        ("linear", "regParam", "true", "unusable", None),
        ("linear", "regParam", "1e999", "unusable", None),
        ("linear", "fitIntercept", "true", "unusable", None),
        ("linear", "threshold", "0.5", "ignored", None),
        ("linear", "RegParam", "1", "ignored", None),
        ("logistic", "elasticNetParam", "1.5", "unusable", None),
        ("logistic", "weightCol", '"weight"', "applied", "weight"),
        ("logistic", "maxIter", "0", "applied", 0),
        ("naive_bayes", "thresholds", "[0.5, 0.5]", "unusable", None),
        ("naive_bayes", "modelType", '["bernoulli"]', "unusable", None),
        ("naive_bayes", "seed", "1", "ignored", None),
        ("tree_classifier", "maxDepth", "3.0", "unusable", None),
        ("tree_classifier", "maxDepth", "3e0", "unusable", None),
        ("tree_classifier", "maxBins", "4294967299", "unusable", None),
        ("tree_classifier", "impurity", '"variance"', "unusable", None),
        ("forest_regressor", "seed", str(2**63 - 1), "applied", 2**63 - 1),
        ("forest_regressor", "seed", str(2**63), "unusable", None),
        ("forest_regressor", "subsamplingRate", "0", "unusable", None),
        ("boosted_regressor", "maxIter", "0", "unusable", None),
    ],
)
def test_override_binding_outcome(model_name, param, text, outcome, value):
    binding = bind_params(MODEL_KINDS[model_name], f'{{"{param}": {text}}}')[-1]
    assert binding == (param, outcome, value)
    assert type(binding.value) is type(value)


@pytest.mark.parametrize(
    "params",
    [None, "", "[]", "{'a': 1}", '{"a": 1', '{"a": 1,}', '{"a": NaN}', "{} {}", "null"],
)
def test_params_must_be_a_strict_json_object(params):
    with pytest.raises(RequestError):
        TrainingConfig.parse("linear", params)


@pytest.mark.parametrize("model_name", [None, "Linear", "linear ", "neural_classifier"])
def test_model_name_must_match_exactly(model_name):
    with pytest.raises(RequestError, match="unknown model name"):
        TrainingConfig.parse(model_name)


def test_overrides_replace_presets_and_duplicate_keys_use_last_value():
    assert TrainingConfig.parse("linear").settings["regParam"] == 0.1
    assert (
        TrainingConfig.parse("linear", '{"regParam": -1, "regParam": 4}').settings[
            "regParam"
        ]
        == 4.0
    )


def test_unknown_keys_are_reported_by_default_and_rejected_in_strict_mode():
    assert TrainingConfig.parse("linear", '{"owner": 1}').ignored == ("owner",)
    with pytest.raises(RequestError, match="owner"):
        TrainingConfig.parse("linear", '{"owner": 1}', strict=True)


@given(strategies.text('{}[]":,.-+e019 \\utol'))
@settings(database=None)
def test_arbitrary_text_parses_or_raises_request_error(text):
    try:
        assert (
            TrainingConfig.parse("linear", '{"tol": ' + text + "}").settings["tol"] >= 0
        )
    except RequestError as error:
        assert str(error)


def test_every_parameter_exists_on_its_estimator(spark):
    for name, estimator in (LINEAR_ESTIMATORS | TREE_ESTIMATORS).items():
        assert all(map(estimator().hasParam, MODEL_KINDS[name].parameters))


def test_bind_requests_binds_each_distinct_request(spark):
    retried = (
        1,
        "forest_regressor",
        '{"numTrees": 3, "impurity": "variance", "maxDepth": 31, "\\ud800": 1}',
    )
    requests = [
        retried,
        retried,
        (2, "linear", "{}"),
        (3, "linear", "{"),
        (4, None, "{}"),
        (5, "naive_bayes", "{}"),
    ]
    assert set(
        bind_requests(create_local_dataframe(spark, requests, REQUEST_SCHEMA)).collect()
    ) == {
        (1, "numTrees", "applied", 3, None, None),
        (1, "impurity", "applied", None, None, "variance"),
        (1, "maxDepth", "unusable", None, None, None),
        (1, "\\ud800", "ignored", None, None, None),
        (2, "regParam", "preset", None, 0.1, None),
    }
