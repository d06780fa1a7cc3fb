"""Test that saved models exceeding the per-pass limit are processed in groups with identical results."""

import pytest

from featurelab import InputError
from featurelab.plans import evaluation, prediction
from featurelab.plans.tables import Workspace
from featurelab.sources import model_store
from tests.helpers import assert_same_rows

GROUP_SIZES = {
    prediction.predict_requested_models: 4,
    prediction.top_scored_per_feed: 1,
    evaluation.evaluate_classifier_confusion: 3,
    evaluation.evaluate_regressor_errors: 2,
    evaluation.evaluate_logistic_auc: 1,
    evaluation.logistic_threshold_sweep: 1,
}


@pytest.mark.parametrize("plan", GROUP_SIZES, ids=lambda plan: plan.__name__)
def test_results_are_independent_of_model_group_size(
    spark, sample_dir, monkeypatch, plan
):
    expected = plan(spark, sample_dir).toArrow()
    monkeypatch.setattr(model_store, "MAX_MODELS", GROUP_SIZES[plan])
    assert_same_rows(plan(spark, sample_dir).toArrow(), expected)


def test_loading_models_at_once_raises_when_size_limit_is_exceeded(
    spark, sample_dir, monkeypatch
):
    workspace = Workspace(spark, sample_dir)
    monkeypatch.setattr(
        model_store,
        "MAX_SIZE",
        sum(model.size for model in workspace.models("logistic")) - 1,
    )
    with pytest.raises(InputError, match="numbers"):
        workspace.models("logistic")
