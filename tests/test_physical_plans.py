"""Tests for physical plan properties that determine performance at scale."""

import os

import pytest

from featurelab.functions.splits import IS_TEST_ROW
from featurelab.models.catalogue import MODEL_KINDS
from featurelab.operators.information import count_values
from featurelab.operators.scoring import score_all_models
from featurelab.plans import evaluation, loading, prediction, profiling, selection
from featurelab.plans.tables import Workspace


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_sparse_lines_are_parsed_once_and_partially_aggregated_before_shuffle(
    spark, sample_dir, explain
):
    plan = explain(count_values(Workspace(spark, sample_dir).examples("sparse_lines")))
    assert plan.count("ArrowEvalPython") == plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lines_are_read_without_shuffle_at_any_scale(spark, explain, scale):
    workspace = Workspace(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    assert "Exchange" not in explain(workspace.examples("score_lines"))


@pytest.mark.parametrize(
    "export", [loading.export_sparse_text, selection.export_selected_features]
)
def test_export_does_not_materialize_second_copy_of_output(
    spark, awkward_dir, explain, export
):
    assert "FileScan" in explain(export(spark, awkward_dir))


def test_split_filter_is_pushed_below_parsing(spark, sample_dir, explain):
    plan = explain(
        Workspace(spark, sample_dir).examples("sparse_lines").where(IS_TEST_ROW)
    )
    assert plan.index("ArrowEvalPython") < plan.index("pmod(line_no")


def test_all_models_score_in_one_pass_without_a_shuffle(spark, sample_dir, explain):
    workspace = Workspace(spark, sample_dir)
    plan = explain(
        score_all_models(
            workspace.examples("score_lines"), workspace.models(*MODEL_KINDS)
        ).where("prediction > 0")
    )
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_small_linear_models_score_without_python_udfs(spark, sample_dir, explain):
    workspace = Workspace(spark, sample_dir)
    assert "Python" not in explain(
        score_all_models(
            workspace.examples("score_lines"), workspace.models("logistic")
        )
    )


def test_skewed_feed_is_limited_to_top_k_before_shuffle(spark, sample_dir, explain):
    plan = explain(prediction.top_scored_per_feed(spark, sample_dir))
    assert plan.index("Exchange") < plan.index("row_number(), 20, Partial")


@pytest.mark.parametrize(
    "plan",
    [
        evaluation.evaluate_logistic_auc,
        evaluation.logistic_threshold_sweep,
        evaluation.compare_model_versions,
        profiling.feature_label_counts,
        selection.selection_stability,
    ],
)
def test_plan_avoids_single_partition_exchanges_and_cross_joins(
    spark, sample_dir, explain, plan
):
    plan_text = explain(plan(spark, sample_dir))
    assert plan_text.count("FileScan") <= 1
    assert not any(
        node in plan_text
        for node in (
            "SinglePartition",
            "CartesianProduct",
            "NestedLoop",
            "BatchEvalPython",
        )
    )
