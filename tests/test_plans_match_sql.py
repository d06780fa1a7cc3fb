"""Check that every plan with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from featurelab.plans import (
    end_to_end,
    end_to_end_sql,
    evaluation,
    evaluation_sql,
    loading,
    loading_sql,
    prediction,
    prediction_sql,
    profiling,
    profiling_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.helpers import assert_same_rows, run_sql

PLANS = {
    selection.select_mim: selection_sql.MIM_PICKS,
    selection.select_mifs: selection_sql.MIFS_PICKS,
    selection.select_jmi: selection_sql.JMI_PICKS,
    selection.select_mrmr: selection_sql.MRMR_PICKS,
    selection.select_icap: selection_sql.ICAP_PICKS,
    selection.select_if: selection_sql.IF_PICKS,
    selection.select_binned_features: selection_sql.BINNED_JMI_PICKS,
    selection.selection_votes: selection_sql.VOTES,
    selection.selection_stability: selection_sql.RANK_STABILITY,
    selection.export_selected_features: selection_sql.VALUES_OF_MRMR_PICKS,
    profiling.feature_label_counts: profiling_sql.VALUE_LABEL_COUNTS,
    profiling.feature_relevance: profiling_sql.RELEVANCE_RANKING,
    profiling.feature_pair_information: profiling_sql.PAIRWISE_MUTUAL_INFORMATION,
    profiling.repeated_features: profiling_sql.DUPLICATE_FEATURES,
    profiling.lasso_entry_penalty: profiling_sql.ENTRY_PENALTIES,
    loading.load_sparse_table: loading_sql.SPARSE_VECTORS,
    loading.load_training_table: loading_sql.TRAINING_EXAMPLES,
    loading.load_scoring_table: loading_sql.SCORING_VECTORS,
    loading.reject_sparse_lines: loading_sql.INVALID_SPARSE_LINES,
    loading.reject_tabbed_lines: loading_sql.INVALID_TABBED_LINES,
    loading.label_dictionary: loading_sql.LABEL_DICTIONARY,
    loading.index_labels: loading_sql.INDEXED_EXAMPLES,
    loading.export_sparse_text: loading_sql.SPARSE_TEXT,
    training.train_naive_bayes: training_sql.NAIVE_BAYES_WEIGHTS,
    training.train_naive_bayes_bernoulli: training_sql.BERNOULLI_WEIGHTS,
    prediction.predict_logistic: prediction_sql.LOGISTIC_PREDICTIONS,
    prediction.predict_linear: prediction_sql.LINEAR_PREDICTIONS,
    prediction.predict_naive_bayes: prediction_sql.NAIVE_BAYES_PREDICTIONS,
    prediction.predict_tree_classifier: prediction_sql.TREE_CLASS_PREDICTIONS,
    prediction.predict_forest_classifier: prediction_sql.FOREST_CLASS_PREDICTIONS,
    prediction.predict_tree_regressor: prediction_sql.TREE_VALUE_PREDICTIONS,
    prediction.predict_forest_regressor: prediction_sql.FOREST_VALUE_PREDICTIONS,
    prediction.predict_boosted_regressor: prediction_sql.BOOSTED_PREDICTIONS,
    prediction.predict_requested_models: prediction_sql.REQUESTED_PREDICTIONS,
    prediction.top_scored_per_feed: prediction_sql.TOP_LINES_PER_FEED,
    prediction.upsert_predictions: prediction_sql.CURRENT_PREDICTIONS,
    prediction.resume_daily_scoring: prediction_sql.DAILY_TOTALS,
    end_to_end.train_then_predict_files: end_to_end_sql.MEAN_PROBABILITIES_BY_PREDICTION,
    evaluation.evaluate_classifier_confusion: evaluation_sql.CONFUSION_COUNTS,
    evaluation.evaluate_regressor_errors: evaluation_sql.REGRESSION_ERRORS,
    evaluation.evaluate_logistic_auc: evaluation_sql.AREA_UNDER_ROC,
    evaluation.logistic_threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.evaluate_logistic_calibration: evaluation_sql.CALIBRATION_BANDS,
    evaluation.compare_model_versions: evaluation_sql.PREDICTION_CHANGES,
    streams.stream_predict_classes: prediction_sql.TREE_CLASS_PREDICTIONS,
    streams.stream_prediction_hours: streams_sql.HOURLY_LABEL_COUNTS,
    streams.stream_feature_relevance: streams_sql.FINAL_RELEVANCE,
    streams.stream_naive_bayes: streams_sql.FINAL_NAIVE_BAYES_WEIGHTS,
}

pytestmark = pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)


def test_matches_sql_on_sample_tables(spark, sample_dir, plan):
    assert_same_rows(
        plan(spark, sample_dir).toArrow(), run_sql(PLANS[plan], sample_dir)
    )


def test_matches_sql_on_edge_case_tables(spark, awkward_dir, plan):
    assert_same_rows(
        plan(spark, awkward_dir).toArrow(), run_sql(PLANS[plan], awkward_dir)
    )


def test_matches_sql_on_tables_without_valid_lines(spark, barren_dir, plan):
    assert_same_rows(
        plan(spark, barren_dir).toArrow(), run_sql(PLANS[plan], barren_dir)
    )
