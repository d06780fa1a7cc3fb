"""Check that multi-pass jobs return the same result when cached blocks and shuffle output are lost between passes."""

import pytest

from featurelab.plans import (
    loading,
    loading_sql,
    profiling,
    profiling_sql,
    selection,
    selection_sql,
)
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture
def start_losing_executors(spark, monkeypatch):
    """Return a function that enables simulated executor loss.

    Once enabled, all cached blocks and shuffle output are dropped before each collect or toArrow call.
    """
    java_context = spark.sparkContext._jsc
    dataframe_cls = type(spark.range(0))

    def with_executor_loss(action):
        def wrapper(df):
            spark_env = java_context.sc().env()
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            return action(df)

        return wrapper

    def patch_actions():
        for name in ("collect", "toArrow"):
            monkeypatch.setattr(
                dataframe_cls, name, with_executor_loss(getattr(dataframe_cls, name))
            )

    return patch_actions


@pytest.mark.parametrize(
    "plan, sql",
    [
        (selection.select_jmi, selection_sql.JMI_PICKS),
        (profiling.feature_relevance, profiling_sql.RELEVANCE_RANKING),
        (loading.index_labels, loading_sql.INDEXED_EXAMPLES),
    ],
    ids=["picks", "ranking", "class indices"],
)
def test_counts_and_indices_are_unchanged_after_executor_loss(
    spark, awkward_dir, start_losing_executors, plan, sql
):
    start_losing_executors()
    assert_same_rows(plan(spark, awkward_dir).toArrow(), run_sql(sql, awkward_dir))


def test_lasso_fit_is_unchanged_after_executor_loss(
    spark, awkward_dir, start_losing_executors
):
    expected = selection.lasso_fit(spark, awkward_dir).toArrow()
    start_losing_executors()
    assert_same_rows(selection.lasso_fit(spark, awkward_dir).toArrow(), expected)
