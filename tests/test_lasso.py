"""Tests for the L1-regularized logistic regression solver and its penalty search."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from featurelab import blocks
from featurelab.errors import InputError
from featurelab.functions.sparse_vectors import as_ml_vectors
from featurelab.operators import lasso
from featurelab.operators.lasso import LassoFit, LassoSolver
from featurelab.operators.penalty_search import search_penalty, select_by_lasso
from featurelab.plans.tables import Workspace
from tests import brute_force
from tests.helpers import read_valid_sparse_lines
from tests.made_up import make_sparse_examples


@pytest.fixture(scope="module")
def problem():
    """Return mixed-scale features and labels; the last three features are a duplicate, an offset and a constant."""
    rng = np.random.default_rng(0)
    signals = rng.integers(1, 4, (400, 40)) * (rng.random((400, 40)) < 0.25)
    labels = (signals[:, :8] @ rng.normal(size=8) + rng.logistic(size=400) > 0).astype(
        float
    )
    scaled = signals * 10.0 ** rng.integers(-3, 4, 40)
    return (
        np.column_stack(
            [scaled, scaled[:, 0], 1e6 + rng.normal(labels), np.full(400, 0.1)]
        ),
        labels,
    )


def dense_coefficients(fit, features):
    return np.array(
        [fit.coefficients.get(feature, 0.0) for feature in range(features.shape[1])]
    )


def kkt_violation(fit, features, labels):
    return brute_force.lasso_kkt_violation(
        features, labels, fit.penalty, fit.intercept, dense_coefficients(fit, features)
    )


def test_solver_converges_in_few_passes_for_unordered_penalties(spark, problem):
    features = np.delete(problem[0], -2, axis=1)
    labels = problem[1]
    with LassoSolver.on(make_sparse_examples(spark, features, labels)) as solver:
        assert (solver.fit(1.0).n_nonzero, solver.n_passes) == (0, 0)
        assert all(
            kkt_violation(solver.fit(penalty), features, labels) < 1e-4
            for penalty in (0.05, 0.001, 0.02)
        )
        assert solver.n_passes <= 20


def test_solver_initialization_scans_input_once(spark, problem):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    examples_df = make_sparse_examples(spark, *problem)
    with LassoSolver.on(
        examples_df.mapInArrow(count_rows, examples_df.schema), cache=False
    ):
        assert rows_read.value == len(problem[1])


def test_first_feature_entry_penalty_is_independent_of_label_encoding(spark, problem):
    features, labels = problem[0][:, :8], problem[1]
    lambda_max = np.abs(
        (labels - labels.mean()) @ features / len(labels) / features.std(axis=0, ddof=1)
    ).max()
    with LassoSolver.on(
        make_sparse_examples(spark, features, labels / 4 - 7)
    ) as solver:
        assert (solver.fit(1.01 * lambda_max).n_nonzero, solver.n_passes) == (0, 0)
        fit = solver.fit(0.99 * lambda_max)
    assert fit.n_nonzero == 1 and kkt_violation(fit, features, labels) < 1e-4


def test_coefficients_match_spark_logistic_regression(spark, problem, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTIAL_SUMS", 0)
    features, _ = problem
    examples_df = make_sparse_examples(spark, *problem)
    with LassoSolver.on(examples_df) as solver:
        fit = solver.fit(0.03)
    estimator = LogisticRegression(regParam=0.03, elasticNetParam=1.0, tol=1e-10)
    expected = estimator.fit(
        as_ml_vectors(examples_df, features.shape[1])
    ).coefficients.toArray()
    np.testing.assert_allclose(dense_coefficients(fit, features), expected, rtol=1e-2)


def test_solver_falls_back_to_spark_ml_when_hessian_is_too_large(
    spark, problem, monkeypatch
):
    monkeypatch.setattr(lasso, "MAX_NEWTON_FEATURES", 34)
    features = np.delete(problem[0], -2, axis=1)
    labels = problem[1]
    with LassoSolver.on(make_sparse_examples(spark, features, labels)) as solver:
        fit = solver.fit(0.01)
        assert kkt_violation(fit, features, labels) < 1e-3
        assert (solver.n_passes, fit.solver) == (1, "pyspark.ml")


def test_all_search_trials_satisfy_kkt_conditions(spark, sample_dir):
    lines = read_valid_sparse_lines(sample_dir)
    search = select_by_lasso(Workspace(spark, sample_dir).examples("sparse_lines"), 10)
    assert all(
        kkt_violation(trial.fit, lines["features"], lines["label"]) < 2e-3
        for trial in search.trials
    )


def test_search_coefficients_match_direct_fit_for_near_duplicate_features(
    spark, problem
):
    features, labels = problem[0][:, :8], problem[1]
    near_duplicates = np.where(
        np.eye(400, 8, dtype=bool), features.max(axis=0), features
    )
    features = np.column_stack([features, near_duplicates])
    examples_df = make_sparse_examples(spark, features, labels).coalesce(1)
    trials = select_by_lasso(examples_df, 6).trials
    with LassoSolver.on(examples_df) as solver:
        for _, fit in trials:
            coef_diffs = dense_coefficients(fit, features) - dense_coefficients(
                solver.fit(fit.penalty), features
            )
            assert np.abs(coef_diffs * features.std(axis=0)).max() < 2e-3


def test_search_terminates_on_separable_data_with_too_few_features(spark):
    labels = np.arange(40) % 2
    search = select_by_lasso(
        make_sparse_examples(
            spark, np.column_stack([labels, np.arange(40) % 3]), labels
        ),
        10,
    )
    assert search.chosen.penalty == 1e-8
    assert [feature for feature, _ in search.picks] == [0]


@pytest.mark.parametrize("labels", [[1, 1, 1], [0, 1, 2]])
def test_rejects_non_binary_labels(spark, labels):
    with pytest.raises(InputError, match="exactly two labels"):
        select_by_lasso(make_sparse_examples(spark, np.eye(3), labels), 2)


@pytest.mark.parametrize(
    "counts, chosen",
    [
        ({0.1: 0, 0.01: 9}, 0.01),
        ({0.1: 8, 0.01: 11}, 0.01),
        ({0.1: 0, 0.01: 30, 0.05: 2, 0.04: 9, 0.03: 11}, 0.03),
        ({0.1: 0, 0.01: 30, 0.05: 2, 0.04: 5, 0.03: 12}, 0.04),
        ({0.1: 0, 0.01: 30, 0.05: 9, 0.04: 12}, 0.05),
        ({0.1: 0, 0.01: 30, 0.05: 10, 0.09: 1, 0.08: 10}, 0.08),
        ({0.1: 0, 0.01: 30, 0.05: 20, 0.09: 12}, 0.09),
    ],
)
def test_penalty_search_path_for_ten_features(counts, chosen):
    def fake_fit(penalty):
        return LassoFit(
            penalty,
            0.0,
            {feature: (-1.0) ** feature for feature in range(counts.get(penalty, 0))},
        )

    search = search_penalty(fake_fit, 10)
    assert [trial.fit.penalty for trial in search.trials] == [100, 10, 1, *counts]
    phases = ["exponential"] * 5 + ["probe", "linear", "linear"]
    assert [trial.phase for trial in search.trials] == phases[: len(search.trials)]
    assert search.chosen.penalty == chosen
    assert [feature for feature, _ in search.picks] == list(
        range(min(counts[chosen], 10))
    )
