"""Tests for model scoring and evaluation metrics."""

from dataclasses import replace

import numpy as np
import pytest

from featurelab.errors import InputError
from featurelab.frames import create_local_dataframe
from featurelab.functions import batch_scoring, formulas
from featurelab.models.model import Model, Node, Tree
from featurelab.operators import evaluation
from featurelab.operators.scoring import score_with_requested_model, score_all_models
from tests.helpers import assert_same_rows
from tests.made_up import random_models

STUMP = Tree(
    (Node(0, 2.0, 1, 2), Node.of_leaf([1.0, 6.0, 3.0]), Node.of_leaf([1.0, 2.0, 2.0]))
)
LOGISTIC = Model("logistic", 1, (1.0, -1.0), [0.0], [[1.0]])


def examples(spark, vectors, labels=None):
    rows = zip(
        range(len(vectors)), vectors, [0.0] * len(vectors) if labels is None else labels
    )
    return create_local_dataframe(
        spark, rows, "line_id bigint, features array<double>, label double"
    )


def score_vectors(spark, model, *vectors):
    rows = (
        score_all_models(examples(spark, vectors), [model]).orderBy("line_id").collect()
    )
    return [(row.prediction, row.probability) for row in rows]


@pytest.mark.parametrize(
    "labels, in_label_order",
    [((1.0, 2.0, 0.0), [0.3, 0.1, 0.6]), ((10.0, -0.5, 9.0), [0.6, 0.3, 0.1])],
)
def test_probabilities_are_ordered_by_label_not_class_index(
    spark, labels, in_label_order
):
    model = Model("tree_classifier", 1, labels, trees=(STUMP,))
    assert score_vectors(spark, model, [2.0]) == [(labels[1], in_label_order)]


def test_ties_resolve_to_lowest_class_index(spark):
    model = Model("tree_classifier", 1, (5.0, 9.0, 7.0), trees=(STUMP,))
    assert score_vectors(spark, model, [2.5]) == [(9.0, [0.2, 0.4, 0.4])]
    assert score_vectors(spark, LOGISTIC, [0.0]) == [(1.0, [0.5, 0.5])]


def test_extreme_scores_produce_valid_probabilities(spark):
    bayes = Model("naive_bayes", 1, (0.0, 1.0), [-1.0, -1.0], [[-3.0], [-2.0]])
    assert score_vectors(spark, bayes, [1e6], [1e308]) == [
        (1.0, [0.0, 1.0]),
        (0.0, [0.5, 0.5]),
    ]
    assert score_vectors(spark, LOGISTIC, [1e6], [-1e6]) == [
        (-1.0, [1.0, 0.0]),
        (1.0, [0.0, 1.0]),
    ]


def test_bernoulli_model_treats_features_as_binary(spark):
    probs = np.array([[0.8, 0.4], [0.1, 0.5]])
    model = Model(
        "naive_bayes",
        2,
        (0.0, 1.0),
        [0.0, 0.0],
        np.log(probs).tolist(),
        params={"modelType": "bernoulli"},
    )
    likelihood = probs[:, 0] * (1 - probs[:, 1])
    assert (
        score_vectors(spark, model, [1.0, 0.0], [7.5, 0.0])
        == [(0.0, pytest.approx(likelihood / likelihood.sum()))] * 2
    )


@pytest.mark.parametrize(
    "threshold, n_flagged", [(0.0, 5), (0.3, 4), (0.5, 2), (0.7, 1), (1.0, 0)]
)
def test_formula_scoring_matches_loop_scoring_across_thresholds(
    spark, monkeypatch, threshold, n_flagged
):
    models = [
        replace(LOGISTIC, params={"threshold": threshold}),
        Model("linear", 1, (), [3.0], [[-2.0]], model_id=1),
    ]
    df = examples(spark, [[-2.0], [-0.5], [0.0], [0.5], [1.0]])
    formula_scores = score_all_models(df, models)
    monkeypatch.setattr(formulas, "MAX_COEFFICIENTS", 0)
    assert_same_rows(score_all_models(df, models).toArrow(), formula_scores.toArrow())
    assert formula_scores.where("model_id = 0 AND prediction = -1").count() == n_flagged


def test_scores_are_identical_regardless_of_other_models_scored(spark):
    model, *others = random_models()
    df = examples(spark, np.random.default_rng(0).normal(size=(300, 16)).tolist())

    def score_with(*extra_models):
        scored = score_all_models(df, [model, *extra_models]).where(
            f"model_id = {model.model_id}"
        )
        return sorted(
            scored.select("line_id", "margin", "prediction", "probability").collect()
        )

    assert (
        score_with()
        == score_with(*(replace(model, model_id=i) for i in (20, 21, 22)))
        == score_with(*others)
    )


def test_each_row_gets_first_matching_status(spark):
    bayes = Model("naive_bayes", 1, (4.0,), [0.0], [[0.0]], model_id=1)
    expected = [
        (None, None, "invalid_line", None),
        (1, [1.0, 2.0], "invalid_line", None),
        (None, [-1.0], "no_model", None),
        (7, [-1.0], "no_model", None),
        (1, [-1.0], "negative_feature", None),
        (1, [-0.0], "scored", 4.0),
        (0, [-1.0], "scored", 1.0),
    ]
    df = create_local_dataframe(
        spark, [row[:2] for row in expected], "model_id bigint, features array<double>"
    ).coalesce(1)
    scored = score_with_requested_model(df, [LOGISTIC, bayes])
    assert (
        scored.select("model_id", "features", "status", "prediction").collect()
        == expected
    )


def test_scores_very_wide_model_and_very_deep_tree(spark):
    wide_model = Model("linear", 5000, (), [1.0], [[2.0] * 5000])
    assert score_vectors(spark, wide_model, [1.0] * 5000) == [(10001.0, None)]

    levels = [
        (Node(0, float(depth), 2 * depth + 1, 2 * depth + 2), Node.of_leaf([depth]))
        for depth in range(500)
    ]
    deep_tree = Tree(
        (*(node for level in levels for node in level), Node.of_leaf([-1.0]))
    )
    deep_model = Model("tree_regressor", 1, trees=(deep_tree,))
    assert score_vectors(spark, deep_model, [0.0], [432.5], [600.0]) == [
        (0.0, None),
        (433.0, None),
        (-1.0, None),
    ]


def test_rejects_models_over_size_limit(spark, monkeypatch):
    monkeypatch.setattr(batch_scoring, "MAX_SIZE", 10)
    with pytest.raises(InputError, match="at most 10"):
        score_vectors(
            spark, Model("tree_classifier", 1, (5.0, 9.0, 7.0), trees=(STUMP,)), [1.0]
        )


def test_area_under_roc_counts_pairs_across_range_partitions(spark):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(900) < 1 / 3, 0.0, rng.normal(size=900).round(1))
    is_positive = scores + rng.normal(size=900) > 0
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = examples(session, scores[:, None].tolist(), np.where(is_positive, -1.0, 1.0))
    (result,) = evaluation.area_under_roc(df, [LOGISTIC]).collect()
    pairwise_signs = np.sign(
        np.subtract.outer(scores[is_positive], scores[~is_positive])
    )
    assert result == (
        0,
        is_positive.sum(),
        (~is_positive).sum(),
        pytest.approx((pairwise_signs.mean() + 1) / 2),
    )


def test_undefined_metrics_are_null(spark):
    df = examples(spark, [[1.0], [2.0], [3.0]], [0.1, 0.1, 0.1])
    assert evaluation.area_under_roc(df, [LOGISTIC]).collect() == [(0, 0, 3, None)]
    assert (
        evaluation.regression_errors(df, [Model("linear", 1, (), [0.0], [[1.0]])])
        .first()
        .r2
        is None
    )
