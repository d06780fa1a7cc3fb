"""Test that batch scoring all variants of a row matches scoring each separately. Data and models are synthetic."""

import re

import numpy as np
import pytest

from featurelab.frames import settings, create_local_dataframe
from featurelab.functions import batch_scoring
from featurelab.models.model import Model, Node, Tree
from featurelab.operators.evaluation import compute_errors
from featurelab.operators.importance import feature_importance
from featurelab.operators.scoring import BASELINE_VARIANT, score_all_models_with_status

SCHEMA = "line_id bigint, label double, features array<double>"
LABELS = (2.0, 0.0, 1.0)


def random_tree(rng, width, n_scores, depth=4):
    """Build a random tree with integer thresholds, so some feature and replacement values equal a threshold exactly."""
    n_splits = 2**depth - 3
    splits = [
        Node(int(rng.integers(width)), float(rng.integers(4)), 2 * i + 1, 2 * i + 2)
        for i in range(n_splits)
    ]
    leaves = [
        Node.of_leaf(rng.integers(4, size=n_scores) / 3) for _ in range(n_splits + 1)
    ]
    return Tree((*splits, *leaves), rng.random())


def make_models(width):
    rng = np.random.default_rng(width)

    def make_weights(n_rows):
        return (-rng.random((n_rows, width))).tolist()

    def make_trees(n_trees, n_scores):
        return tuple(random_tree(rng, width, n_scores) for _ in range(n_trees))

    return [
        Model("linear", width, (), [1.0], make_weights(1), model_id=1),
        Model(
            "logistic", width, LABELS[:2], [width * 0.7], make_weights(1), model_id=2
        ),
        Model("logistic", width, LABELS, [0.0] * 3, make_weights(3), model_id=3),
        Model("naive_bayes", width, LABELS, [0.0] * 3, make_weights(3), model_id=4),
        Model("forest_classifier", width, LABELS, trees=make_trees(3, 3), model_id=5),
        Model("boosted_regressor", width, trees=make_trees(3, 1), model_id=6),
        Model(
            "tree_regressor", width, trees=(Tree((Node.of_leaf([4.0]),)),), model_id=7
        ),
    ]


def replaced(features, feature_index, stand_ins):
    return [
        stand_ins[i] if i == feature_index else value
        for i, value in enumerate(features)
    ]


@pytest.mark.parametrize(
    "width, n_lines", [(3, 40), (40, batch_scoring.MAX_VARIANTS // 40)]
)
def test_batched_variant_scores_match_per_row_scores(spark, width, n_lines):
    models = make_models(width)
    replacements = [float(i % 5 - 1) for i in range(width)]
    rows = np.random.default_rng(0).integers(5, size=(n_lines, width)).astype(float)
    rows[::4, 1] = rows[::6, 2] = -1.0
    rows = list(enumerate(rows.tolist()))
    variants = [
        (line_id, i, replaced(x, i, replacements))
        for line_id, x in rows
        for i in range(BASELINE_VARIANT, width)
    ]
    input_df = create_local_dataframe(
        spark, rows, "line_id bigint, features array<double>"
    ).coalesce(1)
    variants_df = create_local_dataframe(
        spark, variants, "line_id bigint, feature int, features array<double>"
    )
    batched_df = score_all_models_with_status(input_df, models, replacements)
    assert sorted(batched_df.collect()) == sorted(
        score_all_models_with_status(variants_df, models)
        .select(batched_df.columns)
        .collect()
    )


@pytest.mark.parametrize(
    "n_models, more, means",
    [
        pytest.param(7, [], [0.0, 2.0, 2.5], id="all kinds"),
        pytest.param(
            2,
            [(3, 1.0, [5.0]), (4, 1.0, []), (5, 7.0, None)],
            [1.0, 2.0, 2.5],
            id="formulas, short lines",
        ),
    ],
)
def test_importance_matches_direct_evaluation_on_edge_cases(
    spark, n_models, more, means
):
    models = make_models(3)[:n_models]
    edge_cases = [(1, 2.0, [1.0, 0.0, 3.0])] * 2 + [
        (2, 0.0, [-2.0, 4.0, 0.0]),
        (None, None, [0.0, 4.0, 4.0]),
        *more,
    ]
    importances = feature_importance(
        create_local_dataframe(spark, edge_cases, SCHEMA), models
    ).collect()
    for feature in range(3):
        rows = [
            (
                line_id,
                label,
                replaced([*(x or []), None, None, None][:3], feature, means),
            )
            for line_id, label, x in edge_cases
        ]
        expected = sorted(
            compute_errors(
                create_local_dataframe(spark, rows, SCHEMA), models
            ).collect()
        )
        actual = sorted(
            (row.model_id, row.n_lines, row.replaced_error)
            for row in importances
            if row.feature == feature
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-12)
    assert (
        feature_importance(create_local_dataframe(spark, [], SCHEMA), models).collect()
        == []
    )


def test_python_udf_runs_before_explode(spark, capsys):
    examples_df = spark.range(4).selectExpr(
        "1D AS label", "array(DOUBLE(id), 1D, 2D) AS features"
    )
    feature_importance(examples_df, make_models(3)).explain()
    plan = capsys.readouterr().out.splitlines()
    (udf_index,) = (i for i, node in enumerate(plan) if "ArrowEvalPython" in node)
    (explode_index,) = (
        i
        for i, node in enumerate(plan)
        if "Generate explode" in node and ", [feature#" in node
    )
    assert explode_index < udf_index


@pytest.mark.parametrize(
    "width, ids", [(16, {1, 2}), (16, {1, 2, 4, 5}), (32, {2}), (32, {1, 6})]
)
def test_codegen_method_size_is_below_jit_limit(spark, capsys, width, ids):
    examples_df = spark.range(4).selectExpr(
        "DOUBLE(id) AS label", f"array_repeat(DOUBLE(id), {width}) AS features"
    )
    models = [model for model in make_models(width) if model.model_id in ids]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        feature_importance(examples_df, models).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
