"""Tests for the saved model lifecycle: sparse scoring, feature importance, drift, retraining and estimator params."""

from pathlib import Path

import numpy as np
import pytest

from featurelab import InputError, RequestError
from featurelab.errors import NoExamplesError
from featurelab.jobs.sparse_prediction import SparseScoringSummary, predict_sparse
from featurelab.models.model import Model, Node, Tree
from featurelab.models.recipe import TrainingConfig
from featurelab.plans import evaluation, selection, training
from featurelab.plans.tables_sql import VALID
from featurelab.sources.model_store import ModelFolder, load_models
from featurelab.sources.versions import VersionStore
from tests import brute_force
from tests.helpers import run_sql, read_valid_lines, read_valid_sparse_lines
from tests.made_up import (
    format_sparse_lines,
    write_line_table,
    write_model_table,
    write_text_file,
)

STUMP = Tree((Node(2, 1.0, 1, 2), Node.of_leaf([3.0, 1.0]), Node.of_leaf([1.0, 3.0])))
SLOPES = np.append(0.0, np.linspace(-1, 1, 15))

# Model ID -> (saved model, input table name, reference prediction function).
SAVED_MODELS = {
    1: (
        Model("linear", 16, (), [1.0], [SLOPES.tolist()], model_id=1),
        "regress_lines",
        lambda x: 1 + x @ SLOPES,
    ),
    2: (
        Model("linear", 16, (), [5.0], [[0.0] * 16], model_id=2),
        "regress_lines",
        lambda x: np.full(len(x), 5.0),
    ),
    3: (
        Model("tree_classifier", 16, (2.0, 10.0), trees=(STUMP,), model_id=3),
        "class_lines",
        lambda x: np.where(x[:, 2] <= 1, 2.0, 10.0),
    ),
    4: (
        Model(
            "naive_bayes",
            16,
            (0.0, 2.0),
            [0.0, -2.1],
            [[0.0] * 16, [0.0] * 15 + [1.0]],
            model_id=4,
        ),
        "class_lines",
        lambda x: np.where(x[:, 15] > 2.1, 2.0, 0.0),
    ),
}


@pytest.fixture
def data_dir(awkward_dir, tmp_path):
    for table in ("class_lines", "regress_lines", "sparse_lines"):
        (tmp_path / f"{table}.parquet").write_bytes(
            Path(awkward_dir, f"{table}.parquet").read_bytes()
        )
    write_model_table(tmp_path, [model for model, _, _ in SAVED_MODELS.values()])
    return str(tmp_path)


def read_model_examples(data_dir, model_id):
    model, table, _ = SAVED_MODELS[model_id]
    lines = read_valid_lines(data_dir, table)
    valid_mask = (lines["features"] >= 0).all(axis=1) | (not model.takes_counts)
    return (
        lines["features"][valid_mask],
        lines["label"][valid_mask],
        lines["line_no"][valid_mask] % 5 == 0,
    )


def compute_model_error(model_id, features, labels):
    model, _, predict = SAVED_MODELS[model_id]
    errors = predict(features) - labels
    return np.mean(errors != 0) if model.is_classifier else np.sqrt(np.mean(errors**2))


def rank_bins(train_values, values, n_bins):
    return np.minimum(
        n_bins * np.searchsorted(np.sort(train_values), values) // len(train_values),
        n_bins - 1,
    )


def test_sparse_scoring_with_saved_models_matches_numpy(spark, data_dir, tmp_path):
    lines = read_valid_sparse_lines(data_dir)
    x = lines["features"]
    labels = lines["label"]
    train_mask = lines["line_no"] % 5 != 0
    x_new = np.vstack([x[:30] * -1.5, x[30:60], np.zeros(x.shape[1])])
    raw_lines = [
        f"{line[1:]} 40:0 1000000:7 "
        for line in format_sparse_lines(x_new, [0] * len(x_new))
    ]
    # Synthetic input; the last three lines are intentionally malformed.
    raw_lines += [" ", "# 1:1", "1 1:1", "2:1 1:1", "1:x"]
    write_line_table(tmp_path, "sparse_score_lines", [*raw_lines, None])
    rows = sorted(
        selection.predict_sparse_lines(spark, data_dir, str(tmp_path / "out")).collect()
    )

    selected = [
        feature
        for feature, _ in brute_force.select_features_greedily(
            x[train_mask], labels[train_mask], "mrmr", 20
        )
    ]
    logistic_probs = brute_force.logistic(
        x[train_mask][:, selected], labels[train_mask], multinomial=False
    )(x_new[:, selected])
    seen_mask = x.any(axis=0)
    one_hot_labels = labels[:, None] == [0, 1]
    feature_probs = (one_hot_labels.T @ (x[:, seen_mask] != 0).astype(float) + 1) / (
        one_hot_labels.sum(axis=0)[:, None] + 2
    )
    log_likelihood = (x_new[:, seen_mask] != 0) @ np.log(feature_probs).T + (
        x_new[:, seen_mask] == 0
    ) @ np.log(1 - feature_probs).T
    expected = np.vstack(
        [
            logistic_probs,
            brute_force.softmax(
                np.log(one_hot_labels.sum(axis=0) + 1) + log_likelihood
            ),
        ]
    )
    assert [row[:2] for row in rows] == [
        (name, i + 1) for name in ("logistic", "naive_bayes") for i in range(61)
    ]
    np.testing.assert_allclose([row.probability for row in rows], expected, atol=1e-5)
    assert [row.prediction for row in rows] == expected.argmax(axis=1).tolist()

    input_path = write_text_file(tmp_path / "lines.txt", raw_lines)
    model_folder = ModelFolder(str(tmp_path / "out/first_20"))
    assert predict_sparse(
        spark, input_path, [model_folder], str(tmp_path / "again")
    ) == SparseScoringSummary({"logistic": 61}, 3)


def leaf_probabilities(tree, features):
    node = tree.nodes[0]
    while not node.is_leaf:
        node = tree.nodes[
            (
                node.left_node
                if features[node.feature] <= node.threshold
                else node.right_node
            )
        ]
    return np.array(node.leaf) / sum(node.leaf)


def test_sparse_scoring_matches_traversal_of_saved_trees(spark, data_dir, tmp_path):
    lines = read_valid_sparse_lines(data_dir)
    x, labels = lines["features"], lines["label"]
    x_new = np.vstack([x, x[:30] * -1.5, np.zeros(x.shape[1])])
    raw_lines = [
        f"{line[1:]} 1000000:7" for line in format_sparse_lines(x_new, [0] * len(x_new))
    ]
    # Synthetic input; the last two lines are intentionally malformed.
    write_line_table(tmp_path, "sparse_score_lines", [*raw_lines, "1:x", None])
    rows = sorted(
        selection.predict_sparse_with_trees(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
    )

    selected = [
        feature
        for feature, _ in brute_force.select_features_greedily(x, labels, "mrmr", 20)
    ]
    for name in selection.TREE_CLASSIFIERS:
        (model,) = load_models(
            spark, ModelFolder(str(tmp_path / "out" / name)).model_path
        )
        expected_probs = np.mean(
            [
                [leaf_probabilities(tree, vector) for vector in x_new[:, selected]]
                for tree in model.trees
            ],
            axis=0,
        )
        model_rows = [row for row in rows if row.model_name == name]
        np.testing.assert_allclose(
            [row.probability for row in model_rows],
            expected_probs[:, np.argsort(model.labels)],
        )
        accuracy = np.mean(
            [row.prediction == label for row, label in zip(model_rows, labels)]
        )
        assert accuracy > max(labels.mean(), 1 - labels.mean())


def test_sparse_training_rejects_single_class_input(spark, tmp_path):
    write_line_table(tmp_path, "sparse_lines", ["1 1:1", "1 2:1"])
    with pytest.raises(InputError, match="two labels"):
        selection.predict_sparse_lines(spark, str(tmp_path))


def test_feature_importance_equals_error_increase_after_mean_substitution(
    spark, data_dir
):
    rows = sorted(evaluation.model_feature_importance(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (model_id, feature) for model_id in SAVED_MODELS for feature in range(16)
    ]
    for row in rows:
        x, labels, _ = read_model_examples(data_dir, row.model_id)
        base_error = compute_model_error(row.model_id, x, labels)
        ablated_error = compute_model_error(
            row.model_id,
            np.where(np.arange(16) == row.feature, x.mean(axis=0), x),
            labels,
        )
        assert row[2:6] == pytest.approx(
            (len(x), base_error, ablated_error, ablated_error - base_error), abs=1e-8
        )
        ranking = sorted(
            (-other.importance, other.feature)
            for other in rows
            if other.model_id == row.model_id
        )
        assert ranking[row.rank - 1][1] == row.feature


def test_model_is_replaced_only_when_retraining_lowers_error(spark, data_dir, tmp_path):
    rows = training.refresh_saved_models(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    published_models = load_models(
        spark, VersionStore(spark, str(tmp_path / "out/models")).latest_snapshot()
    )
    for row, model in zip(sorted(rows), published_models, strict=True):
        x, labels, test_mask = read_model_examples(data_dir, row.model_id)
        old_error = compute_model_error(row.model_id, x[test_mask], labels[test_mask])
        assert row[:4] == (
            model.model_id,
            (~test_mask).sum(),
            test_mask.sum(),
            pytest.approx(old_error),
        )
        assert (
            row.replaced
            == (row.new_error < row.old_error)
            == (model != SAVED_MODELS[row.model_id][0])
        )
        if model.name == "linear":
            intercept, *slopes = brute_force.fit_linear(
                x[~test_mask], labels[~test_mask]
            )
            assert row.new_error == pytest.approx(
                np.mean((intercept + x[test_mask] @ slopes - labels[test_mask]) ** 2)
                ** 0.5
            )
    assert len(rows) == len(SAVED_MODELS) and any(row.replaced for row in rows)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_quantile_binned_selection_matches_brute_force(spark, request, tables):
    lines = read_valid_lines(request.getfixturevalue(tables), "class_lines")
    bins = np.column_stack(
        [1 + rank_bins(values, values, 16) for values in lines["features"].T]
    )
    ranking = enumerate(
        brute_force.select_features_greedily(bins, lines["label"].tolist(), "jmi", 8),
        start=1,
    )
    expected = [
        (rank, feature, len(set(bins[:, feature])), pytest.approx(score, abs=2e-9))
        for rank, (feature, score) in ranking
    ]
    assert (
        selection.select_quantile_binned_features(
            spark, request.getfixturevalue(tables)
        ).collect()
        == expected
    )


def test_drift_per_feed_and_feature_matches_reference_psi(spark, awkward_dir):
    train_features = read_valid_lines(awkward_dir, "class_lines")["features"]
    scoring_lines = run_sql(
        f"SELECT feed_id, features FROM {VALID['score_lines']}", awkward_dir
    ).to_pylist()
    rows = evaluation.scoring_input_drift(spark, awkward_dir).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 16 * len({line["feed_id"] for line in scoring_lines})
    )
    for row in rows:
        train_values = train_features[:, row.feature]
        feed_values = np.array(
            [
                line["features"][row.feature]
                for line in scoring_lines
                if line["feed_id"] == row.feed_id
            ]
        )
        counts = np.array(
            [
                np.bincount(rank_bins(train_values, values, 10), minlength=10)
                for values in (feed_values, train_values)
            ]
        )
        feed_dist, train_dist = (
            (hist + 0.5) / (hist + 0.5).sum() for hist in counts[:, counts.any(axis=0)]
        )
        n_out_of_range = (
            (feed_values < train_values.min()) | (feed_values > train_values.max())
        ).sum()
        assert row[2:] == (
            len(feed_values),
            n_out_of_range,
            pytest.approx(
                (feed_dist - train_dist) @ np.log(feed_dist / train_dist), abs=2e-9
            ),
        )


def test_saved_models_record_estimator_params(spark, sample_dir):
    rows = training.train_with_unlisted_overrides(spark, sample_dir).collect()
    assert sorted(row[:4] for row in rows) == [
        ("boosted_regressor", "checkpointInterval", "applied", "5"),
        ("boosted_regressor", "maxMemoryInMB", "applied", "128"),
        ("forest_regressor", "maxDepth", "applied", "10"),
        ("forest_regressor", "maxMemoryInMB", "applied", "512"),
        ("forest_regressor", "solver", "ignored", None),
        ("linear", "maxMemoryInMB", "ignored", None),
        ("linear", "solver", "applied", "normal"),
    ]
    lines = read_valid_lines(sample_dir, "regress_lines")
    rmse = {row.model_name: row.rmse for row in rows}
    x, labels = lines["features"], lines["label"]
    assert rmse["linear"] == pytest.approx(
        np.std(x @ brute_force.fit_linear(x, labels)[1:] - labels)
    )
    assert rmse["forest_regressor"] <= np.std(
        brute_force.fit_greedy_tree(x, labels[:, None], 6)(x)[:, 0] - labels
    )


@pytest.mark.parametrize(
    "params",
    ['{"checkpointInterval": 0}', '{"maxMemoryInMB": "512"}', '{"validationTol": -1}'],
)
def test_invalid_unlisted_param_is_rejected_in_jobs_and_ignored_in_requests(params):
    with pytest.raises(RequestError, match="must be"):
        TrainingConfig.parse("boosted_regressor", params, with_unlisted=True)
    assert TrainingConfig.parse("boosted_regressor", params).ignored


def test_tables_without_valid_lines(spark, barren_dir):
    assert selection.select_quantile_binned_features(spark, barren_dir).collect() == []
    assert evaluation.model_feature_importance(spark, barren_dir).collect() == []
    assert evaluation.scoring_input_drift(spark, barren_dir).collect() == []
    assert training.train_with_unlisted_overrides(spark, barren_dir).collect() == []
    with pytest.raises(NoExamplesError):
        training.refresh_saved_models(spark, barren_dir)
