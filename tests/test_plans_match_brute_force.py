"""Check plans with no SQL equivalent against NumPy reference implementations on the sample and edge-case tables."""

from pathlib import Path

import numpy as np
import pytest

from featurelab.plans import (
    end_to_end,
    evaluation,
    prediction,
    prediction_sql,
    profiling,
    profiling_sql,
    selection,
    selection_sql,
    training,
)
from featurelab.plans.tables import get_labelled_table
from featurelab.sources.model_store import load_models
from tests import brute_force
from tests.helpers import (
    to_column_arrays,
    read_json_lines,
    run_sql,
    read_valid_lines,
    read_valid_sparse_lines,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def result(df, *sort_columns):
    return to_column_arrays(df.toArrow(), *sort_columns)


def where(columns, mask):
    return {name: column[mask] for name, column in columns.items()}


def one_hot_encode(labels):
    return (labels[:, None] == np.unique(labels)).astype(float)


def rmse(predictions, labels):
    return np.sqrt(np.mean((np.ravel(predictions) - labels) ** 2))


def assert_predicts_most_probable_label(scored, labels):
    predicted_indices = np.searchsorted(labels, scored["prediction"])
    np.testing.assert_array_equal(labels[predicted_indices], scored["prediction"])
    predicted_probs = scored["probability"][
        np.arange(len(predicted_indices)), predicted_indices
    ]
    np.testing.assert_array_equal(predicted_probs, scored["probability"].max(axis=1))
    np.testing.assert_allclose(scored["probability"].sum(axis=1), 1)


def assert_is_quantile(values, value, quantile, tolerance):
    assert np.isclose(values, value, rtol=1e-9, atol=0).any()
    assert (values < value - 1e-9 * abs(value)).sum() <= (quantile + tolerance) * len(
        values
    ) + 1
    assert (values <= value + 1e-9 * abs(value)).sum() >= (quantile - tolerance) * len(
        values
    ) - 1


@pytest.mark.parametrize(
    "plan, table, is_weighted",
    [
        (training.train_logistic, "binary_lines", False),
        (training.train_logistic_weighted, "binary_lines", True),
        (training.train_logistic_multiclass, "class_lines", False),
    ],
)
def test_logistic_models_converge_to_optimum(spark, data_dir, plan, table, is_weighted):
    lines = read_valid_lines(data_dir, table)
    lines = where(lines, lines["weight"] > 0) if is_weighted else lines
    weights = lines["weight"] if is_weighted else None
    multinomial = table == "class_lines"
    expected = brute_force.logistic(
        lines["features"], lines["label"], multinomial=multinomial, weights=weights
    )

    scored = result(plan(spark, data_dir), "line_id")
    np.testing.assert_array_equal(scored["line_id"], lines["line_id"])
    np.testing.assert_array_equal(scored["label"], lines["label"])
    np.testing.assert_allclose(
        scored["probability"], expected(lines["features"]), atol=2e-6
    )
    assert_predicts_most_probable_label(scored, np.unique(lines["label"]))


@pytest.mark.parametrize(
    "plan", [training.train_linear, training.train_linear_weighted]
)
def test_ridge_models_converge_to_optimum(spark, data_dir, plan):
    lines = read_valid_lines(data_dir, "regress_lines")
    weights = None
    if plan is training.train_linear_weighted:
        lines = where(lines, lines["weight"] > 0)
        weights = lines["weight"]
    fitted = result(plan(spark, data_dir), "feature")
    assert fitted["feature"].tolist() == list(range(-1, 16))
    expected = brute_force.fit_linear(
        lines["features"], lines["label"], weights=weights
    )
    np.testing.assert_allclose(fitted["coefficient"], expected, rtol=1e-6, atol=1e-8)
    np.testing.assert_array_equal(fitted["coefficient"] == 0, expected == 0)


def test_elastic_net_drops_same_features_as_reference(spark, data_dir):
    lines = read_valid_lines(data_dir, "regress_lines")
    fitted = result(training.train_linear_elastic_net(spark, data_dir), "feature")[
        "coefficient"
    ]
    expected = brute_force.fit_linear(
        lines["features"], lines["label"], l2=0.25, l1=0.25
    )
    np.testing.assert_array_equal(fitted == 0, expected == 0)
    np.testing.assert_allclose(fitted, expected, rtol=1e-3, atol=1e-6)


@pytest.mark.parametrize(
    "plan, depth, min_leaf",
    [(training.train_tree_classifier, 5, 1), (training.train_tree_entropy, 8, 20)],
)
def test_classification_trees_predict_leaf_class_proportions(
    spark, data_dir, plan, depth, min_leaf
):
    lines = read_valid_lines(data_dir, "class_lines")
    targets = one_hot_encode(lines["label"])
    scored = result(plan(spark, data_dir), "line_id")
    leaves, sizes = np.unique(scored["leaf"], return_counts=True)
    assert len(leaves) <= 2 ** depth and sizes.min() >= min_leaf
    for leaf in leaves:
        leaf_mask = scored["leaf"] == leaf
        np.testing.assert_allclose(
            scored["probability"][leaf_mask] - targets[leaf_mask].mean(axis=0),
            0,
            atol=1e-12,
        )
    assert_predicts_most_probable_label(scored, np.unique(lines["label"]))

    reference = brute_force.fit_greedy_tree(
        lines["features"], targets, depth, by_entropy=min_leaf > 1, min_leaf=min_leaf
    )
    reference_error = np.mean(
        reference(lines["features"]).argmax(axis=1) != targets.argmax(axis=1)
    )
    assert np.mean(
        scored["prediction"] != lines["label"]
    ) <= reference_error + 0.005 + 1.5 / np.sqrt(len(targets))


def test_forest_classifier_outperforms_shallow_reference_tree(spark, data_dir):
    lines = read_valid_lines(data_dir, "class_lines")
    targets = one_hot_encode(lines["label"])
    scored = result(training.train_forest_classifier(spark, data_dir), "line_id")
    assert_predicts_most_probable_label(scored, np.unique(lines["label"]))
    baseline = brute_force.fit_greedy_tree(lines["features"], targets, 3)(
        lines["features"]
    )
    assert ((scored["probability"] - targets) ** 2).sum() <= (
        (baseline - targets) ** 2
    ).sum()


def test_regression_tree_predicts_leaf_means(spark, data_dir):
    lines = read_valid_lines(data_dir, "regress_lines")
    scored = result(training.train_tree_regressor(spark, data_dir), "line_id")
    assert len(set(scored["leaf"])) <= 32
    for leaf in set(scored["leaf"]):
        leaf_mask = scored["leaf"] == leaf
        np.testing.assert_allclose(
            scored["prediction"][leaf_mask], lines["label"][leaf_mask].mean()
        )


@pytest.mark.parametrize(
    "plan, depth, power, ratio",
    [
        (training.train_tree_regressor, 4, 2, 1.0),
        (training.train_forest_regressor, 4, 2, 1.0),
        (training.train_boosted_regressor, 5, 2, 0.75),
        (training.train_boosted_absolute_loss, 5, 1, 0.85),
    ],
)
def test_tree_regressors_outperform_reference_tree(
    spark, sample_dir, plan, depth, power, ratio
):
    lines = read_valid_lines(sample_dir, "regress_lines")
    scored = result(plan(spark, sample_dir), "line_id")
    baseline = brute_force.fit_greedy_tree(
        lines["features"], lines["label"][:, None], depth
    )(lines["features"])[:, 0]
    loss, baseline_loss = (
        np.mean(np.abs(pred - lines["label"]) ** power)
        for pred in (scored["prediction"], baseline)
    )
    assert loss <= ratio * baseline_loss


def test_requested_models_outperform_constant_baseline_or_are_rejected_as_invalid(
    spark, sample_dir
):
    requests = {
        row["request_id"]: row
        for row in run_sql("FROM train_requests", sample_dir).to_pylist()
    }
    bindings = training.bind_model_params(spark, sample_dir).collect()
    outcomes = training.train_requested_models(spark, sample_dir).collect()
    assert sorted(row.request_id for row in outcomes) == sorted(requests)

    refused_ids = {
        row.request_id for row in outcomes if row[1:] == ("refused", None, None)
    }
    unusable_ids = {row.request_id for row in bindings if row.outcome == "unusable"}
    assert refused_ids & {row.request_id for row in bindings} == unusable_ids
    for row in (row for row in outcomes if row.request_id not in refused_ids):
        table = get_labelled_table(name := requests[row.request_id]["model_name"])
        lines = read_valid_lines(sample_dir, table)
        labels = (
            lines["label"][lines["features"].min(axis=1) >= 0]
            if name == "naive_bayes"
            else lines["label"]
        )
        baseline_error = (
            labels.std()
            if table == "regress_lines"
            else 1 - one_hot_encode(labels).mean(axis=0).max()
        )
        assert (row.status, row.n_lines) == ("trained", len(labels))
        assert row.training_error < baseline_error


def test_compare_classifiers(spark, data_dir):
    lines = read_valid_lines(data_dir, "class_lines")
    lines = where(lines, lines["features"].min(axis=1) >= 0)
    train = where(lines, lines["line_no"] % 5 != 0)
    test = where(lines, lines["line_no"] % 5 == 0)
    n_test = len(test["label"])
    tree = brute_force.fit_greedy_tree(
        train["features"], one_hot_encode(train["label"]), 5
    )
    expected = {
        "logistic": (
            brute_force.logistic(train["features"], train["label"], multinomial=True),
            1 / n_test,
        ),
        "naive_bayes": (
            brute_force.naive_bayes(train["features"], train["label"]),
            1e-12,
        ),
        "tree_classifier": (tree, 0.04 + 2.5 / np.sqrt(n_test)),
        "forest_classifier": (tree, 0.04 + 2.5 / np.sqrt(n_test)),
    }
    rows = evaluation.compare_classifiers(spark, data_dir).collect()
    assert [row[:3] for row in rows] == [
        (name, len(train["label"]), n_test) for name in expected
    ]
    for row in rows:
        model, tolerance = expected[row.model_name]
        predicted = np.unique(train["label"])[model(test["features"]).argmax(axis=1)]
        assert row.accuracy == pytest.approx(
            np.mean(predicted == test["label"]), abs=tolerance
        )


def test_compare_regressors(spark, sample_dir):
    lines = read_valid_lines(sample_dir, "regress_lines")
    train = where(lines, lines["line_no"] % 5 != 0)
    test = where(lines, lines["line_no"] % 5 == 0)
    intercept, *coefficients = brute_force.fit_linear(train["features"], train["label"])
    tree_rmse = rmse(
        brute_force.fit_greedy_tree(train["features"], train["label"][:, None], 5)(
            test["features"]
        ),
        test["label"],
    )

    rows = {
        row.model_name: row
        for row in evaluation.compare_regressors(spark, sample_dir).collect()
    }
    assert {row[1:3] for row in rows.values()} == {
        (len(train["label"]), len(test["label"]))
    }
    assert rows["linear"].rmse == pytest.approx(
        rmse(intercept + test["features"] @ coefficients, test["label"])
    )
    assert rows["tree_regressor"].rmse == pytest.approx(tree_rmse, rel=0.12)
    assert all(
        0.5 * tree_rmse <= rows[name].rmse <= 1.1 * tree_rmse
        for name in ("forest_regressor", "boosted_regressor")
    )


def test_tune_linear_penalty(spark, data_dir, tmp_path):
    lines = read_valid_lines(data_dir, "regress_lines")
    rows = evaluation.tune_linear_penalty(spark, data_dir, str(tmp_path)).collect()
    for row in rows:
        predictions = np.zeros(len(lines["label"]))
        for held_out in (lines["line_no"] % 5 == fold for fold in range(5)):
            fitted = brute_force.fit_linear(
                lines["features"][~held_out], lines["label"][~held_out], l2=row.penalty
            )
            predictions[held_out] = fitted[0] + lines["features"][held_out] @ fitted[1:]
        assert (row.n_lines, row.rmse) == (
            len(predictions),
            pytest.approx(rmse(predictions, lines["label"]), rel=1e-9),
        )

    (best,) = [row for row in rows if row.is_best]
    assert best.rmse == min(row.rmse for row in rows)
    (saved,) = load_models(spark, str(tmp_path / "model"))
    expected = brute_force.fit_linear(
        lines["features"], lines["label"], l2=best.penalty
    )
    assert saved.params["regParam"] == best.penalty
    np.testing.assert_allclose(
        saved.intercepts + saved.weights[0], expected, rtol=1e-6, atol=1e-9
    )


def test_tune_forest_classifier_saves_best_model_and_outperforms_majority_baseline(
    spark, sample_dir, tmp_path
):
    labels = read_valid_lines(sample_dir, "class_lines")["label"]
    rows = evaluation.tune_forest_classifier(spark, sample_dir, str(tmp_path)).collect()
    (best,) = [row for row in rows if row.is_best]
    assert {row.n_lines for row in rows} == {len(labels)}
    assert (
        best.accuracy
        == max(row.accuracy for row in rows)
        > one_hot_encode(labels).mean(axis=0).max() + 0.05
    )
    (saved,) = load_models(
        spark, str(tmp_path / "model"), labels_path=str(tmp_path / "labels.txt")
    )
    assert (max(tree.depth for tree in saved.trees), len(saved.trees)) == (
        best.max_depth,
        best.num_trees,
    )


def test_train_then_predict_classifiers(spark, sample_dir):
    lines = read_valid_lines(sample_dir, "class_lines")
    unlabelled = read_valid_lines(sample_dir, "score_lines")
    nb_train = where(lines, lines["features"].min(axis=1) >= 0)
    nonneg_mask = unlabelled["features"].min(axis=1) >= 0
    rows = result(
        end_to_end.train_then_predict_classifiers(spark, sample_dir), "line_id"
    )
    scored = {
        name: where(rows, rows["model_name"] == name)
        for name in set(rows["model_name"])
    }

    logistic_probs = brute_force.logistic(
        lines["features"], lines["label"], multinomial=True
    )(unlabelled["features"])
    nb_probs = brute_force.naive_bayes(nb_train["features"], nb_train["label"])(
        unlabelled["features"][nonneg_mask]
    )
    np.testing.assert_allclose(
        scored["logistic"]["probability"], logistic_probs, rtol=1e-4
    )
    np.testing.assert_allclose(
        scored["naive_bayes"]["probability"], nb_probs, rtol=1e-8, atol=1e-300
    )
    for name in ("tree_classifier", "forest_classifier"):
        assert (
            np.mean(scored[name]["prediction"] == scored["logistic"]["prediction"])
            >= 0.65
        )
    assert_predicts_most_probable_label(rows, np.unique(lines["label"]))


def test_train_then_predict_regressors(spark, sample_dir):
    lines = read_valid_lines(sample_dir, "regress_lines")
    unlabelled = read_valid_lines(sample_dir, "score_lines")
    rows = result(
        end_to_end.train_then_predict_regressors(spark, sample_dir), "line_id"
    )
    scored = {
        name: rows["prediction"][rows["model_name"] == name]
        for name in set(rows["model_name"])
    }
    intercept, *coefficients = brute_force.fit_linear(lines["features"], lines["label"])
    np.testing.assert_allclose(
        scored["linear"], intercept + unlabelled["features"] @ coefficients, rtol=1e-6
    )
    for name in ("tree_regressor", "forest_regressor", "boosted_regressor"):
        assert np.corrcoef(scored[name], scored["linear"])[0, 1] >= 0.75


def test_lasso_fit_satisfies_kkt_conditions(spark, data_dir):
    lines = read_valid_sparse_lines(data_dir)
    fitted = result(selection.lasso_fit(spark, data_dir), "feature")
    assert fitted["feature"].tolist() == [
        -1,
        *np.flatnonzero(lines["features"].any(axis=0)),
    ]
    intercept, *coefficients = fitted["coefficient"]
    features = lines["features"][:, fitted["feature"][1:]]
    assert (
        brute_force.lasso_kkt_violation(
            features, lines["label"], 0.02, intercept, np.array(coefficients)
        )
        < 1e-4
    )


def test_lasso_path_satisfies_kkt_conditions_at_every_penalty(spark, awkward_dir):
    lines = read_valid_sparse_lines(awkward_dir)
    path = result(selection.lasso_path(spark, awkward_dir), "feature")
    assert set(path["penalty"]) == set(selection.PATH_PENALTIES)
    for penalty in selection.PATH_PENALTIES:
        fitted = where(path, path["penalty"] == penalty)
        coefficients = np.zeros(1 + lines["features"].shape[1])
        coefficients[fitted["feature"] + 1] = fitted["coefficient"]
        intercept = coefficients[0]
        slopes = coefficients[1:]
        assert (
            brute_force.lasso_kkt_violation(
                lines["features"], lines["label"], penalty, intercept, slopes
            )
            < 1e-4
        )


def test_selection_report_matches_each_method(spark, data_dir, tmp_path):
    report = selection.select_features_report(spark, data_dir, str(tmp_path)).collect()
    lasso = selection.select_lasso(spark, data_dir).collect()
    trace = selection.lasso_search_trace(spark, data_dir).collect()
    expected = {"lasso": [row.feature for row in lasso]}
    for method in ("mim", "mifs", "jmi", "mrmr", "icap", "if"):
        selected = run_sql(getattr(selection_sql, f"{method.upper()}_PICKS"), data_dir)
        expected[method] = to_column_arrays(selected, "rank")["feature"].tolist()

    lines = [
        method + "\t" + "\t".join(map(str, features))
        for method, features in expected.items()
    ]
    assert [tuple(row) for row in report] == list(
        zip(range(1, 8), expected, expected.values(), lines)
    )
    assert (tmp_path / "selected_features.tsv").read_text() == "\n".join(lines) + "\n"
    saved_fits = read_json_lines(tmp_path / "lasso_fits")
    assert sorted(saved_fits, key=lambda fit: fit["step"]) == [
        row.asDict() for row in trace
    ]
    assert len(lasso) == min(
        10, *(fit.n_nonzero for fit in trace if fit.penalty == lasso[0].penalty)
    )
    assert np.all(np.diff([abs(row.coefficient) for row in lasso]) <= 0)


def test_select_then_train(spark, awkward_dir, tmp_path):
    lines = read_valid_sparse_lines(awkward_dir)
    train = where(lines, lines["line_no"] % 5 != 0)
    test = where(lines, lines["line_no"] % 5 == 0)
    selected = [
        feature
        for feature, _ in brute_force.select_features_greedily(
            train["features"], train["label"], "mrmr", 20
        )
    ]
    rows = selection.select_then_train(spark, awkward_dir, str(tmp_path)).collect()
    split_sizes = len(train["label"]), len(test["label"])
    assert [row[:4] for row in rows] == [
        (k, selected[:k], *split_sizes) for k in (2, 5, 10, 20)
    ]
    for row in rows:
        model = brute_force.logistic(
            train["features"][:, row.features], train["label"], multinomial=False
        )
        true_label_probs = model(test["features"][:, row.features])[
            np.arange(row.n_test), test["label"].astype(int)
        ]
        assert row.log_loss == pytest.approx(-np.log(true_label_probs).mean(), abs=1e-6)
        assert load_models(spark, str(tmp_path / f"first_{row.k}" / "model"))[
            0
        ].n_features == len(row.features)


def test_approx_feature_cardinality_is_within_tolerance(spark, data_dir):
    columns = read_valid_lines(data_dir, "class_lines")["features"].T
    rows = result(profiling.approx_feature_cardinality(spark, data_dir), "feature")
    np.testing.assert_array_equal(
        [rows["min_value"], rows["max_value"]],
        [columns.min(axis=1), columns.max(axis=1)],
    )
    np.testing.assert_allclose(
        rows["n_values"], [len(np.unique(column)) for column in columns], rtol=0.03
    )


def test_bin_edges_are_quantiles(spark, data_dir):
    columns = read_valid_lines(data_dir, "regress_lines")["features"].T
    edges = result(profiling.approx_bin_edges(spark, data_dir), "feature", "edge_no")[
        "edge"
    ].reshape(16, 31)
    assert np.all(np.diff(edges) >= 0)
    for (feature, edge_index), edge in np.ndenumerate(edges):
        assert_is_quantile(columns[feature], edge, (edge_index + 1) / 32, 0.005)


def test_prediction_quantiles(spark, data_dir):
    query = f"""
        SELECT scored.model_id, feed_id, list(prediction) AS predictions
        FROM ({prediction_sql.LINEAR_PREDICTIONS}) scored JOIN score_lines USING (line_id) GROUP BY ALL"""
    expected = {
        (row["model_id"], row["feed_id"]): row["predictions"]
        for row in run_sql(query, data_dir).to_pylist()
    }
    rows = prediction.approx_prediction_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_lines for row in rows} == {
        key: len(values) for key, values in expected.items()
    }
    for row in rows:
        for value, quantile in zip(row[3:], (0.05, 0.5, 0.95)):
            assert_is_quantile(np.array(expected[row[:2]]), value, quantile, 0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sampled_relevance_is_within_tolerance(spark, sample_dir, scale):
    data_dir = Path(sample_dir).with_name(scale)
    exact = {
        row["feature"]: row["relevance"]
        for row in run_sql(profiling_sql.RELEVANCE_RANKING, data_dir).to_pylist()
    }
    rows = profiling.approx_feature_relevance(spark, str(data_dir)).collect()
    (n_sampled,) = {row.n_sampled for row in rows}
    assert (
        n_sampled == 20_000
        if scale == "sf0.1"
        else n_sampled == len(read_valid_sparse_lines(data_dir)["label"])
    )
    estimates = {row.feature: row.relevance for row in rows}
    for feature, relevance in exact.items():
        tolerance = 0.002 + 0.07 * np.sqrt(relevance) if n_sampled == 20_000 else 1e-9
        assert estimates.get(feature, 0) == pytest.approx(relevance, abs=tolerance)
