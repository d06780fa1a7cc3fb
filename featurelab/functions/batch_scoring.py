"""Vectorised numpy scoring on Arrow batches for tree, multiclass and high-dimensional models.

As SQL expressions, these models generate methods too large for the JVM to compile and run several times slower.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from featurelab.errors import InputError
from featurelab.models.model import MAX_SIZE, Model, Tree

# Terms are clipped to this magnitude, so a million of them still sum to a finite score.
LARGEST_TERM = 1e300

OUTCOME = pa.struct(
    {
        "margin": pa.float64(),
        "leaf": pa.int32(),
        "prediction": pa.float64(),
        "probability": pa.list_(pa.float64()),
    }
)

# The prediction for the original row, followed by one prediction per ablated feature.
VARIANTS_OUTCOME = pa.struct({"predictions": pa.list_(pa.float64())})

# Maximum number of ablation variants scored at once. Matches the default row count of an Arrow batch.
MAX_VARIANTS = 10_000

# Maps a feature matrix (one row per example) to the ``OUTCOME`` fields that the model provides.
Scorer = Callable[[np.ndarray], dict[str, np.ndarray | pa.Array]]


def score_dense_features(
    models: Sequence[Model],
    model_index: Column,
    features: Column,
    stand_ins: Sequence[float] | None = None,
) -> Column:
    """Score each row with the model at its 1-based ``model_index`` and return an ``OUTCOME`` (all null for index 0).

    If ``stand_ins`` gives a replacement value for each feature, return a ``VARIANTS_OUTCOME`` instead. Spark sends the
    models to each executor once, as arrays.
    """
    total_size = sum(model.size for model in models)
    if total_size > MAX_SIZE:
        raise InputError(
            f"the models hold {total_size:,} numbers, but one pass takes at most {MAX_SIZE:,}"
        )
    if stand_ins is None:
        outcome_type, scorers = OUTCOME, [_make_scorer(model) for model in models]
    else:
        outcome_type, scorers = VARIANTS_OUTCOME, [
            _make_ablation_scorer(model, np.array(stand_ins)) for model in models
        ]

    @arrow_udf(from_arrow_type(outcome_type))
    def score(model_indices: pa.Array, vectors: pa.Array) -> pa.Array:
        order = np.argsort(model_indices.to_numpy(), kind="stable")
        unique_indices, starts = np.unique(
            model_indices.to_numpy()[order], return_index=True
        )
        outcomes = []
        for model_index, rows in zip(
            unique_indices, np.split(order, starts[1:]), strict=True
        ):
            fields = (
                scorers[model_index - 1](_as_matrix(vectors.take(rows)))
                if model_index
                else {}
            )
            outcomes.append(_to_outcome_array(fields, len(rows), outcome_type))
        return pa.concat_arrays(outcomes).take(np.argsort(order, kind="stable"))

    return score(model_index, features)


def score_sparse_features(model: Model, feature_ids: Sequence[int]) -> Column:
    """Score the sparse ``features`` and ``feature_values`` columns with a linear model and return an ``OUTCOME``.

    The model's i-th input is ``feature_ids[i]``. Cost scales with a row's non-zero entries, not the model's width.
    """
    intercepts, weights = model.linear_form()
    labels = np.array(model.labels)
    binarise = model.reads_presence
    threshold = _decision_threshold(model)
    # Map features unknown to the model to an extra column of zero weights.
    weights = np.pad(weights, ((0, 0), (0, 1)))
    feature_to_column = np.full(max(feature_ids, default=0) + 2, -1, np.int32)
    feature_to_column[list(feature_ids)] = np.arange(len(feature_ids))

    @arrow_udf(from_arrow_type(OUTCOME))
    def score(features: pa.Array, values: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(features)), features.value_lengths().to_numpy()
        )
        column_indices = feature_to_column.take(
            features.flatten().to_numpy(), mode="clip"
        )
        inputs = 1.0 if binarise else values.flatten().to_numpy()
        terms = (
            np.clip(row[column_indices] * inputs, -LARGEST_TERM, LARGEST_TERM)
            for row in weights
        )
        scores = intercepts + np.column_stack(
            [np.bincount(row_indices, term, len(features)) for term in terms]
        )
        return _to_outcome_array(
            _scores_to_outcomes(scores, threshold, labels), len(features)
        )

    return score("features", "feature_values")


def _to_outcome_array(
    fields: dict, n_rows: int, outcome: pa.StructType = OUTCOME
) -> pa.StructArray:
    columns = [
        fields.get(field.name, pa.nulls(n_rows, field.type)) for field in outcome
    ]
    return pa.StructArray.from_arrays(columns, type=outcome)


def _decision_threshold(model: Model) -> float | None:
    """Return the binary decision threshold in log-odds, or None if it is zero or does not apply."""
    return model.decision_margin or None if model.gives_log_odds else None


class _TreeArrays(NamedTuple):
    """An array-encoded tree whose leaves point to themselves, so every row takes the same number of traversal steps."""

    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    scores: np.ndarray

    def leaves(self, lines: np.ndarray) -> np.ndarray:
        values = lines.ravel()
        offsets = np.arange(len(lines)) * lines.shape[1]
        nodes = np.zeros(len(lines), dtype=np.intp)
        for _ in range(self.depth):
            nodes = self.children[
                2 * nodes
                + (values[offsets + self.features[nodes]] > self.thresholds[nodes])
            ]
        return nodes

    def variant_leaves(self, variants: np.ndarray, stand_ins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row produced by ``_build_ablations``.

        A variant reuses its original row's leaf unless the replacement value changes the decision path.
        """
        n_variants = len(stand_ins) + 1
        original_rows = np.arange(0, len(variants), n_variants)
        values = variants.ravel()
        offsets = original_rows * len(stand_ins)
        nodes = np.zeros(len(original_rows), dtype=np.intp)
        diverges = np.zeros(len(variants), dtype=bool)
        for _ in range(self.depth):
            features = self.features[nodes]
            thresholds = self.thresholds[nodes]
            goes_right = values[offsets + features] > thresholds
            diverges[original_rows + 1 + features] |= goes_right != (
                stand_ins[features] > thresholds
            )
            nodes = self.children[2 * nodes + goes_right]
        leaves = nodes.repeat(n_variants)
        divergent_rows = np.flatnonzero(diverges)
        leaves[divergent_rows] = self.leaves(variants.take(divergent_rows, axis=0))
        return leaves


# Maps a tree and a feature matrix (one row per example) to each row's leaf index.
TreeTraversal = Callable[[_TreeArrays, np.ndarray], np.ndarray]


def _build_tree_arrays(model: Model, tree: Tree) -> _TreeArrays:
    children = [
        (i, i) if node.is_leaf else (node.left_node, node.right_node)
        for i, node in enumerate(tree.nodes)
    ]
    features = np.array([max(node.feature, 0) for node in tree.nodes])
    thresholds = np.array([node.threshold for node in tree.nodes])
    return _TreeArrays(
        tree.depth, features, thresholds, np.ravel(children), model.leaf_scores(tree)
    )


def _make_scorer(model: Model, traverse: TreeTraversal = _TreeArrays.leaves) -> Scorer:
    labels = np.array(model.labels)
    if model.trees:
        return partial(
            _score_trees,
            [_build_tree_arrays(model, tree) for tree in model.trees],
            traverse,
            model.n_votes,
            labels,
        )
    return partial(
        _score_linear,
        *model.linear_form(),
        model.reads_presence,
        _decision_threshold(model),
        labels,
    )


def _make_ablation_scorer(model: Model, stand_ins: np.ndarray) -> Scorer:
    scorer = _make_scorer(
        model, partial(_TreeArrays.variant_leaves, stand_ins=stand_ins)
    )
    return partial(_score_ablations, scorer, stand_ins)


def _score_ablations(scorer: Scorer, stand_ins: np.ndarray, lines: np.ndarray) -> dict:
    n_variants = len(stand_ins) + 1
    chunk_size = max(1, MAX_VARIANTS // n_variants)
    chunks = (
        _build_ablations(lines[i : i + chunk_size], stand_ins)
        for i in range(0, len(lines), chunk_size)
    )
    predictions = np.concatenate([scorer(chunk)["prediction"] for chunk in chunks])
    return {
        "predictions": pa.ListArray.from_arrays(
            np.arange(len(lines) + 1) * n_variants, predictions
        )
    }


def _build_ablations(lines: np.ndarray, stand_ins: np.ndarray) -> np.ndarray:
    """Return each row followed by one copy per feature, with that feature replaced by its ``stand_ins`` value."""
    features = np.arange(len(stand_ins))
    variants = lines[:, np.newaxis].repeat(len(features) + 1, axis=1)
    variants[:, features + 1, features] = stand_ins
    return variants.reshape(-1, len(features))


def _score_trees(
    trees: Sequence[_TreeArrays],
    traverse: TreeTraversal,
    n_votes: int,
    labels: np.ndarray,
    lines: np.ndarray,
) -> dict:
    first_tree_leaves = traverse(trees[0], lines)
    scores = trees[0].scores.take(first_tree_leaves, axis=0)
    for tree in trees[1:]:
        scores += tree.scores.take(traverse(tree, lines), axis=0)
    scores /= n_votes
    outcome = (
        _classify(labels, scores.argmax(axis=1), scores)
        if len(labels)
        else {"prediction": scores[:, 0]}
    )
    return outcome | {"leaf": first_tree_leaves.astype(np.int32)}


def _score_linear(
    intercepts: np.ndarray,
    weights: np.ndarray,
    binarise: bool,
    threshold: float | None,
    labels: np.ndarray,
    lines: np.ndarray,
) -> dict:
    inputs = (lines != 0).astype(float) if binarise else lines
    # Unlike a BLAS product, einsum sums each row in the same order regardless of its position in the batch.
    return _scores_to_outcomes(
        intercepts + np.einsum("lf,sf->ls", inputs, weights), threshold, labels
    )


def _scores_to_outcomes(
    scores: np.ndarray, threshold: float | None, labels: np.ndarray
) -> dict:
    margins = scores[:, -1]
    if not len(labels):
        return {"margin": margins, "prediction": margins}

    # Stable softmax: subtract the maximum so the exponentials cannot all underflow, even if that maximum is infinite.
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(
        np.subtract(
            scores, max_scores, out=np.zeros_like(scores), where=scores != max_scores
        )
    )
    probabilities = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    class_indices = (
        probabilities.argmax(axis=1)
        if threshold is None
        else (margins > threshold).astype(int)
    )
    return _classify(labels, class_indices, probabilities) | {"margin": margins}


def _classify(
    labels: np.ndarray, class_indices: np.ndarray, probabilities: np.ndarray
) -> dict:
    """Turn class indices back into labels, and put the shares of the classes in ascending order of their labels."""
    offsets = np.arange(len(probabilities) + 1) * len(labels)
    in_label_order = probabilities.take(np.argsort(labels), axis=1)
    return {
        "prediction": labels[class_indices],
        "probability": pa.ListArray.from_arrays(offsets, in_label_order.ravel()),
    }


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
