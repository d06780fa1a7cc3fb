"""Trainer-independent representation of a fitted model, shared by all eight kinds so that one scorer handles all."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np

from featurelab.models.catalogue import MODEL_KINDS, ParameterValue

NO_FEATURE = -1

# Maximum number of values (400 MB) in a model, and across all models in one pass, since every Python worker holds them.
MAX_SIZE = 50_000_000

# Finite substitute for log(0). Its exponential is still 0, but multiplying it by a zero feature gives 0, not NaN.
LOG_OF_ZERO = -1000.0


class Node(NamedTuple):
    """A split (``feature`` <= ``threshold`` goes left) or a leaf (counts by class index, or a single value)."""

    feature: int
    threshold: float
    left_node: int
    right_node: int
    leaf: tuple[float, ...] = ()

    @classmethod
    def of_leaf(cls, values: Iterable[float]) -> Node:
        return cls(NO_FEATURE, 0.0, -1, -1, tuple(values))

    @property
    def is_leaf(self) -> bool:
        return self.feature == NO_FEATURE


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as a node array with the root at index 0. ``weight`` is only used for boosting."""

    nodes: tuple[Node, ...]
    weight: float = 1.0

    @cached_property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        depth, level = 0, {0}
        while splits := [
            self.nodes[index] for index in level if not self.nodes[index].is_leaf
        ]:
            depth, level = depth + 1, {
                child for node in splits for child in (node.left_node, node.right_node)
            }
        return depth


@dataclass(frozen=True)
class Model:
    """A fitted model with either ``intercepts`` and ``weights`` (one row per score), or ``trees``.

    ``labels[i]`` is the label of class index ``i``. A logistic model with two labels and one row gives the log-odds of
    class index 1. Naive Bayes stores log priors and log weights. ``params`` holds the training parameters.
    """

    name: str
    n_features: int
    labels: tuple[float, ...] = ()
    intercepts: list[float] = field(default_factory=list)
    weights: list[list[float]] = field(default_factory=list)
    trees: tuple[Tree, ...] = ()
    params: dict[str, ParameterValue] = field(default_factory=dict)
    model_id: int = 0

    @property
    def is_classifier(self) -> bool:
        return MODEL_KINDS[self.name].is_classifier

    @property
    def gives_log_odds(self) -> bool:
        return len(self.labels) == 2 and len(self.intercepts) == 1

    @property
    def decision_margin(self) -> float:
        """The ``threshold`` parameter as log-odds, above which class index 1 is predicted."""
        threshold = self.params.get("threshold", 0.5)
        return (
            math.log(threshold / (1 - threshold))
            if 0 < threshold < 1
            else math.copysign(math.inf, threshold - 0.5)
        )

    @property
    def takes_counts(self) -> bool:
        """Whether the model requires non-negative features."""
        return self.name == "naive_bayes"

    @property
    def size(self) -> int:
        """The approximate number of values needed to score with the model."""
        n_nodes = sum(len(tree.nodes) for tree in self.trees)
        return sum(map(len, self.weights)) + n_nodes * (
            len(Node._fields) + len(self.labels)
        )

    def linear_form(self) -> tuple[np.ndarray, np.ndarray]:
        """Return intercepts and weights that produce one log-scale score per class, or a regression prediction.

        If ``reads_presence`` is true, the weights apply to binarised (0 or 1) features.
        """
        intercepts = np.array(self.intercepts)
        weights = np.array(self.weights)
        if self.gives_log_odds:
            return np.append(0.0, intercepts), np.vstack(
                [np.zeros_like(weights), weights]
            )
        if self.reads_presence:
            log_prob_absent = safe_log(-np.expm1(weights))
            return intercepts + log_prob_absent.sum(axis=1), weights - log_prob_absent
        return intercepts, weights

    @property
    def reads_presence(self) -> bool:
        return self.params.get("modelType") == "bernoulli"

    def leaf_scores(self, tree: Tree) -> np.ndarray:
        """Return each leaf's score contribution by node index: class probabilities, or a (weighted) value."""
        scores = np.zeros((len(tree.nodes), max(len(self.labels), 1)))
        for index, node in enumerate(tree.nodes):
            if node.is_leaf:
                scores[index] = (
                    np.divide(node.leaf, sum(node.leaf) or 1.0)
                    if self.is_classifier
                    else node.leaf
                )
        return scores * tree.weight if self.name == "boosted_regressor" else scores

    @property
    def n_votes(self) -> int:
        """The divisor for the summed tree scores: forests average them, while boosting sums them."""
        return 1 if self.name == "boosted_regressor" else len(self.trees)


def safe_log(probabilities: np.ndarray) -> np.ndarray:
    """Return natural logarithms, using ``LOG_OF_ZERO`` for zero probabilities."""
    return np.log(
        probabilities,
        out=np.full(probabilities.shape, LOG_OF_ZERO),
        where=probabilities > 0,
    )
