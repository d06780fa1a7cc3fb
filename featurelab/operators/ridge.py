"""Ridge regression from means and co-moments, computed in one pass without caching.

These are sufficient statistics for both the fit and its squared error, and they can be merged across folds (Chan, Golub
and LeVeque, 1979). One pass therefore supports any number of folds and penalties. Products are always mean-centred, so
large offsets cause no loss of precision. The objective matches ``pyspark.ml``'s ``LinearRegression``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurelab.blocks import tree_reduce_partitions
from featurelab.functions.sql import array
from featurelab.models.model import Model
from featurelab.models.recipe import TrainingConfig
from featurelab.operators.examples import REASONS

# The co-moment matrix grows quadratically with the number of features. Wider inputs use an iterative solver.
MAX_FEATURES = 1_000

# One counter for valid rows, plus one per exclusion reason.
N_COUNTS = 1 + len(REASONS)


def is_ridge(recipe: TrainingConfig) -> bool:
    """Return whether the configured model can be fitted with the normal equations."""
    settings = recipe.settings
    uses_direct_solver = (
        settings.get("solver") != "l-bfgs" and settings.get("loss") != "huber"
    )
    return (
        recipe.kind.name == "linear"
        and uses_direct_solver
        and settings["regParam"] * settings["elasticNetParam"] == 0
    )


class Moments(NamedTuple):
    """Summary statistics for a set of weighted rows. The variables are the features followed by the label."""

    weight: float
    lowest: np.ndarray
    highest: np.ndarray
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, variables: np.ndarray, weights: np.ndarray) -> Moments:
        means = weights @ variables / (weights.sum() or 1.0)
        bounds = variables.min(axis=0, initial=np.inf), variables.max(
            axis=0, initial=-np.inf
        )
        return cls(
            weights.sum(),
            *bounds,
            means,
            (variables - means).T * weights @ (variables - means),
        )

    def merged(self, other: Moments) -> Moments:
        larger, smaller = (
            (self, other) if self.weight >= other.weight else (other, self)
        )
        total_weight = larger.weight + smaller.weight
        delta = smaller.means - larger.means
        mean_shift = delta * (smaller.weight / (total_weight or 1.0))
        bounds = np.minimum(self.lowest, other.lowest), np.maximum(
            self.highest, other.highest
        )
        products = (
            larger.products
            + smaller.products
            + larger.weight * np.outer(delta, mean_shift)
        )
        return Moments(total_weight, *bounds, larger.means + mean_shift, products)

    def solve(self, penalty: float) -> tuple[float, np.ndarray]:
        """Solve for the intercept and coefficients. Constant features get 0, as do all if the label is constant."""
        covariances = self.products / self.weight
        coefficients = np.zeros(len(self.means) - 1)
        has_variance = (self.lowest < self.highest) & (np.diag(covariances) > 0)
        if has_variance[-1]:
            active = np.flatnonzero(has_variance)
            stddevs = np.sqrt(np.diag(covariances)[active])
            correlations = covariances[np.ix_(active, active)] / np.outer(
                stddevs, stddevs
            )
            normal_matrix = correlations[:-1, :-1] + penalty / stddevs[-1] * np.eye(
                len(active) - 1
            )
            standardised = np.linalg.lstsq(normal_matrix, correlations[:-1, -1])[0]
            coefficients[active[:-1]] = standardised * stddevs[-1] / stddevs[:-1]
        return float(self.means[-1] - coefficients @ self.means[:-1]), coefficients

    def squared_error(self, intercept: float, coefficients: np.ndarray) -> float:
        contrast = np.append(coefficients, -1.0)
        return (
            max(contrast @ self.products @ contrast, 0.0)
            + self.weight * (intercept + contrast @ self.means) ** 2
        )


@dataclass(frozen=True)
class FoldMoments:
    """The ``Moments`` of each non-empty fold."""

    by_fold: list[Moments]
    n_lines: int
    left_out: dict[str, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        n_features: int,
        *,
        is_weighted: bool = False,
        n_folds: int = 1,
    ) -> FoldMoments:
        """Aggregate rows with no exclusion ``reason`` and count the rest. Multiple folds require a ``fold`` column."""
        input_df = df.selectExpr(
            f"coalesce(array_position({array(map(repr, REASONS))}, reason), 0) AS reason",
            "fold" if n_folds > 1 else "0 AS fold",
            "weight" if is_weighted else "1D AS weight",
            "features",
            "label",
        )
        width = n_features + 1
        summary = tree_reduce_partitions(
            input_df,
            partial(_summarise_batches, width, n_folds),
            partial(_merge_summaries, width),
        )
        n_rows, *excluded_counts = map(int, summary[:N_COUNTS])
        excluded_by_reason = {
            reason: count
            for reason, count in zip(REASONS, excluded_counts, strict=True)
            if count
        }
        return cls(
            [fold for fold in _unpack_fold_moments(width, summary) if fold.weight > 0],
            n_rows,
            excluded_by_reason,
        )

    def model(self, recipe: TrainingConfig) -> Model:
        """Fit a model on all folds combined."""
        intercept, coefficients = reduce(Moments.merged, self.by_fold).solve(
            recipe.settings["regParam"]
        )
        return Model(
            "linear",
            len(coefficients),
            (),
            [intercept],
            [coefficients.tolist()],
            params=recipe.settings,
        )

    def held_out_rmse(self, penalty: float) -> float:
        """Return the cross-validated RMSE, predicting each fold with a model fitted on the other folds."""
        squared_error = 0.0
        for held_out in self.by_fold:
            train_moments = reduce(
                Moments.merged, (fold for fold in self.by_fold if fold is not held_out)
            )
            squared_error += held_out.squared_error(*train_moments.solve(penalty))
        return float(np.sqrt(squared_error / sum(fold.weight for fold in self.by_fold)))


def _summarise_batches(
    width: int, n_folds: int, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    counts = np.zeros(N_COUNTS)
    folds = [Moments.of(np.zeros((0, width)), np.zeros(0))] * n_folds
    for batch in batches:
        reason_codes = batch["reason"].to_numpy()
        counts += np.bincount(reason_codes, minlength=N_COUNTS)
        valid_rows = batch.filter(reason_codes == 0)
        features = (
            valid_rows["features"]
            .flatten()
            .to_numpy()
            .reshape(len(valid_rows), width - 1)
        )
        variables = np.column_stack([features, valid_rows["label"]])
        weights = valid_rows["weight"].to_numpy()
        for fold in range(n_folds):
            fold_mask = valid_rows["fold"].to_numpy() == fold
            folds[fold] = folds[fold].merged(
                Moments.of(variables[fold_mask], weights[fold_mask])
            )
    return _pack_summary(counts, folds)


def _merge_summaries(width: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return _pack_summary(
        one[:N_COUNTS] + other[:N_COUNTS],
        map(
            Moments.merged,
            _unpack_fold_moments(width, one),
            _unpack_fold_moments(width, other),
        ),
    )


def _pack_summary(counts: np.ndarray, folds: Iterable[Moments]) -> np.ndarray:
    return np.concatenate(
        [counts, *(np.ravel(field) for fold in folds for field in fold)]
    )


def _unpack_fold_moments(width: int, summary: np.ndarray) -> list[Moments]:
    folds = summary[N_COUNTS:].reshape(-1, 1 + (3 + width) * width)
    matrices = folds[:, 1:].reshape(len(folds), -1, width)
    return [
        Moments(weight, *matrix[:3], matrix[3:])
        for weight, matrix in zip(folds[:, 0], matrices)
    ]
