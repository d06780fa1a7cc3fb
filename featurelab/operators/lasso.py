"""L1-penalised logistic regression on wide sparse examples, in few passes over the data.

The objective is mean log-loss + penalty * sum of |coefficient| * the feature's sample standard deviation, as in
``pyspark.ml``. Its quasi-Newton solver takes 30 to 60 passes per fit and cannot start from an earlier one, which is
costly for a search over penalties. Feature selection wants few non-zero coefficients, though, so their Hessian is
small, and proximal Newton steps (Friedman, Hastie and Tibshirani, J. Stat. Software 33, 2010) need one to five passes.
Every pass also takes the gradient of all features, so a fit ends only at the minimum of the whole problem. Fits with
too many non-zero coefficients for a Hessian go to ``pyspark.ml``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from featurelab.blocks import CachedArrowBatches, CachedRows
from featurelab.errors import InputError
from featurelab.frames import collect_columns
from featurelab.functions.sparse_vectors import (
    ROW_COUNT_FEATURE,
    SPARSE_COLUMNS,
    as_ml_vectors,
)
from featurelab.functions.sql import double
from featurelab.operators.moments import feature_moments
from featurelab.sources.sparse import MAX_FEATURES

MAX_NEWTON_FEATURES = 512
MAX_NEWTON_PASSES = 40

# Features without a coefficient that a pass takes into the Hessian, at least, in case they need one.
MIN_SPARE_FEATURES = 32

# Tolerances of slopes, as shares of the penalty: of the last pass, and of the minimum of a quadratic model.
TOLERANCE = 1e-3
INNER_TOLERANCE = 1e-6
MAX_INNER_STEPS = 20_000

# How far a standardised coefficient may move in a step that no pass follows.
MAX_UNCHECKED_STEP = 0.01

SLOPE_NOISE = 1e-11
LOSS_NOISE = 1e-12


@dataclass(frozen=True)
class LassoFit:
    """``coefficients`` holds the non-zero ones by feature, on the features' own scale. ``solver`` found them."""

    penalty: float
    intercept: float
    coefficients: dict[int, float]
    solver: str = "newton"

    @classmethod
    def of(
        cls,
        penalty: float,
        intercept: float,
        features: np.ndarray,
        coefficients: np.ndarray,
    ) -> LassoFit:
        # Ten digits are more than a fit resolves, and few enough for identical features to tie.
        used = {
            int(features[at]): float(f"{coefficients[at]:.10g}")
            for at in np.flatnonzero(coefficients)
        }
        return cls(penalty, float(intercept), used)

    @property
    def n_nonzero(self) -> int:
        return len(self.coefficients)


@dataclass(frozen=True)
class _QuadraticApproximation:
    """The mean log-loss around one point, for standardised features. Position 0 is the intercept.

    ``point`` and ``gradient`` cover all features; ``hessian`` covers the positions in ``working``.
    """

    point: np.ndarray
    loss: float
    gradient: np.ndarray
    working: np.ndarray
    hessian: np.ndarray

    def objective(self, penalty: float) -> float:
        return self.loss + penalty * np.abs(self.point[1:]).sum()

    def is_near_minimum(
        self, target: np.ndarray, penalty: float, tolerance: float
    ) -> bool:
        """At the minimum, the slope cancels the penalty of each coefficient in use and stays below it for the rest."""
        penalties = self._penalties(penalty)
        signs = np.sign(self.point)
        gaps = np.where(
            signs == 0,
            np.abs(self.gradient) - penalties,
            np.abs(self.gradient + penalties * signs),
        )
        if gaps.max() <= max(TOLERANCE * penalty, SLOPE_NOISE):
            return True
        # A wider tolerance leans on the step to ``target``. That is accurate only if it is short, and if the features
        # outside the Hessian are too flat for it to let them in.
        is_short = np.abs(target - self.point).max() <= MAX_UNCHECKED_STEP
        steepest_left_out = np.abs(np.delete(self.gradient, self.working)).max(
            initial=0
        )
        return (
            gaps.max() <= tolerance * penalty
            and is_short
            and steepest_left_out <= (1 - 4 * tolerance) * penalty
        )

    def newton_step(self, penalty: float) -> np.ndarray:
        """The minimum of the penalised quadratic model on the working features, by restarted FISTA."""
        start = self.point[self.working]
        gradient = self.gradient[self.working]
        penalties = self._penalties(penalty)[self.working]
        curvature = np.maximum(np.diag(self.hessian), SLOPE_NOISE)
        steps = 1 / (
            curvature
            * np.linalg.eigvalsh(
                self.hessian / np.sqrt(np.outer(curvature, curvature))
            )[-1]
        )

        current, ahead, streak = start, start, 0
        for _ in range(MAX_INNER_STEPS):
            moved = ahead - steps * (gradient + self.hessian @ (ahead - start))
            previous = current
            current = np.sign(moved) * np.maximum(
                np.abs(moved) - steps * penalties, 0.0
            )
            pull = (ahead - current) / steps
            if np.abs(pull).max() <= max(INNER_TOLERANCE * penalty, SLOPE_NOISE):
                break
            streak = 0 if pull @ (current - previous) > 0 else streak + 1
            ahead = current + streak / (streak + 3) * (current - previous)
        target = self.point.copy()
        target[self.working] = current
        return target

    def _penalties(self, penalty: float) -> np.ndarray:
        return np.append(0.0, np.full(len(self.point) - 1, penalty))


class LassoSolver:
    """Fits sparse examples with two labels at one penalty after another, each time starting from the nearest fit.

    The model gives the log-odds of the larger label. As in ``pyspark.ml``, a few numbers per feature are held locally.
    """

    @classmethod
    @contextmanager
    def on(cls, examples: DataFrame, *, cache: bool = True) -> Iterator[LassoSolver]:
        """A solver for the block. It reads ``examples`` once, into a ``cache``; turn that off if they come from one."""
        examples = examples.select(*SPARSE_COLUMNS)
        with (
            CachedArrowBatches.of(examples)
            if cache
            else nullcontext(CachedRows(examples))
        ) as source:
            yield cls(source)

    def __init__(self, source: CachedArrowBatches | CachedRows) -> None:
        self.moments, label_counts = feature_moments(source.rows)
        if len(label_counts) != 2:
            raise InputError(
                f"a lasso fit needs exactly two labels, but found {len(label_counts)}"
            )
        (negative, n_negative), (self._positive, n_positive) = label_counts.items()
        is_positive = f"DOUBLE(label = {double(self._positive)}) AS label"
        self._examples = source.rows.selectExpr(
            is_positive, "features", "feature_values"
        )
        self._source = source
        self._n_lines = n_negative + n_positive
        self.n_passes = 0

        moments = collect_columns(
            self.moments.where("deviation > 0"), MAX_FEATURES, "features", "feature"
        )
        self._features = np.append(ROW_COUNT_FEATURE, moments["feature"]).astype(int)
        self._means = np.append(0.0, moments["mean"])
        self._deviations = np.append(1.0, moments["deviation"])
        self._empty_model = np.append(
            math.log(n_positive / n_negative), np.zeros(len(moments["feature"]))
        )
        self._empty_gradient = (
            -np.append(0.0, moments["covariance"])
            / (self._positive - negative)
            / self._deviations
        )
        self._near_minima: dict[float, _QuadraticApproximation] = {}

    def fit(self, penalty: float, tolerance: float = TOLERANCE) -> LassoFit:
        """The minimum at a positive ``penalty``. One that no feature can overcome is answered without a pass.

        The passes end when all slopes are right to within ``tolerance`` times the penalty. The Newton step from there
        needs no further pass, and about squares that error.
        """
        if penalty >= np.abs(self._empty_gradient).max():
            return self._on_own_scale(penalty, self._empty_model)
        minimum = self._newton(penalty, tolerance)
        return (
            self._quasi_newton(penalty)
            if minimum is None
            else self._on_own_scale(penalty, minimum)
        )

    def _newton(self, penalty: float, tolerance: float) -> np.ndarray | None:
        """Gives up if the model outgrows the Hessian or fails to settle. A step that does harm is halved."""
        if self._near_minima:
            here = self._near_minima[
                min(self._near_minima, key=lambda known: abs(math.log(known / penalty)))
            ]
        else:
            here = self._expand(self._empty_model, self._empty_gradient)
        target = here.newton_step(penalty)
        for _ in range(MAX_NEWTON_PASSES):
            if here.is_near_minimum(target, penalty, tolerance):
                self._near_minima[penalty] = here
                return target
            if np.count_nonzero(target) + MIN_SPARE_FEATURES > MAX_NEWTON_FEATURES:
                return None
            there = self._expand(target, here.gradient)
            if there.objective(penalty) <= here.objective(penalty) + LOSS_NOISE:
                here, target = there, there.newton_step(penalty)
            else:
                target = (here.point + target) / 2
        return None

    def _expand(
        self, point: np.ndarray, earlier_gradient: np.ndarray
    ) -> _QuadraticApproximation:
        """One pass over the examples. The Hessian covers the features in use and the steepest of the others."""
        urgency = np.where(
            (point != 0) | (self._features == ROW_COUNT_FEATURE),
            np.inf,
            np.abs(earlier_gradient),
        )
        n_used = int(np.isinf(urgency).sum())
        n_working = min(n_used + max(n_used, MIN_SPARE_FEATURES), MAX_NEWTON_FEATURES)
        working = np.sort(np.argsort(-urgency, kind="stable")[:n_working])

        columns = (
            self._features[working],
            self._means[working],
            self._deviations[working],
            point[working],
        )
        n_cells = len(working) ** 2
        summarise = partial(_partial_sums, self._positive, *columns)
        means = (
            self._source.sum(summarise, n_cells + self._features[-1] + 3)
            / self._n_lines
        )
        self.n_passes += 1

        hessian = means[:n_cells]
        loss = means[n_cells]
        slopes = means[n_cells + 1 :]
        gradient = (
            slopes[self._features + 1] - self._means * slopes[0]
        ) / self._deviations
        return _QuadraticApproximation(
            point, loss, gradient, working, hessian.reshape(len(working), -1)
        )

    def _on_own_scale(self, penalty: float, point: np.ndarray) -> LassoFit:
        coefficients = point / self._deviations
        return LassoFit.of(
            penalty,
            point[0] - coefficients @ self._means,
            self._features[1:],
            coefficients[1:],
        )

    def _quasi_newton(self, penalty: float) -> LassoFit:
        (width,) = self.moments.selectExpr("max(feature) + 1").first()
        estimator = LogisticRegression(
            regParam=penalty, elasticNetParam=1.0, tol=1e-9, maxIter=500
        )
        fitted = estimator.fit(as_ml_vectors(self._examples, width))
        fit = LassoFit.of(
            penalty, fitted.intercept, np.arange(width), fitted.coefficients.toArray()
        )
        return replace(fit, solver="pyspark.ml")


def _partial_sums(
    positive: float,
    features: np.ndarray,
    means: np.ndarray,
    deviations: np.ndarray,
    point: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """One task's Hessian, loss, sum of residuals, and then sum of residual times value for each feature."""
    column_of = np.zeros(features[-1] + 2, dtype=np.intp)
    column_of[features[1:]] = np.arange(1, len(features))
    hessian = np.zeros((len(features), len(features)))
    loss = 0.0
    slopes = np.zeros(1)
    for batch in batches:
        labels = batch["label"].to_numpy() == positive
        lines = batch["features"].value_parent_indices().to_numpy()
        present, values = (
            batch[name].flatten().to_numpy() for name in ("features", "feature_values")
        )

        # Entries outside the working features land in column 0, which the intercept then takes over.
        design = np.zeros((len(labels), len(features)))
        design[lines, column_of.take(present, mode="clip")] = values
        design[:, 0] = 1.0
        design -= means
        design /= deviations

        margins = design @ point
        softplus = np.logaddexp(0.0, margins)
        residuals = np.exp(margins - softplus) - labels
        loss += (softplus - labels * margins).sum()
        design *= np.exp(margins / 2 - softplus)[:, None]
        hessian += design.T @ design
        batch_slopes = np.bincount(
            present + 1, values * residuals[lines], minlength=len(slopes)
        ).astype(float)
        batch_slopes[0] = residuals.sum()
        batch_slopes[: len(slopes)] += slopes
        slopes = batch_slopes
    return np.concatenate([hessian.ravel(), [loss], slopes])
