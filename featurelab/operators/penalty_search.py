"""Lasso feature selection: search for an L1 penalty that yields about ``k`` non-zero coefficients."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from featurelab.operators.lasso import LassoFit, LassoSolver

log = logging.getLogger(__name__)

# The search tries powers of ten from 100 down to 1e-8 and accepts a feature count within 10% of the target.
PENALTY_EXPONENTS = range(2, -9, -1)
FEATURE_COUNT_TOLERANCE = Fraction(1, 10)

# If a power of ten selects too many features, this multiple of it is tried next to halve the remaining search range.
PROBE_MULTIPLE = 5

# Gives fits accurate to about 0.1% of the penalty, as needed to count and rank coefficients.
SEARCH_TOLERANCE = 0.05


class Trial(NamedTuple):
    phase: str
    fit: LassoFit


@dataclass(frozen=True)
class PenaltySearch:
    """The trials of a search for ``k`` features, in execution order."""

    k: int
    trials: list[Trial]

    @property
    def chosen(self) -> LassoFit:
        """The last fit, or the previous one if the final linear step went from too few features to too many."""
        phase, last_fit = self.trials[-1]
        if (
            phase == "linear"
            and last_fit.n_nonzero > (1 + FEATURE_COUNT_TOLERANCE) * self.k
            and self.trials[-2].fit.n_nonzero < self.k
        ):
            return self.trials[-2].fit
        return last_fit

    @property
    def picks(self) -> list[tuple[int, float]]:
        """Up to ``k`` (feature, coefficient) pairs by descending magnitude, never padded with zero coefficients."""
        return sorted(
            self.chosen.coefficients.items(), key=lambda item: (-abs(item[1]), item[0])
        )[: self.k]


def search_penalty(fit_fn: Callable[[float], LassoFit], k: int) -> PenaltySearch:
    """Reduce the penalty tenfold until enough features are selected, then search that decade linearly on overshoot.

    The search always terminates, even if fewer than ``k`` features can be selected.
    """
    min_features = (1 - FEATURE_COUNT_TOLERANCE) * k
    max_features = (1 + FEATURE_COUNT_TOLERANCE) * k
    search = PenaltySearch(k, [])

    def run_trial(phase: str, multiple: int, exponent: int) -> int:
        result = fit_fn(float(f"{multiple}e{exponent}"))
        log.info(
            "lasso %s fit: penalty %g leaves %d non-zero coefficients",
            phase,
            result.penalty,
            result.n_nonzero,
        )
        search.trials.append(Trial(phase, result))
        return result.n_nonzero

    decade = next(
        (
            exponent
            for exponent in PENALTY_EXPONENTS
            if run_trial("exponential", 1, exponent) >= min_features
        ),
        None,
    )
    if search.trials[-1].fit.n_nonzero > max_features:
        upper_bound = (
            PROBE_MULTIPLE if run_trial("probe", PROBE_MULTIPLE, decade) < k else 10
        )
        for multiple in reversed(range(1, upper_bound)):
            if run_trial("linear", multiple, decade) > min_features:
                break
    return search


def select_by_lasso(
    examples: DataFrame, k: int, *, cache: bool = True
) -> PenaltySearch:
    """Select about ``k`` features from sparse examples with binary labels. Each fit takes a few data passes."""
    with LassoSolver.on(examples, cache=cache) as solver:
        return search_penalty(partial(solver.fit, tolerance=SEARCH_TOLERANCE), k)
