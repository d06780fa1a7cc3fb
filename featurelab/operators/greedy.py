"""Greedy forward feature selection with six information criteria, in the framework of Brown et al. (JMLR 13, 2012).

The score of a candidate X is its relevance I(X;Y) minus a penalty for information shared with the selected features Z.
The criteria differ only in that penalty, which is based on the redundancy I(X;Z) or the overlap I(X;Z) - I(X;Z|Y).

Spark counts the examples and reduces the counts to entropies. The driver collects only a few statistics per feature,
comparable in size to the coefficients of a linear model, and the input format bounds the number of features.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from featurelab.errors import RequestError
from featurelab.frames import collect_columns, to_sorted_arrays
from featurelab.functions.entropy import SCORE_DECIMALS
from featurelab.operators.information import (
    ValueCounts,
    count_values,
    conditional_entropies,
    feature_information,
)
from featurelab.sources.sparse import MAX_FEATURES

# Each pass over the examples evaluates this many top candidates per remaining selection. It evaluates fewer if
# either limit would be exceeded, but always includes the features just selected.
LOOK_AHEAD_PER_PICK = 3
MAX_LOOK_AHEAD = 32
MAX_PAIRS_PER_PASS = 4_000_000

# Criteria with non-negative penalties first try a shortlist of this many of the most relevant features per selection.
FRONT_PER_PICK = 10


class SelectedFeature(NamedTuple):
    rank: int
    feature: int
    score: float


class _SharedInformation(NamedTuple):
    """The information each candidate shares with one anchor feature."""

    redundancy: np.ndarray
    overlap: np.ndarray


class _Criterion(NamedTuple):
    """The penalty ``term`` contributed by each selected feature, and how those terms are combined."""

    term: Callable[[_SharedInformation], np.ndarray]
    combine: np.ufunc = np.add
    averages: bool = False
    may_reward: bool = False


def _build_penalty_criteria(beta: float) -> dict[str, _Criterion]:
    return {
        "mifs": _Criterion(lambda info: beta * info.redundancy, may_reward=beta < 0),
        "jmi": _Criterion(lambda info: info.overlap, averages=True, may_reward=True),
        "mrmr": _Criterion(lambda info: info.redundancy, averages=True),
        "icap": _Criterion(lambda info: np.maximum(info.overlap, 0.0)),
        "if": _Criterion(lambda info: info.overlap, np.maximum, may_reward=True),
    }


# Mutual information maximisation has no penalty term.
MIM = "mim"
CRITERIA = (MIM, *_build_penalty_criteria(beta=1.0))


def select_by_information(
    examples: DataFrame, methods: Sequence[str], k: int, *, beta: float = 1.0
) -> dict[str, list[SelectedFeature]]:
    """Select ``k`` features (all, if fewer) from sparse examples with each method, breaking ties by lowest index.

    Candidates are the features with at least one non-zero value. ``beta`` weights the redundancy in ``mifs``. The
    methods share passes over the examples, but their selections are independent. ``mim`` alone takes a single pass.
    """
    unknown = [method for method in methods if method not in CRITERIA]
    if unknown:
        raise RequestError(
            f"unknown criterion {unknown[0]!r}; choose from {', '.join(CRITERIA)}"
        )
    if not methods:
        return {}
    candidates = _Candidates.of(examples)
    selections = {MIM: candidates.as_picks(_top_scores(candidates.relevance, k))}
    criteria = {
        method: criterion
        for method, criterion in _build_penalty_criteria(beta).items()
        if method in methods
    }
    if criteria:
        selections |= _select_from_shortlist(
            candidates, criteria, k
        ) or _select_greedily(candidates, criteria, k)
    return {method: selections[method] for method in methods}


@dataclass(frozen=True)
class _Candidates:
    """Features in ascending order, with their ``feature_information``. Candidates are identified by position."""

    examples: DataFrame
    counts: ValueCounts
    columns: dict[str, np.ndarray]
    is_complete: bool = True

    @classmethod
    def of(cls, examples: DataFrame) -> _Candidates:
        counts = ValueCounts.of(count_values(examples))
        return cls(
            examples,
            counts,
            collect_columns(
                feature_information(counts), MAX_FEATURES, "features", "feature"
            ),
        )

    def __len__(self) -> int:
        return len(self.relevance)

    @property
    def relevance(self) -> np.ndarray:
        return self.columns["relevance"]

    def only(self, positions: Sequence[int]) -> _Candidates:
        columns = {
            name: column[sorted(positions)] for name, column in self.columns.items()
        }
        return replace(self, columns=columns, is_complete=False)

    def as_picks(self, scores: Mapping[int, float]) -> list[SelectedFeature]:
        features = self.columns["feature"]
        return [
            SelectedFeature(rank, int(features[i]), score)
            for rank, (i, score) in enumerate(scores.items(), start=1)
        ]

    def measure(self, anchors: Sequence[int]) -> dict[int, _SharedInformation]:
        """Compute the information all candidates share with each anchor in one pass. ``anchors`` must be ascending."""
        features = self.columns["feature"].tolist()
        n_values = self.columns["n_values"].tolist()
        entropies_df = conditional_entropies(
            self.examples,
            self.counts,
            {features[anchor]: n_values[anchor] for anchor in anchors},
            None if self.is_complete else features,
        )
        # Collect one row per (anchor, candidate) pair; the choice of anchors accounts for ``MAX_PAIRS_PER_PASS``.
        arrays = to_sorted_arrays(entropies_df.toArrow(), "anchor", "feature")
        given_anchor, given_both = (
            arrays[name].reshape(len(anchors), -1)
            for name in ("given_anchor", "given_both")
        )
        mi = np.maximum(self.columns["entropy"] - given_anchor, 0.0)
        conditional_mi = np.maximum(
            self.columns["entropy_given_label"] - given_both, 0.0
        )
        return {
            anchor: _SharedInformation(mi[i], mi[i] - conditional_mi[i])
            for i, anchor in enumerate(anchors)
        }


class _SelectionState:
    """Selection state for one criterion: the candidates selected so far, their scores and the accumulated penalties."""

    def __init__(self, relevance: np.ndarray, criterion: _Criterion) -> None:
        self._relevance = relevance
        self._criterion = criterion
        self._terms: np.ndarray | None = None
        self.picked: dict[int, float] = {}

    def leaders(self, n: int) -> dict[int, float]:
        """Return the top ``n`` unselected candidates with their scores."""
        scores = self._relevance.copy()
        if self._terms is not None:
            scores -= self._terms / (
                len(self.picked) if self._criterion.averages else 1
            )
        scores[list(self.picked)] = -np.inf
        return _top_scores(scores, min(n, len(scores) - len(self.picked)))

    def charge(self, info: _SharedInformation) -> None:
        term = self._criterion.term(info)
        self._terms = (
            term if self._terms is None else self._criterion.combine(self._terms, term)
        )


def _top_scores(scores: np.ndarray, n: int) -> dict[int, float]:
    """Return the top ``n`` scores keyed by position, best first. Rounding stops float error from breaking ties."""
    rounded = np.round(scores, SCORE_DECIMALS) + 0.0
    return {int(i): float(rounded[i]) for i in np.argsort(-rounded, kind="stable")[:n]}


def _select_from_shortlist(
    candidates: _Candidates, criteria: Mapping[str, _Criterion], k: int
) -> dict[str, list[SelectedFeature]] | None:
    """Select from the most relevant candidates only, or return ``None`` if a full search is needed.

    With a non-negative penalty, relevance is an upper bound on a candidate's score. Selections that score above the
    highest excluded relevance therefore match a full search, and the long tail of rare features can be skipped.
    """
    if len(candidates) <= FRONT_PER_PICK * k or any(
        criterion.may_reward for criterion in criteria.values()
    ):
        return None
    shortlist = _top_scores(candidates.relevance, FRONT_PER_PICK * k + 1)
    _, max_excluded_relevance = shortlist.popitem()
    return _select_greedily(
        candidates.only(list(shortlist)), criteria, k, must_beat=max_excluded_relevance
    )


def _select_greedily(
    candidates: _Candidates,
    criteria: Mapping[str, _Criterion],
    k: int,
    must_beat: float = -np.inf,
) -> dict[str, list[SelectedFeature]] | None:
    """Select one feature per criterion at each step. Return ``None`` once a selection scores at most ``must_beat``.

    Each selected feature must be evaluated against all candidates before the next step, which would cost one pass over
    the examples per step. Each pass therefore also prefetches results for the next-best candidates, and a new pass
    runs only on a cache miss. Prefetching does not affect the result: every step selects the best of all candidates.
    """
    states = {
        method: _SelectionState(candidates.relevance, criterion)
        for method, criterion in criteria.items()
    }
    cache: dict[int, _SharedInformation] = {}
    for n_remaining in reversed(range(min(k, len(candidates)))):
        anchor_budget = MAX_PAIRS_PER_PASS // (len(states) * len(candidates))
        look_ahead = max(
            min(LOOK_AHEAD_PER_PICK * n_remaining, MAX_LOOK_AHEAD, anchor_budget), 1
        )
        shortlists = [state.leaders(look_ahead) for state in states.values()]
        best_candidates = [next(iter(shortlist)) for shortlist in shortlists]
        if min(max(shortlist.values()) for shortlist in shortlists) <= must_beat:
            return None
        if n_remaining and not cache.keys() >= set(best_candidates):
            anchors = set().union(*shortlists)
            cache_hits = {
                anchor: info for anchor, info in cache.items() if anchor in anchors
            }
            cache = cache_hits | candidates.measure(sorted(anchors - cache_hits.keys()))
        for state, shortlist, candidate in zip(
            states.values(), shortlists, best_candidates, strict=True
        ):
            state.picked[candidate] = shortlist[candidate]
            if n_remaining:
                state.charge(cache[candidate])
    return {
        method: candidates.as_picks(state.picked) for method, state in states.items()
    }
