"""Feature selection job: run one or more selection methods on labelled sparse text and write a report."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import call

from pyspark.sql import SparkSession

from featurelab.errors import RequestError
from featurelab.frames import cached, run_concurrently
from featurelab.functions.sparse_vectors import SPARSE_COLUMNS
from featurelab.jobs.ingest import LineCounts
from featurelab.operators.greedy import CRITERIA, select_by_information
from featurelab.operators.penalty_search import PenaltySearch, select_by_lasso
from featurelab.sources import storage
from featurelab.sources.lines import IS_INVALID, IS_VALID, read_lines
from featurelab.sources.sparse import BINARY_LABELS, parse_sparse

log = logging.getLogger(__name__)

LASSO = "lasso"
METHODS = (LASSO, *CRITERIA)


@dataclass(frozen=True)
class SelectionResult:
    """Ranked features per method, input line counts, and all fits from the lasso search if it was run."""

    features: dict[str, list[int]]
    lines: LineCounts
    lasso: PenaltySearch | None


def format_report_line(method: str, features: Iterable[int]) -> str:
    """Return the method name, a tab, and its tab-separated zero-based feature indices."""
    return method + "\t" + "\t".join(map(str, features))


def write_report(
    spark: SparkSession, path: str, selections: Iterable[tuple[str, Iterable[int]]]
) -> None:
    """Write a single text file with one line per method, overwriting any existing report."""
    storage.write_text(
        spark,
        path,
        "".join(
            format_report_line(method, features) + "\n"
            for method, features in selections
        ),
    )


def read_report(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Read a report and return the selected features for each method."""
    lines = map(str.split, storage.read_text(spark, path).splitlines())
    return {method: list(map(int, features)) for method, *features in lines}


def select_features(
    spark: SparkSession,
    input_path: str,
    n_features: int,
    output_path: str,
    methods: Sequence[str],
    *,
    labels: Sequence[float] | None = BINARY_LABELS,
    beta: float = 1.0,
) -> SelectionResult:
    """Select ``n_features`` features with each of ``methods`` and write one report line per method, in order.

    ``input_path`` points to text files or a table of lines. It is parsed once for all methods; invalid lines are
    skipped and counted. ``labels`` lists the valid labels (``None`` allows any); lasso requires exactly two. ``beta``
    is the weight of the redundancy term in ``mifs``.
    """
    unknown_methods = [method for method in methods if method not in METHODS]
    if unknown_methods:
        raise RequestError(
            f"unknown selection method {unknown_methods[0]!r}; choose from {', '.join(METHODS)}"
        )
    if n_features < 1:
        raise RequestError(
            f"the number of features to select must be at least 1, not {n_features}"
        )

    parsed = parse_sparse(read_lines(spark, input_path), labels)
    with cached(parsed.select("reason", *SPARSE_COLUMNS)) as parsed:
        line_counts = LineCounts(
            *parsed.selectExpr(
                f"count_if({IS_VALID})", f"count_if({IS_INVALID})"
            ).first()
        )
        log.info(
            "selecting from %d lines; left out %d invalid ones",
            line_counts.n_valid,
            line_counts.n_invalid,
        )
        examples = parsed.where(IS_VALID)
        criteria = [method for method in methods if method != LASSO]
        selectors = [
            lambda: select_by_information(examples, criteria, n_features, beta=beta),
            lambda: (
                select_by_lasso(examples, n_features, cache=False)
                if LASSO in methods
                else None
            ),
        ]
        selections_by_method, lasso_search = run_concurrently(spark, call, selectors)

    features = {
        method: [selection.feature for selection in selections]
        for method, selections in selections_by_method.items()
    }
    if lasso_search is not None:
        features[LASSO] = [feature for feature, _ in lasso_search.picks]
    write_report(spark, output_path, [(method, features[method]) for method in methods])
    return SelectionResult(
        {method: features[method] for method in methods}, line_counts, lasso_search
    )
