"""Discretize dense, continuous features for the information criteria, which treat each distinct value as a category."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from featurelab.frames import aggregate
from featurelab.functions.numbers import normalise_negative_zero
from featurelab.functions.sql import array, constant_array, double
from featurelab.sources.storage import checkpoint

# 2**15 HyperLogLog registers per feature give a relative standard error of 0.6%.
SKETCH_BITS = 15

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 1_000


class RankBins(NamedTuple):
    """The bins of one feature. A value's bin index is the number of ``edges`` below it; ``sizes`` is rows per bin."""

    lowest: float
    highest: float
    edges: list[float]
    sizes: list[int]


def explode_features(examples: DataFrame, *columns: str) -> DataFrame:
    """Explode each dense example into one row per feature, with ``columns``, ``feature`` and ``value``."""
    exploded = examples.selectExpr(*columns, "posexplode(features) AS (feature, value)")
    return exploded.selectExpr(
        *columns, "feature", f"{normalise_negative_zero('value')} AS value"
    )


def feature_cardinality(examples: DataFrame) -> DataFrame:
    """Return each feature's exact range and its approximate distinct count, from a fixed-size HyperLogLog sketch."""
    n_values = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {SKETCH_BITS}))"
    exploded = explode_features(examples)
    return aggregate(
        exploded,
        ["feature"],
        min_value="min(value)",
        max_value="max(value)",
        n_values=n_values,
    )


def equal_frequency_edges(examples: DataFrame, n_bins: int) -> DataFrame:
    """Return the ``n_bins - 1`` observed values of each feature that split the rows into roughly equal-sized bins."""
    probabilities = constant_array(
        (edge_no / n_bins for edge_no in range(1, n_bins)), "DOUBLE"
    )
    exploded = explode_features(examples)
    edges = aggregate(
        exploded,
        ["feature"],
        edges=f"percentile_approx(value, {probabilities}, {QUANTILE_ACCURACY})",
    )
    indexed_edges = edges.selectExpr("feature", "posexplode(edges) AS (place, edge)")
    return indexed_edges.selectExpr("feature", "place + 1 AS edge_no", "edge")


def equal_width_bins(examples: DataFrame, n_bins: int) -> DataFrame:
    """Discretize dense examples into ``n_bins`` equal-width bins per feature and return them in sparse format.

    Bins are numbered from 1, so none collides with the implicit 0 and a constant feature remains a candidate.
    """
    exploded = explode_features(examples)
    ranges = sorted(
        aggregate(
            exploded, ["feature"], lowest="min(value)", highest="max(value)"
        ).collect()
    )

    def build_bin_expr(feature: int, min_value: float, max_value: float) -> str:
        if min_value == max_value:
            return "1"
        offset = f"get(features, {feature}) - {double(min_value)}"
        return f"1 + least(floor({n_bins} * ({offset}) / {double(max_value - min_value)}), {n_bins - 1})"

    return examples.selectExpr(
        "label",
        f"CAST({array(build_bin_expr(*feature_range) for feature_range in ranges)} AS ARRAY<DOUBLE>) AS feature_values",
        f"{constant_array(range(len(ranges)), 'INT')} AS features",
    )


def rank_bins(examples: DataFrame, n_bins: int) -> list[RankBins]:
    """Compute exact equal-frequency bins for each feature.

    A value greater than c of the n rows falls in bin ``n_bins * c // n``, capped at the last bin. Value counts are
    range-partitioned, and each partition's cumulative count is offset by the total of the preceding partitions. Only
    bin boundaries are collected to the driver.
    """
    counts = aggregate(explode_features(examples), ["feature", "value"], n="count(*)")
    sorted_counts = checkpoint(
        counts.orderBy("feature", "value").selectExpr(
            "*", "spark_partition_id() AS part"
        )
    )
    offsets = aggregate(sorted_counts, ["feature", "part"], size="sum(n)").selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY feature ORDER BY part) - size AS before",
        "sum(size) OVER (PARTITION BY feature) AS total",
    )
    cumulative_count = (
        "before + sum(n) OVER (PARTITION BY feature, part ORDER BY value) AS up_to"
    )
    ranked = sorted_counts.join(offsets, ["feature", "part"]).selectExpr(
        "feature", "value", "n", "total", cumulative_count
    )
    boundaries = ranked.where(
        f"up_to = n OR (up_to - n) * {n_bins} DIV total < up_to * {n_bins} DIV total"
    ).collect()

    bins = []
    for _, (*rows,) in groupby(sorted(boundaries), key=lambda row: row.feature):
        bin_ends = [
            next(row for row in rows if row.up_to * n_bins >= (i + 1) * row.total)
            for i in range(n_bins)
        ]
        sizes = [
            end - start
            for start, end in pairwise([0, *(row.up_to for row in bin_ends)])
        ]
        bins.append(
            RankBins(
                rows[0].value,
                rows[-1].value,
                [row.value for row in bin_ends[:-1]],
                sizes,
            )
        )
    return bins


def bin_index(bins: Sequence[RankBins], feature: str, value: str) -> str:
    """Build a SQL expression for the zero-based bin index of a feature's ``value``."""
    edges = (
        f"get({constant_array(values, 'DOUBLE')}, {feature})"
        for values in zip(*(b.edges for b in bins))
    )
    return " + ".join(["0", *(f"INT({value} > {edge})" for edge in edges)])


def apply_rank_bins(examples: DataFrame, bins: Sequence[RankBins]) -> DataFrame:
    """Discretize dense examples with precomputed ``bins``, in the same output format as ``equal_width_bins``."""
    values = f"transform(features, (value, feature) -> 1D + {bin_index(bins, 'feature', 'value')}) AS feature_values"
    return examples.selectExpr(
        "label", values, f"{constant_array(range(len(bins)), 'INT')} AS features"
    )
