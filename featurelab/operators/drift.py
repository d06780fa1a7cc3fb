"""Measure feature drift between the training data and each feed's scoring data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurelab.frames import aggregate, with_columns_evaluated_once
from featurelab.functions.sql import array, constant_array
from featurelab.operators.binning import bin_index, explode_features, rank_bins


def input_drift(
    training_df: DataFrame, scoring_df: DataFrame, n_bins: int
) -> DataFrame:
    """Return ``n_lines``, ``n_outside`` (rows outside the training range) and ``psi`` per ``feed_id`` and ``feature``.

    The population stability index (PSI) compares proportions across equal-frequency bins fitted on the training data.
    A pseudocount of 0.5 is added to every bin that is non-empty in either dataset. The result is empty if there is no
    training data. Scoring rows are aggregated map-side, so a dominant feed does not cause skew.
    """
    bins = rank_bins(training_df, n_bins)
    min_values = constant_array(
        (feature_bins.lowest for feature_bins in bins), "DOUBLE"
    )
    max_values = constant_array(
        (feature_bins.highest for feature_bins in bins), "DOUBLE"
    )
    exploded = explode_features(scoring_df, "feed_id").where(f"feature < {len(bins)}")
    counts = aggregate(
        exploded.selectExpr("*", f"{bin_index(bins, 'feature', 'value')} AS bin"),
        ["feed_id", "feature"],
        n_lines="count(*)",
        n_outside=f"count_if(value NOT BETWEEN get({min_values}, feature) AND get({max_values}, feature))",
        fed=array(f"count_if(bin = {i})" for i in range(n_bins)),
    )
    bin_sizes = constant_array(
        (size for feature_bins in bins for size in feature_bins.sizes), "BIGINT"
    )
    counts = counts.selectExpr(
        "*", f"slice({bin_sizes}, feature * {n_bins} + 1, {n_bins}) AS trained"
    )
    nonempty_bins = with_columns_evaluated_once(
        counts,
        used="filter(arrays_zip(fed, trained), bin -> bin.fed + bin.trained > 0)",
    )
    actual = "((bin.fed + 0.5D) / (n_lines + size(used) / 2))"
    expected = f"((bin.trained + 0.5D) / ({sum(bins[0].sizes) if bins else 0} + size(used) / 2))"
    psi = f"aggregate(used, 0D, (total, bin) -> total + ({actual} - {expected}) * ln({actual} / {expected}))"
    return nonempty_bins.selectExpr(
        "feed_id", "feature", "n_lines", "n_outside", f"round({psi}, 9) AS psi"
    )
