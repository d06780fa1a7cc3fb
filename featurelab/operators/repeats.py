"""Detect exact duplicates among sparse features without pairwise comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurelab.frames import aggregate
from featurelab.functions.sparse_vectors import ROW_COUNT_FEATURE, explode_entries


def find_duplicate_features(examples: DataFrame) -> DataFrame:
    """Return each ``feature`` equal to a lower-indexed one in every row, with the lowest such index as ``same_as``.

    Features are matched by a 128-bit fingerprint of their entries, which is partially aggregated in each task before
    the shuffle. Later stages process only one row per feature.
    """
    fingerprints_df = aggregate(
        explode_entries(examples, "line_id").where(f"feature != {ROW_COUNT_FEATURE}"),
        ["feature"],
        n_nonzero="count(*)",
        fingerprint="array(bit_xor(xxhash64(line_id, value)), bit_xor(xxhash64(value, line_id)))",
    )
    same_as_expr = "min(feature) OVER (PARTITION BY n_nonzero, fingerprint) AS same_as"
    return fingerprints_df.selectExpr("feature", same_as_expr, "n_nonzero").where(
        "same_as < feature"
    )
