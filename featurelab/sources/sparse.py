"""Parse and format LIBSVM-style labelled sparse text, such as ``1 7:1 52:3``, the input to feature selection.

Indices are 1-based in the text and 0-based everywhere else. A feature without an entry has the value 0.

Spark's built-in ``libsvm`` source fails on the first malformed line, and parsing entries with SQL higher-order
functions is about seven times as expensive as using Arrow's string kernels, so that step runs on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from featurelab.frames import expand_struct
from featurelab.functions.numbers import (
    NUMBER_PATTERN,
    to_number,
    normalise_negative_zero,
)
from featurelab.functions.sql import double, transform_indices, is_in, regex_full_match
from featurelab.sources.lines import SKIPPED

# Caps the size of every per-feature table and model, regardless of the input row count.
MAX_FEATURES = 1_000_000

BINARY_LABELS = (0.0, 1.0)

WELL_FORMED_LINE = f"^ *{NUMBER_PATTERN}(?: +[0-9]+:{NUMBER_PATTERN})* *$"

FIRST_TOKEN = "substring_index(ltrim(line), ' ', 1)"
IS_SKIPPED = f"(line IS NULL OR {regex_full_match(FIRST_TOKEN, '|#(?s).*')})"

VECTOR_TYPE = """struct<
    is_numeric: boolean, is_ordered: boolean,
    label: double, features: array<int>, feature_values: array<double>, last_index: int>"""


def parse_sparse(
    lines: DataFrame, labels: Sequence[float] | None = BINARY_LABELS
) -> DataFrame:
    """Parse sparse lines, adding ``reason``, ``label``, ``features``, ``feature_values`` and ``last_index``.

    ``reason`` is null for valid lines, and the other columns are only meaningful for those. Otherwise it is the first
    match among ``skipped``, ``label`` (not in ``labels``; ``None`` allows any number), ``entry`` (a token that is not
    ``digits:number``) and ``index`` (out of range or not strictly increasing). Zero-valued entries are omitted from
    ``features`` but count towards ``last_index``, the highest index in the line (0 if it has no entries).
    """
    label_sql = (
        f"IF(is_numeric, label, {normalise_negative_zero(to_number(FIRST_TOKEN))})"
    )
    is_valid_label = (
        f"{label_sql} IS NOT NULL"
        if labels is None
        else is_in(label_sql, map(double, labels))
    )
    reason_sql = f"""
        CASE WHEN NOT is_numeric AND {IS_SKIPPED} THEN '{SKIPPED}'
             WHEN ({is_valid_label}) IS NOT TRUE THEN 'label'
             WHEN NOT is_numeric THEN 'entry'
             WHEN NOT is_ordered THEN 'index' END"""
    vectors_df = expand_struct(lines, arrow_udf(_parse_vectors, VECTOR_TYPE)("line"))
    return vectors_df.selectExpr(
        "* EXCEPT (is_numeric, is_ordered)", f"{reason_sql} AS reason"
    )


def parse_unlabelled_sparse(lines: DataFrame) -> DataFrame:
    """Like ``parse_sparse``, for unlabelled lines. A line that starts with a label is invalid with reason ``entry``."""
    dummy_labelled_df = lines.withColumn(
        "line", expr(f"IF({IS_SKIPPED}, NULL, concat('0 ', line))")
    )
    return parse_sparse(dummy_labelled_df).drop("line", "label")


def sparse_line_sql(label: str, n_features: int, values: str, raw_values: str) -> str:
    """Build SQL that formats a dense example as a sparse line, using the ``raw_values`` text of non-zero ``values``."""

    def format_entry(index: int | str) -> str:
        entry_sql = (
            f"concat(STRING({index} + 1), ':', trim(get({raw_values}, {index})))"
        )
        return f"IF(get({values}, {index}) != 0, {entry_sql}, NULL)"

    return (
        f"concat_ws(' ', {label}, {transform_indices(range(n_features), format_entry)})"
    )


def _parse_vectors(lines: pa.Array) -> pa.Array:
    """Parse a batch of lines into sparse vectors. Malformed lines get label 0, no entries and ``is_numeric`` false."""
    is_well_formed = pc.match_substring_regex(lines, WELL_FORMED_LINE).fill_null(False)
    cleaned_lines = pc.ascii_trim(pc.if_else(is_well_formed, lines, "0"), " ")
    tokens = pc.ascii_split_whitespace(pc.replace_substring(cleaned_lines, ":", " "))
    numbers = tokens.values.cast(pa.float64()).to_numpy()
    token_offsets = tokens.offsets.to_numpy()
    labels = numbers[token_offsets[:-1]] + 0.0
    indices, values = np.delete(numbers, token_offsets[:-1]).reshape(-1, 2).T
    indices = np.minimum(indices, MAX_FEATURES + 1).astype(np.int32)

    # The entries of line i are in the slice entry_offsets[i]:entry_offsets[i + 1].
    entry_offsets = (token_offsets - np.arange(len(token_offsets))) // 2

    def get_filtered_offsets(mask: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.flatnonzero(mask), entry_offsets)

    def has_no_matches(mask: np.ndarray) -> np.ndarray:
        return np.diff(get_filtered_offsets(mask)) == 0

    previous_indices = np.insert(indices, 0, 0)
    last_indices = np.where(
        np.diff(entry_offsets) > 0, previous_indices[entry_offsets[1:]], 0
    )
    previous_indices[entry_offsets] = 0
    is_nonzero = values != 0
    nonzero_offsets = get_filtered_offsets(is_nonzero)
    vectors = {
        "is_numeric": pc.and_(
            is_well_formed, np.isfinite(labels) & has_no_matches(np.isinf(values))
        ),
        "is_ordered": has_no_matches(
            (indices <= previous_indices[:-1]) | (indices > MAX_FEATURES)
        ),
        "label": labels,
        "features": pa.ListArray.from_arrays(nonzero_offsets, indices[is_nonzero] - 1),
        "feature_values": pa.ListArray.from_arrays(nonzero_offsets, values[is_nonzero]),
        "last_index": last_indices,
    }
    return pa.record_batch(vectors).to_struct_array()
