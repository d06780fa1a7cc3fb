"""Convert between the TSV and sparse text formats, so one job's output can be used as the other's input.

Each function writes its output once. The returned DataFrame is lazy and is only computed if the caller uses it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from featurelab.frames import with_columns_evaluated_once
from featurelab.functions.sparse_vectors import dense_values
from featurelab.sources.lines import write_lines
from featurelab.sources.sparse import sparse_line_sql
from featurelab.sources.tabbed import CELL_TEXTS, training_line_sql


def export_as_sparse(
    examples: DataFrame, n_features: int, output_path: str
) -> DataFrame:
    """Write valid binary-class examples as sparse text for feature selection; return ``line_id`` and the new ``line``.

    Positive labels map to 1 and all others to 0. Zero values and the weight are dropped; other values keep their
    original formatting.
    """
    line_expr = sparse_line_sql(
        "IF(label > 0, '1', '0')", n_features, "features", "texts"
    )
    lines = with_columns_evaluated_once(examples, texts=CELL_TEXTS).selectExpr(
        "line_id", f"{line_expr} AS line"
    )
    write_lines(lines, output_path)
    return lines


def export_as_training(
    examples: DataFrame, features: Sequence[int], output_path: str
) -> DataFrame:
    """Write the given ``features`` of sparse examples as training TSV with weight 1, and return the dense examples."""
    dense = examples.selectExpr(
        "line_id", "label", f"{dense_values(features)} AS features"
    )
    write_lines(
        dense.selectExpr(
            f"{training_line_sql(len(features), 'features', 'label', '1D')} AS line"
        ),
        output_path,
    )
    return dense
