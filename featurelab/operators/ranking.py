"""Assign global row numbers in a given sort order, without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from featurelab.frames import aggregate
from featurelab.functions.sql import constant_array
from featurelab.sources.storage import checkpoint


def with_row_number(
    df: DataFrame, col_name: str, *order_by: Column | str, start: int = 0
) -> DataFrame:
    """Add the row number column ``col_name``, ordered by ``order_by`` and beginning at ``start``.

    Rows are range-partitioned and numbered within each partition. Only one summary row per partition is collected, to
    compute the offsets.
    """
    id_exprs = [
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    ]
    sorted_df = checkpoint(df.orderBy(*order_by).selectExpr("*", *id_exprs))
    partition_stats = aggregate(
        sorted_df, ["_range"], first_serial="min(_serial)", size="count(*)"
    ).collect()

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = start - first_row_id
        start += n_rows
    row_number_expr = f"INT(_serial + get({constant_array(offsets, 'BIGINT')}, _range))"
    return sorted_df.selectExpr(
        "* EXCEPT (_range, _serial)", f"{row_number_expr} AS {col_name}"
    )
