"""Skew-resistant join and running sum that stay distributed when one key holds most of the rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from featurelab.sources import storage

MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 128

# Each group is sorted in 2 ** RANGE_BITS ranges of its random key. Range totals are summed in blocks of 2 ** BLOCK_BITS.
RANGE_BITS, BLOCK_BITS = 16, 8


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, *, count: str, spread: str, how="inner"
) -> DataFrame:
    """Join ``df`` to a materialised lookup with one row per ``key`` and the key's row count in the ``count`` column.

    Hot keys are salted by hashing the ``spread`` column, and their lookup rows are replicated once per salt. Only the
    hot keys are broadcast, and the threshold is chosen so that there are at most ``MAX_HOT_KEYS`` of them.
    """
    total_rows = lookup.agg(F.sum(count)).first()[0] or 0
    rows_per_salt = max(MIN_ROWS_PER_SALT, math.ceil(total_rows / MAX_HOT_KEYS))
    n_salts = ceil(col(count) / rows_per_salt).cast("int")
    hot_keys = lookup.where(col(count) > rows_per_salt).select(
        key, n_salts.alias("n_salts")
    )
    salt = pmod(xxhash64(spread), coalesce("n_salts", lit(1))).cast("int")
    salted_df = df.join(broadcast(hot_keys), key, "left").withColumn("salt", salt)
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup, [key, "salt"], how).drop("salt", "n_salts")


def range_totals(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Sum ``value_col`` as ``total`` per group and range of ``random_key``, a uniformly distributed 64-bit column."""
    return storage.checkpoint(
        _with_key_range(df)
        .groupBy(group_col, "key_range")
        .agg(F.sum(value_col).alias("total"))
    )


def with_prefix_sum(
    df: DataFrame, totals: DataFrame, group_col: str, value_col: str, *tiebreakers: str
) -> DataFrame:
    """Add ``sum_before``, the group's exclusive running sum of ``value_col`` by ``random_key``, then ``tiebreakers``.

    Each range is sorted independently and offset by the preceding ``range_totals``. Range boundaries are fixed rather
    than sampled, so a retried task sees the same rows.
    """
    ranges = totals.withColumn("block", shiftright("key_range", BLOCK_BITS))
    blocks = ranges.groupBy(group_col, "block").agg(F.sum("total").alias("total"))
    blocks = blocks.select(
        group_col,
        "block",
        _exclusive_running_sum("total", [group_col], "block").alias("base"),
    )
    base = col("base") + _exclusive_running_sum(
        "total", [group_col, "block"], "key_range"
    )
    range_offsets = ranges.join(blocks, [group_col, "block"]).select(
        group_col, "key_range", base.alias("base")
    )
    sum_before = col("base") + _exclusive_running_sum(
        value_col, [group_col, "key_range"], "random_key", *tiebreakers
    )
    joined = _with_key_range(df).join(range_offsets, [group_col, "key_range"])
    return joined.withColumn("sum_before", sum_before).drop("key_range", "base")


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], *order_cols: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _with_key_range(df: DataFrame) -> DataFrame:
    return df.withColumn("key_range", shiftright("random_key", 64 - RANGE_BITS))
