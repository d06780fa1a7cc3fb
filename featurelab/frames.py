"""Shared DataFrame utilities: caching, bounded collects, broadcast hints and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, broadcast, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurelab.errors import InputError

MAX_BROADCAST_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def cached(
    df: DataFrame, where: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. An already cached DataFrame is left unchanged.

    Lineage is preserved, so partitions lost to an executor failure are recomputed.
    """
    current_level = df.storageLevel
    if current_level.useMemory or current_level.useDisk:
        yield df
        return
    df.persist(where)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive ``struct`` as columns, evaluating it only once per row.

    Catalyst inlines an ordinary column's expression into every filter that references it, which would parse a line
    several times. Generator output is never inlined, so the struct is wrapped in a single-row generator.
    """
    return df.select("*", inline(array(struct)))


def with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns from expensive SQL expressions, evaluating each once per row; see ``expand_struct``."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return expand_struct(df, expr(f"struct({fields})"))


def aggregate(df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named ``measures``, given as SQL aggregate expressions."""
    return df.groupBy(*keys).agg(
        *(expr(f"{expression} AS {name}") for name, expression in measures.items())
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise ``InputError`` instead of truncating above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise InputError(f"found more than {limit:,} {description}")
    return rows


def collect_columns(
    df: DataFrame, limit: int, description: str, *order: str
) -> dict[str, np.ndarray]:
    """Like ``collect_bounded``, but return numeric columns as numpy arrays; see ``to_sorted_arrays``."""
    table = df.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise InputError(f"found more than {limit:,} {description}")
    return to_sorted_arrays(table, *order)


def to_sorted_arrays(table: pa.Table, *order: str) -> dict[str, np.ndarray]:
    """Sort ``table`` by the ``order`` columns and return one numpy array per column."""
    table = table.sort_by([(name, "ascending") for name in order])
    return {name: table[name].to_numpy() for name in table.column_names}


def broadcast_if_small(lookup_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table of at most ``n_rows`` rows, if it is small enough.

    Otherwise both sides of the join are shuffled, and adaptive query execution splits the partitions skewed by hot
    keys.
    """
    return broadcast(lookup_df) if n_rows <= MAX_BROADCAST_ROWS else lookup_df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so one fit can use the idle time between another's stages."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
