"""Aggregations that Spark SQL lacks, such as matrix products, computed per partition in numpy and merged by Spark."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurelab.frames import aggregate, cached, settings

# Maximum number of partial sums collected directly to the driver. Above this, a shuffle aggregates them first.
MAX_PARTIAL_SUMS = 1_000_000

# Maximum number of partial results merged at one node of a tree reduction.
FAN_IN = 32

# Spark limits Arrow batches by row count and byte size. A block is a single row, so only the byte limit matters.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BLOCK_BYTES = 2**20

# Aggregates the rows of one partition into a vector of sums.
Summariser = Callable[[Iterable[pa.RecordBatch]], np.ndarray]


def sum_partition_vectors(
    df: DataFrame, summarise: Summariser, length: int, n_partitions: int | None = None
) -> np.ndarray:
    """Sum per-partition vectors of at most ``length`` elements. Passing ``n_partitions`` can avoid a shuffle."""

    def emit_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = summarise(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"slot": indices, "amount": vector[indices]})

    sums = df.mapInArrow(emit_partial_sums, "slot bigint, amount double")
    if n_partitions is None or n_partitions * length > MAX_PARTIAL_SUMS:
        sums = aggregate(sums, ["slot"], amount="sum(amount)")
    table = sums.toArrow()
    return np.bincount(table["slot"], table["amount"], minlength=length)


def tree_reduce_partitions(
    df: DataFrame,
    summarise: Summariser,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Tree-reduce per-partition vectors with a custom ``merge`` function. Requires at least one partition."""

    def to_batch(vector: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"summary": [vector.tobytes()]})

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        vectors = (
            np.frombuffer(summary.as_py())
            for batch in batches
            for summary in batch["summary"]
        )
        for first in vectors:
            yield reduce(merge, vectors, first)

    summaries = df.mapInArrow(
        lambda batches: iter([to_batch(summarise(batches))]), "summary binary"
    )
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        repartitioned = summaries.repartition(n_partitions)
        summaries = repartitioned.mapInArrow(
            lambda batches: map(to_batch, merge_batches(batches)), "summary binary"
        )
    return next(merge_batches(summaries.toArrow().to_batches()))


@dataclass(frozen=True)
class CachedRows:
    """A DataFrame wrapper for repeated aggregation. The caller manages the cache."""

    rows: DataFrame

    def sum(self, summarise: Summariser, length: int) -> np.ndarray:
        return sum_partition_vectors(self.rows, summarise, length, self._n_tasks)

    @cached_property
    def _n_tasks(self) -> int:
        return self.rows.rdd.getNumPartitions()


@dataclass(frozen=True)
class CachedArrowBatches:
    """A DataFrame cached as serialised Arrow batches for repeated aggregation.

    Converting cached rows to Arrow costs more than the aggregation itself, so the conversion is done only once.
    """

    table: DataFrame
    schema: StructType

    @classmethod
    @contextmanager
    def of(cls, df: DataFrame) -> Iterator[CachedArrowBatches]:
        """Cache ``df`` and temporarily cap the session's Arrow batch size, so a task holds only a block or two."""
        with limit_arrow_batch_bytes(df.sparkSession), cached(
            df.mapInArrow(_serialise, "block binary")
        ) as table:
            yield cls(table, df.schema)

    @property
    def rows(self) -> DataFrame:
        return self.table.mapInArrow(_deserialise, self.schema)

    def sum(self, summarise: Summariser, length: int) -> np.ndarray:
        """Apply ``sum_partition_vectors`` to the deserialised rows."""
        return sum_partition_vectors(
            self.table,
            lambda blocks: summarise(_deserialise(blocks)),
            length,
            self._n_tasks,
        )

    @cached_property
    def _n_tasks(self) -> int:
        return self.table.rdd.getNumPartitions()


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int = MAX_BLOCK_BYTES
) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at ``max_bytes``, unless the session's limit is already lower."""
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(BATCH_BYTES_SETTING).lower()
    ).groups()
    is_within_limit = int(size) * 1024 ** "bkmgtp".index(unit or "b") <= max_bytes
    return settings(
        spark, {} if is_within_limit else {BATCH_BYTES_SETTING: str(max_bytes)}
    )


def _serialise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())
