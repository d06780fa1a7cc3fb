"""Helpers for limiting executor off-heap memory when processing Arrow batches of text.

Allocators retain freed memory, and both the executor and its Python workers outlive a task. Without these helpers, each
would stay at the peak footprint of its largest batch, even while later jobs fill the heap.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from featurelab.blocks import limit_arrow_batch_bytes

# Arrow grows buffers by doubling, so leave headroom below a power of two for the last text in a batch.
BATCH_BYTES = 3 << 20


def limit_python_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES`` within this context. Larger texts are not split."""
    return limit_arrow_batch_bytes(spark, BATCH_BYTES)


def releases_memory(step: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch iterator function to release freed memory to the OS after each result and on exit."""

    @wraps(step)
    def wrapper(batches: Iterator) -> Iterator:
        try:
            for result in step(batches):
                _release_memory()
                yield result
        finally:
            _release_memory()

    return wrapper


def _release_memory() -> None:
    """Release unused memory from Arrow's pool and, on glibc only, from the C allocator used by NumPy and tokenizers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
