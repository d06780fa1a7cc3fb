"""Staging tables for the intermediate results of multi-pass operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from featurelab.frames import settings
from featurelab.sources import storage

Stage = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffle files only waste disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to shared storage as Parquet and reads it back.

    Staged tables survive executor loss and support column pruning. They are deleted when the context exits, so any
    DataFrame used afterwards must go through ``storage.checkpoint``.
    """
    with storage.scratch_folder(spark) as folder, settings(spark, SHUFFLE_CLEANUP_CONF):

        def stage(df: DataFrame) -> DataFrame:
            path = storage.fresh_folder(spark, folder)
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield stage
