"""Read raw input lines from a Parquet table or from plain text files.

Both sources provide the columns ``line_id``, ``file_name``, ``line_no`` and the unparsed ``line``.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from featurelab.frames import broadcast_if_small, settings
from featurelab.functions.splits import timestamp_ntz_literal
from featurelab.sources import storage

# Only scoring input has the last three columns; in other tables they are read as null.
LINE_SCHEMA = (
    "line_id bigint, file_name string, line_no int, arrived_at timestamp_ntz, line string, "
    "feed_id bigint, model_id bigint, written_at timestamp_ntz"
)

# Both parsers add a ``reason`` column, which is null for valid lines. Blank lines and comments in sparse text are
# neither examples nor errors, so they count as neither valid nor invalid.
SKIPPED = "skipped"
IS_VALID = "reason IS NULL"
IS_INVALID = f"reason != '{SKIPPED}'"

PARQUET_MAGIC = b"PAR1"
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains Parquet, based on the magic bytes of its first non-empty file."""
    first_file = next(
        (file for file, size in storage.iter_data_files(spark, path) if size), None
    )
    if first_file is None:
        return path.rstrip("/").endswith(".parquet")
    return (
        storage.read_first_bytes(spark, first_file, len(PARQUET_MAGIC)) == PARQUET_MAGIC
    )


def fixed_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Pin the file splits for all scans in this context. Otherwise they vary with the number of active executors."""
    n_splits = spark.conf.get(MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return settings(spark, {MIN_PARTITIONS_KEY: n_splits})


def read_lines(spark: SparkSession, path: str, *, numbered: bool = False) -> DataFrame:
    """Read lines from a Parquet table or from a text file, folder or glob.

    A text line is identified by its ``file_name``, the byte offset of its ``block``, and a ``line_id`` that is
    consecutive within the block. Its ``line_no`` is populated only if ``numbered`` is set. That requires an extra
    counting pass, and the DataFrame must then be both created and evaluated within ``fixed_file_splits``.
    """
    if is_parquet(spark, path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    lines = spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )
    lines = (
        _add_line_numbers(lines)
        if numbered
        else lines.selectExpr("*", "BIGINT(NULL) AS line_no")
    )
    null_id_columns = ["BIGINT(NULL) AS feed_id", "BIGINT(NULL) AS model_id"]
    return lines.selectExpr(
        "line_id", "file_name", "block", "line_no", "line", *null_id_columns
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the non-null values of ``line`` to a folder of text files, overwriting existing output."""
    storage.write_folder(lines.where("line IS NOT NULL").select("line"), folder, "text")


def build_arrival_period_filters(lines: DataFrame, n_periods: int) -> list[str]:
    """Return SQL predicates that split the full ``arrived_at`` range into equal, disjoint periods, oldest first."""
    min_ts, max_ts = lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if min_ts is None:
        return ["true"]
    starts = [
        timestamp_ntz_literal(min_ts + (max_ts - min_ts) * period / n_periods)
        for period in range(n_periods)
    ]
    bounded_filters = [
        f"arrived_at >= {start} AND arrived_at < {end}"
        for start, end in pairwise(starts)
    ]
    return [*bounded_filters, f"arrived_at >= {starts[-1]}"]


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` from cumulative per-block line counts, to avoid shuffling the lines themselves."""
    blocks_df = lines.groupBy("file_name", "block").agg(
        count("*").alias("n_lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = storage.checkpoint(
        blocks_df.select(
            "file_name", "block", (last_line_no - col("last_id")).alias("shift")
        )
    )
    joined_df = lines.join(
        broadcast_if_small(offsets_df, offsets_df.count()), ["file_name", "block"]
    )
    return joined_df.selectExpr("*", "line_id + shift AS line_no")
