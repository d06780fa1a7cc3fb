"""The file source for the streaming jobs: an inbox folder where Parquet files of lines land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from featurelab.sources import storage
from featurelab.sources.lines import LINE_SCHEMA, build_arrival_period_filters

MAX_FILES_PER_BATCH = 10_000
N_REPLAY_BATCHES = 3

# Staging subfolder of the inbox. The leading underscore hides it from the file source.
STAGING = "_staging"

# Starts a query on a stream of lines.
StreamingJob = Callable[[DataFrame], StreamingQuery]


def read_inbox(
    spark: SparkSession, inbox_path: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read the lines in ``inbox_path`` and its subfolders as a streaming DataFrame."""
    reader = spark.readStream.schema(LINE_SCHEMA).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(inbox_path, recursiveFileLookup=True)


def start(
    writer: DataStreamWriter, output_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_path``.

    A trigger ``interval`` such as ``"1 minute"`` keeps it running; otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", storage.join(output_path, "checkpoint"))
        .trigger(**trigger)
        .start()
    )


def replay(
    lines_df: DataFrame,
    inbox_path: str,
    job: StreamingJob,
    n_deliveries: int = N_REPLAY_BATCHES,
) -> None:
    """Replay a stored table through a streaming job in arrival order, for example to backfill the job's state.

    After each delivery the job resumes from its checkpoint, catches up and stops, as it would under a scheduler.
    Each delivery is moved into the inbox atomically and only once, so an interrupted replay is safe to rerun.
    """
    spark = lines_df.sparkSession
    period_filters = build_arrival_period_filters(lines_df, n_deliveries)
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(period_filters)
    )
    storage.make_folder(spark, inbox_path)
    with storage.scratch_folder(
        spark, inside=storage.join(inbox_path, STAGING)
    ) as staging_path:
        lines_df.selectExpr(
            "*", f"CASE {when_clauses} END AS delivery"
        ).write.partitionBy("delivery").parquet(staging_path)
        pending = set(storage.list_names(spark, staging_path)) - set(
            storage.list_names(spark, inbox_path)
        )
        for name in (f"delivery={index}" for index in range(len(period_filters))):
            if name in pending:
                storage.move(
                    spark,
                    storage.join(staging_path, name),
                    storage.join(inbox_path, name),
                )
            job(read_inbox(spark, inbox_path)).awaitTermination()
