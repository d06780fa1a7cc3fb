"""Maintain a table of the latest prediction for each line of each file, upserting as files are redelivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featurelab.jobs.prediction import parse_scoring_lines
from featurelab.models.model import Model
from featurelab.operators.scoring import score_all_models
from featurelab.sources.versions import KeyedTable, VersionStore

SCHEMA = "model_id bigint, file_name string, line_no int, line_id bigint, arrived_at timestamp_ntz, prediction double"

# Cluster rows by source file to minimise the data rewritten when a file is redelivered.
SORT_KEY = "concat(file_name, chr(0), lpad(hex(line_no), 16, '0'), hex(model_id))"


def open_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the predictions table at ``path``. It is empty until the first batch is applied."""
    return KeyedTable(
        VersionStore(spark, path),
        SCHEMA,
        keys=["model_id", "file_name", "line_no"],
        order=["arrived_at", "line_id"],
        sort_key=SORT_KEY,
    )


def apply_batch(table: KeyedTable, lines: DataFrame, models: Sequence[Model]) -> None:
    """Score a batch of lines and upsert the results, keeping the latest record per key. Invalid lines are ignored."""
    table.merge(score_all_models(parse_scoring_lines(models, lines), models))
