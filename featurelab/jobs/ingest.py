"""Parse raw lines once into typed Parquet tables, and quarantine malformed lines."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from featurelab.errors import RejectedLinesError
from featurelab.jobs.tally import RowCounter
from featurelab.sources import storage
from featurelab.sources.lines import IS_INVALID, IS_VALID, fixed_file_splits, read_lines
from featurelab.sources.sparse import BINARY_LABELS, parse_sparse
from featurelab.sources.tabbed import TabbedLayout, infer_layout, parse_tabbed

log = logging.getLogger(__name__)

WIDTH_FILE = "_width"
LOCATION_COLUMNS = ("line_id", "file_name", "line_no")


class LineCounts(NamedTuple):
    """Valid and invalid line counts. Blank and comment lines in sparse text are skipped and count as neither."""

    n_valid: int
    n_invalid: int


def ingest_tsv(
    spark: SparkSession,
    data_path: str,
    table_path: str,
    layout: TabbedLayout | None = None,
    *,
    labelled: bool = True,
) -> LineCounts:
    """Write the valid lines of a training or scoring TSV to a typed table, overwriting any existing table.

    The columns are ``line_id``, ``label``, ``weight`` and ``features``; scoring data has ``feed_id`` instead of label
    and weight. If ``layout`` is omitted, the most common line width is used and ``labelled`` selects the schema.
    """
    lines = read_lines(spark, data_path)
    layout = layout or infer_layout(lines, labelled=labelled)
    columns = [
        "line_id",
        *(["label", "weight"] if layout.labelled else ["feed_id"]),
        "features",
    ]
    return _write_valid(parse_tabbed(lines, layout), columns, table_path)


def ingest_sparse(
    spark: SparkSession,
    data_path: str,
    table_path: str,
    labels: Sequence[float] | None = BINARY_LABELS,
) -> LineCounts:
    """Write valid sparse lines to a typed table, overwriting any existing table; see ``read_sparse_table``.

    The width is only known after a full scan, so it is stored in a sidecar file rather than in every row.
    """
    width_observation = Observation()
    parsed = parse_sparse(read_lines(spark, data_path), labels)
    parsed = parsed.observe(
        width_observation,
        expr(f"coalesce(max(IF({IS_VALID}, last_index, 0)), 0) AS width"),
    )
    counts = _write_valid(
        parsed, ["line_id", "label", "features", "feature_values"], table_path
    )
    storage.write_text(
        spark,
        storage.join(table_path, WIDTH_FILE),
        f"{width_observation.get['width']}\n",
    )
    return counts


def read_sparse_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table written by ``ingest_sparse``. ``width`` is the highest index appearing in any valid input line."""
    width = int(storage.read_text(spark, storage.join(table_path, WIDTH_FILE)))
    table = spark.read.parquet(table_path)
    return table.select(
        "line_id", "label", lit(width).alias("width"), "features", "feature_values"
    )


def quarantine_sparse(
    spark: SparkSession,
    data_path: str,
    quarantine_path: str,
    labels: Sequence[float] | None = BINARY_LABELS,
    *,
    strict: bool = False,
) -> int:
    """Quarantine malformed sparse lines with their location, rejection reason and raw text, and return the count.

    If ``strict``, raise ``RejectedLinesError`` when any line is rejected.
    """
    with fixed_file_splits(spark):
        rejected = parse_sparse(
            read_lines(spark, data_path, numbered=True), labels
        ).where(IS_INVALID)
        return _quarantine(
            rejected.select(*LOCATION_COLUMNS, "reason", "line"),
            quarantine_path,
            strict,
        )


def quarantine_tsv(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, TabbedLayout]],
    quarantine_path: str,
    *,
    strict: bool = False,
) -> int:
    """Like ``quarantine_sparse``, but for TSV input. ``sources`` maps each source name to its path and layout."""

    def read_rejected_lines(source: str) -> DataFrame:
        path, layout = sources[source]
        rejected = parse_tabbed(read_lines(spark, path, numbered=True), layout).where(
            IS_INVALID
        )
        return rejected.select(
            lit(source).alias("source"), *LOCATION_COLUMNS, "reason", "bad_cell", "line"
        )

    with fixed_file_splits(spark):
        return _quarantine(
            reduce(DataFrame.union, map(read_rejected_lines, sources)),
            quarantine_path,
            strict,
        )


def _write_valid(
    parsed: DataFrame, columns: Sequence[str], table_path: str
) -> LineCounts:
    counter = RowCounter({"n_valid": IS_VALID, "n_invalid": IS_INVALID})
    valid = (
        counter.watch(parsed.select("reason", *columns)).where(IS_VALID).drop("reason")
    )
    storage.write_folder(valid, table_path, "parquet")
    counts = LineCounts(**counter.counts())
    log.info(
        "wrote %d lines to %s and left out %d invalid ones",
        counts.n_valid,
        table_path,
        counts.n_invalid,
    )
    return counts


def _quarantine(rejected: DataFrame, quarantine_path: str, strict: bool) -> int:
    counter = RowCounter({"rejected": "true"})
    storage.write_folder(counter.watch(rejected), quarantine_path, "parquet")
    n_rejected = counter.counts()["rejected"]
    log.info("put %d lines into quarantine at %s", n_rejected, quarantine_path)
    if strict and n_rejected:
        raise RejectedLinesError(
            f"{n_rejected} lines are broken; see {quarantine_path}"
        )
    return n_rejected
