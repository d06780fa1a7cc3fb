"""Versioned outputs that can be replaced during concurrent reads.

Data is written to a new folder and then committed with a small numbered manifest. Readers use the latest
manifest, so partial writes are never visible. Earlier versions are retained for reads that are still in
progress. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

from featurelab.frames import aggregate, cached, create_local_dataframe
from featurelab.sources import storage

ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class VersionStore:
    """A manifest-based store of the committed versions under ``path``."""

    spark: SparkSession
    path: str

    def _manifests(self) -> list[str]:
        return storage.list_names(self.spark, self.locate("manifests"))

    def locate(self, *names: str) -> str:
        return storage.join(self.path, *names)

    def manifest(self) -> dict:
        """Return the latest manifest, or an empty dict if nothing has been committed."""
        return next(iter(self.newest(1)), {})

    def newest(self, n_versions: int) -> list[dict]:
        """Return the latest ``n_versions`` manifests, newest first."""
        names = self._manifests()[::-1][:n_versions]
        return [
            json.loads(storage.read_text(self.spark, self.locate("manifests", name)))
            for name in names
        ]

    def commit(self, manifest: Mapping) -> None:
        names = self._manifests()
        version = int(names[-1].removesuffix(".json")) + 1 if names else 1
        storage.write_text(
            self.spark,
            self.locate("manifests", f"{version:012d}.json"),
            json.dumps(manifest),
        )

    @staticmethod
    def new_data_folder() -> str:
        return f"data/{uuid.uuid4().hex}"

    @contextmanager
    def snapshot(self) -> Iterator[str]:
        """Yield a new folder to write to, and commit it atomically if the block succeeds."""
        folder = self.new_data_folder()
        yield self.locate(folder)
        self.commit({"snapshot": folder})

    def latest_snapshot(self) -> str | None:
        folder = self.manifest().get("snapshot")
        return folder and self.locate(folder)


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that supports upserts, keeping the row with the highest ``order`` values for each key.

    Merges are therefore idempotent and independent of batch order. ``sort_key`` is a SQL expression that encodes
    ``keys`` as one string and should cluster the rows of a batch together. Files cover non-overlapping sort key
    ranges, which are recorded in the manifest, so a merge reads only the files whose ranges contain its keys.
    """

    versions: VersionStore
    schema: str
    keys: Sequence[str]
    order: Sequence[str]
    sort_key: str

    def read(self) -> DataFrame:
        return self._read(list(self._ranges()))

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch into the table."""
        ranges = self._ranges()
        folder = self.versions.new_data_folder()
        files = sorted(ranges, key=ranges.get)
        slot_col = self._slot([ranges[file] for file in files]).alias("slot")
        with cached(
            batch_df.select(*StructType.fromDDL(self.schema).names)
        ) as batch_df:
            slots = [slot for (slot,) in batch_df.select(slot_col).distinct().collect()]
            if not slots:
                return
            affected_files = {files[slot // 2] for slot in slots if slot % 2}
            merged_df = self._winners(
                self._read(sorted(affected_files)).union(batch_df)
                if affected_files
                else batch_df
            )
            partitioned_df = merged_df.repartitionByRange(expr(self.sort_key)).select(
                "*", slot_col
            )
            writer = partitioned_df.sortWithinPartitions(
                "slot", expr(self.sort_key)
            ).write.partitionBy("slot")
            writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                self.versions.locate(folder)
            )
        unchanged_ranges = {
            file: ranges[file] for file in files if file not in affected_files
        }
        self.versions.commit({"files": unchanged_ranges | self._written_ranges(folder)})

    def expired_files(self, n_versions_to_keep: int = 1) -> list[str]:
        """List the files that no retained version references. They are safe to delete between merges."""
        in_use = {
            file
            for manifest in self.versions.newest(max(n_versions_to_keep, 1))
            for file in manifest["files"]
        }
        data_files = storage.iter_data_files(
            self.versions.spark, self.versions.locate("data")
        )
        return [
            path for path, _ in data_files if _relative_data_path(path) not in in_use
        ]

    def _slot(self, ranges: Sequence[Sequence[str]]) -> Column:
        """Map each sort key to a slot: 2i + 1 within the i-th ascending range, or 2i in the gap before it."""
        lower_bounds, upper_bounds = np.array(ranges, object).reshape(-1, 2).T

        @arrow_udf("bigint")
        def find_slots(keys: pa.Array) -> pa.Array:
            keys = np.asarray(keys)
            return pa.array(
                np.searchsorted(lower_bounds, keys, "right")
                + np.searchsorted(upper_bounds, keys, "left")
            )

        return find_slots(expr(self.sort_key))

    def _written_ranges(self, folder: str) -> dict[str, list[str]]:
        written_df = self._read([folder]).selectExpr(
            "_metadata.file_path AS path", f"{self.sort_key} AS sort_key"
        )
        ranges = aggregate(
            written_df, ["path"], low="min(sort_key)", high="max(sort_key)"
        ).collect()
        return {_relative_data_path(path): [low, high] for path, low, high in ranges}

    def _winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key. Spark keeps one row per key in each task before the shuffle, so hot keys cause no skew."""
        order_by = ", ".join(f"{column} DESC" for column in self.order)
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order_by})"
        return (
            df.selectExpr("*", f"{row_number_expr} AS place")
            .where("place = 1")
            .drop("place")
        )

    def _ranges(self) -> dict[str, list[str]]:
        """Return the minimum and maximum sort key of each file."""
        return self.versions.manifest().get("files", {})

    def _read(self, files: Sequence[str]) -> DataFrame:
        spark = self.versions.spark
        if not files:
            return create_local_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*map(self.versions.locate, files))


def _relative_data_path(path: str) -> str:
    """Return a file's path relative to the table root: ``data/<folder>/<slot>/<name>``."""
    return "/".join(path.split("/")[-4:])
