"""Incremental exact deduplication of documents, using only built-in Spark functions.

Texts are duplicates if they are identical after collapsing whitespace; null is treated as empty. A streaming query
stores the id and file position of the first document seen for each digest. This state is in RocksDB and never expires.
When a digest recurs, the original text is loaded and compared in full, so hash collisions cannot cause false
positives. The result for every row is appended to a ledger.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    regexp_replace,
    struct,
    xxhash64,
)

from featurelab.frames import (
    MAX_BROADCAST_ROWS,
    aggregate,
    collect_bounded,
    settings,
    expand_struct,
)
from featurelab.llm.documents import (
    SPACE,
    clean_text,
    select_id_and_text,
    select_one_row_per_key,
    sha256,
)
from featurelab.llm.skew import salted_join
from featurelab.llm.staging import Stage, staging
from featurelab.sources import storage

Digest = Callable[[Column], Column]

INPUT_SCHEMA = "doc_id bigint, text string"

# variant holds the text if it differs from the first text with the same digest (a hash collision), otherwise null.
LEDGER_SCHEMA = "doc_id bigint, digest binary, variant string"

MAX_FILES = 10_000_000

# An availableNow run touches each state partition once per batch, so unload stores on commit and skip preallocation.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space. The pattern skips runs that are already a single space."""
    return regexp_replace(clean_text(text), f"{SPACE}(?:{SPACE}+|(?<! ))", " ")


def track_duplicates(
    spark: SparkSession,
    input_path: str,
    tracking_dir: str,
    files_per_batch: int = 100_000,
    digest: Digest = sha256,
) -> None:
    """Ingest unprocessed Parquet files from ``input_path`` into the state and ledger in ``tracking_dir``, then stop.

    Safe to rerun when new files arrive or after a failure: every row is recorded exactly once. Ingested files must not
    be moved or deleted, because the state references their rows. Documents may arrive in any order.

    If at most a million digests repeat in a batch, only their texts are shuffled. Otherwise all its texts are shuffled.
    """

    def write_ledger_batch(updates: DataFrame, batch_id: int) -> None:
        with staging(spark) as stage, storage.scratch_folder(
            spark, tracking_dir
        ) as tmp_dir:
            updates, partition_name = stage(updates), f"batch={batch_id}"
            if partition_name not in storage.list_names(
                spark, _ledger_path(tracking_dir)
            ):
                _build_ledger_rows(updates, digest, stage).write.parquet(tmp_dir)
                storage.move(
                    spark,
                    tmp_dir,
                    storage.join(_ledger_path(tracking_dir), partition_name),
                )

    storage.make_folder(spark, _ledger_path(tracking_dir))
    # The streaming file source accepts a single file only when its path is a glob pattern.
    parent_dir, basename = posixpath.split(input_path.rstrip("/"))
    reader = spark.readStream.schema(INPUT_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    docs = _with_digest(
        _with_file_position(
            reader.parquet(posixpath.join(parent_dir, f"{{{basename}}}"))
        ),
        digest,
    )
    # Also key the state by file, so that each batch's updates identify the files it read.
    grouped = docs.withColumn("seen_at", current_timestamp()).groupingSets(
        [["digest"], ["file"]], "digest", "file"
    )
    state = grouped.agg(
        F.min(struct("seen_at", "doc_id", "file", "row")).alias("first"),
        count("*").alias("n_seen"),
    )
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(write_ledger_batch)
        .trigger(availableNow=True)
    )
    with settings(spark, STATE_STORE):
        query = writer.option(
            "checkpointLocation", storage.join(tracking_dir, "state")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_duplicates(spark: SparkSession, tracking_dir: str) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row tracked in ``tracking_dir``.

    ``keep_id`` is the smallest id in the duplicate group (nulls last), and ``kept`` is true if it matches ``doc_id``.
    Identical rows each count towards ``group_size`` and get the same result.
    """
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(_ledger_path(tracking_dir))
    docs = ledger.select("doc_id", struct("digest", "variant").alias("content"))
    groups = storage.checkpoint(
        aggregate(docs, ["content"], keep_id="min(doc_id)", group_size="count(*)")
    )
    joined = salted_join(docs, groups, "content", count="group_size", spread="doc_id")
    return joined.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "content.digest",
    )


def find_exact_duplicates(spark: SparkSession, input_path: str) -> DataFrame:
    """Return ``read_duplicates`` output for the Parquet files currently at ``input_path``, using temporary state."""
    with storage.scratch_folder(spark) as tracking_dir:
        track_duplicates(spark, input_path, tracking_dir)
        return storage.checkpoint(read_duplicates(spark, tracking_dir))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per duplicate group. Texts are first staged as streaming input."""
    spark = docs.sparkSession
    with storage.scratch_folder(spark) as input_dir:
        select_id_and_text(docs).write.parquet(input_dir)
        keys_to_keep = (
            find_exact_duplicates(spark, input_dir)
            .where("kept")
            .select(struct("doc_id", "digest").alias("key"))
        )
    key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        sha256(normalise_whitespace("text")).alias("digest"),
    )
    return select_one_row_per_key(docs, key, keys_to_keep)


def _ledger_path(tracking_dir: str) -> str:
    return storage.join(tracking_dir, "ledger")


def _with_file_position(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "doc_id", "text", "_metadata.file_path AS file", "_metadata.row_index AS row"
    )


def _with_digest(docs: DataFrame, digest: Digest) -> DataFrame:
    return expand_struct(
        docs.withColumn("text", normalise_whitespace("text")),
        struct(digest(col("text")).alias("digest")),
    )


def _collect_file_paths(df: DataFrame) -> set[str]:
    return {
        row.file
        for row in collect_bounded(df.select("file").distinct(), MAX_FILES, "files")
    }


def _read(spark: SparkSession, urls: Iterable[str]) -> DataFrame:
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url)) for url in sorted(urls)
    ]
    return _with_file_position(spark.read.schema(INPUT_SCHEMA).parquet(*escaped_paths))


def _place() -> Column:
    return xxhash64("file", "row")


def _find_duplicate_candidates(
    new_docs: DataFrame, repeated_digests: DataFrame, n_repeated: int
) -> DataFrame:
    """Return new documents with a repeated digest, flagging ``is_first`` here to avoid shuffling texts for it later.

    To keep the broadcast small, the join key is a 64-bit hash of the digest, provided it is unique among the repeated
    digests. This can admit false positives, but they drop out later as they have no original text to compare against.
    """
    new_docs = new_docs.withColumn("place", _place())
    join_key = xxhash64("digest").alias("key")
    originals = repeated_digests.select(
        "digest", "n_seen", _place().alias("first_place")
    )
    if (
        n_repeated <= MAX_BROADCAST_ROWS
        and repeated_digests.select(join_key).distinct().count() == n_repeated
    ):
        candidates = new_docs.select("*", join_key).join(
            broadcast(originals.select("*", join_key).drop("digest")), "key"
        )
    else:
        candidates = salted_join(
            new_docs, originals, "digest", count="n_seen", spread="place"
        )
    return candidates.selectExpr(
        "doc_id", "digest", "text", "place", "n_seen", "place = first_place AS is_first"
    )


def _build_ledger_rows(updates: DataFrame, digest: Digest, stage: Stage) -> DataFrame:
    """Build the ledger rows for one micro-batch from its state updates. Texts are needed only for repeated digests."""
    spark = updates.sparkSession
    original_exprs = ("doc_id", "digest", "string(NULL) AS variant")
    digest_updates = updates.where("digest IS NOT NULL").select(
        "digest", "n_seen", "first.*"
    )
    unique_docs = digest_updates.where("n_seen = 1").selectExpr(*original_exprs)
    repeated_digests = stage(
        digest_updates.where("n_seen > 1").select("digest", "n_seen", "file", "row")
    )
    if not (n_repeated := repeated_digests.count()):
        return unique_docs
    new_files = _collect_file_paths(updates.where("digest IS NULL"))
    candidates = stage(
        _find_duplicate_candidates(
            _with_digest(_read(spark, new_files), digest), repeated_digests, n_repeated
        )
    )
    new_originals = candidates.where("is_first")
    repeats = candidates.where("NOT is_first").drop("n_seen")
    originals = new_originals.selectExpr("digest", "n_seen", "text AS original")
    if old_files := _collect_file_paths(repeated_digests) - new_files:
        old_originals = repeated_digests.join(_read(spark, old_files), ["file", "row"])
        originals = originals.unionByName(
            stage(
                old_originals.select(
                    "digest", "n_seen", normalise_whitespace("text").alias("original")
                )
            )
        )
    joined = salted_join(repeats, originals, "digest", count="n_seen", spread="place")
    verified = joined.selectExpr(
        "doc_id", "digest", "nullif(text, original) AS variant"
    )
    return unique_docs.unionByName(
        new_originals.selectExpr(*original_exprs)
    ).unionByName(verified)
