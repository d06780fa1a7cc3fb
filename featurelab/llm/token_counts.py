"""Token counting with a persistent cache, so that no text is encoded twice by the same tokenizer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from featurelab.frames import aggregate
from featurelab.llm.documents import select_id_and_text, sha256
from featurelab.llm.skew import salted_join
from featurelab.llm.staging import staging
from featurelab.llm.tokenizing import Tokenizer
from featurelab.sources import storage

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_folder: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and whether the count was ``cached`` before this call.

    The cache is a Parquet table keyed by the SHA-256 of the text and partitioned by tokenizer version. Normalisation
    is limited to changes that do not affect counts: null is treated as empty (0 tokens), and invalid UTF-8 is
    repaired. On a cache miss, one document per digest is encoded and its count is appended to the cache.

    If every text is a cache hit, the documents are read once and only digests are shuffled.
    """
    spark = docs.sparkSession
    partition_path = storage.join(cache_folder, f"tokenizer={tokenizer.version}")
    storage.make_folder(spark, partition_path)
    texts = select_id_and_text(docs).withColumn("digest", sha256("text"))
    with staging(spark) as stage:
        doc_digests = stage(
            texts.selectExpr(
                "doc_id", "digest", "bigint(octet_length(text)) AS n_bytes"
            )
        )
        distinct_digests = aggregate(
            doc_digests, ["digest"], doc_id="min(doc_id)", n_rows="count(*)"
        )
        distinct_digests = stage(
            distinct_digests.join(
                _read_cached_counts(spark, partition_path), "digest", "left"
            )
        )
        cache_misses = stage(
            distinct_digests.where("n_tokens IS NULL").drop("n_tokens")
        )
        counts = distinct_digests.where("n_tokens IS NOT NULL").withColumn(
            "cached", lit(True)
        )
        if not cache_misses.isEmpty():
            new_counts = stage(_encode(texts, cache_misses, tokenizer))
            new_counts.write.mode("append").parquet(partition_path)
            counts = counts.unionByName(
                stage(cache_misses.join(new_counts, "digest")).withColumn(
                    "cached", lit(False)
                )
            )
        docs_with_counts = salted_join(
            doc_digests,
            counts.drop("doc_id"),
            "digest",
            count="n_rows",
            spread="doc_id",
        )
        return storage.checkpoint(
            docs_with_counts.select("doc_id", "n_bytes", "n_tokens", "cached")
        )


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    """Read and deduplicate a cache partition, since concurrent jobs may have appended the same digest."""
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(partition_path)
        .dropDuplicates(["digest"])
    )


def _encode(
    texts: DataFrame, cache_misses: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in tokenizer.encode(batches):
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                }
            )

    join_key = struct("doc_id", "digest").alias("key")
    uncached_texts = texts.select(join_key, "text").join(
        cache_misses.select(join_key), "key", "left_semi"
    )
    return (
        uncached_texts.select("key.digest", "text")
        .mapInArrow(count_batch_tokens, CACHE_SCHEMA)
        .distinct()
    )
