"""Predefined queries that run the corpus operators on the ``documents`` and ``labels`` tables in a directory.

Each query returns results for every document. Output texts and token ids are replaced by their checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2

from featurelab.llm.documents import in_fold
from featurelab.llm.exact_copies import find_exact_duplicates
from featurelab.llm.language import identify_languages, train_language_model
from featurelab.llm.mixing import MixConfig, plan_mix, assign_weights_round_robin
from featurelab.llm.near_copies import SimilarityConfig, group_near_copies
from featurelab.llm.packing import tokenize_and_chunk, pack_chunks
from featurelab.llm.quality import score_quality, text_features, train_quality_model
from featurelab.llm.repeated_lines import drop_repeated_lines
from featurelab.llm.repeated_passages import drop_repeated_passages
from featurelab.llm.token_counts import count_tokens
from featurelab.llm.tokenizing import Tokenizer
from featurelab.sources import storage

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512
MIN_QUALITY = 0.7


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(_documents_path(sf_dir))


def standard_mix(docs: DataFrame) -> MixConfig:
    """Configure a corpus-sized mix with round-robin source weights of 1, 2 and 3, and at most three epochs."""
    return MixConfig(assign_weights_round_robin(docs, (1, 2, 3)), max_epochs=3)


def packing_list(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each chunk's position and the CRC-32 of its token ids."""
    tokenizer = Tokenizer.load(docs.sparkSession, "word_bpe_49k.json", by_words=True)
    chunks = tokenize_and_chunk(docs, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document. A fifth are ``held_out`` from training to measure accuracy."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words that ``standard_mix`` samples from each document."""
    docs = read_documents(spark, sf_dir)
    return plan_mix(docs, standard_mix(docs))


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible; see ``packing_list``."""
    return packing_list(read_documents(spark, sf_dir))


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    duplicates = find_exact_duplicates(spark, _documents_path(sf_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return group_near_copies(
        read_documents(spark, sf_dir), SimilarityConfig(width=5, threshold=0.8)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of each document. Labels for a quarter of the documents are ``held_out`` from training."""
    features = storage.checkpoint(text_features(read_documents(spark, sf_dir)))
    held_out = in_fold(2, 4)
    labels = spark.read.parquet(storage.join(sf_dir, "labels.parquet")).where(~held_out)
    scores = score_quality(features, train_quality_model(features, labels))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents."""
    return _with_checksum(
        drop_repeated_lines(read_documents(spark, sf_dir), min_docs=10, min_chars=1)
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document, starting from an empty cache, and flag those with more than 512."""
    tokenizer = Tokenizer.load(spark, "byte_bpe_50k.json", by_words=True)
    with storage.scratch_folder(spark) as cache_dir:
        counts = count_tokens(read_documents(spark, sf_dir), tokenizer, cache_dir)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 35-word span that occurs more than once."""
    return _with_checksum(
        drop_repeated_passages(read_documents(spark, sf_dir), width=35).drop("removed")
    )


def _documents_path(sf_dir: str) -> str:
    return storage.join(sf_dir, "documents.parquet")


def _with_checksum(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")
