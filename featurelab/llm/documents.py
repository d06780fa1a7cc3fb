"""Shared helpers for selecting operator inputs from a document table and joining results back to its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    xxhash64,
)

# Regex character classes. Whitespace means space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def clean_text(text: Column | str = "text") -> Column:
    """Coerce the text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, cleaned ``text`` and ``extra_cols`` to avoid collisions with columns an operator adds."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        clean_text().alias("text"),
        *extra_cols,
    )


def document_key() -> Column:
    """Return a struct of ``doc_id`` and a 64-bit ``text_hash`` to distinguish documents with null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(clean_text()).alias("text_hash"),
    )


def sha256(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def select_one_row_per_key(
    docs: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Semi-join ``docs`` to the ``key`` column of ``keys_to_keep`` and deduplicate by key, preserving all columns.

    Use struct keys for a null-safe join, since null fields inside structs compare as equal.
    """
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.join(keys_to_keep, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
