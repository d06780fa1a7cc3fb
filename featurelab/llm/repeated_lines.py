"""Dropping lines that many documents share, such as menus and licence notes, with built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    split,
    struct,
    substring,
    translate,
    when,
)

from featurelab.frames import aggregate, expand_struct
from featurelab.llm.documents import clean_text, document_key, sha256
from featurelab.llm.skew import salted_join
from featurelab.llm.staging import staging
from featurelab.sources import storage

HASH_BYTES = 16


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row.

    Texts are split at line feeds, so a null or empty one has one empty line. A line's key is the line without white
    space at its ends and with A to Z in lower case. A key of at least ``min_chars`` characters that is found in at
    least ``min_docs`` documents loses all its lines everywhere. The other lines stay as they are, in their order.

    Rows that are equal in ``doc_id`` and text count as one document. Lines travel as 128-bit hashes; the texts are
    shuffled at most once, to meet the positions of their dropped lines.
    """
    texts = docs.select(document_key().alias("document"), clean_text().alias("text"))
    with staging(docs.sparkSession) as stage:
        lines = stage(_hash_lines(texts, min_chars))
        counts = aggregate(
            lines, ["line_hash"], n_docs="count(DISTINCT document)", n_lines="count(*)"
        )
        common = stage(counts.where(col("n_docs") >= min_docs))
        lost = salted_join(
            lines,
            common,
            "line_hash",
            count="n_lines",
            spread="document",
            how="left_semi",
        )
        dropped = storage.checkpoint(
            aggregate(lost, ["document"], dropped="collect_set(position)")
        )
    joined = expand_struct(
        texts.join(dropped, "document", "left"),
        struct(split("text", "\n").alias("lines")),
    )
    kept_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), position -> lines[position])"
    )
    return joined.select(
        "document.doc_id",
        array_size("lines").cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        when(isnull("dropped"), col("text"))
        .otherwise(array_join(kept_lines, "\n"))
        .alias("text"),
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(string.whitespace))).where(
        length("line") >= min_chars
    )
    line_hash = substring(sha256(_ascii_lower(col("line"))), 1, HASH_BYTES)
    return lines.select("document", "position", line_hash.alias("line_hash"))


def _ascii_lower(text: Column) -> Column:
    """``lower`` is much faster than ``translate``, and the same on a text that is all ASCII."""
    by_table = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(by_table)
