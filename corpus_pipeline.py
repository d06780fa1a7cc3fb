"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage except the last
preserves its input columns, including any extra columns regardless of their names. Texts of any length are read in
full, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from featurelab.llm.documents import clean_text
from featurelab.llm.exact_copies import drop_exact_duplicates
from featurelab.llm.language import filter_by_language_score, train_language_model
from featurelab.llm.memory import limit_python_batches
from featurelab.llm.mixing import mix_documents
from featurelab.llm.near_copies import SimilarityConfig, drop_near_duplicates
from featurelab.llm.queries import packing_list, read_documents, standard_mix
from featurelab.llm.staging import staging
from featurelab.sources import storage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop documents that match none of those languages.

    Texts that are null or contain no letters are dropped. Duplicate rows and rows with a null ``lang`` are scored like
    any other. If no row has a language label, every text that contains a letter is kept.
    """
    model = train_language_model(docs)
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.where(clean_text().rlike(r"\p{L}"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on their whitespace-normalised text.

    Keeps the row with the smallest ``doc_id`` (nulls last), and only one row on ties. Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null ids sort last, and only one row is kept on ties. Texts without words never match another document.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size.

    Upsampled rows keep their id, and ``n_chars`` is updated for truncated texts. Null is treated as a separate source,
    duplicate rows are counted individually, and texts without words are dropped.
    """
    n_chars = when(length("text") < col("n_chars"), length("text")).otherwise(
        col("n_chars")
    )
    return mix_documents(docs, standard_mix(docs)).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every document, including duplicates, a position in a training sequence.

    Only texts longer than a sequence are split. Null or empty text yields one chunk containing only the end token.
    """
    return packing_list(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    with staging(spark) as materialise, limit_python_batches(spark):
        for _, stage_fn in STAGES:
            docs = materialise(stage_fn(spark, docs, sf_dir))
        return storage.checkpoint(docs)
