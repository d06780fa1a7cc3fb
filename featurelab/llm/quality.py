"""Score text quality with an additive model of surface statistics, whose lookup tables can be inspected and audited."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from featurelab.frames import aggregate
from featurelab.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from featurelab.llm.documents import select_id_and_text
from featurelab.llm.words import TokenizedTexts, parent_indices, slice_batches

# Regex for each word category. The fraction of a text's words that match each pattern is a feature.
WORD_KINDS = {
    "words_without_letter": r"^\PL*$",
    "words_with_digit": r"\pN",
    "words_with_symbol": r"[^\pL\pM\pN.,;:!?'\"()-]",
    "words_ending_sentence": r"[.!?]$",
}

FEATURES = (
    "n_words",
    "words_per_line",
    "mean_word_length",
    "word_length_variance",
    "short_words",
    "long_words",
    "alphabetic_words",
    "upper_case_words",
    "capitalised_words",
    *WORD_KINDS,
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
)


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES`` of each full text, computed in one pass without a shuffle.

    Most features are fractions of the word count. All are 0 for a null or blank text.
    """

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            features = (
                _word_features(words)
                | _repetition_features(words)
                | _line_features(words, batch["text"])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{name: features[name] for name in FEATURES},
                }
            )

    return select_id_and_text(docs).mapInArrow(
        extract_features,
        "doc_id bigint, " + ", ".join(f"{name} double" for name in FEATURES),
    )


def train_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a classifier on ``text_features`` output, joined by ``doc_id`` to the binary ``quality`` in ``labels``.

    The model is fitted on the driver using at most ``max_examples`` rows, sampled by a hash of ``doc_id``. Labels that
    are null or not 0 or 1 are ignored, duplicate labels count once, and documents with conflicting labels are
    excluded. If no examples remain, every score is 0.5.
    """
    valid_labels = labels.selectExpr("doc_id", "double(quality) AS quality").where(
        "quality IN (0, 1)"
    )
    consistent_labels = aggregate(valid_labels, ["doc_id"], label="avg(quality)").where(
        "label IN (0, 1)"
    )
    examples = features.select("doc_id", *FEATURES).join(consistent_labels, "doc_id")
    examples = examples.withColumn("lot", xxhash64("doc_id") / 2.0**64 + 0.5)
    # Downsample before the limit, or every task would send up to ``max_examples`` rows to the final merge.
    examples = examples.where(
        col("lot") <= (2 * max_examples + 100) / max(examples.count(), 1)
    )
    sample = examples.orderBy("lot", *FEATURES).limit(max_examples).toArrow()
    matrix = np.array([sample[name].to_numpy() for name in FEATURES])
    return fit_additive_model(matrix, sample["label"].to_numpy(), params)


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of label 1) per ``text_features`` row, including empty texts."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.array([batch[name].to_numpy() for name in FEATURES])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.probability(matrix)}
            )

    return features.select("doc_id", *FEATURES).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _word_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute word-level features, evaluating each distinct word only once."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(float)
    n_words = np.maximum(words.counts, 1)
    vocab_features = {
        "mean_word_length": lengths,
        "word_length_variance": lengths**2,
        "short_words": lengths <= 3,
        "long_words": lengths >= 15,
        "alphabetic_words": pc.utf8_is_alpha(words.vocabulary),
        "upper_case_words": pc.utf8_is_upper(words.vocabulary),
        "capitalised_words": pc.utf8_is_title(words.vocabulary),
        **{
            name: pc.match_substring_regex(words.vocabulary, pattern)
            for name, pattern in WORD_KINDS.items()
        },
    }
    means = {
        name: words.sum(np.asarray(values, float)) / n_words
        for name, values in vocab_features.items()
    }
    means["word_length_variance"] -= means["mean_word_length"] ** 2
    return {"n_words": words.counts.astype(float), **means}


def _repetition_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    text_idx = parent_indices(words.counts)
    pair_keys = words.codes * n_texts + text_idx
    distinct_keys, counts = np.unique(pair_keys, return_counts=True)
    max_word_counts = np.zeros(n_texts, int)
    np.maximum.at(max_word_counts, distinct_keys % n_texts, counts)
    n_distinct_trigrams = np.diff(words.shingle_sets(3)[1])
    return {
        "distinct_words": np.bincount(distinct_keys % n_texts, minlength=n_texts)
        / n_words,
        "commonest_word": max_word_counts / n_words,
        "doubled_words": np.bincount(
            text_idx[1:][pair_keys[1:] == pair_keys[:-1]], minlength=n_texts
        )
        / n_words,
        "repeated_trigrams": np.maximum(words.counts - 2 - n_distinct_trigrams, 0)
        / n_words,
    }


def _line_features(words: TokenizedTexts, texts: pa.Array) -> dict[str, np.ndarray]:
    lines = TokenizedTexts.from_parts(
        pc.split_pattern(pc.ascii_trim_whitespace(texts), "\n")
    )
    n_lines = np.maximum(lines.counts, 1)
    n_distinct = np.diff(lines.shingle_sets(1)[1])
    return {
        "words_per_line": words.counts / n_lines,
        "repeated_lines": (lines.counts - n_distinct) / n_lines,
    }
