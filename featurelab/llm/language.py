"""Word-based language identification with backoff to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word gets the mean score of
its known n-grams, at the longest length with a match. A text gets the mean score of its words (Jauhiainen, Lindén and
Jauhiainen, "HeLI, a word-based backoff method for language identification", 2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    collect_set,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from featurelab.errors import InputError
from featurelab.frames import aggregate
from featurelab.llm.documents import clean_text
from featurelab.llm.memory import releases_memory, limit_python_batches
from featurelab.llm.staging import staging
from featurelab.llm.words import (
    TokenizedTexts,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
    prefix_sums,
    slice_batches,
    span_hashes,
    utf8_bytes,
)

UNDETERMINED = "und"

# Backoff level for whole words. For n-grams, the level is n.
WORD_LEVEL = 0

# Default frequency for a feature that was never observed in a language.
UNSEEN_FREQUENCY = 1e-7

N_SHARDS = 256
MAX_MODEL_ENTRIES = 20_000_000
SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and one feature table per level, in backoff order.

    Each table is four arrays in a CSR-style layout: sorted feature hashes, their offsets into the last two arrays,
    language indices, and scores. A score is the log ratio of the feature's frequency in that language to
    ``UNSEEN_FREQUENCY``.
    """

    languages: tuple[str, ...]
    tables: Broadcast


def train_language_model(
    docs: DataFrame, max_ngram_length: int = 5, features_per_shard: int = 256
) -> LanguageModel:
    """Train on word and n-gram counts of the full ``text`` per ``lang``, ignoring rows with no label or no letters.

    Words are lowercased runs of letters. Features for each language and level are hashed into ``N_SHARDS`` shards, each
    keeping its most frequent ones. This bounds the model size and avoids sorting a whole language in a single task.
    """
    labelled = docs.select(
        col("lang").cast("string"), clean_text().alias("text")
    ).where("lang IS NOT NULL")
    with staging(docs.sparkSession) as stage, limit_python_batches(docs.sparkSession):
        partial_counts = labelled.mapInArrow(
            _count_words, "lang string, feature string, n bigint"
        )
        word_counts = stage(aggregate(partial_counts, ["lang", "feature"], n="sum(n)"))
        features = word_counts.withColumn("level", lit(WORD_LEVEL)).unionByName(
            _count_ngrams(word_counts, max_ngram_length)
        )
        shard_window = Window.partitionBy(
            "lang", "level", pmod(xxhash64("feature"), lit(N_SHARDS))
        )
        ranked = features.withColumn(
            "rank", row_number().over(shard_window.orderBy(desc("n"), "feature"))
        )
        top_features = ranked.where(col("rank") <= features_per_shard)
        entries = stage(
            top_features.select(
                "lang",
                "level",
                "n",
                arrow_udf(_hash_features, "bigint")("feature").alias("hash"),
            )
        )
        n_entries, languages, levels = entries.agg(
            count("*"), collect_set("lang"), collect_set("level")
        ).first()
        if n_entries > MAX_MODEL_ENTRIES:
            raise InputError(
                f"the model would exceed {MAX_MODEL_ENTRIES:,} entries; lower features_per_shard"
            )
        languages.sort()
        levels.sort(key=lambda level: (level != WORD_LEVEL, -level))
        tables = {
            level: _collect_feature_table(
                entries.where(col("level") == level), languages
            )
            for level in levels
        }
    return LanguageModel(
        tuple(languages), docs.sparkSession.sparkContext.broadcast(tables)
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct with the most likely language of the full text, ``lang_pred``, and a ``score`` from 0 to 1.

    The score is that language's normalised per-word likelihood, multiplied by the fraction of words that match any
    model feature. Ties go to the first language. The result is ``und`` with a score of 0 if the text is null or has no
    letters, or if the model has no languages.
    """

    @arrow_udf("lang_pred string, score double")
    @releases_memory
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slice_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
            yield pa.concat_arrays(
                [_identify_batch(chunk["text"], model) for chunk in chunks]
            )

    return identify(clean_text(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row. See ``predict_language``."""
    return docs.select("doc_id", predict_language("text", model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows identified as one of the model's languages with a score of at least ``min_score``. Needs no shuffle."""
    scored_docs = docs.select(
        struct("*").alias("row"), predict_language("text", model).alias("found")
    )
    is_confident = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return scored_docs.where(is_confident).select("row.*")


def _extract_words(tokens: pa.Array) -> TokenizedTexts:
    """Split each token into lowercase words, defined as runs of letters and their combining marks."""
    separator_pattern = r"[^\pL\pM]\PL*"
    return TokenizedTexts.from_parts(
        pc.split_pattern_regex(_pad_words(pc.utf8_lower(tokens), ""), separator_pattern)
    )


def _pad_words(words: pa.Array, suffix: str = " ") -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(value, words.type) for value in (" ", suffix, "")
    )
    return pc.binary_join_element_wise(prefix, words, suffix, separator)


@releases_memory
def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per language. Words are padded with spaces so that n-grams capture word boundaries."""
    for batch in slice_batches(batches, SLICE_BYTES):
        tokens = TokenizedTexts.of(batch["text"])
        langs = batch["lang"].dictionary_encode()
        pair_codes = tokens.codes * len(langs.dictionary) + np.repeat(
            langs.indices.to_numpy(), tokens.counts
        )
        pair_codes, counts = np.unique(pair_codes, return_counts=True)
        token_idx, lang_idx = np.divmod(pair_codes, len(langs.dictionary))
        words = _extract_words(tokens.vocabulary)
        n_words = words.counts[token_idx]
        yield pa.record_batch(
            {
                "lang": langs.dictionary.take(np.repeat(lang_idx, n_words)),
                "feature": _pad_words(words.vocabulary).take(
                    words.codes[concat_ranges(words.offsets[token_idx], n_words)]
                ),
                "n": np.repeat(counts, n_words),
            }
        )


def _count_ngrams(word_counts: DataFrame, max_length: int) -> DataFrame:
    """Count character n-grams over the distinct words rather than the texts, weighted by word count."""
    patterns = [
        "([^ ])",
        *(f"(?=(.{{{length}}}))" for length in range(2, max_length + 1)),
    ]
    ngrams_by_length = array(
        *(regexp_extract_all("feature", lit(pattern)) for pattern in patterns)
    )
    ngram_lists = word_counts.select(
        "lang", "n", posexplode(ngrams_by_length).alias("index", "ngrams")
    )
    ngrams = ngram_lists.selectExpr(
        "lang", "n", "index + 1 AS level", "explode(ngrams) AS feature"
    )
    return aggregate(ngrams, ["lang", "level", "feature"], n="sum(n)")


def _hash_characters(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of character hashes and each string's offset into it."""
    code_points = np.frombuffer(
        utf8_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return mix64(code_points.astype(np.uint64)), prefix_sums(
        pc.utf8_length(strings).to_numpy()
    )


def _hash_features(features: pa.Array) -> pa.Array:
    char_hashes, offsets = _hash_characters(features)
    return pa.array(span_hashes(char_hashes, offsets[:-1], offsets[1:]).view(np.int64))


def _collect_feature_table(
    entries: DataFrame, languages: list[str]
) -> tuple[np.ndarray, ...]:
    """Build the feature table for a single level, collecting only numeric columns to the driver."""
    encoded = entries.select(
        "hash", (array_position(lit(languages), col("lang")) - 1).cast("int"), "n"
    )
    hashes, lang_idx, counts = (
        column.to_numpy() for column in encoded.toArrow().columns
    )
    hashes = hashes.view(np.uint64)
    scores = np.log(
        np.maximum(
            counts / np.bincount(lang_idx, counts)[lang_idx] / UNSEEN_FREQUENCY, 1
        )
    ).astype(np.float32)
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    return (
        hashes[order][starts],
        np.append(starts, len(order)),
        lang_idx[order],
        scores[order],
    )


def _score_words(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return one row per word: its score per language, a flag for a match at any level, and a 1 for counting words."""
    char_hashes, offsets = _hash_characters(_pad_words(words))
    scores = np.zeros((len(words), len(model.languages)))
    n_matches = np.zeros(len(words), int)
    for level, (
        feature_hashes,
        entry_offsets,
        entry_langs,
        entry_scores,
    ) in model.tables.value.items():
        word_idx = np.flatnonzero(n_matches == 0)
        starts = offsets[word_idx]
        ends = offsets[word_idx + 1]
        if level != WORD_LEVEL:
            n_ngrams = np.maximum(ends - starts - level + 1, 0)
            word_idx = np.repeat(word_idx, n_ngrams)
            starts = concat_ranges(starts, n_ngrams)
            ends = starts + level
        query_hashes = span_hashes(char_hashes, starts, ends)
        feature_idx = np.searchsorted(feature_hashes, query_hashes) % len(
            feature_hashes
        )
        is_match = feature_hashes[feature_idx] == query_hashes
        word_idx = word_idx[is_match]
        feature_idx = feature_idx[is_match]
        n_entries = entry_offsets[feature_idx + 1] - entry_offsets[feature_idx]
        entry_idx = concat_ranges(entry_offsets[feature_idx], n_entries)
        flat_indices = (
            word_idx[parent_indices(n_entries)] * scores.shape[1]
            + entry_langs[entry_idx]
        )
        scores += np.bincount(
            flat_indices, entry_scores[entry_idx], scores.size
        ).reshape(scores.shape)
        n_matches += np.bincount(word_idx, minlength=len(words))
    return np.column_stack(
        [scores / np.maximum(n_matches, 1)[:, None], n_matches > 0, np.ones(len(words))]
    )


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    confidence = np.zeros(len(texts))
    if model.languages:
        tokens = TokenizedTexts.of(texts)
        words = _extract_words(tokens.vocabulary)
        token_scores = words.sum(_score_words(words.vocabulary, model))
        *lang_scores, n_known, n_words = (
            tokens.sum(column) for column in token_scores.T
        )
        has_words = n_words > 0
        means = np.array(lang_scores)[:, has_words] / n_words[has_words]
        labels[has_words] = np.array(model.languages, object)[means.argmax(axis=0)]
        confidence[has_words] = (
            n_known[has_words]
            / n_words[has_words]
            / np.exp(means - means.max(axis=0)).sum(axis=0)
        )
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(confidence)], ["lang_pred", "score"]
    )
