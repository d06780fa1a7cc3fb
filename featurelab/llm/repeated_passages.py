"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Shuffling a hash for every sliding window of words would move several times the corpus size. Instead, unique windows
are ruled out in two passes. The first counts window anchors (see ``recompression``), roughly one per ten words: a
window whose anchor occurs only once is unique. The remaining candidate passages are extracted, and the second pass
counts their windows by a 128-bit hash of the full window. Windows that neither pass rules out are duplicates.

Both passes look for hashes that occur once, which an aggregation can return along with their location. This avoids a
join on content, and a passage that appears in a third of the documents costs only one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, struct

from featurelab.errors import RequestError
from featurelab.frames import aggregate
from featurelab.llm.documents import document_key, select_id_and_text
from featurelab.llm.recompression import anchor_windows
from featurelab.llm.staging import staging
from featurelab.llm.words import (
    MIX_2,
    TokenizedTexts,
    list_array,
    mix64,
    concat_ranges,
    run_starts,
    prefix_sums,
    slice_batches,
    span_hashes,
)
from featurelab.sources import storage

# Location of a range of consecutive windows: the document, the position of the first window, and the window count.
LOCATION_FIELDS = {
    "doc_id": "bigint",
    "text_hash": "bigint",
    "first": "int",
    "n_windows": "int",
}

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS_TYPE}, text string"


def drop_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also occurs at another position.

    All occurrences are removed, including those in the same document, even if they overlap. Words are split on
    whitespace and compared without normalisation. Each output row has ``doc_id``, ``n_words``, ``n_removed``, the
    ``removed`` word spans (zero-based, end-exclusive), and ``text``, the remaining words joined by single spaces.

    A null text has no words, a text shorter than a window loses none, and duplicate rows count as repeats.
    """
    if width < 1:
        raise RequestError("a window must hold at least one word")
    texts = select_id_and_text(
        docs, document_key()["text_hash"].alias("text_hash"), lit(0).alias("first")
    )
    location_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in LOCATION_FIELDS.items()
    )
    with staging(docs.sparkSession) as stage:
        anchors = texts.mapInArrow(
            partial(_hash_anchors, width=width), f"name bigint, {location_schema}"
        )
        unique_by_anchor = stage(_find_unique_ranges(anchors, "name"))
        extract_passages = partial(_extract_candidate_passages, width=width)
        passages = stage(
            _with_unique_ranges(texts, unique_by_anchor).mapInArrow(
                extract_passages, f"{location_schema}, text string"
            )
        )
        windows = passages.mapInArrow(
            partial(_hash_windows, width=width),
            f"name bigint, more bigint, {location_schema}",
        )
        combined = unique_by_anchor.unionByName(
            stage(_find_unique_ranges(windows, "name", "more"))
        )
        unique_ranges = storage.checkpoint(
            aggregate(combined, ["document"], cleared="flatten(collect_list(cleared))")
        )
    return _with_unique_ranges(texts, unique_ranges).mapInArrow(
        partial(_remove_duplicate_windows, width=width), RESULT_SCHEMA
    )


def _find_unique_ranges(window_ranges: DataFrame, *hash_cols: str) -> DataFrame:
    """Collect each ``document``'s window ranges whose hash occurs exactly once into the ``cleared`` column."""
    hash_counts = aggregate(
        window_ranges,
        hash_cols,
        n="count(*)",
        **{column: f"min({column})" for column in LOCATION_FIELDS},
    )
    by_document = hash_counts.where("n = 1").groupBy(
        struct("doc_id", "text_hash").alias("document")
    )
    return by_document.agg(collect_list(struct("first", "n_windows")).alias("cleared"))


def _with_unique_ranges(texts: DataFrame, unique_ranges: DataFrame) -> DataFrame:
    keyed = texts.select(
        struct("doc_id", "text_hash").alias("document"), "first", "text"
    )
    return keyed.join(unique_ranges, "document", "left").select(
        "document.*", "first", "text", "cleared"
    )


def _all_window_starts(words: TokenizedTexts, width: int) -> np.ndarray:
    return concat_ranges(words.offsets[:-1], np.maximum(words.counts - width + 1, 0))


def _candidate_window_starts(
    words: TokenizedTexts, unique_ranges: pa.ListArray, width: int
) -> np.ndarray:
    """Return the start positions of windows not yet known to be unique."""
    ranges = unique_ranges.flatten()
    doc_offsets = np.repeat(
        words.offsets[:-1], unique_ranges.value_lengths().fill_null(0).to_numpy()
    )
    is_candidate = np.zeros(len(words.codes), bool)
    is_candidate[_all_window_starts(words, width)] = True
    is_candidate[
        concat_ranges(
            doc_offsets + ranges.field("first").to_numpy(),
            ranges.field("n_windows").to_numpy(),
        )
    ] = False
    return np.flatnonzero(is_candidate)


def _build_location_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    n_windows: np.ndarray,
    **hash_cols,
) -> pa.RecordBatch:
    """Build a batch of hashes and ``LOCATION_FIELDS`` for window ranges at the batch-level word offsets ``starts``."""
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            **{column: values.view(np.int64) for column, values in hash_cols.items()},
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "first": (
                starts
                - words.offsets[row_indices]
                + batch["first"].to_numpy()[row_indices]
            ).astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
        }
    )


def _hash_anchors(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        anchor_hashes, starts, n_windows = anchor_windows(
            words.hashes(), _all_window_starts(words, width), width
        )
        yield _build_location_batch(batch, words, starts, n_windows, name=anchor_hashes)


def _extract_candidate_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        windows = _candidate_window_starts(words, batch["cleared"], width)
        run_offsets = run_starts(
            windows - np.arange(len(windows)),
            np.searchsorted(words.offsets, windows, "right"),
        )
        starts = windows[run_offsets]
        n_windows = np.diff(run_offsets, append=len(windows))
        texts = _join_words(
            words,
            concat_ranges(starts, n_windows + width - 1),
            prefix_sums(n_windows + width - 1),
        )
        yield _build_location_batch(batch, words, starts, n_windows).append_column(
            "text", texts
        )


def _hash_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        hashes = words.hashes()
        starts = _all_window_starts(words, width)
        hash_hi = span_hashes(hashes, starts, starts + width)
        hash_lo = span_hashes(mix64(hashes), starts, starts + width, MIX_2)
        yield _build_location_batch(
            batch, words, starts, np.ones_like(starts), name=hash_hi, more=hash_lo
        )


def _remove_duplicate_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        starts, ends = _merge_windows_to_spans(
            words, _candidate_window_starts(words, batch["cleared"], width), width
        )
        keep_mask = np.ones(len(words.codes), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        offsets = prefix_sums(keep_mask)[words.offsets]
        span_offsets = np.searchsorted(starts, words.offsets)
        doc_offsets = np.repeat(words.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(offsets),
                "removed": list_array(spans, span_offsets),
                "text": _join_words(words, keep_mask, offsets),
            }
        )


def _join_words(
    words: TokenizedTexts, selection: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    word_lists = list_array(words.vocabulary.take(words.codes[selection]), offsets)
    return pc.binary_join(word_lists, pa.scalar(" ", words.vocabulary.type))


def _merge_windows_to_spans(
    words: TokenizedTexts, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted windows that overlap or are adjacent within a text, and return the span starts and ends."""
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(window_starts) > width) | np.isin(
        window_starts[1:], words.offsets
    )
    return window_starts[is_boundary[:-1]], window_starts[is_boundary[1:]] + width
