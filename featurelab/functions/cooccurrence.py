"""Per-partition co-occurrence counts between sparse entries and the values of a few anchor features.

A row with 20 entries and 30 anchors produces 600 pairs. Exploding them into a hash aggregation would cost many times
more than parsing the row, so each task pre-aggregates with numpy and Spark sums the partial counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PAIR_COUNTS_SCHEMA = "anchor int, anchor_value double, label double, feature int, value double, n_lines bigint"

# Arrow batches are processed one at a time. Batches of wide rows are split into chunks of about this many entries.
ENTRIES_PER_CHUNK = 250_000

# A task retains only counts between chunks. When either limit is exceeded, it flushes them to Spark and resets.
MAX_TALLIED_KINDS = 250_000
MAX_TALLIED_PAIRS = 1_000_000

# A pair's key is encoded as: anchor value index * KIND_RANGE + group id of the co-occurring entry.
KIND_RANGE = np.int64(2**32)


def count_pairs(
    anchors: Sequence[int],
    feature_subset: Sequence[int] | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial entry counts by anchor value (including 0), optionally filtered by ``feature_subset``."""
    counter = _CooccurrenceCounter()
    for chunk in _iter_chunks(batches):
        row_indices = chunk["features"].value_parent_indices().to_numpy()
        features, values = (
            chunk[name].flatten().to_numpy() for name in ("features", "feature_values")
        )
        if feature_subset is not None:
            is_selected = np.isin(features, [*anchors, *feature_subset])
            row_indices = row_indices[is_selected]
            features = features[is_selected]
            values = values[is_selected]

        group_ids = counter.add_entries(
            label=chunk["label"].to_numpy()[row_indices], feature=features, value=values
        )
        group_ids_by_row = pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(chunk) + 1)), group_ids
        )
        for n_counted, anchor in enumerate(anchors, start=1):
            anchor_entries = np.flatnonzero(features == anchor)
            counter.add_pairs(
                anchor,
                values[anchor_entries],
                group_ids_by_row.take(row_indices[anchor_entries]),
            )
            if counter.is_full:
                yield from counter.release(anchors[:n_counted])
        if counter.is_full:
            counter = _CooccurrenceCounter()
    yield from counter.release(anchors)


class _PairCounts(NamedTuple):
    """An anchor's distinct values, its sorted pair keys and the count for each pair."""

    levels: np.ndarray
    keys: np.ndarray
    n_lines: np.ndarray


class _CooccurrenceCounter:
    """Running counts of entries and pairs, with entries grouped by (label, feature, value)."""

    def __init__(self) -> None:
        self._kinds = {
            "label": np.empty(0),
            "feature": np.empty(0, dtype=np.int32),
            "value": np.empty(0),
        }
        self._totals = np.empty(0, dtype=np.int64)
        self._pairs: dict[int, _PairCounts] = {}
        self._n_pairs = 0

    @property
    def is_full(self) -> bool:
        """Whether a size limit is exceeded. Flushed pairs still count, so this holds until every anchor is flushed."""
        return (
            len(self._totals) > MAX_TALLIED_KINDS or self._n_pairs > MAX_TALLIED_PAIRS
        )

    def add_entries(self, **entries: np.ndarray) -> np.ndarray:
        """Count a chunk's entries and return their group ids. Existing groups are encoded first to keep ids stable."""
        n_known = len(self._totals)
        self._kinds, group_ids = _distinct(
            **{
                name: np.append(known, entries[name])
                for name, known in self._kinds.items()
            }
        )
        totals = np.bincount(group_ids[n_known:], minlength=n_known)
        totals[:n_known] += self._totals
        self._totals = totals
        return group_ids[n_known:]

    def add_pairs(
        self, anchor: int, values: np.ndarray, group_ids_by_row: pa.ListArray
    ) -> None:
        """Update an anchor's pair counts from its value and the entry group ids in each row that contains it."""
        known = self._pairs.get(anchor) or _PairCounts(
            np.empty(0), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        )
        levels, level_ids = _distinct(value=np.append(known.levels, values))
        n_groups = np.int64(max(len(self._totals), 1))
        flat_indices = np.repeat(
            level_ids[len(known.levels) :] * n_groups, group_ids_by_row.value_lengths()
        )
        flat_indices += group_ids_by_row.flatten().to_numpy()
        flat_indices, counts = _count_keys(flat_indices)
        keys = flat_indices + flat_indices // n_groups * (KIND_RANGE - n_groups)
        self._pairs[anchor] = _PairCounts(
            levels["value"], *_merge_counts(known.keys, known.n_lines, keys, counts)
        )
        self._n_pairs += len(self._pairs[anchor].keys) - len(known.keys)

    def release(self, anchors: Iterable[int]) -> Iterator[pa.RecordBatch]:
        """Yield and remove any buffered counts for ``anchors``.

        Rows where an anchor is 0 are never scanned. Their counts are each group's total minus its pair counts.
        """
        for anchor in sorted(self._pairs.keys() & anchors):
            levels, keys, counts = self._pairs.pop(anchor)
            level_ids, group_ids = np.divmod(keys, KIND_RANGE)
            remaining = self._totals - np.bincount(
                group_ids, counts, minlength=len(self._totals)
            ).astype(np.int64)
            zero_anchor_ids = np.flatnonzero(remaining)
            group_ids, counts = np.append(group_ids, zero_anchor_ids), np.append(
                counts, remaining[zero_anchor_ids]
            )
            anchor_values = np.append(levels[level_ids], np.zeros(len(zero_anchor_ids)))
            columns = {
                "anchor": np.full(len(group_ids), anchor, dtype=np.int32),
                "anchor_value": anchor_values,
            }
            columns |= {name: column[group_ids] for name, column in self._kinds.items()}
            yield pa.record_batch(columns | {"n_lines": counts})


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. A chunk exceeds ``ENTRIES_PER_CHUNK`` by less than its first row's length."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["features"].value_lengths().to_numpy()) // ENTRIES_PER_CHUNK
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _distinct(**columns: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the distinct rows of ``columns`` in first-seen order, and each input row's index into them."""
    key = np.zeros(len(next(iter(columns.values()))), dtype=np.int64)
    for column in columns.values():
        codes = pa.array(column).dictionary_encode()
        key *= len(codes.dictionary)
        key += codes.indices.to_numpy()
    codes = pa.array(key).dictionary_encode()
    inverse = codes.indices.to_numpy()
    unique_indices = np.empty(len(codes.dictionary), dtype=np.int32)
    unique_indices[inverse] = np.arange(len(inverse), dtype=np.int32)
    return {name: column[unique_indices] for name, column in columns.items()}, inverse


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts, using ``bincount`` for a small key range and sorting otherwise."""
    if keys.max(initial=0) > ENTRIES_PER_CHUNK:
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys)
    unique_keys = np.flatnonzero(counts > 0)
    return unique_keys, counts[unique_keys]


def _merge_counts(
    known_keys: np.ndarray, totals: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted ``keys`` and their ``counts`` into ``known_keys`` and ``totals``. Modifies ``totals`` in place."""
    positions = np.searchsorted(known_keys, keys)
    new = np.flatnonzero(np.append(known_keys, -1)[positions] != keys)
    totals[np.delete(positions, new)] += np.delete(counts, new)
    if len(new) == 0:
        return known_keys, totals
    return np.insert(known_keys, positions[new], keys[new]), np.insert(
        totals, positions[new], counts[new]
    )
