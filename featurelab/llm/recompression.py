"""Recompression: parse word sequences so that identical spans get the same symbols regardless of position.

Two steps alternate (Jeż, "Recompression: a simple and powerful technique for word equations", 2016). Block compression
replaces each run of a symbol with a new symbol. Pair compression partitions the symbols into left and right sets and
replaces each adjacent left-right pair. A symbol's id is a hash of its children and its side is a hash of its id, so
all tasks agree on both without sharing a dictionary.

Context can only affect a window's parse at its boundaries. At each step, trimming the boundary symbols that might
merge outwards leaves an interior that depends only on the window's own words. The last non-empty interior provides
the window's anchor: a symbol covering about a third of the window, shared by all identical windows.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from featurelab.llm.words import GOLDEN, MIX_1, mix64, prefix_sums


def anchor_windows(
    words: np.ndarray, positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute anchors for the windows of ``width`` hashed ``words`` that start at the ascending ``positions``.

    Adjacent windows usually share an anchor. For each range of such windows, return the anchor's symbol id, the first
    window's position and the window count. Identical windows have the same anchor id and are never in the same range.
    """
    symbols = words
    offsets = np.arange(len(words) + 1)
    # Windows in [start, end) share an interior made up of the symbols at indices [low, high].
    start = positions
    end = positions + 1
    low = positions
    high = positions + width - 1
    anchors = []
    for step in count():
        merges, may_merge_left, may_merge_right = (
            _pairs(symbols, step)
            if step % 2
            else _find_merges(symbols, offsets, words, step)
        )
        parents = prefix_sums(~merges)
        new_low = (parents + may_merge_left)[low]
        new_high = (parents - may_merge_right)[high]
        is_empty = new_low > new_high
        done = np.flatnonzero(is_empty)
        anchor = _pick_longer_symbol(low[done], high[done], offsets)
        anchors.append((start[done], end[done], offsets[anchor], symbols[anchor]))
        if len(done) == len(is_empty):
            break
        start, end, low, high = _merge_adjacent_ranges(
            start, end, new_low, new_high, without=is_empty
        )
        symbols, offsets = _merge_symbols(symbols, offsets, merges)
    anchors = [np.concatenate(column) for column in zip(*anchors)]
    order = np.argsort(anchors[0], kind="stable")
    start, end, _, symbols = _merge_adjacent_ranges(
        *(column[order] for column in anchors), without=np.False_
    )
    return symbols, start, end - start


def _find_merges(
    symbols: np.ndarray, offsets: np.ndarray, words: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Return block compression masks: which adjacent symbols merge, and which might merge left or right.

    The last two masks use only the words inside a window. At step 0, nothing is known beyond its boundary symbols.
    Later, at least one more word is known on each side, and a symbol can only equal the adjacent symbol if that word
    matches the word at its own opposite end.
    """
    merges = symbols[1:] == symbols[:-1]
    if step == 0:
        return merges, True, True
    first_words = words[offsets[:-1]]
    last_words = words[offsets[1:] - 1]
    return (
        merges,
        last_words == np.roll(last_words, 1),
        first_words == np.roll(first_words, -1),
    )


def _pairs(symbols: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
    """Return pair compression masks in the format of ``_find_merges``. Each step uses a new left/right partition."""
    is_right = (symbols * np.uint64(pow(GOLDEN, step, 2**64))).view(np.int64) < 0
    return ~is_right[:-1] & is_right[1:], is_right, ~is_right


def _merge_symbols(
    symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``merges`` and return the next level's symbol ids and word offsets."""
    boundaries = np.flatnonzero(np.concatenate([[True], ~merges, [True]]))
    new_symbols = symbols[boundaries[:-1]]
    merged = np.flatnonzero(np.diff(boundaries) > 1)
    starts = boundaries[merged]
    ends = boundaries[merged + 1]
    hashes = mix64(symbols[starts] + (ends - starts).astype(np.uint64)) + symbols[
        ends - 1
    ] * np.uint64(MIX_1)
    new_symbols[merged] = mix64(hashes)
    return new_symbols, offsets[boundaries]


def _pick_longer_symbol(
    low: np.ndarray, high: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.where(
        offsets[low + 1] - offsets[low] >= offsets[high + 1] - offsets[high], low, high
    )


def _merge_adjacent_ranges(
    start: np.ndarray, end: np.ndarray, *keys: np.ndarray, without: np.ndarray
) -> list[np.ndarray]:
    """Merge adjacent window ranges that match on all ``keys``, excluding those masked by ``without``."""
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = start[1:] != end[:-1]
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    first_idx = np.flatnonzero(is_boundary[:-1] & ~without)
    last_idx = np.flatnonzero(is_boundary[1:] & ~without)
    return [start[first_idx], end[last_idx], *(key[first_idx] for key in keys)]
