"""Utilities for representing texts as flat arrays of words and hashes when processing Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 21

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that task memory scales with ``n_bytes`` plus the longest text."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // n_bytes
        )
        for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return cumulative sums with a leading zero. Applied to list sizes, this gives the list offsets."""
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=sums[1:])
    return sums


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = prefix_sums(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_2)
    return values ^ (values >> 31)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """Compute a polynomial hash of each ``hashes[start:end]`` in constant time per span. ``base`` must be odd."""
    sums = prefix_sums(hashes * _powers(base, len(hashes)), np.uint64)
    return mix64(
        (sums[ends] - sums[starts]) * _powers(pow(base, -1, 2**64), len(sums))[starts]
    )


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets of the texts within it."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded words. The words of text i are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace."""
        return cls.from_parts(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_parts(cls, parts: pa.ListArray) -> TokenizedTexts:
        """Build from texts that are already split, dropping empty parts."""
        flat = parts.flatten()
        is_nonempty = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.dictionary_encode()
        codes = encoded.indices.to_numpy()[is_nonempty].astype(np.intp)
        return cls(
            encoded.dictionary,
            codes,
            prefix_sums(is_nonempty)[parts.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text. ``values`` has one row per word, in vocabulary order."""
        sums = np.zeros((len(self.counts), *values.shape[1:]))
        is_nonempty = self.counts > 0
        sums[is_nonempty] = np.add.reduceat(
            values.take(self.codes, axis=0), self.offsets[:-1][is_nonempty], dtype=float
        )
        return sums

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

        A text with fewer than ``width`` words forms a single shingle, and a text without words has none.
        """
        widths = np.minimum(self.counts, width)
        sizes = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = concat_ranges(self.offsets[:-1], sizes)
        shingles = span_hashes(self.hashes(), starts, starts + np.repeat(widths, sizes))
        offsets = prefix_sums(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = run_starts(shingles, parent_indices(sizes))
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
