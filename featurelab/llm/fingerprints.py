"""Text fingerprints for computing paragraph-level diffs between two versions of a document.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011): each paragraph's digest is added
to one cell in each of three subtables. Subtracting two tables cancels shared paragraphs, regardless of their number.
The difference is decoded by peeling: recover a digest from a cell that holds only one, remove it from its other cells,
and repeat.

A paragraph is a non-empty line. Order and duplicates are ignored, and a null text has no paragraphs. All functions
operate row by row on columns, so they need no shuffle.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    split,
    transform,
    xxhash64,
)

from featurelab.llm.documents import clean_text
from featurelab.llm.words import list_array, mix64, parent_indices, prefix_sums

N_PARTS = 3

# Cells per subtable of a fingerprint. Usually enough to decode a difference of a dozen paragraphs.
WIDTH = 8

# Serialised cell layout. In memory, tables are an array of 64-bit sums indexed by (field, text, subtable, cell).
CELL_DTYPE = np.dtype([("count", "<u4"), ("digest", "<u8"), ("check", "<u8")])

DIFF_SCHEMA = "likeness double, removed array<bigint>, added array<bigint>, n_cells int"


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct ``xxhash64`` digests of the paragraphs. Diffs identify paragraphs by these values."""
    paragraphs = array_remove(split(clean_text(text), "\n"), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column | str) -> Column:
    """Encode the lookup table of the full text as 640 Base64 characters. Equal texts have equal fingerprints."""

    @arrow_udf("string")
    def encode(digests: pa.Array) -> pa.Array:
        cells = np.rec.fromarrays(_build_tables(digests, WIDTH), dtype=CELL_DTYPE).view(
            np.ndarray
        )
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in cells], pa.string()
        )

    return encode(paragraph_digests(text))


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff stored fingerprints as in ``compare_texts``. Return null if either is null or the diff is too large."""

    @arrow_udf(DIFF_SCHEMA)
    def compare(old_fingerprints: pa.Array, new_fingerprints: pa.Array) -> pa.Array:
        diffs = _diff_tables(_decode(old_fingerprints), _decode(new_fingerprints))
        return pc.if_else(
            pc.and_(old_fingerprints.is_valid(), new_fingerprints.is_valid()),
            diffs,
            None,
        )

    return compare(old, new)


def compare_texts(old: Column | str, new: Column | str) -> Column:
    """Return the paragraph-level diff between two texts as a non-null struct.

    ``removed`` and ``added`` are the sorted digests of paragraphs found in only one version. ``likeness`` is the
    Jaccard similarity of the paragraph sets, or 1 if both are empty. Tables start at the fingerprint size and double
    until the difference can be decoded; ``n_cells`` is the final table size.
    """

    @arrow_udf(DIFF_SCHEMA)
    def compare(old_digests: pa.Array, new_digests: pa.Array) -> pa.Array:
        pending = np.arange(len(old_digests))
        width = WIDTH
        row_indices = []
        results = []
        while len(pending):
            diffs = _diff_tables(
                _build_tables(old_digests.take(pending), width),
                _build_tables(new_digests.take(pending), width),
            )
            is_decoded = diffs.is_valid().to_numpy(zero_copy_only=False)
            row_indices.append(pending[is_decoded])
            results.append(diffs.drop_null())
            pending, width = pending[~is_decoded], 2 * width
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(row_indices)))

    return compare(paragraph_digests(old), paragraph_digests(new))


def _build_tables(digests: pa.ListArray, width: int) -> np.ndarray:
    tables = np.zeros((len(CELL_DTYPE), len(digests), N_PARTS, width), np.uint64)
    flat_digests = digests.flatten().to_numpy().view(np.uint64)
    _update_tables(
        tables,
        parent_indices(digests.value_lengths().to_numpy()),
        flat_digests,
        np.ones_like(flat_digests),
    )
    return tables


def _decode(fingerprints: pa.Array) -> np.ndarray:
    empty_table = bytes(N_PARTS * WIDTH * CELL_DTYPE.itemsize)
    data = b"".join(
        empty_table if encoded is None else base64.b64decode(encoded)
        for encoded in fingerprints.to_pylist()
    )
    cells = np.frombuffer(data, CELL_DTYPE).reshape(len(fingerprints), N_PARTS, WIDTH)
    return np.array([cells[field] for field in CELL_DTYPE.names], np.uint64)


def _update_tables(
    tables: np.ndarray, text_idx: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Insert each digest into its text's table, or delete it if its sign is -1. All sums wrap on overflow."""
    width = tables.shape[-1]
    deltas = (signs, signs * digests, signs * mix64(digests))
    for subtable in range(N_PARTS):
        cells = (text_idx * N_PARTS + subtable) * width + (
            mix64(digests + np.uint64(subtable + 1)) % width
        ).astype(np.intp)
        for sums, delta in zip(tables, deltas):
            np.add.at(sums.reshape(-1), cells, delta)


def _peel(tables: np.ndarray) -> tuple[np.ndarray, ...]:
    """Peel the tables in place until no pure cell remains. Return the recovered text indices, digests and signs."""
    recovered, n_stalled = [], 0
    while n_stalled < N_PARTS:
        counts, sums, checksums = tables[:, :, len(recovered) % N_PARTS]
        candidate_cells = np.nonzero(np.abs(counts.view(np.int64)) == 1)
        signs = counts[candidate_cells]
        digests = signs * sums[candidate_cells]
        is_pure = mix64(digests) == signs * checksums[candidate_cells]
        text_idx = candidate_cells[0][is_pure]
        digests = digests[is_pure]
        signs = signs[is_pure]
        _update_tables(tables, text_idx, digests, -signs)
        recovered.append((text_idx, digests.view(np.int64), signs.view(np.int64)))
        n_stalled = 0 if len(text_idx) else n_stalled + 1
    return tuple(map(np.concatenate, zip(*recovered)))


def _diff_tables(old: np.ndarray, new: np.ndarray) -> pa.StructArray:
    """Decode the difference between each pair of tables, returning null where peeling fails."""
    n_old = old[0, :, 0].sum(axis=1).astype(np.int64)
    residual = old - new
    text_idx, digests, signs = _peel(residual)
    order = np.lexsort((digests, text_idx))
    removed = order[signs[order] > 0]
    added = order[signs[order] < 0]
    n_removed, n_added = (
        np.bincount(text_idx[indices], minlength=len(n_old))
        for indices in (removed, added)
    )
    fields = {
        "likeness": np.divide(
            n_old - n_removed,
            n_old + n_added,
            out=np.ones(len(n_old)),
            where=n_old + n_added > 0,
        ),
        "removed": list_array(digests[removed], prefix_sums(n_removed)),
        "added": list_array(digests[added], prefix_sums(n_added)),
        "n_cells": np.full(len(n_old), N_PARTS * old.shape[-1], np.int32),
    }
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=pa.array(residual.any(axis=(0, 2, 3)))
    )
