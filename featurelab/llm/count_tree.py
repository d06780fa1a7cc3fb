"""An R-tree over the count vectors of sets, for Jaccard similarity search.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. The sum of the
element-wise minimum of two vectors is an upper bound on the intersection size. The upper corner of a bounding box gives
the same bound for all its points, so a search can prune subtrees with no false negatives (Zhang, Wu, Wang and Xing, "A
transformation-based framework for KNN set similarity search", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from featurelab.llm.words import parent_indices, prefix_sums

N_GROUPS = 512
FAN_OUT = 4

EDGE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "other": pa.int64(),
        "similarity": pa.float64(),
        "component": pa.int64(),
    }
)


def count_vectors(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one count vector per set from the concatenated hashed ``elements`` of all sets."""
    flat_indices = parent_indices(sizes) * N_GROUPS + elements % N_GROUPS
    return (
        np.bincount(flat_indices, minlength=len(sizes) * N_GROUPS)
        .astype(np.int32)
        .reshape(len(sizes), N_GROUPS)
    )


class CountTree:
    """A bulk-loaded R-tree. The children of box i start at index ``i * FAN_OUT`` on the next level."""

    def __init__(self, points: np.ndarray):
        self.order = _bulk_load_order(points, np.arange(len(points)))
        # One entry per level, top down: the upper corner and minimum set size of each bounding box.
        self.levels = [(points[self.order], points[self.order].sum(axis=1))]
        while len(self.levels[0][0]) > FAN_OUT:
            corners, min_sizes = self.levels[0]
            starts = np.arange(0, len(corners), FAN_OUT)
            self.levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def search(self, query: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of points whose similarity upper bound is at least ``threshold``, highest bound first."""
        boxes, query_size = np.zeros(1, int), query.sum()
        for corners, min_sizes in self.levels:
            boxes = (boxes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            boxes = boxes[boxes < len(corners)]
            intersection = np.minimum(corners[boxes], query).sum(axis=1)
            union = query_size + np.maximum(min_sizes[boxes] - intersection, 0)
            is_candidate = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            boxes = boxes[is_candidate]
        return self.order[
            boxes[
                np.argsort(
                    -intersection[is_candidate] / union[is_candidate], kind="stable"
                )
            ]
        ]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` by recursively bisecting along the widest axis, with splits aligned to box boundaries."""
    if len(indices) <= FAN_OUT:
        return indices
    indices = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )


def find_similarity_edges(
    sets: pa.Table, threshold: Fraction, all_edges: bool
) -> pa.Table:
    """Query a tree of the ``indexed`` rows with each ``searching`` row and verify candidates on their ``shingles``.

    Each row has a ``node`` and its current ``component``. Unless ``all_edges`` is set, components are merged as edges
    are found. Sets in the same component are not compared, so n near-duplicates then need about n comparisons. Each
    edge is returned with the smallest component id it was merged into.
    """
    nodes = sets["node"].to_numpy()
    components = sets["component"].to_numpy().copy()
    edges = np.array(
        list(_iter_verified_edges(sets, components, threshold, all_edges))
    ).reshape(-1, 3)
    src, dst = edges[:, :2].astype(int).T
    return pa.table([nodes[src], nodes[dst], edges[:, 2], components[src]], EDGE_SCHEMA)


def _iter_verified_edges(
    sets: pa.Table, components: np.ndarray, threshold: Fraction, all_edges: bool
) -> Iterator[tuple]:
    """Yield the row indices and Jaccard similarity of each matching pair, updating ``components`` in place."""
    shingle_lists = sets["shingles"].combine_chunks()
    elements = shingle_lists.flatten().to_numpy()
    sizes = shingle_lists.value_lengths().to_numpy()
    shingles = np.split(elements, prefix_sums(sizes)[1:-1])
    points = count_vectors(elements, sizes)
    indexed_rows = np.flatnonzero(sets["indexed"].to_numpy())
    tree = CountTree(points[indexed_rows])
    for row in np.flatnonzero(sets["searching"].to_numpy()):
        candidates = indexed_rows[tree.search(points[row], threshold)]
        while len(candidates := candidates[components[candidates] != components[row]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            intersection = len(
                np.intersect1d(shingles[row], shingles[candidate], assume_unique=True)
            )
            union = len(shingles[row]) + len(shingles[candidate]) - intersection
            if intersection >= threshold * union:
                yield row, candidate, intersection / union
                if not all_edges:
                    min_component, max_component = sorted(components[[row, candidate]])
                    components[components == max_component] = min_component
