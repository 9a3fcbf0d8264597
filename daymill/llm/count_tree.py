"""An R-tree over count vectors that generates candidate pairs for set similarity search.

A set's tokens are hashed into buckets, and its *count vector* holds the token count per bucket. Two sets share at most
the smaller count in each bucket, so the sum of these minima is an upper bound on their overlap. Computed against the
upper corner of a bounding box, the same sum bounds the overlap with every set inside the box.
"""

from fractions import Fraction

import numpy as np

_FANOUT = 8


def build_count_vectors(
    tokens: np.ndarray, sizes: np.ndarray, groups: int
) -> np.ndarray:
    """Return one row of ``groups`` bucket counts per set. ``tokens`` holds the sets' concatenated 64-bit hashes."""
    flat_indices = np.repeat(np.arange(len(sizes)) * groups, sizes) + (
        (tokens >> 32) % groups
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sizes) * groups).reshape(
        -1, groups
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def meets_jaccard_threshold(
    threshold: Fraction,
    overlaps: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Check whether each pair of sets has a Jaccard similarity of at least ``threshold``, using exact arithmetic."""
    return (
        overlaps * threshold.denominator
        >= (sizes + other_sizes - overlaps) * threshold.numerator
    )


def _sort_into_tiles(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Recursively sort and split ``indices`` along the widest axis, so that nearby points share a subtree."""
    if len(indices) <= _FANOUT:
        return indices
    indices = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(indices):
        subtree_size *= _FANOUT
    return np.concatenate(
        [
            _sort_into_tiles(points, tile)
            for tile in np.split(
                indices, range(subtree_size, len(indices), subtree_size)
            )
        ]
    )


class CountTree:
    """A bulk-loaded R-tree. Each node stores the upper corner of its bounding box and its minimum set size."""

    def __init__(self, points: np.ndarray):
        self._order = _sort_into_tiles(points, np.arange(len(points)))
        corners = points[self._order]
        min_sizes = corners.sum(axis=1, dtype=np.int64)
        self._levels = [(corners, min_sizes)]
        while len(corners) > _FANOUT:
            starts = np.arange(0, len(corners), _FANOUT)
            corners = np.maximum.reduceat(corners, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, (corners, min_sizes))

    def search(
        self, queries: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, point) index pairs whose similarity bound meets ``threshold``, with no false negatives."""
        query_sizes = queries.sum(axis=1, dtype=np.int64)
        query_ids = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        for corners, min_sizes in self._levels:
            child_ids = (node_ids[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            in_bounds = child_ids < len(corners)
            query_ids = np.repeat(query_ids, _FANOUT)[in_bounds]
            node_ids = child_ids[in_bounds]
            max_overlap = np.minimum(queries[query_ids], corners[node_ids]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = meets_jaccard_threshold(
                threshold,
                max_overlap,
                query_sizes[query_ids],
                np.maximum(min_sizes[node_ids], max_overlap),
            )
            query_ids = query_ids[is_candidate]
            node_ids = node_ids[is_candidate]
        return query_ids, self._order[node_ids]
