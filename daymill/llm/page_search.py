"""Per-task logic of the Jaccard join: index a page of sets, search for candidate pairs, and verify them."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from daymill.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from daymill.llm.shingles import build_shingle_sets

LINKS_SCHEMA = "node bigint, root bigint, links bigint"

_QUERY_BATCH_SIZE = 128
_BITMAP_WORDS_PER_BATCH = 1 << 20


def _build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitmap row, with one bit per shingle that occurs in at least two sets."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bits = np.cumsum(counts > 1)[codes[is_shared]] - 1
    bitmaps = np.zeros((len(sizes), bits.max(initial=0) // 64 + 1), np.int64)
    np.add.at(bitmaps, (set_indices, bits >> 6), 1 << (bits & 63))
    return bitmaps.view(np.uint64)


def _count_overlaps(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    overlaps = np.empty(len(left), np.int64)
    batch_size = _BITMAP_WORDS_PER_BATCH // bitmaps.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitmaps[left[batch]] & bitmaps[right[batch]]
        ).sum(axis=1)
    return overlaps


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the connected components of each pair (union-find) and return every member's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def search_page(
    members: pa.Table, shingle_words: int, threshold: Fraction, n_groups: int
) -> pa.Table:
    """Index the ``members`` of the ``host`` page in an R-tree and query it with those flagged as ``probing``.

    Returns one row per linked ``node`` rather than per pair. ``root`` identifies the node's connected component,
    and ``links`` is the sum of ``copies`` over all its matches.
    """
    nodes, copies, page, host = (
        members[name].to_numpy() for name in ("node", "copies", "page", "host")
    )
    build_rows = np.flatnonzero(page == host)
    probe_rows = np.flatnonzero(members["probing"].to_numpy())
    shingles, sizes = build_shingle_sets(
        members["text"].combine_chunks(), shingle_words
    )
    points = build_count_vectors(shingles, sizes, n_groups)
    tree = CountTree(points[build_rows])
    bitmaps = _build_bitmaps(shingles, sizes)

    roots = np.arange(len(nodes))
    links = np.zeros(len(nodes), np.int64)
    for query_rows in np.split(
        probe_rows, range(_QUERY_BATCH_SIZE, len(probe_rows), _QUERY_BATCH_SIZE)
    ):
        query_indices, point_indices = tree.search(points[query_rows], threshold)
        left = query_rows[query_indices]
        right = build_rows[point_indices]
        dedup_mask = (page[left] != page[right]) | (left < right)
        left, right = left[dedup_mask], right[dedup_mask]
        is_match = meets_jaccard_threshold(
            threshold, _count_overlaps(bitmaps, left, right), sizes[left], sizes[right]
        )
        left, right = left[is_match], right[is_match]
        np.add.at(
            links, np.concatenate([left, right]), copies[np.concatenate([right, left])]
        )
        roots = _union_components(roots, left, right)
    linked_rows = np.flatnonzero(links)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "root": nodes[roots[linked_rows]],
            "links": links[linked_rows],
        }
    )
