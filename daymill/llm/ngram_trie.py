"""An n-gram trie with Elias-Fano encoded levels, queried in place from a memory-mapped file.

Nodes in each level are sorted by parent, then by word. ``pointers`` holds the offset of each parent's first child,
and ``keys`` holds each node's word ID plus the last key of the preceding parents, so both sequences are monotonic.
A child lookup is then a successor search for its word ID, offset by the base key of its context.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from daymill.llm.batches import lengths_to_offsets, is_run_start
from daymill.llm.elias_fano import EliasFano, PackedInts
from daymill.llm.files import array_file, load_arrays

NOT_FOUND = -1


class TrieLevel(NamedTuple):
    """The nodes of one trie level, as sorted (parent node, word) pairs."""

    parents: np.ndarray
    words: np.ndarray


def build_trie_level(
    parents: np.ndarray | int, words: np.ndarray
) -> tuple[TrieLevel, np.ndarray]:
    """Deduplicate (parent, word) pairs into a trie level, and return it with the node index of each input pair."""
    radix = int(words.max(initial=0)) + 1
    pair_keys, nodes = np.unique(parents * radix + words, return_inverse=True)
    return TrieLevel(*np.divmod(pair_keys, radix)), nodes


def write_trie(
    uri: str, levels: list[TrieLevel], node_values: Mapping[str, np.ndarray]
) -> None:
    """Write the levels under root node 0, plus named arrays holding one small integer per node of a level."""
    with array_file(uri) as append:
        for depth, level in enumerate(levels):
            n_parents = len(levels[depth - 1].words) if depth else 1
            deltas = np.where(
                is_run_start(level.parents),
                level.words + 1,
                np.diff(level.words, prepend=0),
            )
            append(
                f"pointers {depth}",
                EliasFano.encode(
                    lengths_to_offsets(np.bincount(level.parents, minlength=n_parents))
                ),
            )
            append(f"keys {depth}", EliasFano.encode(lengths_to_offsets(deltas)))
        for name, values in node_values.items():
            append(name, PackedInts.encode(values))


class Trie:
    """A memory-mapped trie. Only the parts accessed by lookups are read."""

    def __init__(self, uri: str):
        self._arrays = load_arrays(uri)

    def children(
        self, depth: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the node at ``depth`` for each (parent, word) pair, or ``NOT_FOUND`` if it or its parent is missing."""
        pointers, keys = (
            EliasFano(self._arrays[f"{name} {depth}"]) for name in ("pointers", "keys")
        )
        nodes = np.full(len(words), NOT_FOUND)
        valid_idx = np.flatnonzero(parents != NOT_FOUND)
        is_new_parent = is_run_start(parents[valid_idx])
        contexts = parents[valid_idx[is_new_parent]]
        context_idx = np.cumsum(is_new_parent) - 1
        key_idx, is_match = keys.successor(
            keys[pointers[contexts]][context_idx] + words[valid_idx] + 1
        )
        nodes[valid_idx] = np.where(
            is_match & (key_idx <= pointers[contexts + 1][context_idx]),
            key_idx - 1,
            NOT_FOUND,
        )
        return nodes

    def values(self, name: str, nodes: np.ndarray) -> np.ndarray:
        """Return each node's value from the array ``name``, or 0 for ``NOT_FOUND``."""
        node_values = np.zeros(len(nodes), np.int64)
        valid_idx = np.flatnonzero(nodes != NOT_FOUND)
        node_values[valid_idx] = PackedInts(self._arrays[name])[nodes[valid_idx]]
        return node_values
