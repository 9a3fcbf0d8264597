"""Suffix arrays and maximal repeat detection for integer sequences.

Every sequence must end in a unique sentinel symbol. Memory usage is linear in the sequence length.
"""

import numpy as np

from daymill.llm.batches import is_run_start


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied, comparing twice as many symbols as the previous pass.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied[key_order]]
        run_start_mask = is_run_start(keys[key_order])
        suffix_array[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * run_start_mask
        )
        still_tied = np.flatnonzero(
            ~(run_start_mask & np.append(run_start_mask[1:], True))
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, doubling the comparison window each pass."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active, width = np.flatnonzero(lengths), 1
    while len(active):
        window = np.arange(width, 2 * width)[:, None]
        is_equal = symbols.take(left[active] + window, mode="clip") == symbols.take(
            right[active] + window, mode="clip"
        )
        n_matched = np.logical_and.accumulate(is_equal).sum(axis=0)
        lengths[active] += n_matched
        active = active[n_matched == width]
        width = 2 * width
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``suffix_array`` and its predecessor.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the pair starting
    one position earlier. Only the other pairs are compared, which takes ``O(n log n)`` even for a single repeated
    symbol.
    """
    if len(suffix_array) < 2:
        return np.zeros(len(suffix_array), np.int64)
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    irreducible = np.append(
        np.flatnonzero(np.roll(symbols, 1) != symbols[predecessor - 1]), suffix_array[0]
    )
    match_ends = np.zeros_like(suffix_array)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        symbols, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and ends of the maximal repeat occurrences that are not contained in a longer one.

    The deepest LCP interval around a suffix is the longest repeat that starts there. It is always right-maximal,
    and it is left-maximal if it ends after the repeat that starts one symbol earlier.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    ends = np.empty_like(suffix_array)
    ends[suffix_array] = suffix_array + np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        is_run_start(ends) & (ends - np.arange(len(ends)) >= min_length)
    )
    return starts, ends[starts]
