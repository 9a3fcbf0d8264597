"""Vectorised helpers for the Arrow batches that a task receives."""

import ctypes
import gc
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIB = 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these lengths starts when they are laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def find_runs(values: np.ndarray) -> list[slice]:
    """The stretches in which ``values`` stay the same."""
    return [
        slice(*ends)
        for ends in pairwise(
            [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
        )
    ]


def get_chunk_slices(values: pa.Array, chunk_bytes: int) -> list[slice]:
    """Stretches of a text or binary column with about ``chunk_bytes`` each. No value is ever cut."""
    sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy()
    return find_runs(lengths_to_offsets(sizes)[:-1] // chunk_bytes)


def copy_column(column: pa.Array) -> pa.Array:
    """A copy of a column. The column itself would keep its whole batch in memory, texts included."""
    return pa.concat_arrays([column])


def release_unused_memory() -> None:
    """Hand back what the allocators have kept from earlier work. Neither can use what the other holds."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """A task's rows in chunks with about ``chunk_bytes`` in ``column``.

    Workers outlive their tasks, so this also frees what earlier ones have left behind, such as a tokenizer's cache.
    """
    gc.collect()
    for batch in batches:
        release_unused_memory()
        yield from (
            batch[part] for part in get_chunk_slices(batch[column], chunk_bytes)
        )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and the offsets of its values in them. A null has no bytes."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of ``values``, cut at ``offsets`` into one binary value each."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_column(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class Words(NamedTuple):
    """The words of several texts, in order. A word is a run of anything but ASCII white space."""

    distinct: pa.Array
    codes: np.ndarray  # for each word, its place in ``distinct``
    owners: np.ndarray  # for each word, the number of its text
    counts: np.ndarray  # for each text, its number of words

    def hashes(self) -> np.ndarray:
        """A signed 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        ).view(np.int64)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. A null has none."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    filled = pc.greater(pc.binary_length(parts), 0)
    words = parts.filter(filled).dictionary_encode()
    owners = pc.list_parent_indices(lists).filter(filled).to_numpy()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        owners,
        np.bincount(owners, minlength=len(texts)),
    )
