"""A key-value cache for byte strings with vectorised lookups.

Entries are stored contiguously in flat buffers. For short strings, a dict of Python objects would use more than twice
the memory, and per-object access would dominate the runtime.
"""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from daymill.llm.batches import flatten_bytes


class _ByteStrings:
    """An append-only list of byte strings."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._offsets.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.data

    def take(self, places: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        ).take(places)


class ByteCache:
    """A key-value cache that evicts all entries once its size exceeds ``limit_bytes``.

    Lookups locate an entry by hash and then compare the full key, so a hash collision never returns a wrong value.
    """

    def __init__(self, limit_bytes: int):
        self._limit_bytes = limit_bytes
        self._clear()

    def _clear(self) -> None:
        self._keys, self._values = _ByteStrings(), _ByteStrings()
        # Key hashes in ascending order, and the entry index for each hash.
        self._hashes, self._places = np.empty(0, np.uint64), np.empty(0, np.int32)

    def _find(self, keys: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the entry index of each key, or -1 on a cache miss."""
        if not len(self._places):
            return np.full(len(keys), -1, np.int32)
        indices = self._places.take(np.searchsorted(self._hashes, hashes), mode="clip")
        return np.where(
            pc.equal(self._keys.take(indices), keys).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )

    def values_of(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the values for distinct binary ``keys``. All cache misses are passed to ``compute`` in one call."""
        if (
            sum(
                buffer.nbytes
                for buffer in (self._keys, self._values, self._hashes, self._places)
            )
            > self._limit_bytes
        ):
            self._clear()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, keys.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(keys),
        )
        sort_order = np.argsort(hashes)
        keys = keys.take(sort_order)
        hashes = hashes[sort_order]
        indices = self._find(keys, hashes)
        if len(misses := np.flatnonzero(indices < 0)):
            missing_keys = keys.take(misses)
            self._values.extend(compute(missing_keys))
            self._keys.extend(missing_keys)
            indices[misses] = len(self._places) + np.arange(len(misses))
            insertion_points = np.searchsorted(self._hashes, hashes[misses])
            self._hashes = np.insert(self._hashes, insertion_points, hashes[misses])
            self._places = np.insert(self._places, insertion_points, indices[misses])
        indices_in_input_order = np.empty_like(indices)
        indices_in_input_order[sort_order] = indices
        return self._values.take(indices_in_input_order)
