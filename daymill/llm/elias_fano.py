"""Compressed integer sequences that support vectorised random access without decompression.

Each sequence is encoded as one array of 64-bit words, so it can be read directly from a memory-mapped file.
"""

import numpy as np

from daymill.llm.batches import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64


def _word_and_shift(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    bit_offsets = places * width
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)


class PackedInts:
    """Non-negative integers, bit-packed at the width of the largest value."""

    def __init__(self, encoded: np.ndarray):
        self.width = int(encoded[0])
        self._words = encoded[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Pack ``values`` into 64-bit words: a bit-width header, then the values, least significant bit first."""
        values = values.astype(np.uint64)
        width = int(values.max(initial=0)).bit_length() if width is None else width
        encoded = np.zeros(len(values) * width // 64 + 3, "<u8")
        encoded[0] = width
        word_index, shift = _word_and_shift(np.arange(len(values)), width)
        np.add.at(encoded, word_index + 1, values << shift)
        np.add.at(encoded, word_index + 2, values >> 1 >> (63 - shift))
        return encoded

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word_index, shift = _word_and_shift(places, self.width)
        bits = (self._words[word_index] >> shift) | (
            self._words[word_index + 1] << 1 << (63 - shift)
        )
        return (bits & ((1 << self.width) - 1)).view(np.int64)


class EliasFano:
    """Elias-Fano encoding of ``n`` non-decreasing integers up to ``u``, using about ``2 + log2(u / n)`` bits each.

    The low bits of the values are bit-packed. The high bits are unary-coded: each possible high part is a zero,
    followed by a one for every value that has it. A cumulative popcount before each 512-bit block lets *select*,
    the search for the k-th one or zero, jump directly to the right block.
    """

    def __init__(self, encoded: np.ndarray):
        self._length, self._top, num_blocks = encoded[:3].tolist()
        counts, high, low = np.split(
            encoded[3:],
            [num_blocks // 2 + 1, num_blocks // 2 + 1 + num_blocks * _BLOCK_WORDS],
        )
        ones_before = counts.view("<u4")[: num_blocks + 1].astype(np.int64)
        self._before = {
            1: ones_before,
            0: np.arange(num_blocks + 1) * _BLOCK_BITS - ones_before,
        }
        self._blocks = high.reshape(num_blocks, _BLOCK_WORDS)
        self._low = PackedInts(low)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values``, interpreted as unsigned 64-bit integers, into an array of words."""
        values, length = values.astype(np.uint64), len(values)
        if length >= 1 << 32 or np.any(values[1:] < values[:-1]):
            raise ValueError(
                "Elias-Fano needs fewer than 2**32 values in ascending order"
            )
        max_value = int(values.max(initial=0))
        width = max((max_value // max(length, 1)).bit_length() - 1, 0)
        max_high = max_value >> width
        num_blocks = (length + max_high + 2) // _BLOCK_BITS + 1
        bits = np.zeros(num_blocks * _BLOCK_BITS, bool)
        bits[(values >> width).view(np.int64) + np.arange(1, length + 1)] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        counts = np.zeros(2 * (num_blocks // 2 + 1), "<u4")
        counts[: num_blocks + 1] = lengths_to_offsets(np.bitwise_count(high))[
            ::_BLOCK_WORDS
        ]
        low = PackedInts.encode(values & ((1 << width) - 1), width)
        return np.concatenate(
            [
                np.array([length, max_high, num_blocks], "<u8"),
                counts.view("<u8"),
                high,
                low,
            ]
        )

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each k in ``ranks``, reading only the blocks needed."""
        block_ranks = self._before[bit]
        block_ids = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks = np.flatnonzero(np.bincount(block_ids))
        words = self._blocks[unique_blocks] if bit else ~self._blocks[unique_blocks]
        bit_positions = np.flatnonzero(
            np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        )
        rank_offsets = np.zeros(len(block_ranks), np.int64)
        rank_offsets[unique_blocks] = (
            block_ranks[unique_blocks]
            - lengths_to_offsets(
                block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
            )[:-1]
        )
        return block_ids * _BLOCK_BITS + (
            bit_positions[ranks - rank_offsets[block_ids]] & (_BLOCK_BITS - 1)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._select(1, places) - places - 1) << self._low.width | self._low[
            places
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value greater than or equal to each target, and an exact-match mask.

        If all values are smaller than a target, its index is the length of the sequence.
        """
        high = np.minimum(
            targets.astype(np.uint64) >> self._low.width, self._top + 1
        ).view(np.int64)
        low = targets & ((1 << self._low.width) - 1)
        zero_ranks = np.concatenate([high, high + 1])
        start, end = np.split(self._select(0, zero_ranks) - zero_ranks, 2)
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            lower, upper = start[active], end[active]
            mid = (lower + upper) >> 1
            diff = self._low[mid] - low[active]
            lower = np.where(diff < 0, mid + 1, lower)
            upper = np.where(diff < 0, upper, mid)
            is_match[active] |= diff == 0
            start[active], end[active] = lower, upper
            active = active[lower < upper]
        return start, is_match
