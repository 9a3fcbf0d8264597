"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each task packs its own partition, in pools of a few thousand documents. A pool has enough distinct lengths to fill
nearly every context window exactly, so no shuffle is needed.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.llm.batches import (
    MIB,
    to_binary_column,
    to_list_column,
    lengths_to_offsets,
)
from daymill.llm.frames import select_id_and_text
from daymill.llm.tokenizing import ID_TYPE, DocumentEncoder, EncodedBatch
from daymill.plans.sizing import estimated_bytes

POOL_TOKENS = 8 * MIB

_SEQUENCES_PER_BATCH = 1024
_MIN_TASK_BYTES = MIB // 4
_MAX_TASKS = 2**31 - 1
_SCHEMA = """
    sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>
"""


class Segment(NamedTuple):
    """A contiguous token range of the document at index ``document`` in its pool."""

    document: int
    start: int
    length: int


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return how many of each length to select to maximize their sum without exceeding ``capacity``.

    ``length_counts`` contains (length, available count) pairs. Earlier pairs are preferred, and iteration stops as
    soon as ``capacity`` can be filled exactly.
    """
    # Bit s of ``reachable`` is set if a subset of the lengths so far sums to s. Equal lengths are split into groups
    # of 1, 2, 4, ... (binary decomposition), which can be combined to form any count.
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, available in length_counts:
        remaining = min(available, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << group_size * length) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected[length] += group_size
            total -= group_size * length
    return selected


class _PendingSegments:
    """Segments not yet assigned to a window, indexed by length."""

    def __init__(self):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Segment]] = {}

    def add(self, segment: Segment) -> None:
        if segment.length not in self._pieces:
            insort(self.lengths, segment.length)
        self._pieces.setdefault(segment.length, []).append(segment)

    def take(self, length: int) -> Segment:
        segment = self._pieces[length].pop()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        return segment

    def stock(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Return (length, count) pairs up to ``max_length``, longest first because those are hardest to pack."""
        candidate_lengths = reversed(
            self.lengths[: bisect_right(self.lengths, max_length)]
        )
        return ((length, len(self._pieces[length])) for length in candidate_lengths)


def plan_windows(
    lengths: Iterable[int], capacity: int, max_slack: int
) -> Iterator[list[Segment]]:
    """Bin-pack documents of the given lengths into windows. Only the last may have more than ``max_slack`` free.

    Long documents are first split into full windows. Each remaining window starts with the longest pending segment
    and is filled with the best-fitting subset of the rest. Another segment is split to fit only if the slack still
    exceeds ``max_slack``.
    """
    pending = _PendingSegments()
    for doc_idx, length in enumerate(lengths):
        tail_start = length - length % capacity
        yield from (
            [Segment(doc_idx, start, capacity)]
            for start in range(0, tail_start, capacity)
        )
        if length > tail_start:
            pending.add(Segment(doc_idx, tail_start, length - tail_start))
    while pending.lengths:
        window = [pending.take(pending.lengths[-1])]
        remaining_capacity = capacity - window[0].length
        window += map(
            pending.take,
            solve_subset_sum(
                pending.stock(remaining_capacity), remaining_capacity
            ).elements(),
        )
        slack = capacity - sum(segment.length for segment in window)
        if slack > max_slack and pending.lengths:
            doc_idx, start, length = pending.take(pending.lengths[-1])
            window.append(Segment(doc_idx, start, slack))
            pending.add(Segment(doc_idx, start + slack, length - slack))
        yield window


def _build_sequence_columns(
    windows: Sequence[list[Segment]], pool: EncodedBatch, capacity: int, pad_id: int
) -> dict[str, pa.Array]:
    """Build all output columns except ``sequence_id`` for the given windows."""
    segment_counts = [len(window) for window in windows]
    doc_idx, start, length = np.array(
        [segment for window in windows for segment in window]
    ).T.copy()
    segment_starts = lengths_to_offsets(length)
    window_starts = segment_starts[lengths_to_offsets(segment_counts)]
    n_tokens = np.diff(window_starts)
    offset = segment_starts[:-1] - np.repeat(window_starts[:-1], segment_counts)
    bounds = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    ids = np.full(bounds[-1], pad_id, ID_TYPE)
    src_offsets = lengths_to_offsets(pool.lengths)[doc_idx] + start
    dst_offsets = np.repeat(bounds[:-1], segment_counts) + offset
    for src, dst, size in zip(
        src_offsets.tolist(), dst_offsets.tolist(), length.tolist(), strict=True
    ):
        ids[dst : dst + size] = pool.ids[src : src + size]
    fields = pool.doc_ids.take(doc_idx), start, length, pool.lengths[doc_idx], offset
    segments = pa.StructArray.from_arrays(
        fields, ["doc_id", "start", "length", "doc_tokens", "offset"]
    )
    return {
        "n_tokens": n_tokens,
        "ids": to_binary_column(ids, bounds),
        "pieces": to_list_column(segments, segment_counts),
    }


def _build_pool(portion: Iterator[EncodedBatch]) -> EncodedBatch:
    doc_ids, lengths, ids = zip(*portion, strict=True)
    return EncodedBatch(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    max_slack: int = 8,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens`` excluding padding, token ``ids`` as
    little-endian unsigned 32-bit integers, and its segments in ``pieces``. Each segment covers ``length`` tokens
    from position ``start`` of document ``doc_id``, which has ``doc_tokens`` in total, and begins at ``offset`` in the
    sequence. Every document token belongs to exactly one segment. Sequences are padded to ``capacity`` with
    ``end_id`` unless their length is a power of two.

    Every sequence except the last in each pool has at most ``max_slack`` padding tokens. Set ``max_slack`` to
    ``capacity`` to avoid splitting any document that fits in one sequence.

    A null or empty text is encoded as just ``end_id``. All rows are packed, including those with a null or duplicate
    ``doc_id``. Empty input produces no sequences. The output is deterministic for the same input partitions.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "capacity must be positive, and max_slack must not be negative"
        )
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in map(_build_pool, encoder.portions(batches, pool_tokens)):
            window_iter = plan_windows(pool.lengths.tolist(), capacity, max_slack)
            while windows := list(islice(window_iter, _SEQUENCES_PER_BATCH)):
                sequence_ids = next_id + np.arange(len(windows))
                yield pa.record_batch(
                    {
                        "sequence_id": sequence_ids,
                        **_build_sequence_columns(windows, pool, capacity, end_id),
                    }
                )
                next_id += len(windows)

    # Coalesce small partitions, since each one ends with a partially filled sequence. Sort within partitions so
    # that task retries produce the same sequences.
    n_partitions = min(estimated_bytes(docs) // _MIN_TASK_BYTES + 1, _MAX_TASKS)
    sorted_df = (
        select_id_and_text(docs)
        .coalesce(n_partitions)
        .sortWithinPartitions(F.xxhash64("doc_id", "text"), "doc_id")
    )
    return sorted_df.mapInArrow(pack_partition, _SCHEMA)
