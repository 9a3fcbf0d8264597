"""Build word shingle sets and rank each document's shingles by corpus frequency for prefix filtering.

If all sets use the same sort order, two sets with a Jaccard similarity of ``t`` must share a shingle in their
*prefixes*, the first ``1 - t`` of each set. Sorting by ascending frequency means that most prefixes consist of
shingles unique to one document, and keeps boilerplate out of them.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daymill.llm.batches import (
    MIB,
    iter_chunks,
    to_list_column,
    lengths_to_offsets,
    is_run_start,
    split_words,
)
from daymill.llm.frames import select_id_and_text
from daymill.llm.parcels import pack, pack_runs, unpack
from daymill.plans.sizing import task_count

CHUNK_BYTES = 4 * MIB
SHARD_BYTES = 8 * MIB

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shingles are counted by truncated hash. The occasional collision only inflates their frequency slightly.
_TOKEN_BITS_IN_SHARD = 28
_MEMBER_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "set_id": pa.string(),
        "n_shingles": pa.int64(),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "chunk": pa.int64(),
        "parcel": pa.binary(),
        "members": pa.list_(_MEMBER_TYPE),
    }
)
_PROFILE_SCHEMA = "doc_id bigint, text_hash bigint, set_id string, n_shingles bigint, prefix array<bigint>, lead bigint"


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, and the size of each set.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` yields one shingle, or none if it has
    no words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes().view(np.uint64)[words.codes]
    offsets = lengths_to_offsets(words.counts)
    words_left = offsets[1:][words.owners] - np.arange(len(hashes))
    shingles = hashes.copy()
    for step in range(1, shingle_words):
        np.copyto(
            shingles[:-step],
            shingles[:-step] * _ROLLING_HASH_MULTIPLIER + hashes[step:],
            where=words_left[:-step] > step,
        )
    is_complete = words_left >= np.minimum(words.counts, shingle_words)[words.owners]
    shingles = shingles[is_complete]
    text_indices = words.owners[is_complete]
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_indices)).tolist()):
        shingles[start:end].sort()
    dedup_mask = is_run_start(shingles, text_indices)
    return shingles[dedup_mask], np.bincount(
        text_indices[dedup_mask], minlength=len(texts)
    )


def _build_count_requests(
    docs: pa.RecordBatch, chunk_id: int, shingle_words: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's distinct tokens and counts per shard, then a metadata row mapping its tokens to documents."""
    shingles, sizes = build_shingle_sets(docs["text"], shingle_words)
    set_ids = [
        xxhash.xxh3_128_hexdigest(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(sizes).tolist())
    ]
    tokens = (shingles % (n_shards << _TOKEN_BITS_IN_SHARD)).view(np.int64)
    order = np.argsort(tokens)
    tokens = tokens[order]
    doc_indices = np.repeat(np.arange(len(docs)), sizes)[order]
    run_start_mask = is_run_start(tokens)
    tokens = tokens[run_start_mask]
    counts = np.diff(np.flatnonzero(run_start_mask), append=len(run_start_mask))
    shard_ids, parcels = pack_runs(
        tokens >> _TOKEN_BITS_IN_SHARD, [np.arange(len(tokens)), tokens, counts]
    )
    yield pa.record_batch(
        [
            shard_ids,
            np.full(len(shard_ids), chunk_id),
            parcels,
            [None] * len(shard_ids),
        ],
        schema=_MESSAGE_SCHEMA,
    )

    members = pa.StructArray.from_arrays(
        [docs["doc_id"], docs["text_hash"], set_ids, sizes], type=_MEMBER_TYPE
    )
    metadata = [
        [-1 - chunk_id],
        [chunk_id],
        [pack(np.stack([run_start_mask, doc_indices]))],
        to_list_column(members, [len(docs)]),
    ]
    yield pa.record_batch(metadata, schema=_MESSAGE_SCHEMA)


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Sum one shard's token counts and return the totals above 1 to each requesting chunk.

    A metadata row is always the only row in its group and passes through unchanged.
    """
    if requests["members"][0].is_valid:
        return requests
    (token_indices, tokens, counts), request_indices = unpack(requests["parcel"])
    # Within a shard, the low 32 bits uniquely identify a token.
    _, codes = np.unique(tokens.astype(np.uint32), return_inverse=True)
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    shared = np.flatnonzero(totals > 1)
    request_rows, parcels = pack_runs(
        request_indices[shared], [token_indices[shared], tokens[shared], totals[shared]]
    )
    return (
        requests.drop_columns("parcel")
        .take(request_rows)
        .add_column(2, "parcel", parcels)
    )


def _prefix_lengths(sizes: np.ndarray, min_overlap_ratio: Fraction) -> np.ndarray:
    """Return each set's prefix length: one more than the number of its shingles a match can lack at this ratio."""
    return (
        sizes
        + (-sizes * min_overlap_ratio.numerator) // min_overlap_ratio.denominator
        + 1
    )


def _build_chunk_profiles(threshold: Fraction, messages: pa.Table) -> pa.Table:
    """Sort each document's shingles by the corpus frequencies returned for its chunk, and keep the prefix."""
    metadata = messages.drop_null()
    responses = messages.filter(pc.is_null(messages["members"]))
    members = pa.Table.from_struct_array(pc.list_flatten(metadata["members"]))
    (run_start_mask, doc_indices), _ = unpack(metadata["parcel"])
    token_lookup, total_lookup = np.zeros((2, len(run_start_mask)), np.int64)
    if len(responses):
        (token_indices, tokens, totals), _ = unpack(responses["parcel"])
        token_lookup[token_indices], total_lookup[token_indices] = tokens, totals
    token_indices = np.cumsum(run_start_mask) - 1
    shared = np.flatnonzero(total_lookup[token_indices])
    # Occurrences are already sorted by token, so the stable sort breaks frequency ties by token.
    shared = shared[
        np.lexsort([total_lookup[token_indices[shared]], doc_indices[shared]])
    ]
    tokens = token_lookup[token_indices[shared]]
    doc_indices = doc_indices[shared]
    sizes = members["n_shingles"].to_numpy()

    n_shared = np.bincount(doc_indices, minlength=len(sizes))
    n_unique = sizes - n_shared
    n_prefix = (_prefix_lengths(sizes, threshold) - n_unique).clip(0, n_shared)
    n_leading = (
        _prefix_lengths(sizes, 2 * threshold / (1 + threshold)) - n_unique
    ).clip(0, n_prefix)
    in_prefix = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_shared)[doc_indices]
        < n_prefix[doc_indices]
    )
    return members.append_column(
        "prefix", to_list_column(tokens[in_prefix], n_prefix)
    ).append_column("lead", [n_leading])


def build_shingle_profiles(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    chunk_bytes: int = CHUNK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build each row's prefix-filter profile, used to find candidate pairs for the Jaccard similarity ``threshold``.

    ``doc_id`` and ``text_hash`` identify the row, and equal sets have the same ``set_id``. ``prefix`` lists the
    tokens of the prefix shingles that also occur elsewhere. For any two similar sets, one of the first ``lead``
    tokens in the smaller set's ``prefix`` also appears in the other set's ``prefix``.

    Shingle counting uses one shard per ``shard_bytes`` of text. Each chunk of about ``chunk_bytes`` pre-aggregates
    its counts, so it shuffles each shingle once regardless of how many documents contain it. Larger sizes use more
    memory and produce fewer, larger parcels.
    """
    hashed_docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    text_bytes = hashed_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = task_count(docs.sparkSession, text_bytes, MIB, shard_bytes)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            iter_chunks(batches, "text", chunk_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _build_count_requests(chunk, chunk_id, shingle_words, n_shards)

    def build_profiles(messages: pa.Table) -> pa.Table:
        return _build_chunk_profiles(threshold, messages)

    # Sort deterministically so that a retried task produces the same chunks.
    requests = hashed_docs.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
        emit_requests, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    responses = (
        requests.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_build_count_responses, requests.schema)
    )
    return (
        responses.repartition(n_shards, "chunk")
        .groupBy("chunk")
        .applyInArrow(build_profiles, _PROFILE_SCHEMA)
    )
