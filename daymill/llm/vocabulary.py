"""Build a corpus vocabulary with ids in descending frequency order, and encode documents as sequences of ids.

The word table is never broadcast. Because ids are ordered by count, any id's count can be looked up in the list of
distinct counts. That list has at most ``sqrt(2 * n)`` entries for ``n`` tokens, so it fits in every task's memory.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daymill.filesystem import qualify_path
from daymill.frames import create_literal_df
from daymill.llm.batches import (
    MIB,
    iter_chunks,
    copy_column,
    to_list_column,
    lengths_to_offsets,
    release_unused_memory,
    split_words,
)
from daymill.llm.files import array_file, load_arrays, create_output_folder
from daymill.llm.frames import (
    select_id_and_text,
    checkpoint_to_parquet,
    materialize_with_row_ids,
    with_offsets,
)
from daymill.llm.parcels import pack, pack_runs, unpack
from daymill.workspace import scratch_until_done

END, UNKNOWN = 0, 1

_FIRST_WORD_ID = 2
_CHUNK_BYTES, _CHUNKS_PER_BLOCK = 2 * MIB, 20
_CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["block", "first_code"], pa.int64()),
        **dict.fromkeys(["new_words", "doc_ids", "lengths"], pa.list_(pa.int64())),
        "codes": pa.binary(),
    }
)
_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, tokens binary"
)


class Unigrams(NamedTuple):
    """Run-length encoded unigram counts: each id in ``[first_ids[i], first_ids[i + 1])`` has count ``counts[i]``."""

    first_ids: np.ndarray
    counts: np.ndarray

    def total(self) -> int:
        """Return the total token count, including one end token per document."""
        return int(np.diff(self.first_ids) @ self.counts)

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus count of each token id."""
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's probability with add-0.5 smoothing, which also applies to the unknown token."""
        vocab_size = np.diff(self.first_ids) @ (self.counts > 0)
        return (self.count_of(ids) + 0.5) / (self.total() + 0.5 * (vocab_size + 1))


def read_unigrams(vocabulary_uri: str) -> Unigrams:
    """Load the unigram counts of the vocabulary at ``vocabulary_uri``."""
    return Unigrams(**load_arrays(f"{vocabulary_uri}/unigrams.arrays"))


class _Chunk(NamedTuple):
    """A batch of documents with dictionary-encoded words."""

    doc_ids: pa.Array
    lengths: np.ndarray
    codes: np.ndarray


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[_Chunk]]]:
    """Yield each block's distinct word hashes, in order of first occurrence, together with its chunks.

    Large blocks deduplicate more words, while small chunks take less memory to split and store.
    """

    def encode_chunk(docs: pa.RecordBatch) -> tuple[np.ndarray, _Chunk]:
        words = split_words(pc.ascii_lower(docs["text"]))
        return words.hashes(), _Chunk(
            copy_column(docs["doc_id"]), words.counts, words.codes.copy()
        )

    encoded_chunks = map(encode_chunk, iter_chunks(batches, "text", _CHUNK_BYTES))
    while block := list(islice(encoded_chunks, _CHUNKS_PER_BLOCK)):
        merged = pa.array(
            np.concatenate([hashes for hashes, _ in block])
        ).dictionary_encode()
        offsets = lengths_to_offsets([len(hashes) for hashes, _ in block])
        for (_, chunk), offset in zip(block, offsets[:-1], strict=True):
            chunk.codes[:] = merged.indices.to_numpy()[offset + chunk.codes]
        release_unused_memory()
        yield merged.dictionary, [chunk for _, chunk in block]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, block in _blocks(batches):
        counts = sum(np.bincount(chunk.codes, minlength=len(words)) for chunk in block)
        yield pa.record_batch({"word": words, "n": counts})


def build_vocabulary(docs: DataFrame, folder: str) -> str:
    """Count the words in ``docs``, assign them ids, write the vocabulary to a new folder and return its URI.

    Words are split on ASCII whitespace, ASCII-lowercased and identified by a 64-bit hash. Every row also
    contributes one end token, even if its text is null or empty.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    partial_counts = select_id_and_text(docs).mapInArrow(
        _count_words, "word bigint, n bigint"
    )
    with scratch_until_done(spark, "word_counts") as scratch:
        counts = checkpoint_to_parquet(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), scratch
        )
        histogram = sorted(
            counts.groupBy("n").agg(F.count("*").alias("size")).collect(), reverse=True
        )
        first_ids = (
            _FIRST_WORD_ID + lengths_to_offsets([row.size for row in histogram])
        ).tolist()
        id_ranges = [
            (row.n, math.isqrt(row.size), first)
            for row, first in zip(histogram, first_ids[:-1], strict=True)
        ]
        words = counts.join(
            F.broadcast(
                create_literal_df(
                    spark, id_ranges, "n bigint, cells bigint, first_id bigint"
                )
            ),
            "n",
        )
        words = words.withColumn("cell", F.pmod("word", "cells"))
        ranked = with_offsets(words, "rank", F.lit(1), "n", "cell", ["word"])
        checkpoint_to_parquet(
            ranked.select("word", (F.col("first_id") + F.col("rank")).alias("id")),
            f"{folder}/words",
        )
    with array_file(f"{folder}/unigrams.arrays") as append:
        append("first_ids", np.array([END, UNKNOWN, *first_ids], "<i8"))
        append(
            "counts", np.array([docs.count(), 0, *(row.n for row in histogram)], "<i8")
        )
    return folder


def _iter_chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk, where ``new_words`` holds the words not seen in earlier chunks of its block."""
    for block_id, (words, block) in enumerate(
        _blocks(batches), start=TaskContext.get().partitionId() << 32
    ):
        first_code = 0
        for doc_ids, lengths, codes in block:
            new_words = words[first_code : codes.max(initial=first_code - 1) + 1]
            list_cols = [
                to_list_column(values, [len(values)])
                for values in (new_words, doc_ids, lengths)
            ]
            yield pa.record_batch(
                [[block_id], [first_code], *list_cols, [pack(codes[None, :])]],
                schema=_CHUNK_SCHEMA,
            )
            first_code += len(new_words)


def _with_global_ids(
    block: pa.Table, id_lookup: pa.Table, unigrams: Unigrams
) -> Iterator[pa.RecordBatch]:
    """Yield a block's encoded documents, mapping block-local word codes to vocabulary ids via ``id_lookup``."""
    ids = np.append(np.full(pc.sum(block["n_new_words"]).as_py(), UNKNOWN), END)
    ids[id_lookup["code"].to_numpy()] = id_lookup["id"].to_numpy()
    is_known = unigrams.count_of(ids) > 0
    log_probability = np.log10(unigrams.probability(ids))
    for chunk in block.to_batches(max_chunksize=1):
        lengths, ((codes,), _) = chunk["lengths"].flatten().to_numpy(), unpack(
            chunk["codes"]
        )
        codes = np.insert(codes, np.cumsum(lengths), len(ids) - 1)
        offsets = lengths_to_offsets(lengths + 1)[:-1]
        columns = {
            "doc_id": copy_column(chunk["doc_ids"].flatten()),
            "n_tokens": lengths + 1,
            "n_known": np.add.reduceat(is_known[codes], offsets, dtype=np.int64),
            "base_score": np.add.reduceat(log_probability[codes], offsets),
            "tokens": pack_runs(
                np.repeat(np.arange(len(lengths)), lengths + 1), [ids[codes]]
            )[1],
        }
        yield pa.record_batch(columns)


def encode_documents(docs: DataFrame, vocabulary_uri: str) -> DataFrame:
    """Encode each document as vocabulary ids followed by the end token. Null text yields only the end token.

    The materialized result has a unique ``row`` id, ``doc_id``, ``tokens`` (the packed ids), ``n_tokens``,
    ``n_known`` (the in-vocabulary token count) and ``base_score`` (the sum of the tokens' log10 unigram
    probabilities). Each word is looked up once per block, so frequent words do not skew the join.
    """
    spark = docs.sparkSession
    vocabulary_uri = qualify_path(spark, vocabulary_uri)

    def encode_block(block: pa.Table, id_lookup: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _with_global_ids(block, id_lookup, read_unigrams(vocabulary_uri))
        )

    with scratch_until_done(spark, "word_blocks") as scratch:
        chunks = checkpoint_to_parquet(
            select_id_and_text(docs).mapInArrow(
                _iter_chunk_rows, from_arrow_schema(_CHUNK_SCHEMA)
            ),
            scratch,
        )
        block_words = chunks.select(
            "block", "first_code", F.posexplode("new_words").alias("place", "word")
        )
        id_lookup = block_words.join(
            spark.read.parquet(f"{vocabulary_uri}/words"), "word"
        )
        id_lookup = id_lookup.select(
            F.col("block").alias("asker"),
            (F.col("first_code") + F.col("place")).alias("code"),
            "id",
        )
        doc_chunks = chunks.withColumn("n_new_words", F.size("new_words")).drop(
            "new_words"
        )
        cogrouped = doc_chunks.groupBy("block").cogroup(id_lookup.groupBy("asker"))
        return materialize_with_row_ids(
            cogrouped.applyInArrow(encode_block, _ENCODED_SCHEMA), "encoded"
        )
