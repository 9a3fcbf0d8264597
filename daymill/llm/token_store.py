"""Store a corpus as one flat array of token ids in binary shards, with Elias-Fano encoded document boundaries.

A store is a folder of ``*.tokens`` array files (see :mod:`daymill.llm.files`) and a Parquet ``manifest`` that
lists them in order. The manifest is written last, so its presence marks the store as complete. Each shard holds:

``ids``
    its documents' token ids starting at byte 0, as 16-bit integers if the vocabulary fits and 32-bit otherwise;
``bounds``
    each document's start offset plus the final end offset, in about ``2 + log2(mean length)`` bits each;
``doc_ids``, ``first_doc_id``
    the document ids as offsets from the first id, also Elias-Fano encoded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.filesystem import qualify_path
from daymill.frames import create_literal_df
from daymill.llm.batches import MIB, to_binary_column, lengths_to_offsets, find_runs
from daymill.llm.elias_fano import EliasFano
from daymill.llm.files import array_file, load_arrays, create_output_folder
from daymill.llm.frames import select_id_and_text
from daymill.llm.tokenizing import ID_TYPE, DocumentEncoder, EncodedBatch

SHARD_TOKENS = 64 * MIB

_TOKENS_PER_BATCH = 2 * MIB
_SHARD_SCHEMA = "file string, n_docs bigint, n_tokens bigint"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start bigint"


class TokenShard:
    """Random-access reader for one shard, intended for training data loaders. Never materializes an offset table."""

    def __init__(self, uri: str):
        arrays = load_arrays(uri)
        self.ids = arrays["ids"]
        self.bounds = EliasFano(arrays["bounds"])
        self._doc_ids = EliasFano(arrays["doc_ids"])
        self._first_doc_id = arrays["first_doc_id"]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at zero-based index ``number`` in this shard."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        start, end = self.bounds[np.array([number, number + 1])]
        return self.ids[start:end]

    def documents_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of the documents that contain the tokens at ``offsets``."""
        return self.bounds.successor(offsets + 1)[0] - 1

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document."""
        non_null_ids = self._doc_ids[np.arange(len(self._doc_ids))] + self._first_doc_id
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _write_shard(
    uri: str, batches: Iterator[EncodedBatch], id_type: np.dtype
) -> dict[str, int]:
    doc_ids, lengths = [], []
    with array_file(uri) as append:
        for batch in batches:
            append("ids", batch.ids.astype(id_type))
            doc_ids.append(batch.doc_ids.drop_null().to_numpy())
            lengths.append(batch.lengths)
        bounds = lengths_to_offsets(np.concatenate(lengths))
        non_null_ids = np.concatenate(doc_ids)
        append("bounds", EliasFano.encode(bounds))
        append("doc_ids", EliasFano.encode(non_null_ids - non_null_ids[:1]))
        append("first_doc_id", non_null_ids[:1])
    return {"n_docs": len(bounds) - 1, "n_tokens": int(bounds[-1])}


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize all documents, append ``end_id`` to each, and write them to a new folder sorted by ``doc_id``.

    Returns the manifest: each shard's ``file``, ``n_docs``, ``n_tokens`` and global ``start`` offset.

    A null or empty text is stored as just the end id, and documents are never split or truncated. Rows with a null
    ``doc_id`` sort first. Rows with a duplicate ``doc_id`` are all stored, ordered by text hash. Empty input
    produces a store with no shards. ``end_id`` may also occur inside a document.
    """
    spark = docs.sparkSession
    encoder, folder = DocumentEncoder(
        spark, tokenizer_file, end_id
    ), create_output_folder(spark, folder)
    id_type = np.dtype("<u2") if encoder.largest_id < 1 << 16 else ID_TYPE

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Retries are idempotent: a retried task gets the same rows in the same order and rewrites the same files.
        for shard_index, shard_batches in enumerate(
            encoder.portions(batches, shard_tokens)
        ):
            file = (
                f"part-{TaskContext.get().partitionId():08d}-{shard_index:06d}.tokens"
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": file,
                        **_write_shard(f"{folder}/{file}", shard_batches, id_type),
                    }
                ]
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    # The order of identical rows is irrelevant, so salt with the input partition id to spread heavily duplicated rows.
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys, F.spark_partition_id())
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted(sorted_docs.mapInArrow(write_shards, _SHARD_SCHEMA).collect())
    starts = lengths_to_offsets([shard.n_tokens for shard in shards])[:-1].tolist()
    entries = [(*shard, start) for shard, start in zip(shards, starts, strict=True)]
    manifest = create_literal_df(spark, entries, _MANIFEST_SCHEMA)
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return manifest


def _read_shard(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    shard = TokenShard(uri)
    doc_ids = shard.doc_ids()
    all_bounds = shard.bounds[np.arange(len(shard) + 1)]
    for doc_slice in find_runs(all_bounds[:-1] // _TOKENS_PER_BATCH):
        bounds = all_bounds[doc_slice.start : doc_slice.stop + 1]
        ids = to_binary_column(
            shard.ids[bounds[0] : bounds[-1]].astype(ID_TYPE), bounds - bounds[0]
        )
        columns = {
            "doc_id": doc_ids[doc_slice],
            "start": start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": ids,
        }
        yield pa.record_batch(columns)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store with one task per shard, returning one row per document.

    The columns are ``doc_id``, the global ``start`` offset, ``n_tokens`` including the end id, and ``ids`` as a
    binary value of little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(f"{folder}/{shard['file']}", shard["start"])

    shards = manifest.repartition(max(manifest.count(), 1))
    return shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
