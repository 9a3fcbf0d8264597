"""Tokenize text on executors using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from daymill.llm.batches import (
    MIB,
    to_binary_column,
    iter_chunks,
    concat_ranges,
    copy_column,
    flatten_bytes,
    lengths_to_offsets,
    release_unused_memory,
)
from daymill.llm.byte_cache import ByteCache

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 96 * MIB
_PIECES_PER_CALL = 1000

# Byte classes. Classes >= _LEAD always start a non-whitespace character.
_OTHER, _SPACE, _NEWLINE, _LEAD, _VISIBLE, _STOP, _LETTER = range(7)
_BYTE_CLASSES = {
    **dict.fromkeys([*range(0xC3, 0xE1), *range(0xE4, 0xF5)], _LEAD),
    **dict.fromkeys(range(0x21, 0x7F), _VISIBLE),
    **dict.fromkeys(b",.", _STOP),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    ord(" "): _SPACE,
    ord("\n"): _NEWLINE,
}
_BYTE_CLASS_TABLE = bytes(_BYTE_CLASSES.get(byte, _OTHER) for byte in range(256))

# Covers every type of split point, in contexts that some tokenizers special-case.
_PROBE_TEXT = "It's one of the  two,three. In a.com file.\nNew line\nend.\n\nÉté 12 345, (x)\n  中文 y.Z"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed token boundaries for a tokenizer that pre-tokenizes into words."""
    classes = np.frombuffer(
        b"\0\0" + data.tobytes().translate(_BYTE_CLASS_TABLE) + b"\0\0", np.uint8
    )
    before_prev = classes[:-3]
    prev = classes[1:-2]
    current = classes[2:-1]
    following = classes[3:]
    is_split = (current == _SPACE) & (following >= _LEAD)
    is_split[text_offsets - 1] = False
    is_split |= (prev == _LETTER) & ((current == _STOP) | (current == _NEWLINE))
    is_split |= (before_prev >= _VISIBLE) & (prev == _NEWLINE) & (current >= _LEAD)
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


class CachingEncoder:
    """Tokenizer wrapper that splits text at word boundaries and caches the token ids of each distinct piece.

    The output matches the wrapped tokenizer's. If splitting changes the ids of a probe text, the encoder falls back
    to encoding whole texts. Special token strings are treated as plain text, so documents cannot inject them.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = ByteCache(_CACHE_BYTES)
        self._cuts_texts = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_texts = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Tokenize each piece and pack its ids into one binary value."""
        id_batches = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            texts = [piece.decode(errors="replace") for piece in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_batches.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
                )
            )
        ids = pa.concat_arrays(id_batches)
        return to_binary_column(ids.values.to_numpy(), ids.offsets.to_numpy())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of the texts within it. Null texts produce no ids."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = (
            _find_split_offsets(data, text_offsets)
            if self._cuts_texts
            else np.unique(text_offsets)
        )
        pieces = to_binary_column(data, split_offsets).dictionary_encode()
        encoded, byte_offsets = flatten_bytes(
            self._cache.values_of(pieces.dictionary, self._tokenize)
        )
        token_offsets = byte_offsets // ID_TYPE.itemsize
        codes = pieces.indices.to_numpy()
        token_counts = np.diff(token_offsets)[codes]
        ids = encoded.view(np.uint32)[concat_ranges(token_offsets[codes], token_counts)]
        return (
            ids,
            lengths_to_offsets(token_counts)[
                np.searchsorted(split_offsets, text_offsets)
            ],
        )


class EncodedBatch(NamedTuple):
    """A batch of tokenized documents, with their token ids concatenated."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


class DocumentEncoder:
    """Encodes documents with a broadcast tokenizer and appends ``end_id`` to each one.

    The tokenizer file is read on the driver, so executors do not need a copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def _encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache warm.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        for docs in iter_chunks(batches, "text", 2 * MIB):
            ids, offsets = state["encoder"].encode(docs["text"])
            yield EncodedBatch(
                copy_column(docs["doc_id"]),
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], self.end_id),
            )
        release_unused_memory()

    def portions(
        self, batches: Iterable[pa.RecordBatch], tokens: int
    ) -> Iterator[Iterator[EncodedBatch]]:
        """Lazily encode ``doc_id`` and ``text`` batches into groups of whole documents, about ``tokens`` ids each."""
        tokens_seen = 0

        def assign_group(batch: EncodedBatch) -> int:
            nonlocal tokens_seen
            group_index, tokens_seen = tokens_seen // tokens, tokens_seen + len(
                batch.ids
            )
            return group_index

        return (group for _, group in groupby(self._encode(batches), assign_group))
