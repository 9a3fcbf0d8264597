"""Test the token store and sequence packing against direct tokenization of the full texts."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from daymill.llm import byte_cache, queries, tokenizing
from daymill.llm.packing import solve_subset_sum, pack_sequences, plan_windows
from daymill.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from daymill.llm.token_store import TokenShard, read_token_store, write_token_store
from daymill.llm.tokenizing import CachingEncoder, tokenizer_path
from daymill.plans.inspection import operators
from daymill.session import scoped_settings
from tests.llm.corpus import (
    make_dataframe,
    many_examples,
    generate_text,
    read_rows,
    make_invalid_id_documents,
)

SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
FRAGMENTS = [
    *"aZs'.,7é中Σİ😀́  \u0085\x1c\t\r",
    " ",
    " ",
    "\n",
    "\n",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    loaded = Tokenizer.from_file(tokenizer_path(name))
    loaded.encode_special_tokens = True
    return loaded


@cache
def caching_encoder(name):
    return CachingEncoder(tokenizer(name).to_str())


def encode_text(text, name):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
@many_examples
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=20,
    )
)
def test_caching_encoder_matches_full_text_encoding(name, texts):
    token_ids, offsets = caching_encoder(name).encode(pa.array(texts, pa.string()))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_text(text, name) for text in texts
    ]


def test_encoder_falls_back_to_full_text_when_splitting_is_unsafe():
    prefix_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    text = "first,second\nthird"
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert (
        CachingEncoder(prefix_tokenizer.to_str()).encode(pa.array([text]))[0].tolist()
        == prefix_tokenizer.encode(text).ids
    )


def test_one_mib_cache_avoids_reencoding_ten_thousand_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 1 << 20)
    encoder = CachingEncoder(tokenizer(STORE_TOKENIZER).to_str())
    # Generate 10,000 distinct synthetic words.
    text = " ".join(map("".join, product("aeioulnrst", repeat=4)))
    encoder.encode(pa.array([text]))
    monkeypatch.setattr(
        encoder, "_tokenizer", tokenizer_spy := Mock(wraps=tokenizer(STORE_TOKENIZER))
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
        text, STORE_TOKENIZER
    )
    assert len(tokenizer_spy.mock_calls) == 0


@pytest.mark.parametrize("cache_bytes", [0, 20_000, 1 << 20])
@pytest.mark.parametrize("hash_of", [byte_cache.xxh3_64_intdigest, len])
def test_full_cache_and_hash_collisions_do_not_change_token_ids(
    monkeypatch, cache_bytes, hash_of
):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", cache_bytes)
    monkeypatch.setattr(byte_cache, "xxh3_64_intdigest", hash_of)
    encoder = CachingEncoder(tokenizer(STORE_TOKENIZER).to_str())
    for text in [
        None,
        " ",
        *(generate_text(200, seed % 3) for seed in range(6)),
        "",
        " ",
    ]:
        assert encoder.encode(pa.array([text], pa.string()))[0].tolist() == encode_text(
            text, STORE_TOKENIZER
        )


def test_token_store_round_trips_documents_at_correct_offsets(spark, corpus):
    rows = sorted(read_rows(corpus, "doc_id", "text"))
    encoded_docs = [[*encode_text(text, STORE_TOKENIZER), 2] for _, text in rows]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(token_ids), zlib.crc32(as_bytes(token_ids)))
        for row, token_ids, start in zip(rows, encoded_docs, starts)
    ]
    assert sorted(queries.token_store_round_trip(spark, corpus).collect()) == expected


def test_stores_rows_with_null_and_duplicate_ids_across_shards(spark, tmp_path):
    rows = make_invalid_id_documents()
    store_dir = str(tmp_path / "a store")
    with scoped_settings(spark, SMALL_BATCH_SETTINGS):
        manifest_df = write_token_store(
            make_dataframe(spark, rows),
            store_dir,
            tokenizer_path(STORE_TOKENIZER),
            70_000,
            50,
        )
    actual = read_token_store(spark, store_dir).orderBy("start").collect()
    assert manifest_df.count() == 3
    assert [row.doc_id for row in actual] == [None, None, None, None, 3, 7, 7, 7, 9]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = Counter(
        (row[0], as_bytes([*encode_text(row[1], STORE_TOKENIZER), 70_000]))
        for row in rows
    )
    assert Counter((row.doc_id, row.ids) for row in actual) == expected


def test_token_store_spreads_heavily_duplicated_row_across_tasks(spark, tmp_path):
    docs_df = spark.range(0, 900, 1, 18).selectExpr(
        "if(id % 3 = 0, id, 451) AS doc_id", "'one text' AS text"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_store(
            docs_df, str(tmp_path), tokenizer_path(STORE_TOKENIZER), 2
        ).collect()
    actual = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert max(shard.n_docs for shard in manifest) < 200
    assert [row.doc_id for row in actual] == sorted(
        row.doc_id for row in docs_df.collect()
    )


def test_shard_is_flat_array_with_random_access_and_is_never_overwritten(
    spark, tmp_path
):
    texts = [generate_text(length, seed=length) for length in range(40)]
    docs_df = make_dataframe(spark, list(enumerate(texts)))
    (entry,) = write_token_store(
        docs_df, str(tmp_path), tokenizer_path(STORE_TOKENIZER), 2
    ).collect()
    shard = TokenShard(str(tmp_path / entry.file))
    encoded_docs = [[*encode_text(text, STORE_TOKENIZER), 2] for text in texts]
    assert [document.tolist() for document in shard] == encoded_docs
    assert np.fromfile(tmp_path / entry.file, "<u2", entry.n_tokens).tolist() == sum(
        encoded_docs, []
    )
    doc_indices = [i for i, token_ids in enumerate(encoded_docs) for _ in token_ids]
    assert shard.documents_at(np.arange(entry.n_tokens)).tolist() == doc_indices
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), tokenizer_path(STORE_TOKENIZER), 2)


@many_examples
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4),
    st.integers(0, 64),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    choices = product(*(range(count + 1) for count in length_counts.values()))
    sums = (
        sum(length * count for length, count in zip(length_counts, choice, strict=True))
        for choice in choices
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_minimum_slack_packs_tighter_than_first_fit():
    windows = plan_windows([5, 4, 3, 3, 3, 2], capacity=10, max_slack=10)
    assert [sorted(piece.length for piece in window) for window in windows] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@many_examples
@given(st.lists(st.integers(1, 80)), st.integers(0, 32))
def test_windows_contain_each_token_once_and_respect_max_slack(lengths, max_slack):
    windows = list(plan_windows(lengths, 32, max_slack))
    tokens = [
        (piece.document, piece.start + i)
        for window in windows
        for piece in window
        for i in range(piece.length)
    ]
    assert sorted(tokens) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    slacks = [32 - sum(piece.length for piece in window) for window in windows]
    assert min(slacks, default=0) >= 0 and max(slacks[:-1], default=0) <= max_slack


def assert_contiguous_spans(spans, total):
    """Assert that the ``(start, length)`` spans cover ``[0, total)`` with no gaps or overlaps."""
    starts, lengths = zip(*sorted(spans), strict=True)
    assert [*starts, total] == list(accumulate(lengths, initial=0))


def test_pieces_cover_documents_and_sequences_contiguously_with_little_padding(
    spark, corpus
):
    token_ids_by_doc = {
        doc_id: [*encode_text(text, PACKING_TOKENIZER), 0]
        for doc_id, text in read_rows(corpus, "doc_id", "text")
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.packed_pieces(spark, corpus).collect():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start : piece.start + piece.length])
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, token_ids in token_ids_by_doc.items():
        assert_contiguous_spans(spans_by_doc[doc_id], len(token_ids))
    for spans in spans_by_sequence.values():
        assert_contiguous_spans(spans, min(sum(length for _, length in spans), 1024))
    assert (
        len(spans_by_sequence)
        <= 1.01 * sum(map(len, token_ids_by_doc.values())) / 1024 + 1
    )


def test_packs_rows_with_null_and_duplicate_ids_in_multiple_pools_without_shuffle(
    spark,
):
    rows = make_invalid_id_documents()
    sequences_df = pack_sequences(
        make_dataframe(spark, rows),
        tokenizer_path(PACKING_TOKENIZER),
        0,
        512,
        512,
        pool_tokens=1,
    )
    with scoped_settings(spark, SMALL_BATCH_SETTINGS):
        sequences = sequences_df.collect()
    pieces = [(row.ids, piece) for row in sequences for piece in row.pieces]
    packed = Counter(
        (piece.doc_id, token_bytes[4 * piece.offset :][: 4 * piece.length])
        for token_bytes, piece in pieces
    )
    assert packed == Counter(
        (row[0], as_bytes([*encode_text(row[1], PACKING_TOKENIZER), 0])) for row in rows
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences) >= 3
    assert "Exchange" not in operators(sequences_df)


@pytest.mark.parametrize(
    ("n_words", "stored_length"), [(2, 16), (3, 4), (4, 16), (7, 8)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_words, stored_length
):
    text = " the" * n_words
    (row,) = pack_sequences(
        make_dataframe(spark, [(1, text)]),
        tokenizer_path(PACKING_TOKENIZER),
        9,
        capacity=16,
    ).collect()
    assert row.n_tokens == n_words + 1
    assert row.ids == as_bytes(
        encode_text(text, PACKING_TOKENIZER) + [9] * (stored_length - n_words)
    )
