"""The structures that tasks use, against plain Python."""

import math
from bisect import bisect_left
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daymill.llm.batches import get_chunk_slices, split_words
from daymill.llm.count_tree import CountTree, build_count_vectors
from daymill.llm.elias_fano import EliasFano, PackedInts
from daymill.llm.files import array_file, load_arrays
from daymill.llm.ngram_trie import NOT_FOUND, Trie, build_trie_level, write_trie
from daymill.llm.parcels import pack_runs, unpack
from daymill.llm.suffix_arrays import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, many_examples, words_of

numbers = st.sampled_from([3, 1000, 2**40, 2**63 - 1]).flatmap(
    lambda most: st.lists(st.integers(0, most))
)
sequences = st.lists(st.integers(1, 3), max_size=40).map(lambda symbols: [*symbols, 0])


@many_examples
@given(numbers)
def test_packed_integers_come_back(values):
    assert (
        PackedInts(PackedInts.encode(np.array(values, np.int64)))[
            np.arange(len(values))
        ].tolist()
        == values
    )


@many_examples
@given(numbers.map(sorted), numbers)
def test_elias_fano_selects_values_and_finds_successors(values, others):
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    wanted = others + values
    assert sequence[np.arange(len(values))[::-1]].tolist() == values[::-1]
    places, equal = sequence.successor(np.array(wanted, np.int64))
    assert places.tolist() == [bisect_left(values, value) for value in wanted]
    assert equal.tolist() == [value in values for value in wanted]


def test_elias_fano_is_within_three_bits_of_the_mean_gap_and_selects_across_blocks():
    values = np.cumsum(
        np.random.default_rng(0).lognormal(6, 1.5, 100_000).astype(np.int64)
    )
    encoded = EliasFano.encode(values)
    places = np.array([99_999, 0, 51_234, 51_235, 7])
    assert 8 * encoded.nbytes / len(values) < math.log2(values[-1] / len(values)) + 3
    assert EliasFano(encoded)[places].tolist() == values[places].tolist()
    assert (
        EliasFano(encoded).successor(values + 1)[0].tolist()
        == np.searchsorted(values, values + 1).tolist()
    )


def test_elias_fano_refuses_descending_values():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))


def common_prefix_length(symbols, first, second):
    return next(
        length
        for length in range(len(symbols))
        if symbols[first + length] != symbols[second + length]
    )


@many_examples
@given(sequences)
def test_suffix_and_lcp_arrays_equal_sorting(symbols):
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == order
    expected = [
        0,
        *(
            common_prefix_length(symbols, *pair)
            for pair in zip(order, order[1:], strict=False)
        ),
    ]
    assert build_lcp_array(np.array(symbols), np.array(order)).tolist() == expected


@many_examples
@given(sequences, st.integers(1, 4))
def test_maximal_repeats_are_the_repeats_inside_no_other(symbols, min_length):
    places = range(len(symbols))
    repeats = {
        (a, a + common_prefix_length(symbols, a, b))
        for a in places
        for b in places
        if a != b
    }
    repeats = {(start, end) for start, end in repeats if end - start >= min_length}
    outermost = [
        span
        for span in repeats
        if sum(a <= span[0] and span[1] <= b for a, b in repeats) == 1
    ]
    assert list(
        zip(*find_maximal_repeats(np.array(symbols), min_length), strict=True)
    ) == sorted(outermost)


def test_the_count_tree_returns_exactly_the_pairs_whose_bound_suffices():
    draw = np.random.default_rng(1)
    bases = [
        draw.integers(0, 2**64, size, np.uint64) for size in draw.integers(1, 150, 60)
    ]
    sets = [base[draw.random(len(base)) < 0.95] for base in bases for _ in range(10)]
    sizes = np.array([len(tokens) for tokens in sets])
    points = build_count_vectors(np.concatenate(sets), sizes, groups=32)
    bounds = np.minimum(points[:, None], points[None]).sum(axis=2, dtype=np.int64)
    expected = np.argwhere(
        10 * bounds >= 9 * (sizes[:, None] + sizes[None] - bounds)
    ).tolist()
    assert (
        sorted(np.transpose(CountTree(points).search(points, Fraction(9, 10))).tolist())
        == expected
    )
    assert len(expected) < 0.03 * len(sets) ** 2


def test_a_trie_finds_just_the_stored_pairs(tmp_path):
    first, second = np.random.default_rng(2).zipf(1.5, (2, 3000)) % 50
    top, parents = build_trie_level(0, first)
    below, leaves = build_trie_level(parents, second)
    write_trie(str(tmp_path / "trie"), [top, below], {"count": np.bincount(leaves)})
    trie, (a, b) = Trie(str(tmp_path / "trie")), np.indices((60, 60)).reshape(2, -1)
    nodes = trie.children(1, trie.children(0, np.zeros_like(a), a), b)
    expected = np.bincount(first * 60 + second, minlength=3600)
    assert trie.values("count", nodes).tolist() == expected.tolist()
    assert (nodes == NOT_FOUND).tolist() == (expected == 0).tolist()


def test_an_array_file_is_mapped_and_appears_only_when_complete(tmp_path):
    path = tmp_path / "some arrays"
    with array_file(f"file:{path}") as append:
        append("a", np.array([1, 2], "<u2"))
        append("a", np.array([3], "<u2"))
        append("b", np.array([0.5]))
        assert not path.exists()
    arrays = load_arrays(str(path))
    assert {name: values.tolist() for name, values in arrays.items()} == {
        "a": [1, 2, 3],
        "b": [0.5],
    }
    assert arrays["b"].flags.aligned and not arrays["b"].flags.owndata
    (tmp_path / "cut").write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        load_arrays(str(tmp_path / "cut"))


def test_parcels_keep_their_records():
    fields = [np.array([0, 255, 256, 2**63 - 1, 0]), np.array([1, 0, 70_000, 5, 0])]
    keys, parcels = pack_runs(np.array([4, 4, 9, 2, 3]), fields)
    records, senders = unpack(parcels)
    assert (keys.tolist(), senders.tolist()) == ([4, 9, 2, 3], [0, 0, 1, 2, 3])
    assert records.tolist() == [field.tolist() for field in fields]


def test_words_are_split_at_ascii_white_space_in_any_slice_of_a_batch():
    texts = pa.array(EDGE_CASE_TEXTS)
    for part in get_chunk_slices(texts, 50):
        words, expected = split_words(texts[part]), [
            words_of(text) for text in EDGE_CASE_TEXTS[part]
        ]
        assert words.distinct.take(words.codes).to_pylist() == [
            word for text in expected for word in text
        ]
        assert words.counts.tolist() == [len(text) for text in expected]
