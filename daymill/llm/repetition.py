"""Quality filters for repetitive text, measured with a word-level suffix array of each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.llm.batches import (
    MIB,
    Words,
    get_chunk_slices,
    flatten_bytes,
    to_list_column,
    lengths_to_offsets,
    split_words,
)
from daymill.llm.frames import select_id_and_text
from daymill.llm.suffix_arrays import find_maximal_repeats

SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_MEASURES = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, covered_share double, longest_repeat bigint,
    repeated_spans array<struct<first_word bigint, n_words bigint>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must meet to pass the repetition filter.

    The base rules require at least ``min_words``, with at most ``max_window_percent`` of the words inside repeated
    windows of ``window_words``. The passage rules apply to maximal repeats of ``passage_words`` or more: these may
    cover at most ``max_covered_share`` of the words' characters, and none may exceed ``max_repeat_words``.
    """

    min_words: int = 10
    window_words: int = 5
    max_window_percent: int = 20
    passage_words: int = 8
    max_covered_share: float = 0.2
    max_repeat_words: int = 200


def _concat_with_sentinels(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate all texts into one symbol sequence, and return it with the character offset of each position.

    The texts use disjoint alphabets, and each is terminated by a unique sentinel.
    """
    ends = np.cumsum(words.counts)
    alphabet_size = len(words.distinct) + 1
    symbols = np.insert(
        words.owners * alphabet_size + words.codes + 1,
        ends,
        np.arange(len(ends)) * alphabet_size,
    )
    return symbols, lengths_to_offsets(
        np.insert(pc.utf8_length(words.distinct).to_numpy()[words.codes], ends, 0)
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop spans shorter than ``min_length``, then merge overlapping or adjacent ones. The input must be sorted."""
    meets_min_length = ends - starts >= min_length
    starts = starts[meets_min_length]
    ends = ends[meets_min_length]
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    return np.diff(
        np.searchsorted(
            np.flatnonzero(np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)),
            offsets,
        )
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())), 0
    )
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    _, first_occurrences = np.unique(
        text_indices * len(codes) + codes, return_index=True
    )
    return np.bincount(np.delete(text_indices, first_occurrences), minlength=len(texts))


def measure_texts(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    """Compute the fields of :func:`repetition_measures` for an in-memory array of texts."""
    words = split_words(texts)
    symbols, char_offsets = _concat_with_sentinels(words)
    text_offsets = lengths_to_offsets(words.counts + 1)

    def sum_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(values)[np.searchsorted(positions, text_offsets)]
        )

    starts, ends = find_maximal_repeats(
        symbols, min(rules.window_words, rules.passage_words)
    )
    window_starts, window_ends = _merge_spans(starts, ends, rules.window_words)
    n_repeat_words = sum_per_text(window_starts, window_ends - window_starts)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_window_percent * words.counts
    )

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat,
        np.searchsorted(text_offsets, starts, "right") - 1,
        ends - starts,
    )
    longest_repeat[longest_repeat < rules.passage_words] = 0
    starts, ends = _merge_spans(starts, ends, rules.passage_words)
    word_chars = np.diff(char_offsets[text_offsets])
    n_spans = np.diff(np.searchsorted(starts, text_offsets))
    covered_share = sum_per_text(
        starts, char_offsets[ends] - char_offsets[starts]
    ) / np.maximum(word_chars, 1)
    spans = {
        "first_word": starts - np.repeat(text_offsets[:-1], n_spans),
        "n_words": ends - starts,
    }
    measures = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (covered_share <= rules.max_covered_share)
        & (longest_repeat <= rules.max_repeat_words),
        "covered_share": covered_share,
        "longest_repeat": longest_repeat,
        "repeated_spans": to_list_column(
            pa.record_batch(spans).to_struct_array(), n_spans
        ),
    }
    return pa.record_batch(measures).to_struct_array()


def repetition_measures(
    text: Column, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct column of repetition metrics for ``text``. Word matching is exact and case-sensitive.

    ``n_words``, ``word_chars``, ``n_symbols``
        the number of words, of code points in those words, and of characters from ``SYMBOLS``;
    ``n_dup_lines``
        the number of non-blank lines that duplicate an earlier line;
    ``n_repeat_words``, ``base_failed``
        the number of words in repeated windows, including the first occurrence, and whether a base rule failed;
    ``repeated_spans``, ``covered_share``, ``longest_repeat``
        the union of the repeated passages, its fraction of ``word_chars``, and the longest passage's word count;
    ``kept``
        whether the text passes all rules. Thresholds are inclusive.

    A null is treated as an empty text, which has all-zero metrics and fails the minimum length. Long texts are not
    truncated.
    """

    @F.arrow_udf(_MEASURES)
    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                measure_texts(texts[chunk], rules)
                for chunk in get_chunk_slices(texts, MIB // 2)
            ]
        )

    return measure_batch(text.cast("string"))


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each row's ``doc_id`` and the fields of :func:`repetition_measures`.

    Rows are evaluated independently without a shuffle, so null and duplicate ids pass through, and empty input
    produces empty output.
    """
    measured = select_id_and_text(docs).select(
        "doc_id", repetition_measures(F.col("text"), rules).alias("measures")
    )
    return measured.select("doc_id", "measures.*")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows whose ``text`` passes the rules, with all columns unchanged."""
    return docs.filter(repetition_measures(F.col("text"), rules)["kept"])
