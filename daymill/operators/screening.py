"""Bloom filtering to drop non-matching rows before a join shuffle.

A key set that is too large to broadcast can still fit in a Bloom filter at a few bits per key. Spark injects a
runtime Bloom filter only for a small, filtered join side, so this module builds one from an aggregation and a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is a table of 64-bit words. At this limit the broadcast takes about 64 MiB, regardless of the keys.
MAX_BLOOM_WORDS = 2_000_000

# Target and maximum load factors, with false positive rates of about 1% and 50% respectively.
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 32


def _bloom_word_and_mask(keys: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and three-bit mask for a row's keys."""
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return F.pmod(F.expr(hash_expr), F.lit(num_words)), F.expr(mask_expr)


def split_by_bloom_filter(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_words: int = MAX_BLOOM_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, unshuffled. See :func:`apply_bloom_filter`."""
    num_keys = keys_df.count()
    if (
        num_keys > max_words * MOST_KEYS_PER_WORD
        or rows.select(*keys).dtypes != keys_df.select(*keys).dtypes
    ):
        return rows, rows.limit(0)
    word_idx, mask = _bloom_word_and_mask(
        keys, min(num_keys // KEYS_PER_WORD + 1, max_words)
    )
    bloom_df = F.broadcast(
        keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_marked"))
    )
    might_contain = (word_idx == F.col("_word")) & (
        mask.bitwiseAND(F.col("_marked")) == mask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def apply_bloom_filter(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_words: int = MAX_BLOOM_WORDS,
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``keys_df`` (null-safe), plus some false positives. ``rows`` is not shuffled.

    If ``keys_df`` is too large for the filter to be effective, or the key types differ, all rows are kept.
    """
    return split_by_bloom_filter(rows, keys_df, keys, max_words)[0]
