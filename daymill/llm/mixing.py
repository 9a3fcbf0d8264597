"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are shuffled, concatenated, repeated if needed, and split into blocks with a fixed word
count. The mix is a sequence of slots, each holding one block. Slot ``i`` is assigned to the source whose range of
the unit interval contains the golden-ratio point ``i * 0.618... mod 1``, and a source's n-th slot gets its n-th
block. As a result, both the full mix and any contiguous range of it match the target weights to within a few blocks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.llm.frames import (
    WORD_PATTERN,
    count_at_most,
    materialize_with_row_ids,
    with_offsets,
)
from daymill.operators.salting import explode_salts, find_salts, assign_salt
from daymill.plans.sizing import task_count

Source = str | None

MAX_SOURCES = 100_000

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 200
_SLOTS_PER_TASK = 50_000, 5_000_000
_MIN_ROWS_TO_SALT = 10_000
_SOURCE_SCHEMA = "source string, number int, cells bigint, source_size bigint, target double, quota bigint"


def _collect_source_rows(sources_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per ``source``, sorted by code point with nulls last."""
    rows = sources_df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return rows


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float]
) -> dict[Source, float]:
    """Assign ``weights`` round-robin to the sources, sorted by name with nulls last."""
    sources = _collect_source_rows(
        docs.select(F.col("source").cast("string").alias("source")).distinct()
    )
    return {row.source: weight for row, weight in zip(sources, cycle(weights))}


def allocate_by_weight(
    total: float, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each share at its limit and redistributing the excess by weight."""
    weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    for idx in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: limits[i] / weights[i],
    ):
        shares[idx] = min(
            Fraction(limits[idx]), remaining * weights[idx] / remaining_weight
        )
        remaining = remaining - shares[idx]
        remaining_weight = remaining_weight - weights[idx]
    return shares


def _golden_stride(n_slots: int) -> int:
    """Return a stride such that ``stride / n_slots`` approximates the fractional part of the golden ratio.

    The stride is coprime with ``n_slots``, so its multiples cover every residue once and each source gets its exact
    slot count. Among nearby candidates, the smallest sum of continued-fraction terms gives the most uniform spacing.
    """

    def estimate_discrepancy(stride: int) -> float:
        term_sum, dividend = 0, n_slots
        while stride:
            term_sum, dividend, stride = (
                term_sum + dividend // stride,
                stride,
                dividend % stride,
            )
        return term_sum if dividend == 1 else math.inf

    ideal = round(n_slots * _GOLDEN_FRACTION)
    candidates = range(
        max(ideal - _MAX_STRIDE_CANDIDATES // 2, 1), ideal + _MAX_STRIDE_CANDIDATES // 2
    )
    return min(
        candidates,
        key=lambda stride: (estimate_discrepancy(stride), abs(stride - ideal)),
    )


def _quotient(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def build_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``block`` index within that source.

    ``block_counts`` gives the number of blocks per source. Slot and block indices are zero-based and contiguous.
    """
    n_slots = sum(block_counts)
    slots_df = spark.range(
        n_slots, numPartitions=task_count(spark, n_slots, *_SLOTS_PER_TASK)
    ).toDF("slot")
    point = (
        F.col("slot").cast("decimal(18)") * _golden_stride(n_slots) % max(n_slots, 1)
    ).cast("bigint")
    source_idx = count_at_most(list(accumulate(block_counts)), point)
    bucket = _quotient(F.col("slot"), math.isqrt(n_slots) + 1)
    assigned_df = slots_df.withColumns({"number": source_idx, "cell": bucket})
    return with_offsets(
        assigned_df, "block", F.lit(1), "number", "cell", ["slot"]
    ).select("slot", "number", "block")


def _split_into_blocks(offsets_df: DataFrame, block_words: int) -> DataFrame:
    """Repeat documents per epoch and split them at block boundaries, truncating at the source's ``quota``.

    ``offset`` is each document's word offset within its source.
    """
    offset, size, source_size, quota, epoch, block = map(
        F.col, "offset size source_size quota epoch block".split()
    )
    last_epoch = F.call_function("div", quota - offset - 1, source_size)
    doc_start = epoch * source_size + offset
    doc_end = F.least(doc_start + size, quota)
    segment_start = F.greatest(doc_start, block * block_words)
    return (
        offsets_df.filter(offset < quota)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    _quotient(doc_start, block_words),
                    _quotient(doc_end - 1, block_words),
                )
            ),
        )
        .withColumn("block_offset", segment_start - block * block_words)
        .withColumn("first_word", segment_start - doc_start)
        .withColumn(
            "n_words", F.least(doc_end, (block + 1) * block_words) - segment_start
        )
    )


def _row_key() -> Column:
    """Build a non-null join key from ``doc_id`` and a content hash. Rows sharing a key are interchangeable in a mix."""
    content_hash = F.xxhash64(
        F.col("source").cast("string"),
        F.col("source").isNull(),
        F.col("text").cast("string"),
    )
    # Match the exact type the key has when read back, so joins on it avoid a cast and the resulting extra shuffle.
    return F.struct("doc_id", content_hash).cast(
        "struct<doc_id bigint, content bigint>"
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix, without the document text.

    ``documents`` contains every input row with a unique ``row`` ID. ``pieces`` lists the segments in each ``slot``:
    ``n_words`` words of a ``row``, starting at ``first_word`` and placed at ``block_offset``, along with their
    ``doc_id``, ``source`` and ``epoch``. Only the last block of a source may be partially filled.
    """

    documents: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and words ``taken`` across all epochs."""
        sampled_df = self.pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined_df = self.documents.join(sampled_df, "row", "left").fillna({"taken": 0})
        return joined_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` in mix order, with one row per occurrence and all columns preserved.

        Documents are not split: one that crosses its source's quota is included if at least half of it is sampled.
        Heavily repeated rows are replicated across multiple tasks to avoid skew.
        """
        position = F.min(F.struct("slot", "block_offset")).alias("place")
        occurrences_df = self.pieces.groupBy("row", "epoch", "identity", "size").agg(
            F.sum("n_words").alias("taken"), position
        )
        positions_df = occurrences_df.filter(
            2 * F.col("taken") >= F.col("size")
        ).select("identity", "place")
        keyed_df = docs.select(
            _row_key().alias("identity"), F.struct("*").alias("document")
        )
        return (
            self._join_places(keyed_df.dropDuplicates(["identity"]), positions_df)
            .orderBy("place")
            .select("document.*")
        )

    def _join_places(self, deduped_df: DataFrame, positions_df: DataFrame) -> DataFrame:
        """Join deduplicated documents to their positions in the mix on ``identity``, salting hot keys."""
        key_hash = F.xxhash64("identity")
        hashes_df = self.documents.select(key_hash.alias("hash"))
        salts = (
            find_salts(hashes_df, "hash")
            if hashes_df.count() >= _MIN_ROWS_TO_SALT
            else {}
        )
        if not salts:
            return deduped_df.join(positions_df, "identity")
        deduped_df = deduped_df.withColumn("hash", key_hash).withColumn(
            "salt", explode_salts("hash", salts)
        )
        positions_df = positions_df.withColumn("hash", key_hash).withColumn(
            "salt", assign_salt("hash", salts, F.xxhash64("place"))
        )
        return deduped_df.join(positions_df, ["identity", "salt"])


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_words`` words (default: the corpus size), sampling each ``source`` by weight.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Targets are rounded to whole words. The result depends on the rows and the seed, but not on partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Null or empty texts have size
    0 and are never sampled. Duplicate rows and rows with a null ``doc_id`` all count, and long documents span
    multiple blocks. Empty input produces an empty mix. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    if block_words < 1 or min(weights.values(), default=0) < 0:
        raise ValueError(
            "block_words must be positive, and weights must not be negative"
        )
    spark = docs.sparkSession
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    sizes_df = docs.select(
        _row_key(),
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        word_count,
    )
    sizes_df = materialize_with_row_ids(
        sizes_df.toDF("identity", "doc_id", "source", "size"), "sizes"
    )

    source_stats = _collect_source_rows(
        sizes_df.groupBy("source").agg(
            F.count("*").alias("n_docs"), F.sum("size").alias("words")
        )
    )
    word_budget = (
        sum(row.words for row in source_stats) if total_words is None else total_words
    )
    limits = [max_epochs * row.words for row in source_stats]
    targets = allocate_by_weight(
        word_budget, [weights.get(row.source, 0) for row in source_stats], limits
    )
    source_rows = [
        (
            row.source,
            source_idx,
            math.isqrt(row.n_docs),
            row.words,
            float(target),
            round(target),
        )
        for source_idx, (row, target) in enumerate(
            zip(source_stats, targets, strict=True)
        )
    ]
    sources_df = F.broadcast(create_literal_df(spark, source_rows, _SOURCE_SCHEMA))
    documents_df = sizes_df.join(
        sources_df, sizes_df["source"].eqNullSafe(sources_df["source"])
    ).drop(sources_df["source"])

    sort_key = F.xxhash64(F.lit(seed), "identity")
    bucketed_df = documents_df.filter(F.col("size") > 0).withColumns(
        {"draw": sort_key, "cell": F.pmod(sort_key, "cells")}
    )
    offsets_df = with_offsets(
        bucketed_df,
        "offset",
        F.col("size"),
        "number",
        "cell",
        ["draw", "doc_id", "row"],
    )
    schedule_df = build_schedule(
        spark, [-(-round(target) // block_words) for target in targets]
    )
    segments_df = _split_into_blocks(offsets_df, block_words).join(
        schedule_df, ["number", "block"]
    )
    columns = "slot block_offset source epoch doc_id first_word n_words size row identity".split()
    return MixPlan(documents_df, segments_df.select(columns))
