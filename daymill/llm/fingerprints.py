"""Homomorphic fingerprints of texts as multisets of paragraphs, using only built-in Spark functions.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo 2**32 in every
lane. Fingerprints therefore ignore paragraph order but count duplicates, and can be updated incrementally for
insertions and deletions without the rest of the text. They detect accidental changes, not deliberate tampering.

A paragraph is a line with at least one word. A null, empty or blank text has no paragraphs, so its fingerprint is
all zeros. Texts are never truncated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.llm.frames import WORD_PATTERN, select_id_and_text

LANES = 64

_MODULUS = 1 << 32
# Paragraph hashes use only half of each lane's bits so sums rarely overflow, which ``fingerprint_similarity`` relies on.
_PARAGRAPH_BITS = 16


def _wrap_to_int32(total: Column) -> Column:
    """Reduce ``total`` modulo 2**32 to a signed 32-bit integer."""
    return (F.pmod(total + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("int")


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """Compute the fingerprint of a text as an array of ``lanes`` integers."""
    paragraphs = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_digest(totals: Column, digest: Column) -> Column:
        def add_to_lane(total: Column, lane: Column) -> Column:
            return total + F.shiftright(F.xxhash64(lane, digest), 64 - _PARAGRAPH_BITS)

        return F.transform(totals, add_to_lane)

    return F.transform(
        F.aggregate(
            digests, F.array_repeat(F.lit(0).cast("bigint"), lanes), add_digest
        ),
        _wrap_to_int32,
    )


def insert(base: Column, delta: Column) -> Column:
    """Return the fingerprint ``base`` after inserting the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("bigint") + b))


def delete(base: Column, delta: Column) -> Column:
    """Return the fingerprint ``base`` after deleting the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("bigint") - b))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs, from 0 to 1, shared by the texts of two fingerprints.

    This uses cosine similarity, which works because the vectors of different paragraphs are nearly orthogonal.
    Equal fingerprints return exactly 1. Otherwise the standard error is at most ``1 / sqrt(lanes)``.
    """

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(
            F.zip_with(a, b, lambda x, y: x.cast("double") * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = F.transform(
        lanes, lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(_MODULUS))), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint_documents(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of every row, including duplicates and rows with a null id."""
    return select_id_and_text(docs).select(
        "doc_id", fingerprint(F.col("text"), lanes).alias("fingerprint")
    )


def combine_fingerprints(
    fingerprints: DataFrame, group_by: Sequence[str] = (), lanes: int = LANES
) -> DataFrame:
    """Aggregate row fingerprints into one ``fingerprint`` per group, or one for the whole table.

    The result is independent of row order and partitioning. Each task performs a partial aggregation first, so
    skewed groups add no cost. Null keys form their own group, and an empty input sums to all zeros.
    """
    totals = [
        F.sum(F.col("fingerprint")[lane].cast("decimal(28)")) for lane in range(lanes)
    ]
    combined = F.transform(
        F.array(totals), lambda total: _wrap_to_int32(F.coalesce(total, F.lit(0)))
    )
    return fingerprints.groupBy(*group_by).agg(combined.alias("fingerprint"))
