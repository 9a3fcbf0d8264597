"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
bit-sliced, with one bit per language in each slot, so a single probe tests all languages at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.llm.batches import MIB, get_chunk_slices, lengths_to_offsets
from daymill.llm.frames import select_id_and_text, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MIN_SCORE = 0.3

_GRAM_SIZES = (2, 4)
_SLOT_BITS = 22
_CHUNK_BYTES, _GRAMS_AT_ONCE = MIB // 4, MIB // 2
# Odd multipliers: one for the n-gram hash, and one per Bloom filter probe.
_ROLL = 0x01000193
_PROBES = (0x9E3779B1, 0x85EBCA6B)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(0x110000, dtype="<u4")
    return code_points * np.strings.isalpha(code_points.view("<U1"))


def _iter_ngram_hashes(
    texts: pa.Array, letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of 32-bit n-gram hashes, each with its n-gram count per text.

    N-grams are lowercased and stay within one run of letters, but may include the boundary at either end of the run.
    """
    raw_texts = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
    lowered = [text.decode(errors="replace").lower() + " " for text in raw_texts]
    offsets = lengths_to_offsets([len(text) for text in lowered])
    max_n = max(_GRAM_SIZES)
    joined = "".join([" ", *lowered, " " * max_n])
    for start in range(0, offsets[-1], _GRAMS_AT_ONCE):
        length = min(offsets[-1] - start, _GRAMS_AT_ONCE)
        letters = letter_table.take(
            np.frombuffer(
                joined[start : start + length + max_n].encode("utf-32-le"), "<u4"
            )
        )
        is_letter = letters > 0
        hashes = letters[:length] + 1
        is_valid = is_letter[:length] | is_letter[1 : length + 1]
        for i in range(1, max_n):
            hashes = (hashes ^ hashes >> 15) * _ROLL + letters[i : length + i]
            if i + 1 in _GRAM_SIZES:
                positions = np.flatnonzero(is_valid)
                yield hashes[positions], np.diff(
                    np.searchsorted(positions, offsets - start)
                )
            is_valid &= is_letter[i : length + i]


def _get_bloom_slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        (hashes * multiplier >> 32 - _SLOT_BITS).astype(np.intp)
        for multiplier in _PROBES
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Bit ``i % 8`` of ``planes[i // 8]`` belongs to ``languages[i]``."""

    languages: Sequence[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def _hits(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Count the n-grams of each text that match each language's Bloom filter."""
        slots = _get_bloom_slots(hashes)
        row_offsets = np.repeat(256 * np.arange(len(counts)), counts)
        hits = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            hits.append(
                np.bincount(row_offsets + masks, minlength=256 * len(counts)).reshape(
                    -1, 256
                )
                @ _BITS_OF_BYTE
            )
        return np.hstack(hits)[:, : len(self.languages)]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the :func:`predict_language` struct for each text in an Arrow array."""
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        letter_table = _build_letter_table()
        for chunk in get_chunk_slices(texts, _CHUNK_BYTES) if self.languages else ():
            totals, hits = 0, 0
            for hashes, counts in _iter_ngram_hashes(texts[chunk], letter_table):
                totals = totals + counts
                hits = hits + self._hits(hashes, counts)
            hit_rates = hits / np.maximum(totals, 1)[:, None]
            adjusted_rates = (hit_rates - self.false_positive_rates) / (
                1 - self.false_positive_rates
            )
            best_idx[chunk] = np.where(
                totals > 0, adjusted_rates.argmax(axis=1), len(self.languages)
            )
            scores[chunk] = adjusted_rates.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            partial_counts = [
                np.unique(hashes, return_counts=True)
                for chunk in get_chunk_slices(texts, _CHUNK_BYTES)
                for hashes, _ in _iter_ngram_hashes(texts[chunk], letter_table)
            ]
            hashes, counts = map(np.concatenate, zip(*partial_counts, strict=True))
            hashes, inverse = np.unique(hashes, return_inverse=True)
            columns = {
                "gram": hashes.astype(np.int64),
                "n": np.bincount(inverse, counts).astype(np.int64),
            }
            yield pa.record_batch({"lang": pa.repeat(language, len(hashes)), **columns})


def _build_bloom_filter(members: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _SLOT_BITS, bool)
    bits[
        np.concatenate(_get_bloom_slots(members["gram"].to_numpy().astype(np.uint32)))
    ] = True
    return pa.table(
        {"lang": members["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def fit_language_filters(
    labelled_df: DataFrame, min_share: float = 1e-6, min_ratio: float = 0.3
) -> LanguageFilters:
    """Fit the Bloom filters on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_share``,
    and at least ``min_ratio`` times its relative frequency in any other. The first threshold caps a filter at
    ``1 / min_share`` entries, and the second excludes quotations and mislabelled text. The model uses 512 KiB per
    language regardless of corpus size. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    training_df = (
        labelled_df.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .toDF("lang", "text")
        .dropna()
    )
    partial_counts_df = training_df.mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "gram_counts",
    )
    totals = sorted(
        counts_df.groupBy("lang")
        .agg(F.sum("n"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    joined_df = counts_df.join(
        F.broadcast(
            create_literal_df(
                labelled_df.sparkSession, totals, "lang string, total bigint"
            )
        ),
        "lang",
    )
    frequency = F.col("n") / F.col("total")
    threshold = F.greatest(
        F.lit(min_share), min_ratio * F.max(frequency).over(Window.partitionBy("gram"))
    )
    frequent_df = (
        joined_df.withColumn("needed", threshold)
        .filter(frequency >= F.col("needed"))
        .select("lang", "gram")
    )

    languages = [language for language, _ in totals]
    planes = np.zeros(((len(languages) + 7) // 8, 1 << _SLOT_BITS), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, packed in (
        frequent_df.groupBy("lang")
        .applyInArrow(_build_bloom_filter, "lang string, bits binary")
        .collect()
    ):
        lang_idx = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        planes[lang_idx // 8] |= bits << lang_idx % 8
        fp_rates[lang_idx] = bits.mean() ** len(_PROBES)
    return LanguageFilters(languages, planes, fp_rates)


def predict_language(
    spark: SparkSession, text: Column, filters: LanguageFilters
) -> Column:
    """Return a struct column with the most likely language, ``lang_pred``, and its ``score`` from 0 to 1.

    The score is the fraction of the full text's n-grams that match the language's filter, adjusted for its false
    positive rate. Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with
    a score of 0, as do all texts if the filters contain no languages.
    """
    broadcast_filters = spark.sparkContext.broadcast(vars(filters))

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return LanguageFilters(**broadcast_filters.value).identify(texts)

    return identify(text.cast("string"))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id`` with the fields from :func:`predict_language`.

    Rows are classified independently without a shuffle, so null and duplicate IDs pass through, and empty input
    produces empty output.
    """
    prediction = predict_language(docs.sparkSession, F.col("text"), filters)
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction.alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any) with at least ``min_score``, preserving all columns.

    If the filters contain no languages, classification is impossible, so by default only texts without letters are
    dropped.
    """
    if languages is None and not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, F.col("text"), filters)
    is_allowed = prediction["lang_pred"].isin(
        list(filters.languages if languages is None else languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))
