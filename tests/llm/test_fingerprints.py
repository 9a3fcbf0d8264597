import pytest
from pyspark.sql import functions as F

from daymill.llm.fingerprints import (
    LANES,
    combine_fingerprints,
    delete,
    fingerprint,
    fingerprint_documents,
    insert,
    fingerprint_similarity,
    to_hex,
)
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    make_dataframe,
    make_edge_case_documents,
    make_invalid_id_documents,
    words_of,
)


def fingerprint_paragraphs(*paragraphs):
    return fingerprint(F.lit("\n".join(paragraphs)))


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    rows = [
        (1, "a\nb\nb"),
        (2, "b\n\na\nb\n"),
        (3, "a\nb"),
        (4, "a\na\nb"),
        *make_edge_case_documents(),
        *make_invalid_id_documents(),
    ]
    result_df = fingerprint_documents(make_dataframe(spark, rows))
    result_rows = result_df.collect()
    multisets = [
        tuple(sorted(filter(words_of, (row[1] or "").split("\n")))) for row in rows
    ]
    fingerprints = [tuple(row.fingerprint) for row in result_rows]
    assert [row.doc_id for row in result_rows] == [row[0] for row in rows]
    assert (
        len(set(multisets))
        == len(set(fingerprints))
        == len(set(zip(multisets, fingerprints, strict=True)))
    )
    assert fingerprints[multisets.index(())] == (0,) * LANES
    assert_runs_in_the_jvm(result_df)


def test_incremental_update_matches_full_recompute(spark):
    updated, recomputed = evaluate(
        spark,
        insert(
            delete(fingerprint_paragraphs("a", "b", "c"), fingerprint_paragraphs("b")),
            fingerprint_paragraphs("d", "a"),
        ),
        fingerprint_paragraphs("d", "a", "c", "a"),
    )
    assert updated == recomputed


def test_lanes_wrap_on_overflow_and_format_as_unsigned_hex(spark):
    boundary_values = F.lit([2**31 - 1, -(2**31), -1])
    ones = F.lit([1, 1, 1])
    hex_strings = evaluate(
        spark,
        to_hex(insert(boundary_values, ones)),
        to_hex(delete(boundary_values, ones)),
    )
    assert hex_strings == ("800000008000000100000000", "7ffffffe7ffffffffffffffe")


@pytest.mark.parametrize("shared", [0, 25, 50, 75, 100])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    text_a, text_b = (
        F.lit("\n".join(map(str, range(start, start + 100))))
        for start in (0, 100 - shared)
    )
    (estimate,) = evaluate(
        spark,
        fingerprint_similarity(fingerprint(text_a, 1024), fingerprint(text_b, 1024)),
    )
    assert estimate == pytest.approx(shared / 100, abs=0.1)


def test_blank_text_is_similar_only_to_blank_text(spark):
    assert evaluate(
        spark,
        fingerprint_similarity(fingerprint_paragraphs(), fingerprint_paragraphs(" ")),
        fingerprint_similarity(fingerprint_paragraphs(), fingerprint_paragraphs("a")),
    ) == (1.0, 0.0)


def test_combined_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    docs_df = make_dataframe(spark, [(1, "a\nb"), (1, "b"), (None, "c"), (None, None)])
    fingerprints_by_id = dict(
        combine_fingerprints(
            fingerprint_documents(docs_df).repartition(3), ["doc_id"]
        ).collect()
    )
    assert (fingerprints_by_id[1], fingerprints_by_id[None]) == evaluate(
        spark, fingerprint_paragraphs("b", "a", "b"), fingerprint_paragraphs("c")
    )


def test_combine_fingerprints_returns_zeros_for_empty_input(spark):
    assert combine_fingerprints(
        fingerprint_documents(make_dataframe(spark, []))
    ).collect() == [([0] * LANES,)]
