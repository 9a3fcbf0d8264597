import pyarrow as pa
import pytest

from daymill.llm import queries
from daymill.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
    measure_texts,
)
from daymill.llm.sql import REPETITION_BASE_MEASURES
from daymill.plans.inspection import operators
from tests.llm.corpus import make_dataframe, read_rows, make_invalid_id_documents
from tests.support import to_multiset, data_dir


def distinct_words(count, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(count))


def measure(*texts, **rules):
    return measure_texts(
        pa.array(texts, pa.string()), RepetitionRules(**rules)
    ).to_pylist()


def test_base_measures_match_sql(spark, corpus, assert_agrees_with_sql):
    rows = queries.repetition_quality(spark, corpus).collect()
    assert_agrees_with_sql(rows, REPETITION_BASE_MEASURES)
    assert not [row for row in rows if row.kept and row.base_failed]


def test_overlapping_repeats_are_merged_into_spans():
    (metrics,) = measure("a b c dd X a b c Y b c dd", passage_words=3)
    assert [tuple(span.values()) for span in metrics["repeated_spans"]] == [
        (0, 4),
        (5, 3),
        (9, 3),
    ]
    assert (metrics["longest_repeat"], metrics["covered_share"]) == (3, 12 / 14)


def test_repeats_are_not_matched_across_texts():
    assert [
        metrics["n_repeat_words"] for metrics in measure(*[distinct_words(20)] * 3)
    ] == [0, 0, 0]


@pytest.mark.parametrize(
    ("passage", "filler", "base_failed", "kept"),
    [
        (distinct_words(5, "p"), 40, False, True),
        (distinct_words(5, "p"), 39, True, False),
        (distinct_words(200, "p"), 5000, False, True),
        (distinct_words(201, "p"), 5000, False, False),
        (distinct_words(8, "long" * 5), 100, False, False),
        ("", 10, False, True),
        ("", 9, True, False),
    ],
    ids=[
        "a fifth",
        "over a fifth",
        "longest",
        "too long",
        "too many characters",
        "shortest",
        "too short",
    ],
)
def test_enforces_each_threshold(passage, filler, base_failed, kept):
    (metrics,) = measure(f"{passage} {distinct_words(filler)} {passage}")
    assert (metrics["base_failed"], metrics["kept"]) == (base_failed, kept)


def test_keeps_high_quality_documents_that_pass_base_rules(spark):
    corpus_dir = data_dir("sf0.01")
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_rows(
            corpus_dir, "doc_id", "quality", dataset="labels"
        )
        if quality
    }
    rows = queries.repetition_quality(spark, corpus_dir).collect()
    kept_flags = [
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags) > 0


def test_filters_each_row_independently_of_ids_and_other_columns(spark):
    docs_df = make_dataframe(
        spark, [*make_invalid_id_documents(), (5, "again and " * 50)]
    )
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df) == to_multiset(
        docs_df.filter("length(text) > 0 AND doc_id IS DISTINCT FROM 5")
    )
    assert to_multiset(measure_repetition(docs_df).select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )
    for result_df in (filtered_df, measure_repetition(docs_df)):
        assert (
            "Exchange" not in operators(result_df)
            and operators(result_df).count("ArrowEvalPython") == 1
        )
