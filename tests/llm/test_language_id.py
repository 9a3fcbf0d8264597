import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from daymill.llm import queries
from daymill.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_by_language,
)
from daymill.plans.inspection import operators
from tests.llm.corpus import (
    SYLLABLES,
    make_dataframe,
    generate_text,
    read_rows,
    make_invalid_id_documents,
    write_corpus,
)
from tests.support import to_multiset

UNSEEN_LANGUAGE_TEXT = "αυτό το κείμενο είναι σε άλλη γλώσσα"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def filters(spark):
    """Fit language filters on texts with 10% label noise."""
    rows = [
        (1, generate_text(200, seed, lang), lang if seed else "aa")
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return fit_language_filters(
        make_dataframe(
            spark,
            [
                *rows,
                (2, "123", "digits"),
                (3, None, "none"),
                (4, UNSEEN_LANGUAGE_TEXT, None),
            ],
        )
    )


def test_predicts_language_of_held_out_documents(spark, corpus):
    documents = {
        doc_id: fields
        for doc_id, *fields in read_rows(corpus, "doc_id", "text", "lang")
    }
    predictions = queries.document_languages(spark, corpus).collect()
    is_correct = []
    known_languages = {lang for _, lang in documents.values()}
    assert sorted(row.doc_id for row in predictions) == sorted(documents)
    for row in predictions:
        text, lang = documents[row.doc_id]
        assert row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        assert row.lang_pred in (
            known_languages if any(map(str.isalpha, text or "")) else ["und"]
        )
        if row.held_out and lang:
            is_correct.append(row.lang_pred == lang)
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    languages = {doc_id: "cc" if is_held_out(doc_id) else "aa" for doc_id in range(30)}
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (i, generate_text(50, i, lang), lang) for i, lang in languages.items()
        ],
    )
    assert {
        row.lang_pred for row in queries.document_languages(spark, corpus_dir).collect()
    } == {"aa"}


def test_prediction_uses_full_text_and_tolerates_label_noise(filters):
    texts = [
        generate_text(2000, 50, "aa") + " " + generate_text(6000, 51, "bb"),
        generate_text(3, 52, "cc").upper(),
        UNSEEN_LANGUAGE_TEXT,
        "1 + 1",
        None,
    ]
    mixed, short, unseen, *non_alphabetic = filters.identify(
        pa.array(texts)
    ).to_pylist()
    assert list(filters.languages) == ["aa", "bb", "cc"]
    assert mixed["lang_pred"] == "bb" and 0.6 < mixed["score"] < 0.9
    assert short["lang_pred"] == "cc" and unseen["score"] < 0.05
    assert non_alphabetic == [{"lang_pred": "und", "score": 0.0}] * 2


def test_chunked_hashing_of_long_text_preserves_score(filters):
    text = f"{generate_text(30, 55, 'aa')} {generate_text(10, 56, 'cc')} "
    short, long = filters.identify(pa.array([text, text * 6000])).to_pylist()
    assert long == short


def test_saturated_filter_false_positives_do_not_change_predictions(filters):
    saturated_bits = (
        np.random.default_rng(0).random(filters.planes.shape) < 0.95
    ).astype(np.uint8) << 3
    rates = np.append(filters.false_positive_rates, 0.95**2)
    combined_filters = LanguageFilters(
        [*filters.languages, "crowded"], filters.planes | saturated_bits, rates
    )
    texts = pa.array(
        [generate_text(600, 60, "aa") + " " + generate_text(400, 61, "cc")]
    )
    assert (
        combined_filters.identify(texts).to_pylist()
        == filters.identify(texts).to_pylist()
    )
    assert filters.identify(texts)[0]["score"].as_py() < 0.95**2


def test_supports_more_than_eight_languages(spark):
    def make_text(lang_index, seed):
        return "".join(
            random.Random(seed).choices(
                [" ", *(chr(0x4E00 + 3 * lang_index + i) for i in range(5))], k=800
            )
        )

    fitted_filters = fit_language_filters(
        make_dataframe(spark, [(i, make_text(i, seed=0), f"l{i}") for i in range(20)])
    )
    predictions = fitted_filters.identify(
        pa.array([make_text(i, seed=1) for i in range(20)])
    )
    assert predictions.field("lang_pred").to_pylist() == [f"l{i}" for i in range(20)]


def test_classifies_each_row_independently_of_ids_and_other_columns(spark, filters):
    docs_df = make_dataframe(
        spark,
        [
            *make_invalid_id_documents(),
            (50, UNSEEN_LANGUAGE_TEXT),
            (51, generate_text(20, 70, "bb")),
        ],
    )
    filtered_df = filter_by_language(docs_df, filters)
    assert to_multiset(filtered_df) == to_multiset(
        docs_df.filter("length(text) > 0 AND doc_id IS DISTINCT FROM 50")
    )
    assert (
        "Exchange" not in operators(filtered_df)
        and operators(filtered_df).count("ArrowEvalPython") == 1
    )
    assert to_multiset(filter_by_language(docs_df, filters, ["bb"])) == to_multiset(
        docs_df.filter("doc_id = 51")
    )
    assert to_multiset(
        identify_languages(docs_df, filters).select("doc_id")
    ) == to_multiset(docs_df.select("doc_id"))


def test_unlabelled_corpus_predicts_und_and_drops_only_non_alphabetic_texts(spark):
    docs_df = make_dataframe(spark, [(1, "words"), (2, "123"), (3, None)])
    empty_filters = fit_language_filters(docs_df)
    assert to_multiset(identify_languages(docs_df, empty_filters)) == to_multiset(
        [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    )
    assert [
        row.doc_id for row in filter_by_language(docs_df, empty_filters).collect()
    ] == [1]
