from collections import Counter

import corpus_pipeline
from daymill.llm.frames import materialize
from daymill.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_dataframe,
    generate_text,
    make_invalid_id_documents,
    write_corpus,
)


def count_doc_ids(docs_df):
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark):
    languages = {doc_id: "aa" if doc_id < 115 else "bb" for doc_id in range(100, 130)}
    clean_rows = [
        (i, generate_text(100, i, lang), lang, "a" if i < 110 else "b")
        for i, lang in languages.items()
    ]
    bad_rows_by_stage = {
        "language_id": [
            (1, None),
            (2, " ".join(map(str, range(50)))),
            (3, "αυτό το κείμενο είναι σε άλλη γλώσσα"),
        ],
        "quality_rules": [
            (4, generate_text(5, 4)),
            (5, f"{generate_text(20, 5)}\n" * 10),
        ],
        "near_duplicates": [
            (206, clean_rows[0][1]),
            (207, replace_random_words(clean_rows[1][1], 1, seed=0)),
            clean_rows[2],
        ],
    }
    docs_df, stage_outputs = (
        make_dataframe(spark, clean_rows + sum(bad_rows_by_stage.values(), [])),
        {},
    )
    columns = docs_df.columns
    expected_counts = count_doc_ids(docs_df)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, ""), name)
        if name in bad_rows_by_stage:
            expected_counts -= Counter(row[0] for row in bad_rows_by_stage[name])
            assert count_doc_ids(docs_df) == expected_counts

    # Weights 5 and 2 allocate 2,143 words to the source with 10 documents and 857 to the source with 20.
    mixed_counts = count_doc_ids(stage_outputs["source_mixing"])
    assert sorted(count for doc_id, count in mixed_counts.items() if doc_id < 110) == [
        2
    ] * 9 + [3]
    assert [count for doc_id, count in mixed_counts.items() if doc_id >= 110] == [1] * 9
    assert (
        Counter(
            piece.doc_id
            for row in docs_df.collect()
            for piece in row.pieces
            if piece.start == 0
        )
        == mixed_counts
    )


def test_pipeline_handles_invalid_ids_and_edge_case_texts(spark, tmp_path):
    rows = [
        *make_invalid_id_documents(),
        *((100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    sequences = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {None, 7, 99 + len(EDGE_CASE_TEXTS)} <= {
        doc_id for row in sequences for doc_id in row.doc_ids
    }


def test_empty_corpus_yields_no_sequences_and_preserves_session_config(spark, tmp_path):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with scoped_settings(spark, {config_key: "33m"}):
        assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
        assert spark.conf.get(config_key) == "33m"
