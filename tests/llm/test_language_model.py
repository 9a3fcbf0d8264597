import math
import zlib
from collections import Counter

import pytest

from daymill.llm import queries
from daymill.llm.files import load_arrays
from daymill.llm.language_model import (
    LOG_STEP,
    Smoothing,
    fit_trigram_model,
    score_documents,
)
from daymill.llm.vocabulary import build_vocabulary, encode_documents
from tests.llm.corpus import (
    ascii_lower,
    make_dataframe,
    read_rows,
    make_invalid_id_documents,
    words_of,
)
from tests.support import to_multiset

END_TOKEN = " "


def get_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *words_of(ascii_lower(text)), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceModel:
    """Pure-Python trigram model that applies the formulas directly to n-gram counts, without quantisation."""

    def __init__(self, texts, smoothing=Smoothing()):
        trigrams = [trigram for text in texts for trigram in get_trigrams(text)]
        self.counts = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in trigrams for start in range(3)
        )
        self.words = {trigram[2] for trigram in trigrams}
        self.smoothing = smoothing

    def unigram(self, word):
        return (self.counts[word,] + 0.5) / (
            self.contexts[()] + 0.5 * (len(self.words) + 1)
        )

    def probability(self, a, b, word):
        (bigram_prior, trigram_prior, floor), unigram_prob = (
            self.smoothing,
            self.unigram(word),
        )
        bigram_prob = (self.counts[b, word] + bigram_prior * unigram_prob) / (
            self.contexts[b,] + bigram_prior
        )
        bigram_prob = (1 - floor) * bigram_prob + floor * unigram_prob
        if b == END_TOKEN:
            return bigram_prob
        return (self.counts[a, b, word] + trigram_prior * bigram_prob) / (
            self.contexts[a, b] + trigram_prior
        )

    def assert_agrees(self, row, text):
        trigrams = get_trigrams(text)
        assert (row.n_tokens, row.n_known) == (
            len(trigrams),
            sum(word in self.words for *_, word in trigrams),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.unigram(word)) for *_, word in trigrams)
        )
        exact_score = sum(
            math.log10(self.probability(*trigram)) for trigram in trigrams
        )
        assert row.score == pytest.approx(
            exact_score, abs=1.5 * LOG_STEP * len(trigrams)
        )


def test_scores_match_reference_model(spark, corpus):
    texts = dict(read_rows(corpus, "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    model = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = queries.language_model_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            model.contexts[()],
        )
        model.assert_agrees(row, texts[row.doc_id])
    if len(held_out_ids) > 100:
        assert sum(
            row.score > row.base_score for row in rows if row.held_out
        ) > 0.9 * len(held_out_ids)


@pytest.mark.parametrize(
    "context",
    [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "a"),
        ("new", "b"),
        ("a", "new"),
    ],
)
def test_smoothed_probabilities_sum_to_one(context):
    model = ReferenceModel(["a b c", "a b a b", "", "b"], Smoothing(2, 3, 0.1))
    assert sum(
        model.probability(*context, word) for word in [*model.words, "unknown"]
    ) == pytest.approx(1)


def test_sharding_preserves_scores_and_balances_hot_bigram(spark, tmp_path):
    smoothing = Smoothing(2, 3, 0.1)
    sentence = "the cat sat on the mat today"
    skewed_rows = [
        (doc_id, " ".join(f"w{doc_id}x{i} of the" for i in range(30)))
        for doc_id in range(100, 200)
    ]
    train_rows = [*skewed_rows, *[(1, sentence)] * 20, *make_invalid_id_documents()]
    eval_rows = [
        (1, sentence),
        (2, "mat the on today sat cat the"),
        (3, "unseen of the w100x1 of the"),
        skewed_rows[0],
    ]
    vocabulary = build_vocabulary(
        make_dataframe(spark, train_rows), str(tmp_path / "vocabulary")
    )
    train_df, eval_df = (
        encode_documents(make_dataframe(spark, rows), vocabulary)
        for rows in (train_rows, eval_rows)
    )
    unsharded_model = fit_trigram_model(
        train_df, vocabulary, str(tmp_path / "one"), smoothing
    )
    sharded_model = fit_trigram_model(
        train_df,
        vocabulary,
        str(tmp_path / "many"),
        smoothing,
        shard_tokens=600,
        chunk_bytes=900,
    )

    rows = sorted(score_documents(eval_df, sharded_model, chunk_bytes=40).collect())
    assert rows == sorted(score_documents(eval_df, unsharded_model).collect())
    for row, (_, text) in zip(rows, eval_rows, strict=True):
        ReferenceModel((row[1] for row in train_rows), smoothing).assert_agrees(
            row, text
        )
    assert (
        rows[0].base_score == pytest.approx(rows[1].base_score)
        and rows[0].score > rows[1].score + 10
    )

    shard_sizes = [
        row.trigrams
        for row in spark.read.parquet(f"{sharded_model}/manifest").collect()
    ]
    assert len(shard_sizes) > 10 and max(shard_sizes) < 1.5 * min(shard_sizes)
    assert load_arrays(f"{sharded_model}/model.arrays")["hot"][2] == 3000
    assert to_multiset(
        score_documents(train_df, sharded_model).select("doc_id")
    ) == to_multiset([row[:1] for row in train_rows])
    with pytest.raises(ValueError, match="same documents"):
        fit_trigram_model(eval_df, vocabulary, str(tmp_path / "mismatched"))


def test_model_fitted_on_empty_corpus_returns_zero_scores(spark, tmp_path):
    vocabulary = build_vocabulary(
        make_dataframe(spark, []), str(tmp_path / "vocabulary")
    )
    encoded_df = encode_documents(
        make_dataframe(spark, [(1, "two words"), (2, None)]), vocabulary
    )
    model = fit_trigram_model(encoded_df.limit(0), vocabulary, str(tmp_path / "model"))
    assert sorted(score_documents(encoded_df, model).collect()) == [
        (1, 3, 0, 0.0, 0.0),
        (2, 1, 0, 0.0, 0.0),
    ]
