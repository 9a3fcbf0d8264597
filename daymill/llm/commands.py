"""Jobs to filter, deduplicate, score, mix, pack and audit a training corpus."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from daymill.llm import (
    fingerprints,
    fixity,
    jaccard_join,
    language_id,
    packing,
    repetition,
    token_store,
    url_filter,
)
from daymill.llm.language_model import fit_trigram_model, score_documents
from daymill.llm.mixing import plan_mix
from daymill.llm.vocabulary import build_vocabulary, encode_documents
from daymill.llm.warc import write_warc


def keep_languages(
    docs: DataFrame, labelled: DataFrame, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Fit language filters on labelled documents, and keep the documents in the target languages."""
    return language_id.filter_by_language(
        docs, language_id.fit_language_filters(labelled), wanted
    )


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return repetition.drop_repetitive(docs)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.JoinSettings(shingle_words, threshold)
    )


def judge_urls(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked, using rules mined from a table of ``url`` and ``blocked``."""
    return url_filter.classify_urls(pages, url_filter.mine_block_rules(labelled))


def fit_language_model(docs: DataFrame, folder: str) -> None:
    """Build a vocabulary, fit a trigram model on the documents, and save both to ``folder``."""
    vocabulary = build_vocabulary(docs, f"{folder}/vocabulary")
    fit_trigram_model(
        encode_documents(docs, vocabulary), vocabulary, f"{folder}/trigrams"
    )


def score(docs: DataFrame, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a saved language model."""
    return score_documents(
        encode_documents(docs, f"{folder}/vocabulary"), f"{folder}/trigrams"
    )


def mix(
    docs: DataFrame,
    weights: Mapping[str, str],
    total_words: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample, downsample and interleave documents to match the target weight of each source."""
    return plan_mix(
        docs,
        {source: float(weight) for source, weight in weights.items()},
        total_words,
        seed=seed,
    ).apply(docs)


JOBS = (
    keep_languages,
    drop_repetitive,
    drop_near_duplicates,
    fingerprints.fingerprint_documents,
    judge_urls,
    fit_language_model,
    score,
    mix,
    packing.pack_sequences,
    token_store.write_token_store,
    token_store.read_token_store,
    write_warc,
    fixity.build_tree,
    fixity.compare_trees,
)
