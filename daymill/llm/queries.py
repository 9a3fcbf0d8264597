"""Queries that run the corpus operators with standard settings on a folder of Parquet datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.llm.jaccard_join import JoinSettings, find_jaccard_clusters
from daymill.llm.language_id import fit_language_filters, identify_languages
from daymill.llm.language_model import fit_trigram_model, score_documents
from daymill.llm.mixing import assign_cyclic_weights, plan_mix
from daymill.llm.packing import pack_sequences
from daymill.llm.repetition import measure_repetition
from daymill.llm.token_store import read_token_store, write_token_store
from daymill.llm.tokenizing import ID_TYPE, tokenizer_path
from daymill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host,
    classify_urls,
    mine_block_rules,
    extract_path,
    match_manual_rule,
)
from daymill.llm.vocabulary import build_vocabulary, encode_documents, read_unigrams
from daymill.operators.joins import skew_safe_join
from daymill.plans.sizing import repartition_small_input
from daymill.sources.datasets import read_dataset
from daymill.workspace import scratch_folder

STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_FOLDS = 5


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_dataset(spark, data_dir, "documents"))


def _in_fold(fold: int) -> Column:
    """Check whether a document is in ``fold``, one of five deterministic folds. A null ``doc_id`` matches no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read back each document's offset, token count and checksum."""
    folder = scratch_folder(spark, "token_store")
    docs = read_dataset(spark, data_dir, "documents")
    write_token_store(docs, folder, tokenizer_path(STORE_TOKENIZER), STORE_END_ID)
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return measure_repetition(_read_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with a Jaccard similarity of at least 0.9 on 3-word shingles."""
    docs = read_dataset(spark, data_dir, "documents")
    return find_jaccard_clusters(
        docs, JoinSettings(shingle_words=3, threshold=0.9), count_links=False
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix whose source weights cycle through 5, 2, 1."""
    docs = read_dataset(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).words_taken()


def _label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each ``url`` as ``blocked`` or not using the manual rules, falling back to its document's labels.

    The leading number in a page's file name is assumed to be its ``doc_id``.
    """
    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    url_doc_ids = pages.select(
        "url",
        F.regexp_extract(path, r"/(\d+)[^/]*/?$", 1).try_cast("bigint").alias("doc_id"),
    )
    doc_flags = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    )
    is_blocked = F.coalesce(
        match_manual_rule(host, path, URL_RULES)["verdict"] == BLOCK, "unwanted"
    )
    return skew_safe_join(url_doc_ids, doc_flags, "doc_id", "left").select(
        "url", is_blocked.alias("blocked")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the manual rules, falling back to rules mined from labelled pages."""
    pages = read_dataset(spark, data_dir, "pages")
    mined_rules = mine_block_rules(
        _label_urls(pages, read_dataset(spark, data_dir, "labels"))
    )
    return classify_urls(pages, mined_rules, URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return every piece with its position and checksum."""
    sequences = pack_sequences(
        _read_documents(spark, data_dir),
        tokenizer_path(PACKING_TOKENIZER),
        PACKING_END_ID,
    )

    def with_checksum(piece: Column) -> Column:
        start, length = (
            (piece[field] * ID_TYPE.itemsize).cast("int")
            for field in ("offset", "length")
        )
        return piece.withField(
            "ids_crc32", F.crc32(F.substring("ids", start + 1, length))
        )

    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on four of the five folds."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under unigram and trigram models trained on four of the five folds."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(1)
    vocabulary = build_vocabulary(
        docs.filter(~is_held_out), scratch_folder(spark, "vocabulary")
    )
    encoded = encode_documents(docs, vocabulary)
    model = fit_trigram_model(
        encoded.filter(~is_held_out), vocabulary, scratch_folder(spark, "trigram_model")
    )
    train_tokens = (
        F.lit(read_unigrams(vocabulary).total()).cast("bigint").alias("train_tokens")
    )
    return score_documents(encoded, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
