"""Five-stage pipeline from raw documents to packed training sequences, built on :mod:`daymill.llm`.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema,
including any extra columns, and every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.llm.frames import checkpoint_to_parquet
from daymill.llm.jaccard_join import drop_near_duplicates
from daymill.llm.language_id import fit_language_filters, filter_by_language
from daymill.llm.mixing import assign_cyclic_weights, plan_mix
from daymill.llm.packing import pack_sequences
from daymill.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from daymill.llm.repetition import drop_repetitive
from daymill.llm.tokenizing import tokenizer_path
from daymill.session import scoped_settings
from daymill.sources.datasets import read_dataset
from daymill.workspace import scratch_folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def _set_small_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python. The setting is not restored, as stages are evaluated lazily."""
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the documents' labels, then drop texts that match no language or contain no letters.

    Unlabeled documents are filtered by the same rules.
    """
    _set_small_batch_size(spark)
    return filter_by_language(docs, fit_language_filters(docs))


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop highly repetitive texts and texts with fewer than ten words, including null and empty ones."""
    _set_small_batch_size(spark)
    return drop_repetitive(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard similarity threshold of 0.8 on five-word shingles, keeping the smallest ID per cluster.

    Identical rows count as duplicates. Texts with no words never match and are always retained.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources evenly throughout the output, using cyclically assigned weights of 5, 2 and 1.

    Each document is sampled up to three times. Null counts as its own source. Texts with no words are excluded.
    """
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates and null texts, and return 1,024-token sequences with document IDs."""
    _set_small_batch_size(spark)
    sequences = pack_sequences(docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    return sequences.withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_unrepetitive),
    ("near_duplicates", keep_one_of_each_class),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir``, checkpointing each result to shared scratch storage.

    The session configuration is restored afterwards.
    """
    docs = read_dataset(spark, sf_dir, "documents")
    checkpoint_dir = scratch_folder(spark, "corpus")
    with scoped_settings(spark, {_BATCH_SETTING: _BATCH_BYTES}):
        for name, stage in STAGES:
            docs = checkpoint_to_parquet(
                stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}"
            )
    return docs
