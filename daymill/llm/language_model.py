"""Fit a word trigram model, sharded across Elias-Fano tries, and score documents with it.

The model is not pruned, so it grows with the corpus and is never loaded whole. Trigrams are sharded by their last
two words. Each shard's trie has three levels, storing the trigram ``(w1, w2, w3)`` in the order ``w2``, ``w3``,
``w1``, so a single traversal finds the bigram and then the trigram. Scoring shuffles each document's trigrams by
shard, looks them up, and aggregates the partial sums per document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.filesystem import qualify_path
from daymill.llm.batches import (
    MIB,
    iter_chunks,
    get_chunk_slices,
    is_run_start,
    release_unused_memory,
    find_runs,
)
from daymill.llm.files import array_file, load_arrays, create_output_folder
from daymill.llm.frames import checkpoint_to_parquet
from daymill.llm.ngram_trie import (
    NOT_FOUND,
    TrieLevel,
    Trie,
    build_trie_level,
    write_trie,
)
from daymill.llm.parcels import pack, pack_runs, unpack
from daymill.llm.vocabulary import END, Unigrams, read_unigrams
from daymill.plans.sizing import task_count

SHARD_TOKENS = 750_000
CHUNK_BYTES = 2 * MIB
# Log10 probabilities are quantized to integer multiples of this step, so sums are independent of order.
LOG_STEP = 1 / 128

_MIN_SHARD_TOKENS = 50_000
_PAYLOAD_BATCH_BYTES = 3 * MIB // 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PAYLOAD_SCHEMA = "shard int, chunk bigint, parcel binary"


class Smoothing(NamedTuple):
    """Hierarchical Dirichlet smoothing, where each n-gram order uses the next lower order as its prior::

        P(w | b)    = (1 - floor) * (c(b w) + bigram_prior * P(w)) / (c(b) + bigram_prior) + floor * P(w)
        P(w | a b)  = (c(a b w) + trigram_prior * P(w | b)) / (c(a b) + trigram_prior)

    The trigram denominator depends only on the bigram ending at the previous word, so it is added to that bigram's
    cost. Each shard can therefore estimate probabilities from local counts, and they still sum to 1 in every context.
    """

    bigram_prior: float = 100.0
    trigram_prior: float = 1000.0
    floor: float = 0.5

    def bigram_probability(
        self,
        unigrams: Unigrams,
        prev_word: np.ndarray,
        word: np.ndarray,
        count: np.ndarray | int,
    ) -> np.ndarray:
        """Return ``P(word | prev_word)`` for bigrams observed ``count`` times."""
        unigram_prob = unigrams.probability(word)
        posterior = (count + self.bigram_prior * unigram_prob) / (
            unigrams.count_of(prev_word) + self.bigram_prior
        )
        return (1 - self.floor) * posterior + self.floor * unigram_prob


def _quantize_log10(ratio: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(ratio) / LOG_STEP).astype(np.int64)


def _extend_hash(state: np.ndarray, ids: np.ndarray) -> np.ndarray:
    mixed = (
        state.view(np.uint64) * _HASH_MULTIPLIER + ids.view(np.uint64)
    ) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


class _ShardLayout(NamedTuple):
    """Hash partitioning of trigrams into shards.

    Trigrams ending in a hot bigram would cause skew, so they are hashed on all three words, and the bigram and its
    count are replicated to every shard. ``hot`` has three rows: previous words, words and counts.
    """

    shards: int
    hot: np.ndarray

    def shard_of(
        self, prev2_word: np.ndarray, prev_word: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        hashes = _extend_hash(prev_word, word)
        hot_idx = np.flatnonzero(
            np.isin(hashes, _extend_hash(self.hot[0], self.hot[1]))
        )
        hashes[hot_idx] = _extend_hash(hashes[hot_idx], prev2_word[hot_idx])
        return (hashes % self.shards).astype(np.min_scalar_type(self.shards))

    def parcels(self, chunk_id: int, fields: list[np.ndarray]) -> pa.RecordBatch:
        """Serialize records into one payload per shard. The first three fields must be the trigram."""
        record_shards = self.shard_of(*fields[:3])
        order = np.argsort(record_shards, kind="stable")
        shard_ids, payloads = pack_runs(
            record_shards[order], [field[order] for field in fields]
        )
        return pa.record_batch(
            {
                "shard": shard_ids.astype(np.int32),
                "chunk": [chunk_id] * len(shard_ids),
                "parcel": payloads,
            }
        )


def _read_model(model_uri: str) -> tuple[Unigrams, Smoothing, _ShardLayout]:
    arrays = load_arrays(f"{model_uri}/model.arrays")
    layout = _ShardLayout(int(arrays["shards"][0]), arrays["hot"].reshape(3, -1))
    return (
        Unigrams(arrays["first_ids"], arrays["counts"]),
        Smoothing(*arrays["smoothing"]),
        layout,
    )


def _trie_uri(model_uri: str, shard_id: int) -> str:
    return f"{model_uri}/shard-{shard_id:08d}.trie"


def _iter_trigrams(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[list[np.ndarray]]:
    """For each chunk of encoded documents, yield every token's two predecessors, the token and its ``row`` ID.

    The end token also serves as padding before the start of a document.
    """
    for docs in iter_chunks(batches, "tokens", chunk_bytes):
        (word,), doc_idx = unpack(docs["tokens"])
        prev_word = np.roll(word, 1)
        prev2_word = np.where(prev_word == END, END, np.roll(word, 2))
        yield [prev2_word, prev_word, word, docs["row"].to_numpy()[doc_idx]]


def _find_hot_bigrams(
    encoded_df: DataFrame, unigrams: Unigrams, min_count: int, chunk_bytes: int
) -> np.ndarray:
    """Return bigrams that occur at least ``min_count`` times, with their counts.

    Both words must also occur at least that often, so rarer words are filtered out before counting.
    """
    id_limit = unigrams.first_ids[1:][unigrams.counts >= min_count].max(initial=0)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, prev_word, word, _ in _iter_trigrams(batches, chunk_bytes):
            candidate_idx = np.flatnonzero(np.maximum(prev_word, word) < id_limit)
            bigrams, bigram_idx = build_trie_level(
                prev_word[candidate_idx], word[candidate_idx]
            )
            yield pa.record_batch(
                {
                    "previous": bigrams.parents,
                    "word": bigrams.words,
                    "n": np.bincount(bigram_idx),
                }
            )

    partial_counts_df = encoded_df.mapInArrow(
        count_bigrams, "previous bigint, word bigint, n bigint"
    )
    hot_df = (
        partial_counts_df.groupBy("previous", "word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    return (
        np.array(sorted(hot_df.collect()) if id_limit else [], "<i8").reshape(-1, 3).T
    )


def _count_levels(
    payloads: pa.ChunkedArray, hot_bigrams: np.ndarray
) -> tuple[list[TrieLevel], np.ndarray, np.ndarray]:
    """Return a shard's three trie levels, its bigram counts and its trigram counts."""
    prev2_word, prev_word, word, counts = unpack(payloads)[0]
    contexts, nodes = build_trie_level(0, np.concatenate([prev_word, hot_bigrams[0]]))
    bigrams, nodes = build_trie_level(nodes, np.concatenate([word, hot_bigrams[1]]))
    bigram_counts = np.bincount(nodes[: len(counts)], counts, len(bigrams.words))
    bigram_counts[nodes[len(counts) :]] = hot_bigrams[2]
    # A document's first word has a bigram but no trigram.
    non_initial_idx = np.flatnonzero(prev_word != END)
    trigrams, nodes = build_trie_level(
        nodes[non_initial_idx], prev2_word[non_initial_idx]
    )
    return (
        [contexts, bigrams, trigrams],
        bigram_counts,
        np.bincount(nodes, counts[non_initial_idx]),
    )


def _build_shard(model_uri: str, payloads: pa.Table) -> pa.Table:
    """Aggregate one shard's trigram counts, smooth and quantize the probabilities, and write its trie."""
    release_unused_memory()
    (unigrams, smoothing, layout), shard_id = (
        _read_model(model_uri),
        payloads["shard"][0].as_py(),
    )
    levels, bigram_counts, trigram_counts = _count_levels(
        payloads["parcel"], layout.hot
    )
    contexts, bigrams, trigrams = levels
    bigram_prob = smoothing.bigram_probability(
        unigrams, contexts.words[bigrams.parents], bigrams.words, bigram_counts
    )
    node_values = {
        "bigram cost": -_quantize_log10(bigram_prob),
        # No word follows the end token, so bigrams ending in it have no context cost.
        "context cost": _quantize_log10(1 + bigram_counts / smoothing.trigram_prior)
        * (bigrams.words != END),
        "trigram gain": _quantize_log10(
            1
            + trigram_counts / (smoothing.trigram_prior * bigram_prob[trigrams.parents])
        ),
    }
    write_trie(_trie_uri(model_uri, shard_id), levels, node_values)
    return pa.table(
        {
            "shard": [shard_id],
            "bigrams": [len(bigram_counts)],
            "trigrams": [len(trigram_counts)],
        }
    )


def fit_trigram_model(
    encoded_df: DataFrame,
    vocabulary_path: str,
    output_dir: str,
    smoothing: Smoothing = Smoothing(),
    shard_tokens: int = SHARD_TOKENS,
    chunk_bytes: int = CHUNK_BYTES,
) -> str:
    """Fit the model, write it to a new directory and return its URI.

    ``encoded_df`` must contain the same documents that the vocabulary was built from.

    One shard is created per ``shard_tokens`` tokens, and each task processes ``chunk_bytes`` of encoded documents at
    a time. Both bound task memory without affecting scores; for a very large corpus, raise them as far as memory
    allows. Hot bigrams are collected to the driver and replicated, but number at most four times the shard count.
    """
    spark = encoded_df.sparkSession
    unigrams = read_unigrams(qualify_path(spark, vocabulary_path))
    if (encoded_df.agg(F.sum("n_tokens")).first()[0] or 0) != unigrams.total():
        raise ValueError(
            "The model must learn from the same documents as its vocabulary"
        )
    model_uri = create_output_folder(spark, output_dir)
    encoded_df = encoded_df.select("row", "tokens")
    n_shards = task_count(spark, unigrams.total(), _MIN_SHARD_TOKENS, shard_tokens)
    with array_file(f"{model_uri}/model.arrays") as append:
        append("first_ids", unigrams.first_ids)
        append("counts", unigrams.counts)
        append("smoothing", np.array(smoothing, "<f8"))
        append("shards", np.array([n_shards], "<i8"))
        append(
            "hot",
            _find_hot_bigrams(encoded_df, unigrams, shard_tokens // 4 + 1, chunk_bytes),
        )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, layout = _read_model(model_uri)
        for *trigram, _ in _iter_trigrams(batches, chunk_bytes):
            order = np.argsort(_extend_hash(_extend_hash(*trigram[:2]), trigram[2]))
            trigram = [ids[order] for ids in trigram]
            run_starts = np.flatnonzero(is_run_start(*trigram))
            yield layout.parcels(
                0,
                [
                    *(ids[run_starts] for ids in trigram),
                    np.diff(run_starts, append=len(order)),
                ],
            )

    def build_shard(payloads: pa.Table) -> pa.Table:
        return _build_shard(model_uri, payloads)

    # Add an empty payload per shard so that shards with no trigrams are still written.
    placeholders_df = spark.range(n_shards).select(
        F.col("id").cast("int"), F.lit(0), F.lit(pack(np.empty((4, 0))))
    )
    payloads_df = (
        encoded_df.mapInArrow(count_trigrams, _PAYLOAD_SCHEMA)
        .union(placeholders_df)
        .repartitionById(n_shards, "shard")
    )
    manifest_df = payloads_df.groupBy("shard").applyInArrow(
        build_shard, "shard bigint, bigrams bigint, trigrams bigint"
    )
    checkpoint_to_parquet(manifest_df, f"{model_uri}/manifest")
    return model_uri


def _compute_trigram_costs(
    trie: Trie, unigrams: Unigrams, smoothing: Smoothing, trigram: list[np.ndarray]
) -> np.ndarray:
    """Return each trigram's contribution to its document's negative log probability, in units of ``LOG_STEP``.

    Trigrams are deduplicated before lookup.
    """
    prev2_word, prev_word, word = trigram
    contexts, context_idx = build_trie_level(0, prev_word)
    bigrams, bigram_idx = build_trie_level(context_idx, word)
    context_nodes = trie.children(0, *contexts)
    bigram_nodes = trie.children(1, context_nodes[bigrams.parents], bigrams.words)
    bigram_costs = trie.values("bigram cost", bigram_nodes) + trie.values(
        "context cost", bigram_nodes
    )
    unseen_idx = np.flatnonzero(bigram_nodes == NOT_FOUND)
    prior = smoothing.bigram_probability(
        unigrams,
        contexts.words[bigrams.parents[unseen_idx]],
        bigrams.words[unseen_idx],
        0,
    )
    bigram_costs[unseen_idx] = -_quantize_log10(prior)

    costs = bigram_costs[bigram_idx]
    seen_idx = np.flatnonzero(bigram_nodes[bigram_idx] != NOT_FOUND)
    trigrams, trigram_idx = build_trie_level(
        bigram_nodes[bigram_idx[seen_idx]], prev2_word[seen_idx]
    )
    costs[seen_idx] -= trie.values("trigram gain", trie.children(2, *trigrams))[
        trigram_idx
    ]
    return costs


def _answer(
    model_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up the requested trigrams in their shards and yield partial costs per document, keyed by chunk."""
    release_unused_memory()
    unigrams, smoothing, _ = _read_model(model_uri)
    for requests in (
        batch[run] for batch in batches for run in find_runs(batch["shard"].to_numpy())
    ):
        trie = Trie(_trie_uri(model_uri, requests["shard"][0].as_py()))
        for batch_slice in get_chunk_slices(requests["parcel"], _PAYLOAD_BATCH_BYTES):
            (*trigram, row_offsets), request_idx = unpack(
                requests["parcel"][batch_slice]
            )
            run_starts = np.flatnonzero(is_run_start(request_idx, row_offsets))
            costs = np.add.reduceat(
                _compute_trigram_costs(trie, unigrams, smoothing, trigram), run_starts
            )
            # Partial costs can be negative but payloads are unsigned, so store magnitude and sign separately.
            unique_request_idx, payloads = pack_runs(
                request_idx[run_starts],
                [row_offsets[run_starts], np.abs(costs), costs < 0],
            )
            yield pa.record_batch(
                {
                    "chunk": requests["chunk"][batch_slice].take(unique_request_idx),
                    "parcel": payloads,
                }
            )


def _aggregate_scores(answers: pa.Table) -> pa.Table:
    (row_offsets, magnitudes, is_negative), _ = unpack(answers["parcel"])
    row_offsets, inverse = np.unique(row_offsets, return_inverse=True)
    costs = np.bincount(inverse, np.where(is_negative, -magnitudes, magnitudes))
    return pa.table(
        {
            "row": row_offsets + answers["chunk"][0].as_py(),
            "score": np.minimum(-costs * LOG_STEP, 0.0),
        }
    )


def score_documents(
    encoded_df: DataFrame, model_uri: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add each document's log10 probability, including its end token, as ``score`` alongside the unigram statistics.

    ``encoded_df`` must come from :func:`daymill.llm.vocabulary.encode_documents` with the model's vocabulary. The
    quantization error is at most ``1.5 * LOG_STEP`` per token. Each input row produces one output row, even with a
    null or duplicate ``doc_id``, and identical texts get identical scores. For a null or empty text, only the end
    token is scored. A model fitted on an empty corpus contains only the unknown token, so all its scores are 0.
    """
    model_uri = qualify_path(encoded_df.sparkSession, model_uri)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, layout = _read_model(model_uri)
        for *trigram, row_ids in _iter_trigrams(batches, chunk_bytes):
            yield layout.parcels(row_ids.min(), [*trigram, row_ids - row_ids.min()])

    # Any task can read any shard, so Spark is free to split skewed partitions.
    requests_df = (
        encoded_df.select("row", "tokens")
        .mapInArrow(build_requests, _PAYLOAD_SCHEMA)
        .hint("rebalance", "shard")
    )
    sorted_df = requests_df.sortWithinPartitions("shard")
    partial_costs_df = sorted_df.mapInArrow(
        lambda batches: _answer(model_uri, batches), "chunk bigint, parcel binary"
    )
    scores_df = partial_costs_df.groupBy("chunk").applyInArrow(
        _aggregate_scores, "row bigint, score double"
    )
    return encoded_df.drop("tokens").join(scores_df, "row").drop("row")
