"""An exact Jaccard similarity self-join on the word shingles of documents, using count-vector R-trees.

A single tree over the corpus would neither fit in a task nor prune well, so the sets are partitioned across many:

1. Identical sets are deduplicated into one *node*, so exact duplicates add no search cost.
2. Nodes that share a rare shingle (:mod:`~daymill.llm.shingles`) are grouped into *pages* of bounded size
   (:mod:`~daymill.llm.paging`). A node that shares none cannot have a *link*, that is, a match with another node.
3. Each page is indexed in an R-tree (:mod:`~daymill.llm.count_tree`), which is queried with the nodes of the
   pages that share a rare shingle with it. The resulting candidate pairs are verified exactly.
4. Each task emits only node connectivity and per-node link counts, never the pairs themselves.

A large near-duplicate cluster spans many pages. Unless links are counted, a first pass compares each of those pages
with only a few others, which connects most of the cluster. A second pass then searches only between the resulting
connected components.
"""

from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.llm.frames import select_id_and_text, materialize, materialize_with_row_ids
from daymill.llm.page_search import LINKS_SCHEMA, search_page
from daymill.llm.paging import (
    assign_pages,
    get_unresolved_postings,
    plan_searches,
    filter_candidate_postings,
)
from daymill.llm.shingles import CHUNK_BYTES, SHARD_BYTES, build_shingle_profiles
from daymill.operators.graphs import connected_components
from daymill.operators.joins import skew_safe_join
from daymill.plans.sizing import broadcast_if_small
from daymill.session import shuffle_partitions


class JoinSettings(NamedTuple):
    """Settings for the Jaccard similarity join.

    Documents are linked if their sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.
    The other settings affect performance but never the result: the buckets per count vector (``groups``), the maximum
    average shingles and nodes per page, and the bytes of text whose shingles a task emits or counts at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    groups: int = 64
    page_shingles: int = 250_000
    page_nodes: int = 250
    chunk_bytes: int = CHUNK_BYTES
    shard_bytes: int = SHARD_BYTES

    def exact_threshold(self) -> Fraction:
        """Return the threshold as an exact fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _row_key(text_hash: Column) -> Column:
    """Build a non-null join key from ``doc_id`` and the text hash. Duplicate rows share the same key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("key")


def _build_postings(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    load = F.greatest(
        F.col("n_shingles") / settings.page_shingles, F.lit(1 / settings.page_nodes)
    ).alias("load")
    postings = nodes.select(
        "node", load, "lead", F.posexplode("prefix").alias("place", "token")
    )
    is_leading_token = (F.col("place") < F.col("lead")).alias("leads")
    return filter_candidate_postings(
        postings.select("node", "load", "token", is_leading_token), "node"
    )


def _search_links(
    texts: DataFrame, pages: DataFrame, search_plan: DataFrame, settings: JoinSettings
) -> DataFrame:
    def search_group(group: pa.Table) -> pa.Table:
        return search_page(
            group, settings.shingle_words, settings.exact_threshold(), settings.groups
        )

    search_inputs = texts.join(pages.select("node", "page"), "node").join(
        search_plan, "page"
    )
    # Searches are compute-heavy for their input size, so repartition explicitly to stop AQE coalescing partitions.
    search_inputs = search_inputs.repartition(
        shuffle_partitions(texts.sparkSession), "host", "part"
    )
    return materialize(
        search_inputs.groupBy("host", "part").applyInArrow(search_group, LINKS_SCHEMA),
        "links",
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )


def _find_linked_nodes(
    docs: DataFrame, nodes: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return each linked ``node`` with its ``component`` and the number of rows in the nodes it was matched to."""
    postings = _build_postings(nodes, settings)
    pages = assign_pages(postings)
    candidates = materialize(
        nodes.join(pages, "node", "semi").select("key", "node", "copies"), "wanted"
    )
    texts = (
        select_id_and_text(docs)
        .select(_row_key(F.xxhash64("text")), "text")
        .join(broadcast_if_small(candidates), "key")
    )
    texts = materialize(texts.drop("key").dropDuplicates(["node"]), "texts")

    links = _search_links(
        texts, pages, plan_searches(postings, pages, sparse=not count_links), settings
    )
    if not count_links and not pages.filter(F.col("cluster.parts") > 1).isEmpty():
        postings = get_unresolved_postings(postings, pages, _find_components(links))
        pages = assign_pages(postings)
        links = links.union(
            _search_links(
                texts, pages, plan_searches(postings, pages, sparse=False), settings
            )
        )
    return (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_find_components(links), "node")
    )


def _cluster_documents(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``n_links``, and its cluster representative's key as ``first``.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    if settings.shingle_words < 1 or not 0 < settings.threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and the threshold above 0 and at most 1"
        )
    byte_sizes = settings.chunk_bytes, settings.shard_bytes
    profiles = build_shingle_profiles(
        docs, settings.shingle_words, settings.exact_threshold(), *byte_sizes
    )
    profiles = materialize_with_row_ids(profiles, "profiles").withColumn(
        "key", _row_key(F.col("text_hash"))
    )

    # The row with the smallest id represents its shingle set, and later its cluster. Null ids sort last.
    sort_key = F.struct(F.isnull("doc_id").alias("anonymous"), "key", "row")
    candidates = profiles.filter(F.size("prefix") > 0)
    distinct_sets = candidates.groupBy("set_id").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    nodes = candidates.join(
        distinct_sets.drop("set_id"), F.col("row") == F.col("first.row")
    )
    nodes = materialize(nodes.withColumnRenamed("row", "node"), "nodes")

    n_links = F.col("copies") - 1 + F.zeroifnull("links")
    linked_nodes = nodes.join(
        _find_linked_nodes(docs, nodes, settings, count_links), "node", "left"
    ).filter(n_links > 0)
    cluster_columns = (
        "set_id",
        "first",
        F.coalesce("component", "node").alias("component"),
        n_links.alias("n_links"),
    )
    linked_nodes = materialize(linked_nodes.select(*cluster_columns), "classes")
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first")["key"].alias("first")
    )
    clusters = skew_safe_join(linked_nodes.drop("first"), representatives, "component")
    return skew_safe_join(profiles.drop("prefix"), clusters, "set_id", "left").select(
        "key",
        "n_shingles",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("first", "key").alias("first"),
    )


def find_jaccard_clusters(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Full texts are compared using 64-bit
    shingle hashes, with no false negatives. ``n_links`` counts the other rows that meet the threshold, including
    exact duplicates. Counting is distributed across tasks but quadratic in the number of *distinct* near duplicates
    in a cluster, so disable ``count_links`` if only the cluster assignments are needed.

    A text that is null or has no words has no shingles and no links. Repeated rows count as exact duplicates. Rows
    with a null id are clustered, but never supply the cluster's id. An empty input returns no rows.
    """
    clustered = _cluster_documents(docs, settings, count_links)
    count_columns = ["n_links"] if count_links else []
    return clustered.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        *count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`find_jaccard_clusters` cluster, with all its columns."""
    linked_docs = _cluster_documents(docs, settings, count_links=False).filter(
        F.col("n_links") > 0
    )
    key_counts = linked_docs.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    # Drop all rows with these keys, then add back one copy of each representative that has duplicate rows.
    duplicate_keys = broadcast_if_small(
        materialize(
            key_counts.filter(~F.col("stays") | (F.col("count") > 1)), "duplicates"
        )
    )
    keyed_docs = docs.select(
        _row_key(F.xxhash64(F.col("text").cast("string"))),
        F.struct("*").alias("document"),
    )
    deduplicated = keyed_docs.join(duplicate_keys, "key", "anti")
    if not duplicate_keys.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                duplicate_keys.filter("stays"), "key", "semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")
