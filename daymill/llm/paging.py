"""Partition the sets of the Jaccard join into pages of bounded size, and plan which pages to compare.

The input is a table of *postings*: one row per ``token`` in the prefix of each ``node``, with the node's ``load`` as
a fraction of a full page, a ``leads`` flag for its leading tokens, and an ``anchor``. Nodes with the same minimum
anchor form a *cluster*, which is hash-partitioned into as many pages as its load requires.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.llm.frames import materialize
from daymill.operators.joins import skew_safe_join

# A component that reaches this load becomes its own cluster, marked by a negative anchor, and is not searched again.
_SETTLED_LOAD_THRESHOLD = 0.25


def filter_candidate_postings(postings: DataFrame, label_col: str) -> DataFrame:
    """Keep postings whose token could link nodes with different labels, and anchor them on the token's minimum node.

    Near-duplicates usually share a token with the same minimum node, so they end up in the same cluster.
    """
    is_candidate = (F.min(label_col) != F.max(label_col)) & F.max("leads")
    tokens = postings.groupBy("token").agg(
        F.min("node").alias("anchor"), is_candidate.alias("useful")
    )
    return skew_safe_join(
        postings.drop("anchor"),
        materialize(tokens.filter("useful").drop("useful"), "tokens"),
        "token",
    )


def get_unresolved_postings(
    postings: DataFrame, pages: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the postings that could still link two of the ``components`` found by a sparse search."""
    labels = pages.join(components, "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    labels = materialize(
        labels.select(
            "node", "label", "load", (F.col("cluster.parts") > 1).alias("split")
        ),
        "labels",
    )
    settled = (
        labels.groupBy("label")
        .agg((F.sum("load") >= _SETTLED_LOAD_THRESHOLD).alias("settled"))
        .filter("settled")
    )
    labelled = postings.join(
        skew_safe_join(labels.drop("load"), settled, "label", "left"), "node"
    )
    labelled = materialize(labelled, "postings")
    unresolved = skew_safe_join(
        labelled,
        labelled.filter("split").select("token").distinct(),
        "token",
        "left_semi",
    )
    anchor = F.when(F.col("settled"), -1 - F.col("label")).otherwise(F.col("anchor"))
    return filter_candidate_postings(unresolved, "label").withColumn("anchor", anchor)


def _split_by_load(df: DataFrame, group_col: str, hash_col: str) -> DataFrame:
    """Hash-partition each group into ``parts`` with a ``mean_load`` of at most 1, and add each row's ``part`` index."""
    df = materialize(df, "loads")
    n_parts = F.ceil(F.sum("load")).cast("bigint")
    sizes = df.groupBy(group_col).agg(
        n_parts.alias("parts"), (F.sum("load") / n_parts).alias("mean_load")
    )
    return skew_safe_join(df, materialize(sizes, "parts"), group_col).withColumn(
        "part", F.pmod(F.xxhash64(hash_col), "parts")
    )


def _page(cluster_col: str, part_col: str) -> Column:
    return F.struct(
        F.col(f"{cluster_col}.mean_load").alias("load"),
        F.xxhash64(f"{cluster_col}.anchor", part_col).alias("page"),
    )


def assign_pages(postings: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``page``, which is one ``part`` of its ``cluster``."""
    nodes = postings.groupBy("node").agg(
        F.min("anchor").alias("anchor"), F.max("load").alias("load")
    )
    nodes = _split_by_load(nodes, "anchor", "node").withColumn(
        "cluster", F.struct("anchor", "parts", "mean_load")
    )
    page = _page("cluster", "part")["page"].alias("page")
    return materialize(nodes.select("node", "load", "cluster", "part", page), "pages")


def plan_searches(postings: DataFrame, pages: DataFrame, sparse: bool) -> DataFrame:
    """List the pages that each search needs: a ``host`` to index, and one ``part`` of the pages ``probing`` it.

    A page is compared with every page that contains one of its leading tokens. If ``sparse``, it is compared with
    only two pages of each cluster that contains one, which is equivalent when every cluster fits in a single page.

    The larger page of each pair is the host, to avoid replicating it for each of many small pages.
    """
    page_tokens = (
        postings.join(pages, "node")
        .groupBy("token", "cluster", "part")
        .agg(F.max("leads").alias("leads"))
    )
    page_tokens = materialize(page_tokens, "present")
    other_tokens = page_tokens.select(
        "token", F.col("cluster").alias("other"), F.col("part").alias("other_part")
    )
    page_pairs = page_tokens.filter("leads").join(
        other_tokens.drop("other_part").distinct(), "token"
    )
    if sparse:
        adjacent_parts = F.array(
            *((F.col("part") + offset) % F.col("other.parts") for offset in (0, 1))
        )
        page_pairs = page_pairs.withColumn("other_part", F.explode(adjacent_parts))
    else:
        needs_search = (F.col("cluster.anchor") >= 0) | (
            F.col("cluster.anchor") != F.col("other.anchor")
        )
        page_pairs = page_pairs.filter(needs_search).join(
            other_tokens, ["token", "other"]
        )

    page_structs = _page("cluster", "part"), _page("other", "other_part")
    searches = page_pairs.select(
        F.greatest(*page_structs)["page"].alias("host"),
        F.least(*page_structs).alias("guest"),
    )
    probe_pages = _split_by_load(
        searches.select("host", "guest.*").distinct(), "host", "page"
    )
    required_pages = probe_pages.select(
        "host", "part", F.expr("stack(2, page, true, host, false) AS (page, probing)")
    )
    return required_pages.groupBy("host", "part", "page").agg(
        F.max("probing").alias("probing")
    )
