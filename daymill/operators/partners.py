"""Top-n co-occurrence: for each item, the partner items that share the most groups with it.

Results are exact for any group size, without generating all item pairs of a large group. Items that belong to
exactly the same large groups form an equivalence class (the ``kind`` column), and only classes are compared.
A bot's basket of a million products becomes one class instead of a trillion pairs.

Within a class, ties are broken by lowest id. A partner can therefore rank in the top n only if it has one of its
class's lowest ids, or if it also shares a small group with the item. Both types of candidate are counted exactly.

When many large groups overlap, there are nearly as many classes as items, so the search uses prefix filtering.
Each class is first compared with a few others to get a lower bound on its top partners' shared group count. Any
partner meeting that bound must be in one of the class's few smallest groups, and only those are searched.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from daymill.operators.joins import skew_safe_join
from daymill.operators.ranking import top_n_per_group
from daymill.plans.sizing import broadcast_if_small
from daymill.session import shuffle_partitions
from daymill.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_GROUP_ITEMS = 100
BLOCK_KINDS = 1024

_PARTNER_COLUMN_NAMES = {
    "item": "partner",
    "kind": "partner_kind",
    "groups": "partner_groups",
}


def _top_n_by_shared_count(counts: DataFrame, by: str, n: int) -> DataFrame:
    return top_n_per_group(counts, [by], [F.desc("shared"), "partner"], n)


def _count_small_group_cooccurrences(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("group")
        .agg(F.collect_list("item").alias("items"))
        .select("items", F.explode("items").alias("item"))
        .select("item", F.explode("items").alias("partner"))
        .filter(F.col("item") != F.col("partner"))
        .groupBy("item", "partner")
        .agg(F.count("*").alias("shared"))
    )


def _assign_item_classes(members: DataFrame) -> DataFrame:
    """Label each ``item`` with the lowest item in its class (``kind``). Group sets are compared by 128-bit hash."""
    hash_parts = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "group"))) for seed in (1, 2)]
    hashed = checkpoint(
        members.groupBy("item").agg(F.concat_ws("-", *hash_parts).alias("groups"))
    )
    return skew_safe_join(
        hashed, hashed.groupBy("groups").agg(F.min("item").alias("kind")), "groups"
    ).drop("groups")


def _build_bitmaps(groups: pa.ChunkedArray, common_ids: np.ndarray) -> np.ndarray:
    """Build group membership bitmaps, with one word per class for every 64 groups in ``common_ids``."""
    ids = pc.list_flatten(groups).to_numpy()
    class_idx = pc.list_parent_indices(groups).to_numpy()
    mask = np.isin(ids, common_ids)
    bits = np.searchsorted(common_ids, ids[mask])
    words = np.zeros((len(common_ids) // 64 + 1, len(groups)), np.int64)
    np.add.at(words, (bits >> 6, class_idx[mask]), 1 << (bits & 63))
    return words.view(np.uint64)


def _top_classes_in_block(queries: pa.Table, block: pa.Table, n: int) -> pa.Table:
    """For each query class, return the ``n`` classes in ``block`` with the most ``shared`` groups."""
    block = block.sort_by("partner_kind")
    group_lists = queries["groups"], block["partner_groups"]
    common_ids = np.intersect1d(
        *(pc.list_flatten(groups).to_numpy() for groups in group_lists)
    )
    shared_counts = np.zeros(
        (len(queries), len(block)), np.min_scalar_type(len(common_ids))
    )
    for query_bits, partner_bits in zip(
        *(_build_bitmaps(groups, common_ids) for groups in group_lists), strict=True
    ):
        shared_counts += np.bitwise_count(query_bits[:, None] & partner_bits)
    top_idx = np.argsort(len(common_ids) - shared_counts, axis=1, kind="stable")[:, :n]
    query_idx = np.repeat(np.arange(len(queries)), top_idx.shape[1])
    partner_idx = top_idx.ravel()
    class_pairs = {
        "kind": queries["kind"].take(query_idx),
        "partner_kind": block["partner_kind"].take(partner_idx),
    }
    return pa.table(
        {
            **class_pairs,
            "shared": shared_counts[query_idx, partner_idx].astype(np.int64),
        }
    )


def _search_group_blocks(
    queries: DataFrame, memberships: DataFrame, other_block: Column, n: int
) -> DataFrame:
    """Search each ``other_block`` of a query class's groups and return its top ``n`` partner classes with ``rank``."""

    def search_block(query_block: pa.Table, partner_block: pa.Table) -> pa.Table:
        return _top_classes_in_block(query_block, partner_block, n)

    def group_by_block_pair(df: DataFrame, *block_columns: str) -> GroupedData:
        keyed_df = df.withColumn("other", other_block).withColumn(
            "meeting", F.array("number", *block_columns)
        )
        keyed_df = keyed_df.drop("number", "block", "other", "blocks", "place")
        return keyed_df.repartition(
            shuffle_partitions(df.sparkSession), "meeting"
        ).groupBy("meeting")

    class_type = dict(memberships.dtypes)["kind"]
    partners = memberships.withColumnsRenamed(_PARTNER_COLUMN_NAMES)
    pairs = group_by_block_pair(queries, "block", "other").cogroup(
        group_by_block_pair(partners, "other", "block")
    )
    candidates = pairs.applyInArrow(
        search_block, f"kind {class_type}, partner_kind {class_type}, shared bigint"
    )
    return top_n_per_group(
        candidates.distinct(), ["kind"], [F.desc("shared"), "partner_kind"], n
    )


def _top_partner_classes(class_groups: DataFrame, n: int) -> DataFrame:
    """Return each class's top ``n`` partner classes and ``shared`` counts. A class counts as its own partner.

    ``class_groups`` lists each class's ``groups``, smallest first. The classes in a group are hashed into blocks,
    and a task compares only two blocks at a time.
    """
    memberships = class_groups.select(
        "*", F.posexplode("groups").alias("place", "number")
    )
    block_counts = memberships.groupBy("number").agg(
        F.ceil(F.count("*") / BLOCK_KINDS).alias("blocks")
    )
    memberships = memberships.join(
        broadcast_if_small(checkpoint(block_counts)), "number"
    )
    memberships = memberships.withColumn("block", F.pmod(F.xxhash64("kind"), "blocks"))

    first_pass = _search_group_blocks(
        memberships.filter(F.col("place") == 0), memberships, F.col("block"), n
    )
    lower_bounds = checkpoint(
        first_pass.filter(F.col("rank") == n).select(
            "kind", F.col("shared").alias("at_least")
        )
    )
    # Prefix filter: a partner in none of a class's first groups can share at most the remaining groups.
    in_prefix = F.col("place") <= F.size("groups") - F.coalesce("at_least", F.lit(1))
    queries = memberships.join(lower_bounds, "kind", "left").filter(in_prefix)
    return _search_group_blocks(
        queries, memberships, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), n
    ).drop("rank")


def _add_large_group_counts(
    small_counts: DataFrame, members: DataFrame, n: int
) -> DataFrame:
    # Keep n + 1 candidates throughout because self-pairs are removed at the end.
    classes = checkpoint(_assign_item_classes(members))
    lowest = (
        top_n_per_group(classes, ["kind"], ["item"], n + 1)
        .drop("rank")
        .withColumnsRenamed(_PARTNER_COLUMN_NAMES)
    )
    memberships = members.withColumnRenamed("item", "kind").join(
        classes.filter("item = kind"), "kind", "left_semi"
    )
    groups = F.sort_array(F.collect_list(F.struct("count", "number")))["number"]
    class_groups = checkpoint(memberships.groupBy("kind").agg(groups.alias("groups")))

    top_df = _top_n_by_shared_count(
        _top_partner_classes(class_groups, n + 1).join(lowest, "partner_kind"),
        "kind",
        n + 1,
    )
    large_counts = skew_safe_join(
        classes, checkpoint(top_df.select("kind", "partner", "shared")), "kind"
    )
    item_groups = skew_safe_join(classes, class_groups, "kind").drop("kind")
    combined_counts = (
        small_counts.join(item_groups, "item")
        .join(item_groups.withColumnsRenamed(_PARTNER_COLUMN_NAMES), "partner")
        .withColumn(
            "shared",
            F.col("shared") + F.size(F.array_intersect("groups", "partner_groups")),
        )
        .select("item", "partner", "shared")
    )
    return (
        small_counts.unionByName(
            large_counts.filter(F.col("item") != F.col("partner")).drop("kind")
        )
        .unionByName(combined_counts)
        .groupBy("item", "partner")
        .agg(F.max("shared").alias("shared"))
    )


def top_partners(
    rows: DataFrame, group: str, item: str, n: int, small_group: int = SMALL_GROUP_ITEMS
) -> DataFrame:
    """Return each ``item``'s top ``n`` co-occurring items: ``partner``, ``shared`` group count and ``rank``.

    Ties are broken by lowest partner id. Duplicate rows count once, and rows with a null group or item are
    ignored. The ``small_group`` threshold only selects the counting strategy and never changes the result.
    """
    members = checkpoint(
        rows.select(F.col(group).alias("group"), F.col(item).alias("item"))
        .dropna()
        .distinct()
    )
    large_df = members.groupBy("group").count().filter(F.col("count") > small_group)
    large_df = checkpoint(
        large_df.withColumn("number", F.monotonically_increasing_id())
    )
    if large_df.isEmpty():
        return _top_n_by_shared_count(
            _count_small_group_cooccurrences(members), "item", n
        )
    large_df = broadcast_if_small(large_df)
    small_counts = checkpoint(
        _count_small_group_cooccurrences(members.join(large_df, "group", "left_anti"))
    )
    return _top_n_by_shared_count(
        _add_large_group_counts(small_counts, members.join(large_df, "group"), n),
        "item",
        n,
    )
