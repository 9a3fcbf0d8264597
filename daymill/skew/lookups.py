"""Join event ID lists of widely varying sizes against the event log."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.operators.joins import JoinStrategy, resolve_join_strategy, skew_safe_join
from daymill.operators.screening import apply_bloom_filter
from daymill.plans.sizing import (
    BROADCAST_LIMIT_BYTES,
    TARGET_FILE_BYTES,
    estimated_bytes,
    task_count,
)
from daymill.session import scoped_settings
from daymill.workspace import checkpoint

BUCKET_BYTES = TARGET_FILE_BYTES // 128, TARGET_FILE_BYTES

_DISABLE_PARTITION_COALESCING = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def _count_list_entries(lists: DataFrame) -> DataFrame:
    return lists.groupBy("list_name", "event_id").agg(F.count("*").alias("matches"))


def _multiply_match_counts(id_counts: DataFrame, list_counts: DataFrame) -> DataFrame:
    """Multiply the per-ID counts from both sides to avoid join fan-out on duplicate keys."""
    return id_counts.join(list_counts, "event_id").select(
        "list_name", (F.col("matches") * F.col("count")).alias("matches")
    )


def _count_matches(
    events: DataFrame,
    lists: DataFrame,
    requested: JoinStrategy,
    limit_bytes: int | None,
) -> DataFrame:
    strategy = resolve_join_strategy(lists, requested, limit_bytes)
    list_counts = _count_list_entries(lists).hint(strategy.value)
    if strategy is JoinStrategy.BROADCAST:
        return events.join(list_counts, "event_id").select("list_name", "matches")
    if strategy != requested:
        # The lists are too large to broadcast, but a Bloom filter built from them may still fit.
        events = apply_bloom_filter(events, lists, ["event_id"])
    # The events must be shuffled anyway, and partial aggregation reduces a hot ID to one row per task.
    return _multiply_match_counts(events.groupBy("event_id").count(), list_counts)


def _totals_per_list(lists: DataFrame, matches: DataFrame) -> DataFrame:
    return (
        lists.select("list_name", F.lit(1).alias("listed"))
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("list_name")
        .agg(
            F.count("listed").alias("listed"),
            F.zeroifnull(F.sum("matches")).alias("matches"),
        )
    )


def count_list_matches(
    events: DataFrame,
    lists: DataFrame,
    strategies: Mapping[str, JoinStrategy] | None = None,
    default: JoinStrategy = JoinStrategy.AUTO,
    limit_bytes: int | None = None,
) -> DataFrame:
    """Count entries (``listed``) and matching entry-event pairs (``matches``) per ``list_name``.

    ``strategies`` overrides the ``default`` join strategy for individual lists. Lists with the same strategy
    share one scan of the event log. All strategies return the same counts.
    """
    lists = lists.select("list_name", "event_id")
    overrides = {
        name: strategy
        for name, strategy in (strategies or {}).items()
        if strategy != default
    }
    results = [
        _count_matches(
            events,
            lists.filter(~F.col("list_name").isin(*overrides)),
            default,
            limit_bytes,
        )
    ]
    for strategy in set(overrides.values()):
        list_names = [name for name in overrides if overrides[name] == strategy]
        results.append(
            _count_matches(
                events,
                lists.filter(F.col("list_name").isin(list_names)),
                strategy,
                limit_bytes,
            )
        )
    return _totals_per_list(lists, reduce(DataFrame.unionByName, results))


def store_id_counts(events: DataFrame, table: str, buckets: int | None = None) -> None:
    """Overwrite ``table`` with row counts per event ID, bucketed by ID for repeated joins with large lists.

    This shuffles the event log once, instead of once for every list that is too large to broadcast. By default,
    ``buckets`` is derived from the estimated input size and the target file size.
    """
    buckets = buckets or task_count(
        events.sparkSession, estimated_bytes(events), *BUCKET_BYTES
    )
    with scoped_settings(
        events.sparkSession,
        {"spark.sql.shuffle.partitions": str(buckets), **_DISABLE_PARTITION_COALESCING},
    ):
        # The aggregation's shuffle partitions already align with the buckets, so each bucket is written as one file.
        counts = events.groupBy("event_id").count()
        counts.write.bucketBy(buckets, "event_id").sortBy("event_id").saveAsTable(
            table, "parquet", "overwrite"
        )


def count_stored_matches(id_counts: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute ``listed`` and ``matches`` per list from the bucketed ID counts. Only the lists are shuffled."""
    return _totals_per_list(
        lists,
        _multiply_match_counts(id_counts, _count_list_entries(lists).hint("merge")),
    )


def look_up_events(
    events: DataFrame, lists: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return all matching events for each list entry, or one row with ``found`` set to false if none match.

    An outer join could neither broadcast the lists nor split a hot key in the event log. An inner join can, so
    it is used for the matches, and a left anti join recovers the unmatched entries.
    """
    matched = checkpoint(
        skew_safe_join(events, lists, "event_id", "inner", limit_bytes, few_match=True)
    )
    unmatched = skew_safe_join(
        lists,
        matched.select("event_id").distinct(),
        "event_id",
        "left_anti",
        limit_bytes,
    )
    return (
        matched.withColumn("found", F.lit(True))
        .unionByName(
            unmatched.withColumn("found", F.lit(False)), allowMissingColumns=True
        )
        .select("list_name", "event_id", "found", *events.drop("event_id").columns)
    )
