"""Call reports and reconciliation of the landing files with the serving table.

The ``calls``, ``files`` and ``served`` DataFrames all have ``date`` and ``region`` columns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymill.calls.counts import COUNT_KEY, count_calls
from daymill.calls.landing import PARTITION_COLUMNS, LandingSnapshot, cast_call_columns
from daymill.frames import date_series
from daymill.operators.ranking import top_scores_per_group
from daymill.plans.sizing import broadcast_if_small
from daymill.workspace import checkpoint

_PARTITION_KEYS = list(PARTITION_COLUMNS)


def _with_row_count(
    partitions: DataFrame, records: DataFrame, count_col: str
) -> DataFrame:
    counts = records.groupBy(_PARTITION_KEYS).agg(F.count("*").alias(count_col))
    return partitions.join(counts, _PARTITION_KEYS, "left").fillna(0, count_col)


def summarize_landed_files(snapshot: LandingSnapshot, listing: DataFrame) -> DataFrame:
    """Return each landing file with its ``landed_at`` time from ``listing`` and its ``call_count``, which may be 0."""
    files = snapshot.files.join(
        listing.select("file_path", "landed_at"), "file_path", "left"
    )
    return _with_row_count(files, snapshot.calls, "call_count")


def find_missing_partitions(
    files: DataFrame,
    served: DataFrame,
    regions: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return expected partitions with no landing file, counting their stale serving table rows as ``served_rows``."""
    dates = date_series(files.sparkSession, start_date, end_date, "date")
    expected = dates.withColumn("region", F.explode(F.lit(list(regions))))
    served_in_range = served.filter(F.col("date").between(start_date, end_date))
    return _with_row_count(
        expected.join(files, _PARTITION_KEYS, "left_anti"),
        served_in_range,
        "served_rows",
    )


def reconcile(files: DataFrame, calls: DataFrame, served: DataFrame) -> DataFrame:
    """Return mismatches between served and landed counts, with ``status`` missing, surplus, repeated or differs.

    Partitions with no landing file cannot be verified and are excluded. The two sides are unioned and aggregated
    together, which takes one shuffle where an outer join of two aggregates would take several.
    """
    combined = calls.select(*COUNT_KEY).unionByName(
        served.select(*COUNT_KEY, "count"), allowMissingColumns=True
    )
    status = (
        F.when(F.col("served_rows") == 0, "missing")
        .when(F.col("landed_count") == 0, "surplus")
        .when(F.col("served_rows") > 1, "repeated")
        .when(F.col("landed_count") != F.col("served_count"), "differs")
    )
    return (
        combined.groupBy(*COUNT_KEY)
        .agg(
            F.count_if(F.col("count").isNull()).alias("landed_count"),
            F.count("count").alias("served_rows"),
            F.zeroifnull(F.sum("count")).alias("served_count"),
        )
        .withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .join(
            broadcast_if_small(files.select(_PARTITION_KEYS)),
            _PARTITION_KEYS,
            "left_semi",
        )
    )


def get_top_callers(calls: DataFrame, n: int = 3) -> DataFrame:
    """Return each partition's top ``n`` non-null callers, including ties, with their ``share`` of all its calls."""
    counts = count_calls(calls).withColumn(
        "score", F.when(F.col("user_id").isNotNull(), F.col("count")).otherwise(0)
    )
    # A partition with c calls has fewer than sqrt(2c) distinct counts, so its histogram is small.
    histogram = (
        counts.groupBy(*_PARTITION_KEYS, "score")
        .agg(F.count("*").alias("users"), F.sum("count").alias("calls"))
        .withColumn(
            "share",
            F.col("score") / F.sum("calls").over(Window.partitionBy(_PARTITION_KEYS)),
        )
    )
    top_scores = checkpoint(
        top_scores_per_group(
            histogram.filter(F.col("score") > 0), _PARTITION_KEYS, "score", "users", n
        )
    )
    # Prefer a broadcast join: most users have the same count, so a shuffle on this join key would be heavily skewed.
    return counts.join(
        broadcast_if_small(top_scores), [*_PARTITION_KEYS, "score"]
    ).select(*COUNT_KEY, "count", "rank", "share")


def summarize_call_times(calls: DataFrame) -> DataFrame:
    """Summarize each partition's call volume, distinct callers, durations and calls attributed to another region."""
    return (
        cast_call_columns(calls)
        .groupBy(_PARTITION_KEYS)
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("user_id").alias("callers"),
            F.count("call_time").alias("timed_calls"),
            F.avg("call_time").alias("avg_call_time"),
            F.max("call_time").alias("max_call_time"),
            F.count_if(F.col("call_region") != F.col("region")).alias(
                "other_region_calls"
            ),
        )
    )
