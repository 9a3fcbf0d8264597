"""Word counts, value frequencies and detection of hot keys that can skew a join or aggregation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.operators.ranking import top_n_per_group
from daymill.plans.sizing import repartition_small_input


def count_words(rows: DataFrame, text: str) -> DataFrame:
    """Return the ``count`` of each ``word``. Text is split on each space, and empty tokens are counted too."""
    return (
        repartition_small_input(rows)
        .select(F.explode(F.split(text, " ")).alias("word"))
        .groupBy("word")
        .count()
    )


def most_frequent_values(
    rows: DataFrame, columns: Sequence[str], n: int = 10
) -> DataFrame:
    """Find each column's ``n`` most frequent values, including null, with exact counts from a single scan.

    Returns ``column_name``, ``rank``, ``key_value`` as a string, ``row_count``, its ``share`` of all rows, and the
    column's number of ``distinct_values``.
    """
    keys = rows.select(*columns)
    if len({field.dataType for field in keys.schema}) > 1:
        keys = keys.select(*(F.col(column).cast("string") for column in columns))
    counts = (
        keys.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("key_value", F.col("key_value").cast("string"))
    )
    # One row per profiled column, so this is safe to broadcast.
    totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("all_rows"), F.count("*").alias("distinct_values")
    )
    return (
        top_n_per_group(
            counts,
            ["column_name"],
            [F.desc("row_count"), F.asc_nulls_first("key_value")],
            n,
        )
        .join(F.broadcast(totals), "column_name")
        .withColumn("share", F.col("row_count") / F.col("all_rows"))
        .select(
            "column_name", "rank", "key_value", "row_count", "share", "distinct_values"
        )
    )


def heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float, with_null: bool = False
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of the rows, without shuffling the input rows.

    Each task builds a fixed-size frequent-items sketch, and the estimates are summed across tasks. The total
    error is less than a quarter of ``min_share``, so no heavy hitter is missed and no value below half of
    ``min_share`` is reported. Returns ``column_name``, ``key_value`` as a string, and ``estimated_rows``. Null
    is reported only if ``with_null`` is true.
    """
    top_k = math.ceil(8 / min_share)
    max_items_tracked = math.ceil(30 / min_share)
    sketches = [
        F.call_function(
            "approx_top_k", F.col(column), F.lit(top_k), F.lit(max_items_tracked)
        )
        .cast("array<struct<key_value: string, rows: bigint>>")
        .alias(column)
        for column in columns
    ]
    return (
        rows.groupBy(F.spark_partition_id())
        .agg(*sketches)
        .unpivot([], list(columns), "column_name", "estimates")
        .select("column_name", F.inline("estimates"))
        .filter(F.col("key_value").isNotNull() | F.lit(with_null))
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("estimated_rows"))
        .filter(
            F.col("estimated_rows")
            >= 0.75 * min_share * rows.agg(F.count("*")).scalar()
        )
    )
