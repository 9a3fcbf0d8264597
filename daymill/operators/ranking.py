"""Top-n and row numbering operators that avoid sorting a whole group or table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.workspace import checkpoint

Order = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def top_n(df: DataFrame, order: Order, n: int, rank: str = "rank") -> DataFrame:
    """Return the first ``n`` rows by ``order``, ranked from 1.

    Each task emits only its local top ``n``, and the ranking window sees only the final ``n`` rows.
    """
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, ranked from 1.

    Spark limits each group to ``n`` rows per task before the shuffle, so a hot group costs no more than any
    other. This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)


def top_scores_per_group(
    counts: DataFrame, by: Sequence[str], score_column: str, count_column: str, n: int
) -> DataFrame:
    """Return the scores ranked in each group's top ``n``, with their ``rank``. Ties share a rank and leave gaps.

    ``counts`` has one row per group and score, with its row count in ``count_column``. Ranking the counts and
    joining them back replaces ``rank()`` over the raw rows, which would send all tied rows of a group to one task.
    Scores are sorted in descending order, with nulls last.
    """
    order = [F.col(score_column).desc_nulls_last()]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        top_n_per_group(counts, by, order, n)
        .withColumn(
            "rank", F.coalesce(F.sum(count_column).over(preceding_window), F.lit(0)) + 1
        )
        .filter(F.col("rank") <= n)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def number_rows(df: DataFrame, order: Order, output_column: str) -> DataFrame:
    """Add a zero-based global row number by ``order``, using a parallel sort and per-partition offsets."""
    sorted_df = checkpoint(df.orderBy(*order)).withColumns(
        {
            "_partition": F.spark_partition_id(),
            output_column: F.monotonically_increasing_id() % (1 << _ROW_INDEX_BITS),
        }
    )
    # Only one size per partition is collected, and only one offset per partition is broadcast.
    sizes = dict(sorted(sorted_df.groupBy("_partition").count().collect()))
    offset_rows = zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    offsets = create_literal_df(
        df.sparkSession, offset_rows, "_partition int, _offset bigint"
    )
    return sorted_df.join(F.broadcast(offsets), "_partition").select(
        *df.columns, (F.col("_offset") + F.col(output_column)).alias(output_column)
    )


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, list]:
    """Return the exact upper bounds of ``num_buckets`` equal-frequency buckets for each numeric column.

    Values must not be null. Empty input yields no cut points. Only the distinct values are sorted, in parallel.
    """
    value_counts = (
        df.unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .count()
    )
    sorted_df = checkpoint(value_counts.orderBy("column", "value")).withColumn(
        "partition", F.spark_partition_id()
    )

    def running_total(window: WindowSpec) -> Column:
        return F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    # Only one row per column and partition is broadcast.
    sizes = sorted_df.groupBy("column", "partition").agg(F.sum("count").alias("count"))
    column_window = Window.partitionBy("column")
    offsets = sizes.select(
        "column",
        "partition",
        (running_total(column_window.orderBy("partition")) - F.col("count")).alias(
            "offset"
        ),
        F.sum("count").over(column_window).alias("total"),
    )
    running_count = F.col("offset") + running_total(
        Window.partitionBy("column", "partition").orderBy("value")
    )
    cumulative_df = sorted_df.join(
        F.broadcast(offsets), ["column", "partition"]
    ).withColumn("reached", running_count)
    num_cuts = F.expr(
        f"reached * {num_buckets} div total - (reached - count) * {num_buckets} div total"
    )
    cut_rows = sorted(
        cumulative_df.select("column", "value", num_cuts.alias("ended"))
        .filter("ended > 0")
        .collect()
    )
    return {
        name: [
            row.value
            for row in cut_rows
            if row.column == name
            for _ in range(row.ended)
        ]
        for name in columns
    }
