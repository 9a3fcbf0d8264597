"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daymill.session import scoped_settings
from daymill.workspace import scratch_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the JVM and Python each hold several off-heap, and tasks process smaller chunks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def checkpoint_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    with scoped_settings(spark, _STEP_SETTINGS):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to shared scratch storage, so it is computed once and survives executor loss."""
    return checkpoint_to_parquet(df, scratch_folder(df.sparkSession, label))


def materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Add a ``row`` id that is unique even across duplicate rows, and materialize the result to keep the ids stable."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()), label)


def with_offsets(
    df: DataFrame,
    output_col: str,
    size: Column,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the exclusive running total of ``size`` per ``group_col``, ordered by ``bucket_col`` and then ``order_by``.

    No task processes a whole group: each window covers either the rows of one bucket or one group's bucket totals.
    """

    def exclusive_cumsum(values: Column, window: WindowSpec) -> Column:
        return (
            F.sum(values).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - values
        )

    bucket_totals = df.groupBy(group_col, bucket_col).agg(F.sum(size).alias(output_col))
    bucket_offsets = bucket_totals.withColumn(
        output_col,
        exclusive_cumsum(
            F.col(output_col), Window.partitionBy(group_col).orderBy(bucket_col)
        ),
    )
    offset_in_bucket = exclusive_cumsum(
        size, Window.partitionBy(group_col, bucket_col).orderBy(*order_by)
    )
    return df.join(bucket_offsets, [group_col, bucket_col]).withColumn(
        output_col, F.col(output_col) + offset_in_bucket
    )


def count_at_most(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search. Return 0 for null."""
    bounds_array = F.from_json(F.lit(json.dumps(list(bounds))), "array<bigint>")
    steps = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
