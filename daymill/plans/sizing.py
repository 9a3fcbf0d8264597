"""Size estimation for broadcast decisions and task counts."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from daymill.session import scoped_settings

_MIB = 1024 * 1024

BROADCAST_LIMIT_BYTES = 64 * _MIB
TARGET_FILE_BYTES = 128 * _MIB

# Per-row hash table overhead, excluding variable-length data: a fixed-size entry plus one word per column.
_ENTRY_BYTES = 32
_COLUMN_BYTES = 8


def _variable_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(0)
    return F.coalesce(F.octet_length(value), F.lit(0))


def measured_bytes(rows: DataFrame) -> int:
    """Measure the memory that ``rows`` would use as the build side of a join. Triggers one Spark job.

    Spark's own estimate uses compressed file sizes and ignores filters, so it can be far too high or too low.
    """
    fixed_bytes = F.lit(_ENTRY_BYTES + _COLUMN_BYTES * len(rows.columns)).cast("bigint")
    row_bytes = sum(map(_variable_bytes, rows.schema), fixed_bytes)
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether ``rows`` is small enough to broadcast. A limit of 0 returns False without measuring."""
    return limit_bytes > 0 and measured_bytes(rows) <= limit_bytes


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits within the limit, or a sort-merge join hint otherwise."""
    return (
        F.broadcast(rows) if fits_broadcast(rows, limit_bytes) else rows.hint("merge")
    )


def task_count(spark: SparkSession, rows: int, fewest_rows: int, most_rows: int) -> int:
    """Return a task count of one per core, adjusted to keep rows per task between ``fewest_rows`` and ``most_rows``."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, rows // fewest_rows), math.ceil(rows / most_rows))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Suitable for sizing tasks, but not broadcasts."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` across all cores if read from a few files too small to split. Larger input is unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        _MIB < estimated_bytes(rows) < TARGET_FILE_BYTES
        and len(rows.inputFiles()) < cores // 2
    )
    return rows.repartition(cores) if needs_repartition else rows


@contextmanager
def spread_for_writing(
    rows: DataFrame, partition_by: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` rebalanced for a partitioned write, which must run inside the ``with`` block.

    A small partition is written as one file. A partition that exceeds one core's share of the data or the target
    file size is split across several tasks. Small partitions also stay distributed across cores, because opening
    a file has a fixed cost regardless of its row count.
    """
    if not partition_by:
        yield rows
        return
    spark = rows.sparkSession
    task_bytes = min(
        max(estimated_bytes(rows) // spark.sparkContext.defaultParallelism, _MIB),
        TARGET_FILE_BYTES,
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with scoped_settings(spark, settings):
        yield rows.hint("rebalance", *partition_by)
