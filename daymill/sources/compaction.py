"""Compact the small files that frequent appends create in a partitioned table."""

import logging
import math
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.functions.predicates import isin_null_safe
from daymill.operators.joins import null_safe_join
from daymill.operators.sampling import with_random_key
from daymill.sources.tables import describe_table, partition_columns, relocate_partition
from daymill.workspace import unique_name

log = logging.getLogger(__name__)

_SMALLEST_FILE_ROWS = 100_000
_LARGEST_FILE_ROWS = 3_000_000
_FILES_FOR_PARALLEL_WORK = 16


class PartitionRewrite(NamedTuple):
    """Compaction details for one partition. ``old_folder`` is no longer referenced after compaction."""

    value: object
    old_files: int
    new_files: int
    old_folder: str


def _folder(file_uri: str) -> str:
    return unquote(file_uri.rpartition("/")[0])


def data_files(rows: DataFrame, partition_col: str) -> DataFrame:
    """Return the partition value, ``file_path`` and ``row_count`` of each data file. Reads only Parquet footers."""
    return rows.groupBy(
        partition_col, F.col("_metadata.file_path").alias("file_path")
    ).agg(F.count("*").alias("row_count"))


def _target_rows_per_file(total_rows: int) -> int:
    """Scale file size with table size, so a large partition of a small table is still processed in parallel."""
    return min(
        max(total_rows // _FILES_FOR_PARALLEL_WORK, _SMALLEST_FILE_ROWS),
        _LARGEST_FILE_ROWS,
    )


def _plan_compaction(
    rows: DataFrame, partition_col: str, rows_per_file: int | None
) -> list[PartitionRewrite]:
    agg_exprs = F.count("*"), F.sum("row_count").alias("row_count"), F.min("file_path")
    partition_stats = (
        data_files(rows, partition_col).groupBy(partition_col).agg(*agg_exprs).collect()
    )
    rows_per_file = rows_per_file or _target_rows_per_file(
        sum(partition.row_count for partition in partition_stats)
    )
    candidates = [
        PartitionRewrite(
            value, file_count, math.ceil(row_count / rows_per_file), _folder(file_path)
        )
        for value, file_count, row_count, file_path in partition_stats
    ]
    return [rewrite for rewrite in candidates if rewrite.new_files < rewrite.old_files]


def repartition_by_task_counts(
    rows: DataFrame, column: str, task_counts: Mapping[object, int]
) -> DataFrame:
    """Repartition the rows of each ``column`` value in ``task_counts`` evenly across that many dedicated tasks."""
    counts = task_counts.values()
    task_ranges_df = create_literal_df(
        rows.sparkSession,
        zip(task_counts, counts, accumulate(counts, initial=0), strict=False),
        f"`{column}` {dict(rows.dtypes)[column]}, _tasks int, _first_task int",
    )
    keyed_df = with_random_key(rows.filter(isin_null_safe(column, task_counts)), "_key")
    return (
        null_safe_join(keyed_df, F.broadcast(task_ranges_df), [column])
        .repartitionById(
            max(sum(counts), 1),
            (F.col("_first_task") + F.pmod("_key", "_tasks")).cast("int"),
        )
        .select(*rows.columns)
    )


def compact_table(
    spark: SparkSession, table: str, rows_per_file: int | None = None
) -> list[PartitionRewrite]:
    """Compact partitions that have more files than their row count requires, and return the rewrites.

    Compacted files are written to a new directory under the table location, then the catalog is updated one
    partition at a time. If the job fails, each partition is either fully old or fully new. Old files are
    retained for in-flight queries; delete each ``old_folder`` once those have finished.
    """
    partition_cols = partition_columns(spark, table)
    if len(partition_cols) != 1:
        raise ValueError(
            f"{table} must be partitioned by exactly one column, not by {partition_cols}"
        )
    partition_col = partition_cols[0]
    rows = spark.table(table)
    rewrites = _plan_compaction(rows, partition_col, rows_per_file)
    if not rewrites:
        return []
    output_dir = (
        f"{describe_table(spark, table)['location']}/{unique_name('compacted')}"
    )
    file_counts = {rewrite.value: rewrite.new_files for rewrite in rewrites}
    repartition_by_task_counts(rows, partition_col, file_counts).write.partitionBy(
        partition_col
    ).parquet(output_dir)
    compacted_df = spark.read.schema(rows.schema).parquet(output_dir)
    for value, file_path in (
        data_files(compacted_df, partition_col)
        .groupBy(partition_col)
        .agg(F.min("file_path"))
        .collect()
    ):
        relocate_partition(spark, table, {partition_col: value}, _folder(file_path))
    for rewrite in rewrites:
        log.info("%s: merged %d files into %d; %s is no longer used", *rewrite)
    return rewrites
