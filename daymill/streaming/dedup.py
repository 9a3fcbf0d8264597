"""Deduplicate a stream so that each distinct row is written exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.sources.tables import ensure_view, overwrite_partitions, quoted_table
from daymill.streaming.runner import (
    StreamRunner,
    running_counts,
    stream_target,
    with_batch_id,
)

_FOLDER_NAME_CHARS = 40


def _folder_name(column: str) -> Column:
    """Sanitize a value into a short, non-empty directory name. An empty partition value would become null."""
    sanitized = F.regexp_replace(
        F.left(F.col(column).cast("string"), F.lit(_FOLDER_NAME_CHARS)), r"[^\w-]", "_"
    )
    return F.coalesce(F.nullif(sanitized, F.lit("")), F.lit("none"))


def append_distinct(
    rows: DataFrame, table: str, partition_by: Sequence[str], runner: StreamRunner
) -> None:
    """Append new rows, deduplicating against the stream's entire history.

    ``table`` is a view that exposes the rows unchanged. They are stored in ``<table>_rows``, partitioned by
    ``<column>_folder`` for each column in ``partition_by``, and by ``batch_id`` to make batch replays idempotent.

    Seen rows are tracked in the state store, so the table is never read. Unlike ``dropDuplicates``, an aggregation
    combines duplicates map-side before the shuffle, so a heavily duplicated row does not overload one task.
    """
    partition_exprs = {
        f"{column}_folder": _folder_name(column) for column in partition_by
    }
    backing_table = f"{table}_rows"
    partition_cols = [*partition_exprs, "batch_id"]

    def process_batch(counts_df: DataFrame, batch_id: int) -> None:
        new_df = (
            counts_df.filter("_is_new")
            .select(*rows.columns)
            .withColumns(partition_exprs)
        )
        overwrite_partitions(
            with_batch_id(new_df, batch_id), backing_table, partition_cols
        )

    with stream_target(
        backing_table,
        with_batch_id(rows.withColumns(partition_exprs), 0),
        partition_cols,
    ):
        ensure_view(rows.sparkSession, table, rows.columns, quoted_table(backing_table))
        runner.for_each_change(running_counts(rows), process_batch)
