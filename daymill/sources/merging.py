"""Merge rows by key into Parquet tables, which do not support in-place updates. Key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from daymill.operators.joins import null_safe_join
from daymill.operators.screening import apply_bloom_filter
from daymill.sources.tables import (
    append_rows,
    describe_table,
    ensure_table,
    overwrite_partitions,
    build_partition_filter,
)
from daymill.workspace import checkpoint, scratch_until_done

# Table property that holds the staging path of an unfinished rewrite.
_PENDING_REWRITE_PROPERTY = "daymill.pending.rewrite"


def insert_absent(
    rows: DataFrame, table: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append one row for each key not yet in the table, leaving existing rows unchanged.

    New keys are found by an anti join against the table, so retries are idempotent. Only the partitions in
    ``rows`` are scanned, so ``keys`` must include the partition columns. A Bloom filter is applied during the
    scan, so a small batch does not shuffle a large table.
    """
    spark = rows.sparkSession
    ensure_table(spark, table, rows.schema, partition_by)
    candidates_df = checkpoint(rows.dropDuplicates(list(keys)))
    target_keys_df = (
        spark.table(table)
        .filter(build_partition_filter(candidates_df, partition_by))
        .select(*keys)
    )
    filtered_keys_df = apply_bloom_filter(
        target_keys_df, candidates_df, keys
    ).distinct()
    append_rows(
        null_safe_join(candidates_df, filtered_keys_df, keys, "left_anti"),
        table,
        partition_by,
    )


def _finish_rewrite(spark: SparkSession, table: str) -> None:
    metadata = describe_table(spark, table)
    if staging_dir := metadata.get("table_properties", {}).get(
        _PENDING_REWRITE_PROPERTY
    ):
        staged_df = spark.read.schema(spark.table(table).schema).parquet(staging_dir)
        overwrite_partitions(staged_df, table, metadata.get("partition_columns", []))
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) UNSET TBLPROPERTIES ('{_PENDING_REWRITE_PROPERTY}')",
            {"table": table},
        )


def rewrite_table(
    spark: SparkSession, table: str, change: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``change`` to the table and overwrite the resulting partitions, or the whole table if unpartitioned.

    A failure mid-overwrite would destroy the input needed to retry. The new rows are therefore staged in shared
    scratch space and recorded in the catalog first, and each rewrite starts by completing any pending one.
    """
    _finish_rewrite(spark, table)
    with scratch_until_done(spark, "rewrite") as staging_dir:
        change(spark.table(table)).write.parquet(staging_dir)
        mark_pending_sql = f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ('{_PENDING_REWRITE_PROPERTY}' = :folder)"
        spark.sql(mark_pending_sql, {"table": table, "folder": staging_dir})
        _finish_rewrite(spark, table)


def upsert(
    rows: DataFrame, table: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Upsert ``rows`` into the table by key, rewriting only the affected partitions.

    Each key must be unique in ``rows`` and always map to the same partition.
    """
    ensure_table(rows.sparkSession, table, rows.schema, partition_by)
    changes_df = checkpoint(rows)
    partition_filter = build_partition_filter(changes_df, partition_by)

    def merge_changes(target_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(
            null_safe_join(
                target_df.filter(partition_filter),
                changes_df.select(*keys),
                keys,
                "left_anti",
            )
        )

    rewrite_table(rows.sparkSession, table, merge_changes)
