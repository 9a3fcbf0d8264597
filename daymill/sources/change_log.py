"""A keyed merge-on-read table whose write cost is proportional to the size of each change.

Each batch of changed rows becomes a partition of ``<table>_changes``, and ``<table>`` is a view of the latest
row per key. Size-tiered compaction periodically merges the newest partitions with others of similar size, so each
row is rewritten only a logarithmic number of times and the log stays within a small multiple of the table size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.plans.sizing import estimated_bytes
from daymill.sources.tables import (
    drop_partition,
    ensure_table,
    ensure_view,
    overwrite_partitions,
    quoted,
    quoted_table,
    get_distinct_values,
)

# Minimum number of mergeable partitions needed to trigger compaction.
PARTITIONS_PER_MERGE = 4

_PARTITION_COLUMNS = ["version"]


def _select_versions_to_merge(version_sizes: dict[int, int]) -> list[int]:
    """Select versions newest first, stopping before one that exceeds twice the total size of all newer versions."""
    selected, total_size = [], 0
    for version in sorted(version_sizes, reverse=True):
        if selected and version_sizes[version] > 2 * total_size:
            break
        selected = [*selected, version]
        total_size = total_size + version_sizes[version]
    return selected if len(selected) >= PARTITIONS_PER_MERGE else []


@dataclass(frozen=True)
class ChangeLog:
    """The view ``table`` and its backing change log. A row whose ``presence`` column is false is a tombstone."""

    table: str
    keys: Sequence[str]
    presence: str | None = None

    @property
    def changes(self) -> str:
        """The name of the backing change log table."""
        return f"{self.table}_changes"

    def create_if_absent(self, template_df: DataFrame) -> None:
        """Create the change log table and the view if missing, using the schema of ``template_df``."""
        spark = template_df.sparkSession
        ensure_table(
            spark,
            self.changes,
            template_df.withColumn("version", F.lit(0).cast("bigint")).schema,
            _PARTITION_COLUMNS,
        )
        view_columns = [name for name in template_df.columns if name != self.presence]
        presence_filter = quoted(self.presence) if self.presence else "true"
        ensure_view(
            spark,
            self.table,
            view_columns,
            f"({self._latest(spark)}) WHERE {presence_filter}",
        )

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch of changes with one row per key. Replaying the latest batch is idempotent.

        A compacted partition only copies the latest rows of those it replaces, so a crash at any point is safe.
        """
        spark = changes_df.sparkSession
        version = 2 * batch_id
        self._write(changes_df, version)
        versions = [
            row.version
            for row in get_distinct_values(spark, self.changes, "version").collect()
        ]
        version_sizes = {
            v: estimated_bytes(spark.table(self.changes).filter(F.col("version") == v))
            for v in versions
        }
        if version + 1 not in version_sizes and (
            versions_to_merge := _select_versions_to_merge(version_sizes)
        ):
            self._write(
                spark.sql(self._latest(spark, since=min(versions_to_merge))),
                version + 1,
            )
            for old_version in versions_to_merge:
                drop_partition(spark, self.changes, {"version": old_version})

    def _write(self, rows: DataFrame, version: int) -> None:
        overwrite_partitions(
            rows.withColumn("version", F.lit(version).cast("bigint")),
            self.changes,
            _PARTITION_COLUMNS,
        )

    def _latest(self, spark: SparkSession, since: int = 0) -> str:
        """Build the SQL that selects the row with the highest version for each key."""
        value_columns = [
            name
            for name in spark.table(self.changes).columns
            if name not in (*self.keys, *_PARTITION_COLUMNS)
        ]
        keys_sql = ", ".join(map(quoted, self.keys))
        changes_table = quoted_table(self.changes)
        latest_expr = f"max_by(struct({', '.join(map(quoted, value_columns))}), version) AS latest"
        subquery = f"SELECT {keys_sql}, {latest_expr} FROM {changes_table} WHERE version >= {since} GROUP BY {keys_sql}"
        return f"SELECT {keys_sql}, latest.* FROM ({subquery})"
