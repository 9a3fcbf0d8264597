"""Structured Streaming helpers for running checkpointed, resumable queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daymill.session import scoped_settings, shuffle_partitions
from daymill.sources.change_log import ChangeLog
from daymill.sources.merging import upsert
from daymill.sources.tables import ensure_table

# Store state on executor disks instead of the JVM heap, and checkpoint only the changelog after each micro-batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def running_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with a running count (``_copies``) and a first-seen-in-this-batch flag (``_is_new``)."""
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return timestamped_df.groupBy(*df.columns).agg(
        F.count("*").alias("_copies"), is_new.alias("_is_new")
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the micro-batch that writes the rows."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


@contextmanager
def stream_target(
    table: str, like: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[None]:
    """Ensure ``table`` exists with the schema of ``like``, even if no data arrives, and refresh it on exit."""
    ensure_table(like.sparkSession, table, like.schema, partition_by)
    yield
    # Micro-batches run in a separate session, so this session's cached file listing may be stale.
    like.sparkSession.catalog.refreshTable(table)


@dataclass(frozen=True)
class StreamRunner:
    """Runs a single streaming query that writes to a single table.

    ``checkpoint`` is a shared directory permanently dedicated to that query and table. Without an ``interval``,
    the query processes all available data and returns. With one, such as ``"5 minutes"``, it triggers at that
    interval until stopped.
    """

    checkpoint: str
    interval: str | None = None

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        self._writer(df).outputMode("update").foreachBatch(
            process_batch
        ).start().awaitTermination()

    def for_each_change(
        self,
        agg_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        state_partitions: int | None = None,
    ) -> None:
        """Call ``process_batch`` with the rows of a streaming aggregation that each micro-batch updates.

        ``state_partitions`` sets the number of state store partitions and defaults to the session's shuffle
        partition count. It cannot be changed after the first run.
        """
        spark = agg_df.sparkSession
        settings = {
            **ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(
                state_partitions or shuffle_partitions(spark)
            ),
        }
        with scoped_settings(spark, settings):
            self.for_each_batch(agg_df, process_batch)

    def log_changes(self, agg_df: DataFrame, target: ChangeLog) -> None:
        """Sync ``target`` with a high-cardinality streaming aggregation, writing only each batch's updated rows."""
        target.create_if_absent(agg_df)
        self.for_each_change(agg_df, target.record)
        agg_df.sparkSession.catalog.refreshTable(target.changes)

    def append(self, df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
        """Append each row exactly once. A batch's files are visible only once committed to the table's metadata log."""
        with stream_target(table, df, partition_by):
            writer = self._writer(df.hint("rebalance", *partition_by))
            writer.partitionBy(*partition_by).toTable(table).awaitTermination()

    def upsert(
        self,
        agg_df: DataFrame,
        table: str,
        keys: Sequence[str],
        partition_by: Sequence[str],
        state_partitions: int,
    ) -> None:
        """Upsert a low-cardinality streaming aggregation into ``table`` by rewriting the affected partitions."""
        with stream_target(table, agg_df, partition_by):
            self.for_each_change(
                agg_df,
                lambda batch_df, _: upsert(batch_df, table, keys, partition_by),
                state_partitions,
            )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
