"""Ingest call files as they arrive instead of on a daily schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.calls.counts import COUNT_KEY
from daymill.calls.landing import SMALL_FILE_SCAN_CONF, LandingFolder, list_partitions
from daymill.calls.serving import ServingTable
from daymill.session import scoped_settings
from daymill.streaming.runner import StreamRunner
from daymill.workspace import checkpoint


def load_landing_files(
    landing: LandingFolder, target: ServingTable, runner: StreamRunner
) -> None:
    """Overwrite each new file's partition in the serving table, regardless of its arrival time or region.

    Each file is a complete partition and arrives in one micro-batch, so the stream is stateless. Files modified in
    place are not reprocessed, nor are files the table rejected (these are logged). Reload both with a backfill.
    """

    def process_batch(lines_df: DataFrame, _batch_id: int) -> None:
        # A header line is not counted as a call, but still yields a row that identifies its partition.
        counts_df = checkpoint(
            lines_df.groupBy(*COUNT_KEY).agg(F.count_if("is_call").alias("count"))
        )
        target.replace_slices(
            counts_df.filter(F.col("count") > 0), list_partitions(counts_df)
        )

    target.create_if_absent()
    with scoped_settings(landing.spark, SMALL_FILE_SCAN_CONF):
        runner.for_each_batch(
            landing.stream_lines().select(*COUNT_KEY, "is_call"), process_batch
        )
