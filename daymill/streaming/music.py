"""Incrementally update the yearly charts as catalogue rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.music.catalogue import prepare_tracks
from daymill.music.charts import CHART_SIZE, get_chart_tracks
from daymill.sources.merging import rewrite_table
from daymill.streaming.runner import StreamRunner, stream_target


def maintain_yearly_chart(
    catalogue: DataFrame, table: str, runner: StreamRunner, size: int = CHART_SIZE
) -> None:
    """Maintain each year's top ``size`` distinct rows by popularity, with their rank in ``rn``.

    An evicted row can never re-enter the chart, so the stored chart is the only state needed: each batch is
    unioned with it and re-ranked. Full rows are stored so that duplicates from earlier batches can be detected.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        rewrite_table(
            batch_df.sparkSession,
            table,
            lambda chart: get_chart_tracks(
                batch_df.unionByName(chart.drop("rn")), size
            ),
        )

    tracks = prepare_tracks(catalogue)
    with stream_target(table, tracks.withColumn("rn", F.lit(1))):
        runner.for_each_batch(tracks, process_batch)
